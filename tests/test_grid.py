"""How grid rows move between tasks: whole rows as seldom as possible. All cells are made up for the tests."""

import dataclasses

from pyspark.sql import functions as F

from rosterline.operators.cells import attach_numbers, extract_srt_ids
from rosterline.operators.report import file_report
from rosterline.plans.batch import RosterBatch
from rosterline.sources.tables import unique_rows, without_copies
from rosterline.work import settings, small_tasks
from tests.conftest import GRID_SCHEMA, NUMBERS_SCHEMA, make_tables


def test_numbers_are_joined_to_rows_and_not_to_cells(spark):
    grid = spark.createDataFrame([(1, 0, 0, ["1.0E12", "6100000000003", None]), (1, 0, 1, ["x"])], GRID_SCHEMA)
    numbers = spark.createDataFrame([(1, 0, 0, 0, 1000000000001.0), (1, 0, 0, 0, 1000000000001.0)], NUMBERS_SCHEMA)
    found = extract_srt_ids(grid, numbers)
    assert sorted((r.row_idx, r.col_idx, r.srt_id) for r in found.collect()) == [
        (0, 0, "1000000000001"), (0, 1, "6100000000003"), (1, 0, None)
    ]
    plan = found._jdf.queryExecution().optimizedPlan().toString()  # the last step comes first
    assert plan.index("Generate posexplode") < plan.index("Join ")


def test_copies_are_removed_without_sorting_rows_before_they_move(spark):
    grid = unique_rows(spark.createDataFrame([(1, 0, 0, ["a"]), (1, 0, 0, ["a"]), (1, 0, 1, ["a"])], GRID_SCHEMA))
    assert sorted(r.row_idx for r in grid.collect()) == [0, 1]
    before_the_move = grid._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[-1]
    assert "Sort" not in before_the_move


def test_a_batch_moves_no_rows_to_find_copies(spark):
    rows = [["email", "name", "id"], ["a@x.example", "Ann", "1"], ["b@x.example", "Bo", "2"]]
    once = make_tables(spark, [(1, "a.xlsx", [("roster", rows)])])
    grid = RosterBatch(without_copies(once)).grid
    assert "Exchange" not in grid._jdf.queryExecution().executedPlan().toString()
    again = dataclasses.replace(once, grid=once.grid.union(once.grid.where("row_idx = 1")))
    found = RosterBatch(without_copies(again)).grid.select("row_idx", "cells").collect()
    assert sorted((r.row_idx, r.cells) for r in found) == list(enumerate(rows))


def test_rows_are_not_sorted_to_attach_numbers(spark):
    grid = spark.range(9).selectExpr("id file_id", "0 sheet_idx", "0 row_idx", "array('x') cells")
    numbers = spark.range(9).selectExpr("id file_id", "0 sheet_idx", "0 row_idx", "0 col_idx", "1e12D value")
    joined = attach_numbers(grid, numbers)
    assert "SortMergeJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.where("floats[0] = 1e12").count() == 9


def test_stages_are_written_by_small_tasks(spark):
    seen = []
    batch = RosterBatch(make_tables(spark, [(1, "a.xlsx", [("roster", [["email"]])])]))

    class Work:
        def stage(self, frame, name):
            seen.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
            return frame

    batch._work = Work()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for frame in (batch.samples, batch.status_conflicts):
        assert frame.columns
    assert seen and set(seen) == {"16m"}
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_no_part_of_the_report_is_sent_to_every_task(spark):
    parts = ["strategy string, picks array<struct<sheet_name string>>", "header_row_idx int, pick_order int", "rows_extracted long",
             "mapping_json string", "top_sheet_scores_json string", "warnings string", "errors string"]
    frames = [spark.createDataFrame([], f"file_id long, {part}") for part in parts]
    found = file_report(spark.createDataFrame([(1, "a.xlsx")], "file_id long, file_name string"), *frames)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().sparkPlan().toString()
    assert found.first().file == "a.xlsx"


def test_numbers_find_their_rows_over_the_ends_of_blocks(spark):
    grid = spark.createDataFrame([(1, 0, i, [str(i)]) for i in (0, 255, 256, 511, 512)], GRID_SCHEMA)
    numbers = spark.createDataFrame([(1, 0, i, 0, 1e12 + i) for i in (0, 255, 256, 300, 512)], NUMBERS_SCHEMA)
    found = {r.row_idx: r.floats for r in attach_numbers(grid, numbers).collect()}
    assert found == {0: {0: 1e12}, 255: {0: 1e12 + 255}, 256: {0: 1e12 + 256}, 511: None, 512: {0: 1e12 + 512}}


def test_neighbouring_rows_stay_together(spark):
    grid = spark.createDataFrame([(1, sheet, row, ["x"]) for sheet in range(8) for row in range(50)], GRID_SCHEMA)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = attach_numbers(grid, spark.createDataFrame([(1, 0, 3, 0, 1e12)], NUMBERS_SCHEMA))
        placed = joined.withColumn("task", F.spark_partition_id()).groupBy("sheet_idx").agg(F.countDistinct("task").alias("n"))
        assert {r.n for r in placed.collect()} == {1}


def test_tasks_stay_small_with_few_shuffle_partitions(spark):
    rows = spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    with small_tasks(spark, "1m"):
        tasks = len(rows.repartition("id").groupBy(F.spark_partition_id()).agg(F.max("text")).collect())
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None
