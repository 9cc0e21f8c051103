"""Histories over several runs. All people and workbooks are made up for the tests."""

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from rosterline.operators.changes import roster_changes
from rosterline.plans.history import RunHistory, past_batch
from rosterline.rules import CANONICAL_COLUMNS, REPORT_COLUMNS
from tests.conftest import  make_tables
from tests.test_streaming import WORKBOOKS

ATTEMPTS = "run_id long, attempt int, file_id long"


def report_rows(spark, rows):
    frame = spark.createDataFrame(rows, ATTEMPTS + ", file string")
    return frame.withColumns({name: F.lit(None) for name in REPORT_COLUMNS if name != "file"})


def people_rows(spark, rows):
    frame = spark.createDataFrame(rows, ATTEMPTS + ", full_name string")
    return frame.withColumns({name: F.lit(None).cast("string") for name in CANONICAL_COLUMNS if name != "full_name"})


def test_a_later_attempt_replaces_its_run_only(spark, tmp_path):
    history = RunHistory(spark, str(tmp_path))

    def attempt(run_id, number, files):
        rows = [(run_id, number, f, f"{f}.xlsx") for f in files]
        history.add_reports(report_rows(spark, rows))
        history.add_taken(spark.createDataFrame([row[:3] for row in rows] or [(run_id, number, None)], ATTEMPTS))
        return [(r.run_id, r.attempt, r.file) for r in history.reports().collect()]

    assert attempt(2, 1, [1]) == [(2, 1, "1.xlsx")]
    assert sorted(attempt(1, 1, [1, 2])) == [(1, 1, "1.xlsx"), (1, 1, "2.xlsx"), (2, 1, "1.xlsx")]
    assert attempt(1, 2, [2]) == [(1, 2, "2.xlsx"), (2, 1, "1.xlsx")]
    assert attempt(1, 2, [2]) == [(1, 2, "2.xlsx"), (2, 1, "1.xlsx")]  # written once more
    assert attempt(2, 2, []) == [(1, 2, "2.xlsx")]


def test_a_workbook_whose_last_run_found_nobody_has_no_people(spark, tmp_path):
    history = RunHistory(spark, str(tmp_path))
    history.add_people(people_rows(spark, [(1, 1, 7, "Ana"), (1, 1, 8, "Bo"), (2, 1, 8, "Cy"), (2, 2, 9, "Di")]))
    history.add_taken(spark.createDataFrame([(1, 1, 7), (1, 1, 8), (2, 1, 8), (2, 2, 9), (3, 1, 7)], ATTEMPTS))
    # The first attempt of run 2 was started again without workbook 8, and run 3 found nobody in workbook 7.
    assert sorted((r.file_id, r.run_id, r.full_name) for r in history.current_roster().collect()) == [(8, 1, "Bo"), (9, 2, "Di")]


def test_many_runs_added_at_once_share_files(spark, tmp_path):
    history = RunHistory(spark, str(tmp_path))
    runs = [(run, 1, 7) for run in range(50)]
    history.add_people(people_rows(spark, [(*run, "Ana") for run in runs]))
    history.add_taken(spark.createDataFrame(runs, ATTEMPTS))
    assert [(r.run_id, r.full_name) for r in history.current_roster().collect()] == [(49, "Ana")]
    for table in ("people", "taken"):
        assert len(list((tmp_path / table).rglob("part-*"))) <= 4


def test_past_runs_in_one_batch_equal_each_run_alone(spark):
    tables = make_tables(spark, WORKBOOKS)
    versions = spark.createDataFrame([(1, 1, 21), (1, 1, 22), (2, 1, 22), (2, 1, 99)], ATTEMPTS)
    held = versions.drop("attempt")

    def in_runs(rows):
        return rows.join(held, "file_id").where("run_id = 1 or row_idx < 2") if "row_idx" in rows.columns else rows.join(held, "file_id")

    past = dataclasses.replace(tables, sheets=in_runs(tables.sheets), grid=in_runs(tables.grid), numbers=in_runs(tables.numbers))
    batch, numbered = past_batch(past, versions)
    rows = batch.survivors.withColumnRenamed("file_id", "version").join(numbered, "version")
    found = sorted((r.run_id, r.file_id, r.full_name) for r in rows.collect())
    assert found == [(1, 21, "Ana Ode"), (1, 21, "Bo Park"), (1, 22, "Cy Roy"), (1, 22, "Di Lee"), (2, 22, "Cy Roy")]


def test_changes_between_versions(spark):
    people = [
        (10, "a@x", "1", "active"), (10, "b@x", "2", "removed"), (10, "b@x", None, "active"), (10, "c@x", "3", "active"),
        (10, None, "4", "active"), (11, "a@x", None, "on_hold"), (11, "b@x", None, "active"), (11, "d@x", None, "inactive"),
        # Workbook 2: no e-mail in its second version, so SRT ids tell people apart; then it is empty.
        (20, "a@x", "1", "active"), (21, None, "1", "active"), (21, None, "5", "removed"),
        # Workbook 3: nothing that both versions have.
        (30, "a@x", None, "active"), (31, None, "1", "active"),
    ]
    rows = spark.createDataFrame(people, "version long, email string, srt_id string, active_status string")
    rows = rows.withColumn("contributor_project_id", F.lit(None).cast("string"))
    versions = [(10, 1, 3), (11, 1, 5), (20, 2, 1), (21, 2, 2), (22, 2, 4), (30, 3, 1), (31, 3, 2), (40, 4, 1), (41, 4, 2)]
    found = roster_changes(rows, spark.createDataFrame(versions, "version long, file_id long, run_id long"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 5, 3, "email", "a@x", "status", "active", "on_hold"),
        (1, 5, 3, "email", "c@x", "left", "active", None),
        (1, 5, 3, "email", "d@x", "joined", None, "inactive"),
        (2, 2, 1, "srt_id", "5", "joined", None, "removed"),
        (2, 4, 2, "srt_id", "1", "left", "active", None),
        (2, 4, 2, "srt_id", "5", "left", "removed", None),
    ]
