"""Incremental runs: arrivals in several batches and restarts give the batch result once.

All names, addresses and file texts are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F
from rosterline.plans import queries as Q
from rosterline.rules import CANONICAL_COLUMNS
from rosterline.streaming import incremental as ST
from tests.conftest import FOLDER, T0, make_tables

HDR = ["Full Name", "Email", "SRT ID", "Status"]


def roster_sheet(people):
    return [HDR] + [[n, e, s, st] for n, e, s, st in people]


WORKBOOKS = [
    (21, "North Roster.xlsx", [("Roster", roster_sheet([
        ("Ana Ode", "ana@example.com", "1000000000001", "Active"),
        ("Bo Park", "bo@example.com", "1000000000002", "Termed"),
        ("Ana Ode", "ana@example.com", "1000000000001", "Paused"),
    ]))]),
    (22, "South Roster.xlsx", [("Full Roster", roster_sheet([
        ("Cy Roy", "cy@example.com", "6100000000003", "Active"),
        ("Di Lee", None, "6100000000004", "Inactive"),
    ]))]),
    (23, "West Roster.xlsx", [("Roster", roster_sheet([
        ("Ed Fox", "ed@example.com", None, "On Hold"),
        ("Fay Gu", "fay@example.com", "1000000000005", None),
    ]))]),
]


def sorted_rows(df):
    return sorted(tuple(r) for r in df.select(*CANONICAL_COLUMNS).collect())


def test_ingest_stream_takes_a_relisted_file_once_and_a_changed_file_again(spark, tmp_path):
    tables = make_tables(spark, WORKBOOKS[:1])
    source = str(tmp_path / "listing")
    root = str(tmp_path / "stream")
    tables.files.write.mode("append").parquet(source)
    ST.ingest_stream(spark, tables, source, root, FOLDER)
    tables.files.write.mode("append").parquet(source)
    ST.ingest_stream(spark, tables, source, root, FOLDER)
    assert len(sorted_rows(ST.ingested_rows(spark, root))) == 2

    changed = tables.files.withColumn("modified", F.lit(T0 + dt.timedelta(days=1)))
    changed.write.mode("append").parquet(source)
    ST.ingest_stream(spark, tables, source, root, FOLDER)
    assert len(sorted_rows(ST.ingested_rows(spark, root))) == 2


def test_a_workbook_listed_twice_before_one_run_gives_its_rows_once(spark, tmp_path):
    tables = make_tables(spark, WORKBOOKS[:1])
    source, root = str(tmp_path / "listing"), str(tmp_path / "stream")
    tables.files.union(tables.files).write.parquet(source)
    ST.ingest_stream(spark, tables, source, root, FOLDER)
    assert len(sorted_rows(ST.ingested_rows(spark, root))) == 2


def csv_table(spark, rows):
    return spark.createDataFrame(rows, "csv_name string, content string")


def store_tables(tables, folder, parts):
    """Store the tables as Parquet, each as a folder of up to ``parts`` files."""
    for name, rows in tables.items():
        rows.repartition(parts).write.parquet(f"{folder}/{name}.parquet")


def test_ingest_stream_takes_a_listing_of_several_files(spark, tmp_path):
    t = make_tables(spark, WORKBOOKS)
    tables = {"workbook_files": t.files, "workbook_sheets": t.sheets, "sheet_rows": t.grid, "numeric_cells": t.numbers,
              "processed_ledger": t.ledger, "csv_files": csv_table(spark, [("a.csv", "email\nana@example.com\n")])}
    store_tables(tables, str(tmp_path), 3)
    assert len(Q.incremental_ingest_stream(spark, str(tmp_path)).collect()) == 6


def test_merge_stream_takes_a_table_of_several_files_and_one_of_a_single_file(spark, tmp_path):
    texts = csv_table(spark, [(f"{i}.csv", f"email\nana{i}@example.com\n") for i in range(5)])
    store_tables({"csv_files": texts}, str(tmp_path / "several"), 3)
    (tmp_path / "single").mkdir()
    texts.toPandas().to_parquet(tmp_path / "single" / "csv_files.parquet")
    for folder in ("several", "single"):
        rows = Q.incremental_merge_stream(spark, str(tmp_path / folder)).collect()
        assert sorted(r.email for r in rows) == [f"ana{i}@example.com" for i in range(5)]
