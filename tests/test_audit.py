"""What a run says about its choices, with expected rows written by hand. All people are made up for the tests."""

import glob

import pytest

from rosterline.operators import report as RP
from rosterline.plans import queries as Q
from rosterline.plans.batch import RosterBatch
from tests.conftest import FOLDER, T0, make_tables

HEADER = ["Full Name", "Email", "Alt Email", "SRT ID", "Status", "Reason"]


def people(count, status, other=None, srt=True):
    names = ["Bob Even", "Ann Odd"]
    rows = [[names[i % 2], f"p{i}@x.example", other, str(1000000000000 + i) if srt else None, status, None] for i in range(count)]
    return [HEADER, *rows]


WORKBOOKS = [
    (1, "Union.xlsx", [
        ("Active Workers", people(3, "Active", "z@y.example")),
        ("Termed", [*people(2, "Termed"), [None, " ", None, None, "gone", "left"]]),
    ]),
    (2, "Scored.xlsx", [("Sheet1", people(4, "On hold", srt=False)), ("Notes", [["a", "b"]] * 7), ("Empty", [])]),
    (3, "Blank.xlsx", [("S", [["x"]])]),
]
BROKEN = [(8, FOLDER + "Bad.xlsx", 9, T0, "not a zip"), (9, FOLDER + "Old.xls", 9, T0, None)]


@pytest.fixture(scope="module")
def batch(spark):
    return RosterBatch(make_tables(spark, WORKBOOKS, extra_files=BROKEN), include_xls=True)


def rows(frame, *columns):
    return sorted((tuple(r) for r in (frame.select(*columns) if columns else frame).collect()), key=str)


def test_samples_are_the_values_in_order(batch):
    found = {(r.file_id, r.sheet_idx, r.col_idx): r["sample"] for r in batch.samples.collect()}
    assert found[1, 0, 0] == ["Bob Even", "Ann Odd", "Bob Even"]
    assert found[1, 1, 4] == ["Termed", "Termed", "gone"] and found[1, 1, 5] == ["left"]
    assert (1, 1, 2) not in found and len(found) == 13


def test_competing_columns(batch):
    found = {r[:3]: r[3:] for r in rows(batch.ambiguity)}
    assert found[1, 0, "email"] == (2, ["Email", "Alt Email"], True, True)
    assert found[2, 0, "srt_id"] == (0, [], False, False)
    assert found[1, 1, "full_name"] == (1, ["Full Name"], True, False) and len(found) == 9


def test_mapped_names_and_checks(batch):
    names = {"active_status": "Status", "email": "Email", "full_name": "Full Name", "srt_id": "SRT ID"}
    assert {r.field: r.name for r in batch.mapping_summary.where("file_id = 1").collect()} == names
    assert {r.field for r in batch.mapping_summary.where("file_id = 2").collect()} == names.keys() - {"srt_id"}
    assert rows(batch.validation, "file_id", "sheet_idx", "check") == [(2, 0, "srt_missing")]


def test_order_of_the_output(batch):
    # p0 and p1 are on both sheets of workbook 1 and stay as active.
    assert rows(batch.order) == [
        (1, 0, 1, 0, 1), (1, 0, 2, 0, 2), (1, 0, 3, 0, 3), (1, 1, 1, 3, None), (1, 1, 2, 3, None),
        (2, 0, 1, 1, 1), (2, 0, 2, 1, 2), (2, 0, 3, 1, 3), (2, 0, 4, 1, 4),
    ]


def test_scores_are_kept_where_they_decided(batch):
    assert rows(batch.top_scores, "file_id", "rank", "sheet_name") == [(2, 1, "Sheet1"), (2, 2, "Notes")]


def test_failed_workbooks_have_their_first_reason(batch):
    assert rows(RP.quarantine_failures(batch.discovered, batch.candidates)) == [
        (3, FOLDER + "Blank.xlsx", "no_sheets", None), (8, FOLDER + "Bad.xlsx", "open_failed", "not a zip"),
        (9, FOLDER + "Old.xls", "legacy_format", None),
    ]


def test_issues_come_in_the_order_of_the_run(batch):
    found = [(r.file_id, r.message.split(":")[0]) for r in batch.issues.orderBy("file_id", "stage", "pick_order", "step", "seq").collect()]
    assert found == [
        (1, "sheet_pair_used"), (1, "several_columns"), (2, "field_unmapped"), (2, "srt_missing"), (2, "no_srt_ids"),
        (8, "unreadable_workbook"), (9, "legacy_format"),
    ]


def test_choices_are_explained(batch):
    found = RP.explain_choices(batch.scan_terms, batch.srt_scores, batch.columns, batch.samples)
    first = {(r.file_id, r.sheet_idx, r.kind): r.label for r in found.where("rank = 1").collect()}
    assert {key: first[1, 1, key] for key in ("header_row", "srt_candidate", "srt_like_column")} == {
        "header_row": "row 0", "srt_candidate": "SRT ID", "srt_like_column": "SRT ID",
    }
    assert (2, 0, "srt_candidate") not in first


def test_queries_see_changed_tables(spark, tmp_path):
    def save(workbooks):
        t = make_tables(spark, workbooks)
        csvs = spark.createDataFrame([], "csv_name string, content string")
        tables = {"workbook_files": t.files, "workbook_sheets": t.sheets, "sheet_rows": t.grid, "numeric_cells": t.numbers,
                  "processed_ledger": t.ledger, "csv_files": csvs}
        for name, table in tables.items():
            table.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    save(WORKBOOKS[:1])
    assert Q.canonical_roster(spark, str(tmp_path)).count() == 3
    save(WORKBOOKS[1:2])
    assert Q.canonical_roster(spark, str(tmp_path)).count() == 7
