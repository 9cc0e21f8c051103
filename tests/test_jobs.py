"""Runs of the ingest job: report history, empty runs and people without a key. All people are made up for the tests."""

import glob

from rosterline.operators import roster as R


def test_people_without_a_key_merge_or_stay(spark):
    names = ["file_id", "pick_order", "row_idx", "full_name", "email", "srt_id", "contributor_project_id", "active_status"]
    rows = [(1, 0, i, f"P{i}", email, None, None, "active") for i, email in enumerate(["a@x.example", "a@x.example", None, None])]
    applied = spark.createDataFrame(rows, "file_id long, pick_order int, row_idx int, " + ", ".join(f"{n} string" for n in names[3:]))
    keys = R.dedup_key(applied)
    left = lambda how: sorted(r.full_name for r in R.dedup_roster(applied, keys, how).collect())
    assert left("merge") == ["P0", "P2"] and left("keep") == ["P0", "P2", "P3"]


def test_people_with_different_statuses(spark):
    rows = [
        (1, "a@x.example", "removed", "Termed"), (1, "a@x.example", "active", "Active"), (1, "a@x.example", "removed", "Termed"),
        (1, "b@x.example", "active", "Active"), (1, None, "active", "Active"), (1, None, "removed", "Termed"),
        (2, "a@x.example", "on_hold", "Roster"), (3, None, "active", "Roster"), (3, None, "removed", "Roster"),
    ]
    applied = spark.createDataFrame(
        [(f, e, None, None, s, sheet) for f, e, s, sheet in rows],
        "file_id long, email string, srt_id string, contributor_project_id string, active_status string, source_sheet string",
    )
    found = [tuple(r) for r in R.status_conflicts(applied, R.dedup_key(applied)).collect()]
    assert found == [(1, "email", "a@x.example", ["active", "removed"], "active", 3, ["Active", "Termed"])]
