"""The whole batch on small workbooks built by the tests (names and addresses are made up)."""

import dataclasses

from pyspark.sql import functions as F

from rosterline.operators.cells import clean_cells
from rosterline.plans.batch import RosterBatch
from rosterline.sources.tables import without_copies
from tests.conftest import make_tables

H = ["Full Name", "E-mail", "SRT ID", "Status", "Term Reason", None, "Project ID", "Contact ID"]
GOLDEN_SHEET = [
    ["Roster export"],
    None,
    H,
    ["Ana Diaz", " ANA@Example.com ", "1000000000001", "Termed", "Moved", "a02A1", "a01P1", "003C1"],
    ["Bo Li", "bo@example.com", "ID 6100000000002", "Paused", None, "a02A2", "a01P1", "003C2"],
    ["Ana Diaz", "ana@example.com", "1000000000001", "Active", None, "a02A3", "a01P1", "003C1"],
    None,
    H,
    ["Cy Ode", "cy@example.com", "12345", "Training", None, "a02A4", "a01P2", None],
]
GOLDEN = (1, "Team A.xlsx", [("Summary", [["Totals", "3"]]), ("Full Roster", GOLDEN_SHEET)])
GOLDEN_NUMBERS = [(1, 1, 3, 2, 1000000000001.0), (1, 1, 5, 2, 1000000000001.0), (1, 1, 8, 2, 12345.0)]


def golden_batch(spark):
    return RosterBatch(make_tables(spark, [GOLDEN], numbers=GOLDEN_NUMBERS))


def test_golden_choice_and_header(spark):
    b = golden_batch(spark)
    ch = b.choices.collect()
    assert [(r.sheet_name, r.strategy) for r in ch] == [("Full Roster", "roster_name_full")]
    scores = {r.row_idx: r.score for r in b.scan_terms.filter(F.col("score").isNotNull()).collect()}
    assert scores[2] == 19.5 and scores[7] == 19.5
    assert scores[4] == 7.0 and scores[3] == 4.25
    hdr = b.headers.collect()[0]
    assert hdr.header_row_idx == 2 and hdr.fallback is False


def test_golden_profile_and_mapping(spark):
    b = golden_batch(spark)
    prof = {r.col_idx: r for r in b.columns.collect()}
    assert prof[1].looks_like_email == 0.8
    assert prof[2].srt_like == 0.6
    assert prof[3].roster_status_like == 0.8
    assert prof[5].a02_like == 1.0 and prof[6].a01_like == 0.8 and prof[7].c003_like == 0.75
    m = b.mapping.collect()[0]
    assert m.contributor_project_id_name == "__col_5"
    assert m.first_name_col is None and m.last_name_col is None
    assert (m.email_name, m.full_name_name, m.srt_id_name, m.active_status_name) == (
        "E-mail", "Full Name", "SRT ID", "Status")
    assert (m.term_reason_name, m.project_id_name, m.contact_id_name) == (
        "Term Reason", "Project ID", "Contact ID")


def test_golden_roster(spark):
    b = golden_batch(spark)
    st = b.extraction_stats.collect()[0]
    assert (st.rows_in, st.rows_out, st.emails_nonnull, st.srt_nonnull, st.a02_nonnull, st.a01_nonnull,
            st.c003_nonnull) == (5, 4, 4, 3, 4, 4, 3)
    rows = sorted(
        (r.full_name, r.email, r.srt_id, r.active_status, r.term_reason, r.contributor_project_id,
         r.project_id, r.contact_id, r.source_file, r.source_sheet)
        for r in b.roster.collect()
    )
    assert rows == [
        ("Ana Diaz", "ana@example.com", "1000000000001", "active", None, "a02A3", "a01P1", "003C1",
         "Team A.xlsx", "Full Roster"),
        ("Bo Li", "bo@example.com", "6100000000002", "on_hold", None, "a02A2", "a01P1", "003C2",
         "Team A.xlsx", "Full Roster"),
        ("Cy Ode", "cy@example.com", None, "active", None, "a02A4", "a01P2", None,
         "Team A.xlsx", "Full Roster"),
    ]
    rep = b.report.collect()[0]
    assert rep.strategy == "roster_name_full" and rep.chosen_sheets == "Full Roster"
    assert rep.header_row_idx == 2 and rep.rows_extracted == 3 and rep.top_sheet_scores_json == "[]"
    assert rep.mapping_json.startswith('{"email":"E-mail","full_name":"Full Name","first_name":null')


FILL = [["Ana Ode", "Bo Park", "Cleo Roy"]] * 3


def choice_of(spark, names):
    wbs = [(7, "Book.xlsx", [(n, FILL) for n in names])]
    b = RosterBatch(make_tables(spark, wbs))
    rows = b.choices.orderBy("pick_order").collect()
    return ";".join(r.sheet_name for r in rows), (rows[0].strategy if rows else None)


def test_sheet_choice_strategies(spark):
    assert choice_of(spark, ["Full Roster", "Roster All"]) == ("Roster All", "roster_name_full")
    assert choice_of(spark, ["Roster", "Active", "Removed"]) == ("Active;Removed", "roster_union_active_removed")
    assert choice_of(spark, ["Roster Pivot", "Team Roster"]) == ("Team Roster", "roster_name_best_scored")
    assert choice_of(spark, ["Current", "Hold", "Termed"]) == ("Current;Hold", "union_active_removed_no_roster")
    assert choice_of(spark, ["Active and Removed"]) == ("Active and Removed", "union_active_removed_no_roster")
    assert choice_of(spark, ["Dashboard", "Sheet1"]) == ("Sheet1", "scoring_all_sheets")


def test_small_sheets_are_skipped(spark):
    tiny = [["a", "b", "c"], ["d", "e", "f", "g"]]
    wbs = [(8, "Tiny.xlsx", [("Roster", tiny)])]
    b = RosterBatch(make_tables(spark, wbs))
    assert b.choices.count() == 0
    rep = b.report.collect()[0]
    assert rep.strategy == "open_failed_or_no_sheets" and rep.mapping_json == "{}"


DH = ["Full Name", "Email", "SRT ID", "Status"]
S1, S2, S3 = "1000000000001", "1000000000002", "6100000000003"


def survivors(spark, rows):
    wbs = [(9, "Dedup.xlsx", [("Roster", [DH] + rows)])]
    b = RosterBatch(make_tables(spark, wbs))
    return sorted(r.row_idx for r in b.survivors.collect())


def test_dedup_cases(spark):
    assert survivors(spark, [["Ana Ode", "a@x.com", S1, "removed"], ["Ana Ode", "a@x.com", S2, "active"]]) == [2]
    assert survivors(spark, [["Ana Ode", "a@x.com", S1, "active"], ["Bo Park", "b@x.com", S1, "active"]]) == [1, 2]
    assert survivors(spark, [["Ana Ode", "a@x.com", S1, "active"], ["Bo Park", None, S2, "active"],
                             ["Cy Roy", None, S3, "removed"]]) == [1, 2]
    assert survivors(spark, [["Ana Ode", None, S1, "inactive"], ["Ana Ode", None, S1, "on_hold"]]) == [2]
    assert survivors(spark, [["Ana Ode", None, None, "active"], ["Ana Ode", None, None, "active"]]) == [1, 2]


def test_unique_headers_and_blank_names(spark):
    rows = [["Email", "Email", "email", None, "x"], ["a@x.com", "b@x.com", "c@x.com", "d", "e"],
            ["f@x.com", "g@x.com", "h@x.com", "i", "j"]]
    b = RosterBatch(make_tables(spark, [(10, "U.xlsx", [("Roster", rows)])]))
    names = [r.name for r in b.column_names.orderBy("col_idx").collect()]
    assert names == ["Email", "Email__dup2", "email", "__col_3", "x"]


def test_repeated_copies_change_nothing(spark):
    plain = make_tables(spark, [GOLDEN], numbers=GOLDEN_NUMBERS)
    doubled = dataclasses.replace(
        plain,
        sheets=plain.sheets.unionAll(plain.sheets),
        grid=plain.grid.unionAll(plain.grid),
        numbers=plain.numbers.unionAll(plain.numbers),
    )
    want = sorted(tuple(r) for r in RosterBatch(without_copies(plain)).roster.collect())
    got = sorted(tuple(r) for r in RosterBatch(without_copies(doubled)).roster.collect())
    assert got == want and len(got) == 3
    cells = clean_cells(without_copies(doubled).grid)
    assert cells.count() == cells.select("file_id", "sheet_idx", "row_idx", "col_idx").distinct().count()
