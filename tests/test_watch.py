"""Watching a folder of workbook files. All people are made up for the tests."""

from rosterline.streaming.watch import watch_folder, watched_files
from tests.test_xlsx import broken_off, make_xlsx


def test_every_file_is_taken_once_and_reported(spark, tmp_path):
    inbox, root = tmp_path / "in box", str(tmp_path / "progress")
    assert watch_folder(spark, str(inbox), root) == 0 and watched_files(spark, root).count() == 0
    (inbox / "deeper").mkdir(parents=True)
    people = [(0, ["Full Name", "Email"])] + [(i, [f"Person {i}", f"p{i}@example.com"]) for i in range(1, 7)]
    book = make_xlsx([("Roster", False, people)])
    for name in ("_a%20b#c+[1].xlsx", ".hidden.XLSX", "plain.xlsm"):
        (inbox / name).write_bytes(book)
    (inbox / "empty.xlsx").write_bytes(b"")
    for name in ("~$plain.xlsx", "notes.txt", "deeper/below.xlsx"):
        (inbox / name).write_bytes(book)
    assert watch_folder(spark, str(inbox), root) == 4
    assert watch_folder(spark, str(inbox), root) == 0
    (inbox / "late.xlsx").write_bytes(broken_off(300, 250))
    (inbox / "plain.xlsm").write_bytes(make_xlsx([("Roster", False, people[:6])]))
    assert watch_folder(spark, str(inbox), root) == 2
    found = {r.file: (r.size_bytes, r.rows_extracted, r.chosen_sheets, r.header_row_idx, r.failed_sheets) for r in watched_files(spark, root).collect()}
    size = len(book)
    assert found == {
        "_a%20b#c+[1].xlsx": (size, 6, "Roster", 0, []), ".hidden.XLSX": (size, 6, "Roster", 0, []),
        "plain.xlsm": ((inbox / "plain.xlsm").stat().st_size, 5, "Roster", 0, []), "empty.xlsx": (0, 0, "", None, []),
        "late.xlsx": ((inbox / "late.xlsx").stat().st_size, 5, "Active;Termed", 0, ["Active"]),
    }
