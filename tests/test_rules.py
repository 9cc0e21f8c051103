"""Rule cases for the cell, name and status expressions, on both sides of each threshold."""

import pytest
from pyspark.sql import functions as F

from rosterline.functions import names as N
from rosterline.functions import patterns as P
from rosterline.functions import status as S
from rosterline.functions.text import clean_text


def evaluate(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    rows = df.select("i", expr_fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


def clean(c):
    return clean_text(c)


def test_clean_text_tokens_and_whitespace(spark):
    values = [None, "", "N/A", " N/A", "  x\t ", " Ana ", "None", "nan", "a  b", "\x1cz\x1f"]
    assert evaluate(spark, values, clean) == ["", "", "", "N/A", "x", "Ana", "", "", "a  b", "z"]


@pytest.mark.parametrize("value,expected", [
    ("A+b@x.co", True), ("a@b", False), ("a@x.co; b@x.co", False), ("name at x.com", False),
    ("USER.1@EXAMPLE.ORG", True), ("a@x.c", False),
])
def test_email(spark, value, expected):
    assert evaluate(spark, [value], lambda c: P.is_email(clean(c))) == [expected]


def test_srt_extraction_from_text(spark):
    values = [
        "1000000000001", "100000000001", "2000000000001", "10-0000-0000-001",
        "1000000000001 / 6100000000002", "999999 / 6100000000002", "1000000000001.0",
        "ID 6100000000002", "TBD", None,
    ]
    expected = [
        "1000000000001", None, None, "1000000000001", "10000000000016100000000002",
        "6100000000002", "10000000000010", "6100000000002", None, None,
    ]
    assert evaluate(spark, values, lambda c: P.extract_srt(clean(c))) == expected


def test_srt_uses_stored_large_numbers(spark):
    df = spark.createDataFrame(
        [("1000000000001.25", 1000000000001.25), ("650", 650.0), ("6100000000002", 6100000000002.0),
         ("1000000000001.5", 1000000000001.5)],
        "t string, v double",
    )
    out = df.select(P.extract_srt(P.srt_source_text(F.col("t"), F.col("v"))).alias("s")).collect()
    assert [r.s for r in out] == ["1000000000001", None, "6100000000002", "1000000000002"]


def test_srt_like(spark):
    values = ["1000000000001 / 6100000000002", "12345", "ID 61-0000000000-02", "20000000000001"]
    assert evaluate(spark, values, lambda c: P.is_srt_like(clean(c))) == [True, False, True, False]


@pytest.mark.parametrize("value,expected", [
    ("José", True), ("Al", False), ("Project X", False), ("abcdefg123", True), ("abcdef1234", False),
    ("Ëmulvo Shidor", True), ("123", False), ("Projects Team", True),
])
def test_person_name(spark, value, expected):
    assert evaluate(spark, [value], lambda c: P.is_person_name(clean(c))) == [expected]


@pytest.mark.parametrize("value,expected", [
    ("In Training", True), ("on_hold", True), ("pending", False), ("On-Hold", True), ("Inactive", True),
    ("proactive", False),
])
def test_status_word(spark, value, expected):
    assert evaluate(spark, [value], lambda c: P.is_status_word(clean(c))) == [expected]


def test_prefixed_ids(spark):
    values = ["A01xyz", "a01", "see a01xyz", "see A01xY, a01z", "x_a01b", "003AbC", "a02Q9 extra"]
    whole = evaluate(spark, values, lambda c: P.is_prefixed_id(clean(c), "a01"))
    assert whole == [True, False, False, False, False, False, False]
    first = evaluate(spark, values, lambda c: P.extract_prefixed_id(clean(c), "a01"))
    assert first == ["A01xyz", None, "a01xyz", "A01xY", None, None, None]
    assert evaluate(spark, values, lambda c: P.extract_prefixed_id(clean(c), "a02"))[-1] == "a02Q9"
    assert evaluate(spark, values, lambda c: P.is_prefixed_id(clean(c), "003"))[5] is True


def test_normalize_status(spark):
    values = ["On-Hold", "Active - termed", "Disabled", "not active", "Training", "offboarded",
              "LIVE", "on hold", "Pending", "", None]
    expected = ["on_hold", "removed", "inactive", "active", None, None, "active", "on_hold", "on_hold",
                None, None]
    assert evaluate(spark, values, lambda c: S.normalize_status(clean(c))) == expected


def test_sheet_default_status(spark):
    values = ["Active and Removed", "Pending", "Sheet1", "Disabled users", "Current"]
    assert evaluate(spark, values, S.sheet_default_status) == [
        "removed", "on_hold", "active", "inactive", "active"]


def test_sheet_name_scores(spark):
    values = ["Full Roster", "Roster Pivot", "Active", "Inactive", "Full_Roster", "Dashboard",
              "A very long roster sheet name"]
    got = evaluate(spark, values, lambda c: N.sheet_name_classes(c)["name_score"])
    assert got == [9.5, 2.5, 2.0, 1.0, 0.0, -4.0, 6.0]


def test_normalize_header(spark):
    values = ["E-mail", "SRT_ID:", "First/Given  Name", "__col_3", "Full Name", " Name (Full) "]
    assert evaluate(spark, values, N.normalize_header) == [
        "e mail", "srt id", "first given name", "col 3", "full name", "name (full)"]


def test_output_name(spark):
    values = ["Team A (v2).xlsx", "Équipe X.XLSX", "a.b.xlsm", "__x__.xlsx"]
    assert evaluate(spark, values, N.output_name) == [
        "Team_A_v2__roster.csv", "quipe_X__roster.csv", "a.b__roster.csv", "x__roster.csv"]


def test_stored_numbers_keep_all_digits_whatever_their_size(spark):
    values = [2.0**95, 1.0e32, 6.1e300, -1.7976931348623157e308, 2.0**1023, 1000000000001.5, 6.1e15]
    df = spark.createDataFrame([(v,) for v in values], "v double").withColumn("t", F.lit("text"))
    found = [r[0] for r in df.select(P.srt_source_text(F.col("t"), F.col("v"))).collect()]
    assert found == [str(round(v)) for v in values]
    odd = spark.createDataFrame([(float("inf"),), (float("nan"),), (None,)], "v double").withColumn("t", F.lit("text"))
    assert [r[0] for r in odd.select(P.srt_source_text(F.col("t"), F.col("v"))).collect()] == ["text"] * 3


def test_ids_are_recognised_without_rewriting_texts(spark):
    texts = ["10-000 000.000 001", "x61\n00000000003y", "100000000001", "2010000000000001", "\u0661\u0660" + "0" * 11, "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select("i", P.is_srt_like(F.col("t")).alias("like"), P.extract_srt(F.col("t")).alias("id"))
    assert [(r.like, r.id) for r in found.orderBy("i").collect()] == [
        (True, "10000000000001"), (True, "6100000000003"), (False, None), (False, None), (False, None), (False, None), (None, None)
    ]
    assert "regexp_replace" not in rows.select(P.is_srt_like(F.col("t")))._jdf.queryExecution().analyzed().toString()
