"""Column profiles of each chosen sheet's body.

Profiles are computed in two aggregation levels so that regexes run once per
distinct value of a column, not once per cell:

1. cells -> (sheet, column, text) with counts; map-side partial aggregation
   collapses repeated values (a status column of a million rows becomes a
   handful of rows per task before the shuffle);
2. distinct values -> (sheet, column) statistics, weighted by the counts.

A column whose values are all distinct still only costs one shuffle of its
values, spread by value, so a single huge column does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions import patterns as P
from rosterline.functions.text import clean_text, is_present
from rosterline.operators.cells import (
    SQL_TEXT_HAS_SRT, SQL_TEXT_IS_EMAIL, SQL_TEXT_IS_NAME, SQL_TEXT_IS_NUMERIC, SQL_TEXT_IS_STATUS,
)
from rosterline.operators.headers import HEADED_TABLES_SQL, SQL_CLEAN_TEMPLATE, SQL_PRESENT_TEMPLATE
from rosterline.rules import DEFAULT_RULES, Rules

SHEET_KEY = ["file_id", "sheet_idx"]
COL_KEY = SHEET_KEY + ["col_idx"]

SHARE_COLUMNS = (
    "looks_like_email", "looks_like_name", "srt_like", "a01_like", "a02_like", "c003_like",
    "roster_status_like", "numeric_ratio",
)


def body_cells(body: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Present cells of the body: key, col_idx, text (may be '' for whitespace) and the stored number."""
    has_floats = "floats" in body.columns
    cols = [*SHEET_KEY, "row_idx", F.posexplode("cells").alias("col_idx", "raw")]
    if has_floats:
        cols.append("floats")
    cells = body.select(*cols).filter(is_present(F.col("raw"), rules))
    fval = (
        F.try_element_at(F.col("floats"), F.col("col_idx")) if has_floats else F.lit(None).cast("double")
    )
    return cells.select(
        *SHEET_KEY, "row_idx", "col_idx", clean_text(F.col("raw"), rules).alias("text"),
        fval.alias("fval"),
    )


def value_counts(cells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (sheet, column, text) with their count and SRT validity of typed cells.

    SRT validity depends on the stored number for large numbers, so it is
    evaluated per cell only where such a number exists, and counted here.
    """
    typed_valid = F.when(
        F.col("fval").isNotNull(),
        P.extract_srt(P.srt_source_text(F.col("text"), F.col("fval"), rules), rules).isNotNull(),
    )
    return cells.groupBy(*COL_KEY, "text").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(F.col("fval").isNotNull()).alias("n_typed"),
        F.count_if(typed_valid).alias("n_typed_valid"),
    )


def column_stats(values: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per body column: present-cell count, profile counts and shares, distribution.

    Columns: file_id, sheet_idx, col_idx, n_nonnull, non_empty, the eight
    shares, unique_ratio, avg_len, mostly_constant, srt_valid, valid_ratio.
    """
    t = F.col("text")
    cnt = F.col("cnt")
    has = t != ""

    def hits(cond):
        return F.sum(F.when(has & cond, cnt).otherwise(F.lit(0)))

    # Looked at twice below, so it is found in a step of its own.
    values = values.withColumn("has_srt", P.extract_srt(t, rules).isNotNull())
    srt_text_valid = F.col("has_srt")
    valid = F.col("n_typed_valid") + F.when(srt_text_valid, cnt - F.col("n_typed")).otherwise(0)
    agg = values.groupBy(*COL_KEY).agg(
        F.sum(cnt).alias("n_nonnull"),
        hits(F.lit(True)).alias("non_empty"),
        hits(P.is_email(t, rules)).alias("h_email"),
        hits(P.is_person_name(t, rules)).alias("h_name"),
        hits(srt_text_valid).alias("h_srt"),
        hits(P.is_prefixed_id(t, rules.project_prefix)).alias("h_a01"),
        hits(P.is_prefixed_id(t, rules.contributor_prefix)).alias("h_a02"),
        hits(P.is_prefixed_id(t, rules.contact_prefix)).alias("h_003"),
        hits(P.is_status_word(t, rules)).alias("h_status"),
        hits(P.is_numeric_text(t, rules)).alias("h_numeric"),
        F.count_if(has).alias("n_distinct"),
        F.max(F.when(has, cnt)).alias("max_cnt"),
        F.sum(F.when(has, F.length(t) * cnt).otherwise(F.lit(0))).alias("sum_len"),
        F.sum(valid).alias("srt_valid"),
    )
    ne = F.col("non_empty")
    den = F.greatest(F.lit(1), ne)

    def share(h):
        return (F.col(h) / den).cast("double")

    return agg.select(
        *COL_KEY, "n_nonnull", "non_empty",
        share("h_email").alias("looks_like_email"),
        share("h_name").alias("looks_like_name"),
        share("h_srt").alias("srt_like"),
        share("h_a01").alias("a01_like"),
        share("h_a02").alias("a02_like"),
        share("h_003").alias("c003_like"),
        share("h_status").alias("roster_status_like"),
        share("h_numeric").alias("numeric_ratio"),
        share("n_distinct").alias("unique_ratio"),
        F.when(ne > 0, F.col("sum_len") / ne).otherwise(F.lit(0.0)).alias("avg_len"),
        F.when(ne > 0, (F.col("max_cnt") / den) > rules.mostly_constant_share)
        .otherwise(F.lit(True)).alias("mostly_constant"),
        "srt_valid",
        F.when(F.col("n_nonnull") > 0, F.col("srt_valid") / F.col("n_nonnull"))
        .otherwise(F.lit(0.0)).alias("valid_ratio"),
    )


def column_samples(cells: DataFrame, kept: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First ``sample_size`` non-blank values of each kept column, in row order.

    ``row_number() <= k`` becomes a per-group limit that Spark also applies
    before the shuffle, so a long column contributes at most k rows per task.
    """
    k = rules.sample_size
    w = Window.partitionBy(*COL_KEY).orderBy("row_idx")
    top = (
        cells.filter(F.col("text") != "")
        .select(*COL_KEY, "row_idx", "text")
        .withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= k)
    )
    samples = top.groupBy(*COL_KEY).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("row_idx", "text"))), lambda s: s["text"]
        ).alias("sample")
    )
    out = kept.select(*COL_KEY).join(samples, COL_KEY, "left")
    return out.select(
        *COL_KEY, F.coalesce(F.col("sample"), F.array().cast("array<string>")).alias("sample")
    )


# Reference SQL (DuckDB dialect) for the column profiles of every kept column, used by the tests.
_PROFILE_VALUES_SQL = f"""{HEADED_TABLES_SQL},
kept AS (
  SELECT u.file_id, u.sheet_idx, u.col_idx FROM uniq u
  WHERE EXISTS (SELECT 1 FROM body b WHERE b.file_id = u.file_id AND b.sheet_idx = u.sheet_idx
                AND {SQL_PRESENT_TEMPLATE.format(c="b.cells[u.col_idx + 1]")})
),
vals AS (
  SELECT * FROM (
    SELECT file_id, sheet_idx, CAST(i - 1 AS INTEGER) AS col_idx, {SQL_CLEAN_TEMPLATE.format(c="cells[i]")} AS text
    FROM (SELECT *, generate_subscripts(cells, 1) AS i FROM body))
  WHERE text <> ''
)
"""


def _share(name: str) -> str:
    return f"CAST(coalesce(a.{name}, 0) / greatest(1, coalesce(a.n, 0)) AS DOUBLE)"


PROFILE_PATTERNS_SQL = f"""{_PROFILE_VALUES_SQL},
agg AS (
  SELECT file_id, sheet_idx, col_idx, count(*) AS n,
    count(*) FILTER (WHERE {SQL_TEXT_IS_EMAIL}) AS h_email,
    count(*) FILTER (WHERE {SQL_TEXT_IS_NAME}) AS h_name,
    count(*) FILTER (WHERE {SQL_TEXT_HAS_SRT}) AS h_srt,
    count(*) FILTER (WHERE regexp_full_match(text, '[Aa]01[A-Za-z0-9]+')) AS h_a01,
    count(*) FILTER (WHERE regexp_full_match(text, '[Aa]02[A-Za-z0-9]+')) AS h_a02,
    count(*) FILTER (WHERE regexp_full_match(text, '003[A-Za-z0-9]+')) AS h_003,
    count(*) FILTER (WHERE {SQL_TEXT_IS_STATUS}) AS h_status,
    count(*) FILTER (WHERE {SQL_TEXT_IS_NUMERIC}) AS h_numeric
  FROM vals GROUP BY file_id, sheet_idx, col_idx
)
SELECT k.file_id, k.sheet_idx, k.col_idx, coalesce(a.n, 0) AS non_empty,
  {_share("h_email")} AS looks_like_email, {_share("h_name")} AS looks_like_name,
  {_share("h_srt")} AS srt_like, {_share("h_a01")} AS a01_like, {_share("h_a02")} AS a02_like,
  {_share("h_003")} AS c003_like, {_share("h_status")} AS roster_status_like,
  {_share("h_numeric")} AS numeric_ratio
FROM kept k LEFT JOIN agg a ON a.file_id = k.file_id AND a.sheet_idx = k.sheet_idx AND a.col_idx = k.col_idx
"""

PROFILE_DISTRIBUTION_SQL = f"""{_PROFILE_VALUES_SQL},
per_value AS (SELECT file_id, sheet_idx, col_idx, text, count(*) AS cnt FROM vals GROUP BY ALL),
agg AS (
  SELECT file_id, sheet_idx, col_idx, sum(cnt) AS n, count(*) AS n_distinct, max(cnt) AS max_cnt,
         sum(length(text) * cnt) AS sum_len
  FROM per_value GROUP BY file_id, sheet_idx, col_idx
)
SELECT k.file_id, k.sheet_idx, k.col_idx,
  CAST(coalesce(a.n_distinct, 0) / greatest(1, coalesce(a.n, 0)) AS DOUBLE) AS unique_ratio,
  CASE WHEN coalesce(a.n, 0) > 0 THEN CAST(a.sum_len / a.n AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS avg_len,
  CASE WHEN coalesce(a.n, 0) > 0 THEN a.max_cnt / greatest(1, a.n) > 0.85 ELSE TRUE END AS mostly_constant
FROM kept k LEFT JOIN agg a ON a.file_id = k.file_id AND a.sheet_idx = k.sheet_idx AND a.col_idx = k.col_idx
"""
