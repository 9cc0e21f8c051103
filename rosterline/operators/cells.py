"""Cell-level tables: one row per grid cell, cleaned and tagged.

These tables explode ``cells`` with ``posexplode``; every test is a native
expression, so a cell costs a few regex evaluations inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions import patterns as P
from rosterline.functions.status import normalize_status
from rosterline.functions.text import clean_text
from rosterline.rules import DEFAULT_RULES, Rules

CELL_KEY = ["file_id", "sheet_idx", "row_idx", "col_idx"]
#: Blocks of 256 neighbouring rows of a sheet are moved together.
ROW_BLOCK_BITS = 8


def explode_cells(grid: DataFrame) -> DataFrame:
    """One row per stored cell: file_id, sheet_idx, row_idx, col_idx, raw."""
    return grid.select(
        "file_id", "sheet_idx", "row_idx", F.posexplode("cells").alias("col_idx", "raw")
    )


def clean_cells(grid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every cell as clean text: '' for null cells and null tokens, else stripped."""
    return explode_cells(grid).select(*CELL_KEY, clean_text(F.col("raw"), rules).alias("text"))


def text_cells(grid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cells whose clean text is non-empty."""
    return clean_cells(grid, rules).filter(F.col("text") != "")


def digits_only(grid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return text_cells(grid, rules).select(*CELL_KEY, P.digits_only(F.col("text")).alias("digits"))


def tag_emails(grid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return text_cells(grid, rules).select(*CELL_KEY, P.is_email(F.col("text"), rules).alias("is_email"))


def tag_srt_like(grid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return text_cells(grid, rules).select(
        *CELL_KEY, P.is_srt_like(F.col("text"), rules).alias("srt_like")
    )


def tag_person_names(grid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return text_cells(grid, rules).select(
        *CELL_KEY, P.is_person_name(F.col("text"), rules).alias("is_name")
    )


def tag_status_words(grid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return text_cells(grid, rules).select(
        *CELL_KEY, P.is_status_word(F.col("text"), rules).alias("is_status")
    )


def tag_prefixed_ids(grid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = F.col("text")
    return text_cells(grid, rules).select(
        *CELL_KEY,
        P.is_prefixed_id(t, rules.project_prefix).alias("is_a01"),
        P.is_prefixed_id(t, rules.contributor_prefix).alias("is_a02"),
        P.is_prefixed_id(t, rules.contact_prefix).alias("is_003"),
    )


def extract_prefixed_ids(grid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = F.col("text")
    return text_cells(grid, rules).select(
        *CELL_KEY,
        P.extract_prefixed_id(t, rules.project_prefix).alias("project_id"),
        P.extract_prefixed_id(t, rules.contributor_prefix).alias("contributor_project_id"),
        P.extract_prefixed_id(t, rules.contact_prefix).alias("contact_id"),
    )


def normalize_status_cells(grid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return text_cells(grid, rules).select(
        *CELL_KEY, normalize_status(F.col("text"), rules).alias("status")
    )


def large_numbers(numbers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stored numbers large enough to be read as whole-number IDs (|value| >= 1e12).

    The filter is a plain comparison, so it reaches the Parquet scan; repeated copies of a cell's
    number are removed from what is left.
    """
    v = F.col("value")
    return numbers.filter((v >= rules.srt_float_min) | (v <= -rules.srt_float_min)).select(
        *CELL_KEY, "value"
    ).dropDuplicates(list(CELL_KEY))


def attach_numbers(rows: DataFrame, big_numbers: DataFrame) -> DataFrame:
    """Grid rows with ``floats``: col_idx -> stored value for large stored numbers.

    Rows without large numbers get a null map. The numbers of a task are few and looked up by hash, which spares
    sorting the rows with all their cells. Both sides are joined by blocks of neighbouring rows, which thus stay
    together: later stages count and sample the values of a column mostly before they move them.
    """
    block = ["file_id", "sheet_idx", "_block"]
    per_row = big_numbers.filter("row_idx is not null and col_idx is not null").groupBy("file_id", "sheet_idx", "row_idx").agg(
        F.map_from_entries(F.collect_list(F.struct("col_idx", "value"))).alias("floats")
    )
    per_block = per_row.groupBy("file_id", "sheet_idx", F.shiftright("row_idx", ROW_BLOCK_BITS).alias("_block")).agg(
        F.map_from_entries(F.collect_list(F.struct("row_idx", "floats"))).alias("_numbers")
    )
    joined = rows.withColumn("_block", F.shiftright("row_idx", ROW_BLOCK_BITS)).join(per_block.hint("shuffle_hash"), block, "left")
    return joined.select(*[F.col(name) for name in rows.columns], F.try_element_at("_numbers", F.col("row_idx")).alias("floats"))


def extract_srt_ids(grid: DataFrame, numbers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Best valid SRT ID of every non-blank cell, using the stored number when there is one.

    Numbers are joined to whole rows, which are far fewer than cells.
    """
    rows = attach_numbers(grid, large_numbers(numbers, rules))
    cells = rows.select("file_id", "sheet_idx", "row_idx", "floats", F.posexplode("cells").alias("col_idx", "raw"))
    cells = cells.select(*CELL_KEY, "floats", clean_text(F.col("raw"), rules).alias("text")).filter(F.col("text") != "")
    src = P.srt_source_text(F.col("text"), F.try_element_at("floats", "col_idx"), rules)
    return cells.select(*CELL_KEY, P.extract_srt(src, rules).alias("srt_id"))


# Reference SQL (DuckDB dialect, input tables as views under their names) stating what the
# cell queries return, used by the tests to check the DataFrame code independently.
# Python's white-space characters, code points: 9-13, 28-32, 133, 160, 5760, 8192-8202, 8232, 8233,
# 8239, 8287, 12288.
_WS_CODE_POINTS = (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196,
                   8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288)
WS_SQL = " || ".join(f"chr({c})" for c in _WS_CODE_POINTS)
NULL_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in DEFAULT_RULES.null_tokens)

CLEAN_CELLS_SQL = f"""
WITH stored AS (SELECT DISTINCT file_id, sheet_idx, row_idx, cells FROM sheet_rows),
cells AS (
  SELECT file_id, sheet_idx, row_idx, CAST(i - 1 AS INTEGER) AS col_idx, cells[i] AS raw
  FROM (SELECT *, generate_subscripts(cells, 1) AS i FROM stored)
)
SELECT file_id, sheet_idx, row_idx, col_idx,
       CASE WHEN raw IS NULL OR raw IN ({NULL_TOKENS_SQL}) THEN '' ELSE trim(raw, {WS_SQL}) END AS text
FROM cells
"""

DIGITS_ONLY_SQL = f"""
SELECT file_id, sheet_idx, row_idx, col_idx, regexp_replace(text, '[^\\p{{Nd}}]', '', 'g') AS digits
FROM ({CLEAN_CELLS_SQL}) WHERE text <> ''
"""

SQL_EMAIL_PATTERN = r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}"

TAG_EMAILS_SQL = f"""
SELECT file_id, sheet_idx, row_idx, col_idx, regexp_full_match(text, '{SQL_EMAIL_PATTERN}') AS is_email
FROM ({CLEAN_CELLS_SQL}) WHERE text <> ''
"""

TAG_PREFIXED_IDS_SQL = f"""
SELECT file_id, sheet_idx, row_idx, col_idx,
       regexp_full_match(text, '[Aa]01[A-Za-z0-9]+') AS is_a01,
       regexp_full_match(text, '[Aa]02[A-Za-z0-9]+') AS is_a02,
       regexp_full_match(text, '003[A-Za-z0-9]+') AS is_003
FROM ({CLEAN_CELLS_SQL}) WHERE text <> ''
"""

# DuckDB's \b only knows ASCII word characters, so the SQL spells a Unicode word boundary out:
# a word character is a letter, mark, digit or underscore.
_SQL_WORD_CHAR = r"[\p{L}\p{M}\p{N}_]"
SQL_SPACE = r"[\t\n\x{0B}\f\r \x{85}\p{Z}]"


def sql_words(*terms: str) -> str:
    """SQL regex (used with the 'i' option) matching any term as a whole word."""
    nw = "[^" + _SQL_WORD_CHAR[1:-1] + "]"
    return f"(^|{nw})(" + "|".join(terms) + f")($|{nw})"


def _sql_list(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


SQL_REMOVED_WORDS = sql_words("removed", "termed", "terminated", "offboard", "off-board", "archived", "deactivated")
SQL_HOLD_WORDS = sql_words("hold", f"on{SQL_SPACE}*hold", "paused", "pause", "suspended", "pending")
SQL_INACTIVE_WORDS = sql_words("inactive", "disabled")
SQL_ACTIVE_WORDS = sql_words("active", "current", "enabled", "live")

NORMALIZE_STATUS_SQL = f"""
SELECT file_id, sheet_idx, row_idx, col_idx,
  CASE
    WHEN lower(text) IN ({_sql_list(DEFAULT_RULES.exact_active)}) THEN 'active'
    WHEN lower(text) IN ({_sql_list(DEFAULT_RULES.exact_inactive)}) THEN 'inactive'
    WHEN lower(text) IN ({_sql_list(DEFAULT_RULES.exact_on_hold)}) THEN 'on_hold'
    WHEN lower(text) IN ({_sql_list(DEFAULT_RULES.exact_removed)}) THEN 'removed'
    WHEN regexp_matches(text, '{SQL_REMOVED_WORDS}', 'i') THEN 'removed'
    WHEN regexp_matches(text, '{SQL_HOLD_WORDS}', 'i') THEN 'on_hold'
    WHEN regexp_matches(text, '{SQL_INACTIVE_WORDS}', 'i') THEN 'inactive'
    WHEN regexp_matches(text, '{SQL_ACTIVE_WORDS}', 'i') THEN 'active'
  END AS status
FROM ({CLEAN_CELLS_SQL}) WHERE text <> ''
"""

TAG_STATUS_WORDS_SQL = f"""
SELECT file_id, sheet_idx, row_idx, col_idx,
  regexp_matches(text, '{sql_words(
      "active", "inactive", "termed", "terminated", "removed", "production", "training", "on.?hold", "hold",
      "paused", "deactivated", "offboard", "off.?board", "archived", "current", "enabled", "live",
      "suspended", "disabled")}', 'i') AS is_status
FROM ({CLEAN_CELLS_SQL}) WHERE text <> ''
"""

_NON_WORD = "[^" + _SQL_WORD_CHAR[1:-1] + "]"


def _sql_first_token(prefix: str) -> str:
    return (f"nullif(regexp_extract(text, '(^|{_NON_WORD})({prefix}[A-Za-z0-9]+)($|{_NON_WORD})', 2, 'i'), '')")


EXTRACT_PREFIXED_IDS_SQL = f"""
SELECT file_id, sheet_idx, row_idx, col_idx,
  {_sql_first_token("a01")} AS project_id,
  {_sql_first_token("a02")} AS contributor_project_id,
  {_sql_first_token("003")} AS contact_id
FROM ({CLEAN_CELLS_SQL}) WHERE text <> ''
"""

SQL_DIGITS_OF_TEXT = r"regexp_replace(text, '[^\p{Nd}]', '', 'g')"

TAG_SRT_LIKE_SQL = f"""
SELECT file_id, sheet_idx, row_idx, col_idx,
  length({SQL_DIGITS_OF_TEXT}) >= 13 AND (starts_with({SQL_DIGITS_OF_TEXT}, '10') OR starts_with({SQL_DIGITS_OF_TEXT}, '61')) AS srt_like
FROM ({CLEAN_CELLS_SQL}) WHERE text <> ''
"""

EXTRACT_SRT_IDS_SQL = f"""
WITH src AS (
  SELECT c.file_id, c.sheet_idx, c.row_idx, c.col_idx,
    CASE WHEN n.value IS NOT NULL AND abs(n.value) >= 1e12
         THEN CAST(CAST(round_even(n.value, 0) AS HUGEINT) AS VARCHAR) ELSE c.text END AS t
  FROM ({CLEAN_CELLS_SQL}) c
  LEFT JOIN (SELECT DISTINCT file_id, sheet_idx, row_idx, col_idx, value FROM numeric_cells) n
    USING (file_id, sheet_idx, row_idx, col_idx)
  WHERE c.text <> ''
), cand AS (
  SELECT *, list_filter(
      list_append(regexp_extract_all(t, '\\p{{Nd}}{{6,}}'), regexp_replace(t, '[^\\p{{Nd}}]', '', 'g')),
      lambda x: length(x) >= 13 AND (starts_with(x, '10') OR starts_with(x, '61'))) AS valid
  FROM src
)
SELECT file_id, sheet_idx, row_idx, col_idx,
  CASE WHEN len(valid) = 0 THEN NULL
       ELSE list_sort(list_transform(valid, lambda x: {{'l': length(x), 'v': x}}), 'DESC')[1].v END AS srt_id
FROM cand
"""

TAG_PERSON_NAMES_SQL = f"""
SELECT file_id, sheet_idx, row_idx, col_idx,
  NOT regexp_matches(text, '{sql_words("project")}', 'i')
  AND regexp_matches(text, '[A-ZÀ-ÖØ-öø-ÿ]', 'i')
  AND length(text) >= 3
  AND 10 * (length(text) - length(regexp_replace(text, '[0-9]', '', 'g'))) <= 3 * length(text) AS is_name
FROM ({CLEAN_CELLS_SQL}) WHERE text <> ''
"""

# Per-value tests on a column named ``text`` (non-blank, cleaned), shared by the profile SQL.
SQL_TEXT_IS_EMAIL = f"regexp_full_match(text, '{SQL_EMAIL_PATTERN}')"
SQL_TEXT_IS_NAME = (
    f"(NOT regexp_matches(text, '{sql_words('project')}', 'i') AND regexp_matches(text, '[A-ZÀ-ÖØ-öø-ÿ]', 'i')"
    " AND length(text) >= 3"
    " AND 10 * (length(text) - length(regexp_replace(text, '[0-9]', '', 'g'))) <= 3 * length(text))"
)
SQL_TEXT_HAS_SRT = (
    "len(list_filter(list_append(regexp_extract_all(text, '\\p{Nd}{6,}'), "
    "regexp_replace(text, '[^\\p{Nd}]', '', 'g')), "
    "lambda x: length(x) >= 13 AND (starts_with(x, '10') OR starts_with(x, '61')))) > 0"
)
SQL_TEXT_IS_STATUS = f"regexp_matches(text, '{sql_words(
    'active', 'inactive', 'termed', 'terminated', 'removed', 'production', 'training', 'on.?hold', 'hold',
    'paused', 'deactivated', 'offboard', 'off.?board', 'archived', 'current', 'enabled', 'live',
    'suspended', 'disabled')}', 'i')"
SQL_TEXT_IS_NUMERIC = "regexp_full_match(text, '[0-9]+(\\.[0-9]+)?')"
