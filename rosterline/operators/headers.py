"""Header detection and the headed body of each chosen sheet.

The header is searched among the first ``header_scan_rows`` rows only, so the
search is bounded per sheet.  The body is every later stored row; it is the
one large table of the pipeline and is only ever filtered, projected, or
aggregated with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.names import normalize_header
from rosterline.functions.text import clean_text, has_text, is_present, padded
from rosterline.operators.cells import NULL_TOKENS_SQL, SQL_SPACE, WS_SQL, sql_words
from rosterline.operators.sheets import CHOOSE_SHEETS_SQL
from rosterline.rules import DEFAULT_RULES, Rules

SHEET_KEY = ["file_id", "sheet_idx"]


def scan_rows(grid: DataFrame, chosen: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stored rows of chosen sheets that the header search looks at (row_idx < 35)."""
    rows = grid.filter(F.col("row_idx") < rules.header_scan_rows)
    return rows.join(chosen.select(*SHEET_KEY, "n_cols"), SHEET_KEY, "inner")


def row_header_terms(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per scanned row: n non-blank texts, present cells, and the header score when n >= 3.

    score = 2.5 per keyword cell + 2 x short share + 1.5 x distinct share
            + min(1, 2 x present cells / n_cols) - 0.7 per long cell
            - 2 x share of cells without letters, added in that order.
    """
    texts = F.filter(F.transform("cells", lambda x: clean_text(x, rules)), lambda t: t != "")
    n = F.size(texts)
    kw = F.size(F.filter(texts, lambda t: t.rlike(rules.header_keywords)))
    short = F.size(F.filter(texts, lambda t: F.length(t) <= rules.header_short_length))
    uniq = F.size(F.array_distinct(F.transform(texts, lambda t: F.lower(t))))
    present = F.size(F.filter("cells", lambda x: is_present(x, rules)))
    long_ = F.size(F.filter(texts, lambda t: F.length(t) > rules.header_long_length))
    no_letters = F.size(F.filter(texts, lambda t: t.rlike(rules.header_no_letters)))
    r = rows.select(
        *SHEET_KEY, "row_idx", "n_cols", "cells",
        n.alias("n"), kw.alias("kw"), short.alias("short"), uniq.alias("uniq"),
        present.alias("present"), long_.alias("long"), no_letters.alias("no_letters"),
    )
    c = F.col
    nn = F.greatest(F.lit(1), c("n"))
    density = c("present") / F.greatest(F.lit(1), c("n_cols"))
    score = (
        c("kw") * rules.header_keyword_weight
        + (c("short") / nn) * rules.header_short_weight
        + (c("uniq") / nn) * rules.header_unique_weight
        + F.least(F.lit(1.0), density * rules.header_fill_weight) * 1.0
        - c("long") * rules.header_long_penalty
        - (c("no_letters") / nn) * rules.header_no_letters_penalty
    )
    return r.withColumn(
        "score", F.when(c("n") >= rules.header_min_cells, score).cast("double")
    )


def header_scores(terms: DataFrame) -> DataFrame:
    """Scored rows: file_id, sheet_idx, row_idx, score."""
    return terms.filter(F.col("score").isNotNull()).select(*SHEET_KEY, "row_idx", "score")


def detect_header(chosen: DataFrame, terms: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Header row of each chosen sheet.

    The highest score wins, the earliest row on ties.  With no scored row, the
    first row with at least three present cells, else row 0 (fallback true).
    Columns: every column of ``chosen`` plus header_row_idx, fallback.
    """
    c = F.col
    best = terms.groupBy(*SHEET_KEY).agg(
        F.max(F.when(c("score").isNotNull(), F.struct(c("score"), (-c("row_idx")).alias("neg"))))
        .alias("best"),
        F.min(F.when(c("present") >= rules.header_min_cells, c("row_idx"))).alias("first_full"),
    )
    out = chosen.join(best, SHEET_KEY, "left")
    best_row = -c("best")["neg"]
    return out.select(
        *chosen.columns,
        F.coalesce(best_row, c("first_full"), F.lit(0)).cast("int").alias("header_row_idx"),
        c("best").isNull().alias("fallback"),
    )


def unique_headers(headers: DataFrame, terms: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A unique name for every column (0 .. n_cols-1) of each chosen sheet.

    The base name is the cleaned header cell, or ``__col_<i>`` when blank.  The
    k-th use (k >= 2, by column) of a base name, case-sensitive, becomes
    ``<name>__dup<k>``; suffixed names are not re-checked.
    """
    hdr_cells = terms.select(*SHEET_KEY, F.col("row_idx").alias("header_row_idx"), "cells")
    h = headers.filter(F.col("n_cols") > 0).join(hdr_cells, SHEET_KEY + ["header_row_idx"], "left")
    cols = h.select(
        *SHEET_KEY, "cells",
        F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)).alias("col_idx"),
    )
    cell = clean_text(F.get(F.coalesce(F.col("cells"), F.array().cast("array<string>")),
                            F.col("col_idx")), rules)
    base = F.when(cell == "", F.concat(F.lit("__col_"), F.col("col_idx").cast("string"))).otherwise(cell)
    cols = cols.select(*SHEET_KEY, F.col("col_idx").cast("int").alias("col_idx"), base.alias("base"))
    w = Window.partitionBy("file_id", "sheet_idx", "base").orderBy("col_idx")
    k = F.row_number().over(w)
    name = F.when(k == 1, F.col("base")).otherwise(F.concat(F.col("base"), F.lit("__dup"), k.cast("string")))
    return cols.select(*SHEET_KEY, "col_idx", name.alias("name"))


def promote_header(grid: DataFrame, headers: DataFrame) -> DataFrame:
    """Body rows of each chosen sheet: stored rows below the header, padded to n_cols.

    Columns: file_id, sheet_idx, row_idx, cells, plus pick_order.
    """
    h = headers.select(*SHEET_KEY, "header_row_idx", "n_cols", "pick_order")
    body = grid.join(h, SHEET_KEY, "inner").filter(F.col("row_idx") > F.col("header_row_idx"))
    return body.select(
        *SHEET_KEY, "row_idx", padded(F.col("cells"), F.col("n_cols")).alias("cells"), "pick_order"
    )


def drop_blank_rows(body: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Body rows with at least one non-blank cell."""
    return body.filter(has_text(F.col("cells"), rules))


def drop_null_columns(names: DataFrame, col_stats: DataFrame) -> DataFrame:
    """Columns with at least one present cell in the body (blank rows included)."""
    kept = col_stats.filter(F.col("n_nonnull") > 0).select(*SHEET_KEY, "col_idx")
    return names.join(kept, SHEET_KEY + ["col_idx"], "left_semi")


def normalize_headers(columns: DataFrame) -> DataFrame:
    return columns.select(*SHEET_KEY, "col_idx", "name", normalize_header(F.col("name")).alias("norm_name"))


def blank_header_check(
    headers: DataFrame, kept_columns: DataFrame, body_sheets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Chosen sheets whose kept headers are mostly blank, or whose body is empty.

    ``body_sheets`` holds the sheets with at least one non-blank body row.
    """
    share = kept_columns.groupBy(*SHEET_KEY).agg(
        F.avg(F.col("name").startswith("__col_").cast("double")).alias("blank_share"),
        F.count(F.lit(1)).alias("n_kept"),
    )
    has_body = body_sheets.select(*SHEET_KEY).withColumn("has_body", F.lit(True))
    out = headers.select(*SHEET_KEY).join(share, SHEET_KEY, "left").join(has_body, SHEET_KEY, "left")
    bs = F.coalesce(F.col("blank_share"), F.lit(0.0))
    return out.select(
        *SHEET_KEY,
        bs.alias("blank_share"),
        (bs > rules.blank_header_share).alias("many_blank"),
        (F.col("has_body").isNull() | F.col("n_kept").isNull()).alias("empty_body"),
    )


# Reference SQL (DuckDB dialect, input tables as views under their names) for the header search
# of every chosen sheet, used by the tests.  Weights are cast to DOUBLE so the arithmetic is the
# same floating-point arithmetic as above, term by term in the same order.
_HEADER_KEYWORDS_SQL = sql_words("email", "e-mail", "mail", f"full{SQL_SPACE}*name", "first", "last", "srt",
                                 "tool", "id", "status", "state", "contributor")

_HEADER_TERMS_SQL = f"""
WITH chosen AS ({CHOOSE_SHEETS_SQL}),
scan AS (
  SELECT DISTINCT g.file_id, g.sheet_idx, g.row_idx, g.cells, w.n_cols
  FROM sheet_rows g
  JOIN chosen c ON c.file_id = g.file_id AND c.sheet_idx = g.sheet_idx
  JOIN (SELECT DISTINCT file_id, sheet_idx, n_cols FROM workbook_sheets) w
    ON w.file_id = g.file_id AND w.sheet_idx = g.sheet_idx
  WHERE g.row_idx < 35
),
cells AS (
  SELECT file_id, sheet_idx, row_idx, n_cols, cells[i] AS raw
  FROM (SELECT *, generate_subscripts(cells, 1) AS i FROM scan)
),
cleaned AS (
  SELECT *, CASE WHEN raw IS NULL OR raw IN ({NULL_TOKENS_SQL}) THEN '' ELSE trim(raw, {WS_SQL}) END AS t
  FROM cells
),
terms AS (
  SELECT file_id, sheet_idx, row_idx, any_value(n_cols) AS n_cols,
    count(*) FILTER (WHERE t <> '') AS n,
    count(*) FILTER (WHERE t <> '' AND regexp_matches(t, '{_HEADER_KEYWORDS_SQL}', 'i')) AS kw,
    count(*) FILTER (WHERE t <> '' AND length(t) <= 24) AS short,
    count(DISTINCT CASE WHEN t <> '' THEN lower(t) END) AS uniq,
    count(*) FILTER (WHERE raw IS NOT NULL AND raw NOT IN ({NULL_TOKENS_SQL})) AS present,
    count(*) FILTER (WHERE t <> '' AND length(t) > 50) AS long,
    count(*) FILTER (WHERE t <> '' AND NOT regexp_matches(t, '[\\p{{L}}\\p{{M}}\\p{{Nl}}\\p{{Pc}}]')) AS no_letters
  FROM cleaned GROUP BY file_id, sheet_idx, row_idx
),
scored AS (
  SELECT *, CASE WHEN n >= 3 THEN
      kw * CAST(2.5 AS DOUBLE)
      + (short / greatest(1, n)) * CAST(2.0 AS DOUBLE)
      + (uniq / greatest(1, n)) * CAST(1.5 AS DOUBLE)
      + least(CAST(1.0 AS DOUBLE), (present / greatest(1, n_cols)) * CAST(2.0 AS DOUBLE)) * CAST(1.0 AS DOUBLE)
      - long * CAST(0.7 AS DOUBLE)
      - (no_letters / greatest(1, n)) * CAST(2.0 AS DOUBLE)
    END AS score
  FROM terms
)
"""

HEADER_SCORES_SQL = f"""{_HEADER_TERMS_SQL}
SELECT file_id, sheet_idx, row_idx, score FROM scored WHERE score IS NOT NULL
"""

DETECT_HEADER_SQL = f"""{_HEADER_TERMS_SQL},
best AS (
  SELECT file_id, sheet_idx, row_idx FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, sheet_idx ORDER BY score DESC, row_idx) AS rn
    FROM scored WHERE score IS NOT NULL) WHERE rn = 1
),
first_full AS (
  SELECT file_id, sheet_idx, min(row_idx) AS row_idx FROM scored WHERE present >= 3 GROUP BY file_id, sheet_idx
)
SELECT c.file_id, c.sheet_idx, CAST(coalesce(b.row_idx, f.row_idx, 0) AS INTEGER) AS header_row_idx,
       b.row_idx IS NULL AS fallback
FROM chosen c
LEFT JOIN best b ON b.file_id = c.file_id AND b.sheet_idx = c.sheet_idx
LEFT JOIN first_full f ON f.file_id = c.file_id AND f.sheet_idx = c.sheet_idx
"""

SQL_CLEAN_TEMPLATE = f"CASE WHEN {{c}} IS NULL OR {{c}} IN ({NULL_TOKENS_SQL}) THEN '' ELSE trim({{c}}, {WS_SQL}) END"
SQL_PRESENT_TEMPLATE = f"({{c}} IS NOT NULL AND {{c}} NOT IN ({NULL_TOKENS_SQL}))"

HEADED_TABLES_SQL = f"""
WITH h AS (SELECT * FROM ({DETECT_HEADER_SQL})),
w AS (SELECT DISTINCT file_id, sheet_idx, n_cols FROM workbook_sheets),
grid AS (SELECT DISTINCT file_id, sheet_idx, row_idx, cells FROM sheet_rows),
hw AS (SELECT h.file_id, h.sheet_idx, h.header_row_idx, w.n_cols
       FROM h JOIN w ON w.file_id = h.file_id AND w.sheet_idx = h.sheet_idx),
base AS (
  SELECT hw.file_id, hw.sheet_idx, CAST(c.col_idx AS INTEGER) AS col_idx, {SQL_CLEAN_TEMPLATE.format(c="g.cells[c.col_idx + 1]")} AS txt
  FROM hw
  CROSS JOIN LATERAL (SELECT unnest(range(hw.n_cols)) AS col_idx) c
  LEFT JOIN grid g ON g.file_id = hw.file_id AND g.sheet_idx = hw.sheet_idx AND g.row_idx = hw.header_row_idx
),
named AS (
  SELECT file_id, sheet_idx, col_idx, CASE WHEN txt = '' THEN '__col_' || col_idx ELSE txt END AS base FROM base
),
uniq AS (
  SELECT file_id, sheet_idx, col_idx,
    CASE WHEN k = 1 THEN base ELSE base || '__dup' || k END AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY file_id, sheet_idx, base ORDER BY col_idx) AS k FROM named)
),
body AS (
  SELECT g.file_id, g.sheet_idx, g.row_idx, list_resize(g.cells, greatest(len(g.cells), hw.n_cols)) AS cells
  FROM grid g JOIN hw ON hw.file_id = g.file_id AND hw.sheet_idx = g.sheet_idx
  WHERE g.row_idx > hw.header_row_idx
)
"""

UNIQUE_HEADERS_SQL = f"""{HEADED_TABLES_SQL}
SELECT file_id, sheet_idx, col_idx, name FROM uniq
"""

PROMOTE_HEADER_SQL = f"""{HEADED_TABLES_SQL}
SELECT file_id, sheet_idx, row_idx, cells FROM body
"""

DROP_BLANK_ROWS_SQL = f"""{HEADED_TABLES_SQL}
SELECT file_id, sheet_idx, row_idx, cells FROM body
WHERE list_bool_or(list_transform(cells, lambda x: {SQL_CLEAN_TEMPLATE.format(c="x")} <> ''))
"""

DROP_NULL_COLUMNS_SQL = f"""{HEADED_TABLES_SQL}
SELECT u.file_id, u.sheet_idx, u.col_idx, u.name FROM uniq u
WHERE EXISTS (
  SELECT 1 FROM body b
  WHERE b.file_id = u.file_id AND b.sheet_idx = u.sheet_idx AND {SQL_PRESENT_TEMPLATE.format(c="b.cells[u.col_idx + 1]")}
)
"""

NORMALIZE_HEADERS_SQL = f"""
SELECT file_id, sheet_idx, col_idx, name,
  lower(trim(regexp_replace(
    regexp_replace(regexp_replace(name, '[\\x{{A0}}\\x{{2007}}\\x{{202F}}\\r\\n]', ' ', 'g'), '[/|,_\\-:;]+', ' ', 'g'),
    '[\\t\\n\\x{{0B}}\\f\\r \\x{{85}}\\p{{Z}}\\x{{1C}}-\\x{{1F}}]+', ' ', 'g'), ' ')) AS norm_name
FROM ({DROP_NULL_COLUMNS_SQL})
"""

BLANK_HEADER_CHECK_SQL = f"""{HEADED_TABLES_SQL},
kept AS (
  SELECT u.* FROM uniq u
  WHERE EXISTS (SELECT 1 FROM body b WHERE b.file_id = u.file_id AND b.sheet_idx = u.sheet_idx
                AND {SQL_PRESENT_TEMPLATE.format(c="b.cells[u.col_idx + 1]")})
),
kept_counts AS (
  SELECT file_id, sheet_idx, count(*) AS n, count(*) FILTER (WHERE starts_with(name, '__col_')) AS n_blank
  FROM kept GROUP BY file_id, sheet_idx
),
with_body AS (
  SELECT DISTINCT file_id, sheet_idx FROM body
  WHERE list_bool_or(list_transform(cells, lambda x: {SQL_CLEAN_TEMPLATE.format(c="x")} <> ''))
)
SELECT h.file_id, h.sheet_idx,
  CAST(coalesce(k.n_blank, 0) / greatest(1, coalesce(k.n, 0)) AS DOUBLE) AS blank_share,
  coalesce(k.n_blank, 0) / greatest(1, coalesce(k.n, 0)) > 0.6 AS many_blank,
  (wb.file_id IS NULL OR coalesce(k.n, 0) = 0) AS empty_body
FROM h
LEFT JOIN kept_counts k ON k.file_id = h.file_id AND k.sheet_idx = h.sheet_idx
LEFT JOIN with_body wb ON wb.file_id = h.file_id AND wb.sheet_idx = h.sheet_idx
"""
