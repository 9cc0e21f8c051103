"""Sheet selection: which one or two sheets of a workbook hold its roster.

Every sheet is summarised from its first rows only (at most ``preview_rows``),
so the work per sheet is bounded however large a sheet is.  Decisions per
workbook are aggregates (``min`` of ordered structs) rather than windows over
the workbook, so a workbook with very many sheets never lands in one task as
a whole: partial aggregation shrinks it before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions import patterns as P
from rosterline.functions.names import sheet_name_classes
from rosterline.functions.status import sheet_default_status as default_status_expr
from rosterline.functions.text import clean_text, is_present
from rosterline.operators.cells import (
    CLEAN_CELLS_SQL, NULL_TOKENS_SQL, SQL_DIGITS_OF_TEXT, SQL_EMAIL_PATTERN, SQL_HOLD_WORDS, SQL_INACTIVE_WORDS,
    SQL_REMOVED_WORDS, SQL_SPACE, explode_cells, sql_words,
)
from rosterline.rules import DEFAULT_RULES, Rules
from rosterline.sources.workbooks import LIST_SHEETS_SQL

SHEET_KEY = ["file_id", "sheet_idx"]

STRATEGY_FULL = "roster_name_full"
STRATEGY_ROSTER_UNION = "roster_union_active_removed"
STRATEGY_ROSTER_BEST = "roster_name_best_scored"
STRATEGY_UNION = "union_active_removed_no_roster"
STRATEGY_SCORING = "scoring_all_sheets"
STRATEGY_FAILED = "open_failed_or_no_sheets"
STRATEGY_NO_FILES = "no_files"


def sheet_preview(grid: DataFrame, listed: DataFrame, n: int = 200) -> DataFrame:
    """The stored rows with row_idx < n of every listed sheet, unchanged."""
    rows = grid.filter(F.col("row_idx") < n)
    return rows.join(listed.select(*SHEET_KEY), SHEET_KEY, "left_semi").select(
        "file_id", "sheet_idx", "row_idx", "cells"
    )


def preview_stats(grid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per sheet, counts over the preview rows used by emptiness tests and sheet scores.

    n_nonnull: present cells (whitespace counts, null tokens do not), rows < preview.
    n_text, n_email, n_srt: non-blank cells and those that look like emails or SRT IDs.
    n_text_top, n_keyword_top: non-blank cells of the header-scan rows and those
    holding a header keyword.
    One pass, aggregated per sheet with map-side partial aggregation.
    """
    rows = grid.filter(F.col("row_idx") < rules.preview_rows)
    cells = explode_cells(rows)
    t = clean_text(F.col("raw"), rules)
    cells = cells.select(
        "file_id", "sheet_idx", "row_idx", is_present(F.col("raw"), rules).alias("present"),
        t.alias("text"),
    )
    text = F.col("text")
    has = text != ""
    top = F.col("row_idx") < rules.header_scan_rows
    return cells.groupBy(*SHEET_KEY).agg(
        F.count_if(F.col("present")).alias("n_nonnull"),
        F.count_if(has).alias("n_text"),
        F.count_if(has & P.is_email(text, rules)).alias("n_email"),
        F.count_if(has & P.is_srt_like(text, rules)).alias("n_srt"),
        F.count_if(has & top).alias("n_text_top"),
        F.count_if(has & top & text.rlike(rules.sheet_keywords)).alias("n_keyword_top"),
    )


def named_sheets(listed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Listed sheets with what their names say: classes, name score and default status. Reads no cells."""
    cl = sheet_name_classes(F.col("sheet_name"), rules)
    return listed.select(
        "*", *[cl[k].alias(k) for k in ("is_roster", "is_complete", "is_active", "is_removed", "name_score")],
        default_status_expr(F.col("sheet_name"), rules).alias("default_status"),
    )


def sheet_table(listed: DataFrame, stats: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per listed sheet with everything sheet selection needs.

    Preview counts (0 for sheets without stored rows), name classes, name
    score, content signals, total score, default status and the non_empty
    flag, from a single join of the listing with the preview statistics.
    """
    j = listed.join(stats, SHEET_KEY, "left")
    counts = ["n_nonnull", "n_text", "n_email", "n_srt", "n_text_top", "n_keyword_top"]
    j = named_sheets(j.select(*listed.columns, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts]), rules)

    def share(a: str, b: str) -> F.Column:
        return (F.col(a) / F.greatest(F.lit(1), F.col(b))).cast("double")

    j = j.select(
        "*",
        share("n_email", "n_text").alias("email_share"),
        share("n_srt", "n_text").alias("srt_share"),
        share("n_keyword_top", "n_text_top").alias("keyword_density"),
        (F.col("n_nonnull") >= rules.min_nonempty_cells).alias("non_empty"),
    )
    content = (
        F.col("keyword_density") * rules.weight_keyword_density
        + F.col("email_share") * rules.weight_email_share
        + F.col("srt_share") * rules.weight_srt_share
    )
    return j.withColumn("score", F.col("name_score") + content)


def non_empty_sheets(table: DataFrame) -> DataFrame:
    """Listed sheets with at least ``min_nonempty_cells`` present cells in their preview."""
    return table.filter(F.col("non_empty")).select("file_id", "sheet_idx", "sheet_name", "n_nonnull")


def sheet_name_scores(table: DataFrame) -> DataFrame:
    return table.select(
        "file_id", "sheet_idx", "sheet_name", "is_roster", "is_complete", "is_active", "is_removed",
        "name_score",
    )


def sheet_default_status(table: DataFrame) -> DataFrame:
    return table.select("file_id", "sheet_idx", "sheet_name", "default_status")


def sheet_signals(table: DataFrame) -> DataFrame:
    return table.filter(F.col("non_empty")).select(
        "file_id", "sheet_idx", "email_share", "srt_share", "keyword_density"
    )


def candidate_sheets(table: DataFrame) -> DataFrame:
    """The sheets that take part in sheet selection (non-empty ones)."""
    return table.filter(F.col("non_empty"))


def sheet_scores(candidates: DataFrame) -> DataFrame:
    return candidates.select("file_id", "sheet_idx", "sheet_name", "score")


def _best(cond, *order) -> F.Column:
    """The (order..., sheet_idx, sheet_name) struct with the smallest key among rows meeting cond."""
    s = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)],
                 F.col("sheet_idx").alias("sheet_idx"), F.col("sheet_name").alias("sheet_name"),
                 F.col("n_cols").alias("n_cols"), F.col("default_status").alias("default_status"))
    return F.min(F.when(cond, s))


def workbook_choices(candidates: DataFrame) -> DataFrame:
    """Per workbook: its strategy and the chosen sheets as an ordered array.

    Columns: file_id, strategy, picks array<struct<sheet_idx, sheet_name>>,
    best_active, best_removed (structs or null).
    """
    c = F.col
    name = c("sheet_name")
    agg = candidates.groupBy("file_id").agg(
        F.max("file_name").alias("file_name"),
        F.bool_or(c("is_roster") & c("is_complete")).alias("has_full"),
        F.bool_or(c("is_roster")).alias("has_roster"),
        F.bool_or(c("is_active")).alias("has_active"),
        F.bool_or(c("is_removed")).alias("has_removed"),
        _best(c("is_roster") & c("is_complete"), F.length(name), F.lower(name)).alias("full_pick"),
        _best(c("is_active"), -c("name_score")).alias("best_active"),
        _best(c("is_removed"), -c("name_score")).alias("best_removed"),
        _best(c("is_roster"), -c("name_score")).alias("best_roster"),
        _best(F.lit(True), -c("score")).alias("best_scored"),
    )

    def pick(s):
        return F.struct(*[s[k].alias(k) for k in ("sheet_idx", "sheet_name", "n_cols", "default_status")])

    union = F.when(
        c("best_active")["sheet_idx"] == c("best_removed")["sheet_idx"],
        F.array(pick(c("best_active"))),
    ).otherwise(F.array(pick(c("best_active")), pick(c("best_removed"))))
    strategy = (
        F.when(c("has_full"), STRATEGY_FULL)
        .when(c("has_roster") & c("has_active") & c("has_removed"), STRATEGY_ROSTER_UNION)
        .when(c("has_roster"), STRATEGY_ROSTER_BEST)
        .when(c("has_active") & c("has_removed"), STRATEGY_UNION)
        .otherwise(STRATEGY_SCORING)
    )
    picks = (
        F.when(c("strategy") == STRATEGY_FULL, F.array(pick(c("full_pick"))))
        .when(c("strategy").isin(STRATEGY_ROSTER_UNION, STRATEGY_UNION), union)
        .when(c("strategy") == STRATEGY_ROSTER_BEST, F.array(pick(c("best_roster"))))
        .otherwise(F.array(pick(c("best_scored"))))
    )
    return agg.withColumn("strategy", strategy).select(
        "file_id", "file_name", "strategy", picks.alias("picks"), "best_active", "best_removed"
    )


def choose_sheets(wb_choices: DataFrame) -> DataFrame:
    """One row per chosen sheet: file_id, pick_order, sheet_idx, sheet_name, strategy.

    The sheet's n_cols and default_status ride along for later stages.
    """
    return wb_choices.select(
        "file_id", "file_name", "strategy", F.posexplode("picks").alias("pick_order", "pick")
    ).select(
        "file_id",
        F.col("pick_order").cast("int").alias("pick_order"),
        F.col("pick.sheet_idx").alias("sheet_idx"),
        F.col("pick.sheet_name").alias("sheet_name"),
        "strategy",
        F.col("pick.n_cols").alias("n_cols"),
        F.col("pick.default_status").alias("default_status"),
        "file_name",
    )


def best_sheet_pair(wb_choices: DataFrame) -> DataFrame:
    """Best active-like and best removed-like sheet of each workbook (by name score)."""
    roles = wb_choices.select(
        "file_id",
        F.explode(
            F.array(
                F.struct(F.lit("active").alias("role"), F.col("best_active").alias("b")),
                F.struct(F.lit("removed").alias("role"), F.col("best_removed").alias("b")),
            )
        ).alias("r"),
    ).filter(F.col("r.b").isNotNull())
    return roles.select(
        "file_id",
        F.col("r.role").alias("role"),
        F.col("r.b.sheet_idx").alias("sheet_idx"),
        F.col("r.b.sheet_name").alias("sheet_name"),
        (-F.col("r.b.k0")).alias("name_score"),
    )


def top_sheet_scores(wb_choices: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The k best-scored sheets behind a score-based choice (a top-k report).

    roster_name_best_scored ranks the roster sheets by name score;
    scoring_all_sheets ranks all non-empty sheets by total score.  Ties go to
    the lower sheet_idx.  ``row_number() <= k`` lets Spark apply a partial
    per-group limit before the shuffle.
    """
    strat = wb_choices.select("file_id", "strategy").filter(
        F.col("strategy").isin(STRATEGY_ROSTER_BEST, STRATEGY_SCORING)
    )
    c = candidates.join(strat, "file_id", "inner")
    c = c.filter((F.col("strategy") == STRATEGY_SCORING) | F.col("is_roster"))
    c = c.withColumn(
        "rank_score",
        F.when(F.col("strategy") == STRATEGY_SCORING, F.col("score")).otherwise(F.col("name_score")),
    )
    w = Window.partitionBy("file_id").orderBy(F.col("rank_score").desc(), F.col("sheet_idx"))
    return (
        c.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("file_id", F.col("rank").cast("int").alias("rank"), "sheet_name",
                F.col("rank_score").alias("score"), "sheet_idx")
    )


# Reference SQL (DuckDB dialect) for the default status of every listed sheet, used by the tests.
SHEET_DEFAULT_STATUS_SQL = f"""
SELECT file_id, sheet_idx, sheet_name,
  CASE
    WHEN regexp_matches(sheet_name, '{SQL_REMOVED_WORDS}', 'i') THEN 'removed'
    WHEN regexp_matches(sheet_name, '{SQL_HOLD_WORDS}', 'i') THEN 'on_hold'
    WHEN regexp_matches(sheet_name, '{SQL_INACTIVE_WORDS}', 'i') THEN 'inactive'
    ELSE 'active'
  END AS default_status
FROM ({LIST_SHEETS_SQL})
"""

NON_EMPTY_SHEETS_SQL = f"""
WITH preview AS (
  SELECT file_id, sheet_idx, unnest(cells) AS raw
  FROM (SELECT DISTINCT file_id, sheet_idx, row_idx, cells FROM sheet_rows WHERE row_idx < 200)
)
SELECT l.file_id, l.sheet_idx, l.sheet_name, count(*) AS n_nonnull
FROM ({LIST_SHEETS_SQL}) l JOIN preview p ON p.file_id = l.file_id AND p.sheet_idx = l.sheet_idx
WHERE p.raw IS NOT NULL AND p.raw NOT IN ({NULL_TOKENS_SQL})
GROUP BY l.file_id, l.sheet_idx, l.sheet_name
HAVING count(*) >= 8
"""

_R = sql_words("roster")
_C = sql_words("full", "complete", "master", "all", "total", "entire")
_A = sql_words("active", "current")
_X = sql_words("removed", "termed", "paused", "inactive", "hold", "archived", "offboard", "off-board", "deactivated")
_N = sql_words("pivot", "dashboard", "summary", "readme", "note", "notes", "instruction", "guide", "config",
                "setup", "lookup", "reference", "template")

SHEET_NAME_SCORES_SQL = f"""
WITH classes AS (
  SELECT file_id, sheet_idx, sheet_name,
    regexp_matches(sheet_name, '{_R}', 'i') AS is_roster,
    regexp_matches(sheet_name, '{_C}', 'i') AS is_complete,
    regexp_matches(sheet_name, '{_A}', 'i') AS is_active,
    regexp_matches(sheet_name, '{_X}', 'i') AS is_removed,
    regexp_matches(sheet_name, '{_N}', 'i') AS is_other
  FROM ({LIST_SHEETS_SQL})
)
SELECT file_id, sheet_idx, sheet_name, is_roster, is_complete, is_active, is_removed,
  CAST(6.0 * is_roster::INT + 3.0 * is_complete::INT + 1.5 * is_active::INT + 1.0 * is_removed::INT
       - 4.0 * is_other::INT + CASE WHEN length(sheet_name) <= 18 AND (is_roster OR is_active) THEN 0.5 ELSE 0 END
       AS DOUBLE) AS name_score
FROM classes
"""

SHEET_PREVIEW_SQL = f"""
SELECT DISTINCT g.file_id, g.sheet_idx, g.row_idx, g.cells
FROM sheet_rows g
WHERE g.row_idx < 200
  AND EXISTS (SELECT 1 FROM ({LIST_SHEETS_SQL}) l WHERE l.file_id = g.file_id AND l.sheet_idx = g.sheet_idx)
"""

_SHEET_KEYWORDS = sql_words("email", "e-mail", "mail", f"full{SQL_SPACE}*name", "first", "last", "srt", "tool", "id",
                            "status", "state")

SHEET_SIGNALS_SQL = f"""
WITH cells AS (
  SELECT file_id, sheet_idx, row_idx, text FROM ({CLEAN_CELLS_SQL}) WHERE row_idx < 200 AND text <> ''
), counts AS (
  SELECT file_id, sheet_idx,
    count(*) AS n_text,
    count(*) FILTER (WHERE regexp_full_match(text, '{SQL_EMAIL_PATTERN}')) AS n_email,
    count(*) FILTER (WHERE length({SQL_DIGITS_OF_TEXT}) >= 13
                     AND (starts_with({SQL_DIGITS_OF_TEXT}, '10') OR starts_with({SQL_DIGITS_OF_TEXT}, '61'))) AS n_srt,
    count(*) FILTER (WHERE row_idx < 35) AS n_top,
    count(*) FILTER (WHERE row_idx < 35 AND regexp_matches(text, '{_SHEET_KEYWORDS}', 'i')) AS n_keyword
  FROM cells GROUP BY file_id, sheet_idx
)
SELECT s.file_id, s.sheet_idx,
  CAST(coalesce(c.n_email, 0) / greatest(1, coalesce(c.n_text, 0)) AS DOUBLE) AS email_share,
  CAST(coalesce(c.n_srt, 0) / greatest(1, coalesce(c.n_text, 0)) AS DOUBLE) AS srt_share,
  CAST(coalesce(c.n_keyword, 0) / greatest(1, coalesce(c.n_top, 0)) AS DOUBLE) AS keyword_density
FROM ({NON_EMPTY_SHEETS_SQL}) s LEFT JOIN counts c ON c.file_id = s.file_id AND c.sheet_idx = s.sheet_idx
"""

SHEET_SCORES_SQL = f"""
SELECT g.file_id, g.sheet_idx, n.sheet_name,
  n.name_score + (g.keyword_density * 8.0 + g.email_share * 6.0 + g.srt_share * 4.0) AS score
FROM ({SHEET_SIGNALS_SQL}) g JOIN ({SHEET_NAME_SCORES_SQL}) n ON n.file_id = g.file_id AND n.sheet_idx = g.sheet_idx
"""

_SHEET_CANDIDATES_SQL = f"""
  SELECT n.file_id, n.sheet_idx, n.sheet_name, n.is_roster, n.is_complete, n.is_active, n.is_removed,
         n.name_score, s.score
  FROM ({SHEET_SCORES_SQL}) s
  JOIN ({SHEET_NAME_SCORES_SQL}) n ON n.file_id = s.file_id AND n.sheet_idx = s.sheet_idx
"""


def _sql_best(condition: str, order: str) -> str:
    return f"""
  SELECT file_id, sheet_idx, sheet_name, name_score FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY {order}, sheet_idx) AS rn
    FROM cand WHERE {condition}) WHERE rn = 1"""


_SHEET_PICKS_SQL = f"""
WITH cand AS ({_SHEET_CANDIDATES_SQL}),
full_pick AS ({_sql_best("is_roster AND is_complete", "length(sheet_name), lower(sheet_name)")}),
best_active AS ({_sql_best("is_active", "name_score DESC")}),
best_removed AS ({_sql_best("is_removed", "name_score DESC")}),
best_roster AS ({_sql_best("is_roster", "name_score DESC")}),
best_scored AS ({_sql_best("TRUE", "score DESC")}),
flags AS (
  SELECT file_id,
    CASE WHEN bool_or(is_roster AND is_complete) THEN 'roster_name_full'
         WHEN bool_or(is_roster) AND bool_or(is_active) AND bool_or(is_removed) THEN 'roster_union_active_removed'
         WHEN bool_or(is_roster) THEN 'roster_name_best_scored'
         WHEN bool_or(is_active) AND bool_or(is_removed) THEN 'union_active_removed_no_roster'
         ELSE 'scoring_all_sheets' END AS strategy
  FROM cand GROUP BY file_id
),
picks AS (
  SELECT f.file_id, 0 AS pick_order, p.sheet_idx, p.sheet_name, f.strategy
  FROM flags f JOIN full_pick p ON p.file_id = f.file_id WHERE f.strategy = 'roster_name_full'
  UNION ALL
  SELECT f.file_id, 0, p.sheet_idx, p.sheet_name, f.strategy
  FROM flags f JOIN best_active p ON p.file_id = f.file_id
  WHERE f.strategy IN ('roster_union_active_removed', 'union_active_removed_no_roster')
  UNION ALL
  SELECT f.file_id, 1, r.sheet_idx, r.sheet_name, f.strategy
  FROM flags f JOIN best_removed r ON r.file_id = f.file_id JOIN best_active a ON a.file_id = f.file_id
  WHERE f.strategy IN ('roster_union_active_removed', 'union_active_removed_no_roster')
    AND r.sheet_idx <> a.sheet_idx
  UNION ALL
  SELECT f.file_id, 0, p.sheet_idx, p.sheet_name, f.strategy
  FROM flags f JOIN best_roster p ON p.file_id = f.file_id WHERE f.strategy = 'roster_name_best_scored'
  UNION ALL
  SELECT f.file_id, 0, p.sheet_idx, p.sheet_name, f.strategy
  FROM flags f JOIN best_scored p ON p.file_id = f.file_id WHERE f.strategy = 'scoring_all_sheets'
)
"""

CHOOSE_SHEETS_SQL = f"""{_SHEET_PICKS_SQL}
SELECT file_id, CAST(pick_order AS INTEGER) AS pick_order, sheet_idx, sheet_name, strategy FROM picks
"""

BEST_SHEET_PAIR_SQL = f"""
WITH cand AS ({_SHEET_CANDIDATES_SQL}),
best_active AS ({_sql_best("is_active", "name_score DESC")}),
best_removed AS ({_sql_best("is_removed", "name_score DESC")})
SELECT file_id, 'active' AS role, sheet_idx, sheet_name, name_score FROM best_active
UNION ALL
SELECT file_id, 'removed', sheet_idx, sheet_name, name_score FROM best_removed
"""
