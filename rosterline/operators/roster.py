"""Body rows to canonical roster rows, and deduplication within a workbook.

Projection is a single narrow ``select`` after one join of the body with a
per-sheet mapping row.  Deduplication is an aggregation (``min`` of an ordered
struct that carries the whole row), so the group of rows sharing a key - even
the one group of rows without a key, which can be huge - is reduced map-side
before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions import patterns as P
from rosterline.functions.status import normalize_status, status_rank
from rosterline.functions.text import blank_to_null, clean_text, strip
from rosterline.operators.cells import (
    SQL_ACTIVE_WORDS, SQL_HOLD_WORDS, SQL_INACTIVE_WORDS, SQL_REMOVED_WORDS, WS_SQL,
)
from rosterline.operators.headers import DETECT_HEADER_SQL, SQL_CLEAN_TEMPLATE
from rosterline.operators.mapping import CHOOSE_SRT_COLUMN_SQL, MAP_COLUMNS_SQL
from rosterline.operators.sheets import CHOOSE_SHEETS_SQL
from rosterline.rules import CANONICAL_COLUMNS, DEFAULT_RULES, MAPPED_FIELDS, Rules

SHEET_KEY = ["file_id", "sheet_idx"]
ROW_KEY = ["file_id", "sheet_idx", "row_idx"]
DEDUP_KEYS = ("email", "srt_id", "contributor_project_id")


def _cell(field: str) -> Column:
    return F.get(F.col("cells"), F.col(f"{field}_col"))


def _text(field: str) -> Column:
    return F.col(f"{field}_text")


def project_rows(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Canonical values of every body row, before the header-echo scrub and the row filter.

    ``rows`` are body rows joined with their sheet's mapping (``<field>_col``),
    ``sheet_name``, ``default_status`` and ``source_file``.  Besides the values
    it returns ``derived`` (full name built from first + last name).
    """
    c = F.col
    # Each cell is cleaned in a step of its own, since most texts are looked at more than once.
    rows = rows.withColumns({f"{field}_text": clean_text(_cell(field), rules) for field in MAPPED_FIELDS})
    first = blank_to_null(_text("first_name"))
    last = blank_to_null(_text("last_name"))
    derive = c("full_name_col").isNull() & c("first_name_col").isNotNull() & c("last_name_col").isNotNull()
    derived_name = blank_to_null(
        strip(F.concat(_text("first_name"), F.lit(" "), _text("last_name")))
    )
    full = F.when(c("full_name_col").isNotNull(), blank_to_null(_text("full_name"))).when(
        derive, derived_name
    )
    floats = c("floats") if "floats" in rows.columns else F.lit(None).cast("map<int,double>")
    srt_src = P.srt_source_text(_text("srt_id"), F.try_element_at(floats, c("srt_id_col")), rules)
    srt = F.when(c("srt_id_col").isNotNull(), P.extract_srt(srt_src, rules))
    status = F.coalesce(normalize_status(_text("active_status"), rules), c("default_status"))
    return rows.select(
        *ROW_KEY, "pick_order",
        full.alias("full_name"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.lower(blank_to_null(_text("email"))).alias("email"),
        srt.alias("srt_id"),
        status.alias("active_status"),
        blank_to_null(_text("term_reason")).alias("term_reason"),
        P.extract_prefixed_id(_text("contributor_project_id"), rules.contributor_prefix)
        .alias("contributor_project_id"),
        P.extract_prefixed_id(_text("project_id"), rules.project_prefix).alias("project_id"),
        P.extract_prefixed_id(_text("contact_id"), rules.contact_prefix).alias("contact_id"),
        "source_file",
        F.col("sheet_name").alias("source_sheet"),
        derive.alias("derived"),
    )


def scrub_header_echo(projected: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Null out email and full name values that merely repeat a header word."""
    def echo(c: Column, words) -> Column:
        return F.when(~F.lower(strip(c)).isin(*words) | c.isNull(), c)

    return projected.withColumn("email", echo(F.col("email"), rules.header_echo_emails)).withColumn(
        "full_name", echo(F.col("full_name"), rules.header_echo_names)
    )


def is_identified() -> Column:
    """A row carries at least one person identifier."""
    return (
        F.col("email").isNotNull() | F.col("srt_id").isNotNull() | F.col("full_name").isNotNull()
        | F.col("contributor_project_id").isNotNull()
    )


def keep_identified(scrubbed: DataFrame) -> DataFrame:
    return scrubbed.filter(is_identified())


def dedup_key(applied: DataFrame) -> DataFrame:
    """Per workbook, the first of email, srt_id, contributor_project_id with any value."""
    agg = applied.groupBy("file_id").agg(
        *[F.count(F.col(k)).alias(f"n_{k}") for k in DEDUP_KEYS]
    )
    key = None
    for k in DEDUP_KEYS:
        key = F.when(F.col(f"n_{k}") > 0, F.lit(k)) if key is None else key.when(F.col(f"n_{k}") > 0, F.lit(k))
    return agg.select("file_id", key.alias("key_column"))


def _key_value() -> Column:
    kc = F.col("key_column")
    return (
        F.when(kc == "email", F.col("email"))
        .when(kc == "srt_id", F.col("srt_id"))
        .when(kc == "contributor_project_id", F.col("contributor_project_id"))
    )


def dedup_roster(applied: DataFrame, keys: DataFrame, null_keys: str = "merge") -> DataFrame:
    """One row per person within each workbook, the best status first.

    Rows with equal key values (exact, case-sensitive) form a group; rows with
    no value in the key column form one group too, or all stay if ``null_keys``
    is "keep".  Each group keeps the row
    with the lowest (status rank, pick_order, row_idx).  Workbooks without any
    key keep all rows.  Whole rows are kept, never merged.
    """
    rows = applied.join(keys, "file_id", "inner").withColumn("status_rank", status_rank(F.col("active_status")))
    if null_keys not in ("merge", "keep"):
        raise ValueError(f"null_keys must be 'merge' or 'keep', not {null_keys!r}")
    apart = F.col("key_column").isNull() if null_keys == "merge" else _key_value().isNull()
    passthrough = rows.filter(apart).drop("key_column")
    keyed = rows.filter(~apart).withColumn("key_value", _key_value())
    payload = [c for c in applied.columns if c not in ("file_id",)]
    order = F.struct(
        F.col("status_rank").alias("status_rank"), F.col("pick_order").alias("o_pick"),
        F.col("row_idx").alias("o_row"), *[F.col(c) for c in payload],
    )
    best = keyed.groupBy("file_id", "key_value").agg(F.min(order).alias("w"))
    winners = best.select("file_id", "w.status_rank", *[F.col(f"w.{c}").alias(c) for c in payload])
    return winners.unionByName(passthrough.select(*winners.columns))


def status_conflicts(applied: DataFrame, keys: DataFrame) -> DataFrame:
    """People whom one workbook lists with different statuses, and the status that its roster keeps.

    A person is a value in the workbook's key column; rows without one are left out. ``statuses``
    are ordered from the best, which deduplication keeps.
    """
    rows = applied.join(keys, "file_id").withColumn("person", _key_value()).where("person is not null")
    ranked = F.struct(status_rank(F.col("active_status")).alias("rank"), F.col("active_status").alias("status"))
    people = rows.groupBy("file_id", "key_column", "person").agg(
        F.array_sort(F.collect_set(ranked)).getField("status").alias("statuses"),
        F.count("*").alias("n_rows"),
        F.array_sort(F.collect_set("source_sheet")).alias("source_sheets"),
    )
    return people.where(F.size("statuses") > 1).select(
        "file_id", "key_column", "person", "statuses", F.col("statuses")[0].alias("kept_status"), "n_rows", "source_sheets"
    )


def order_by_status(applied: DataFrame, survivors: DataFrame, block: int = 4096) -> DataFrame:
    """Status rank of every projected row and its position in its workbook's output.

    The position orders survivors by (status rank, pick_order, row_idx).  It is
    computed without a window over whole workbooks: rows are grouped into
    blocks of ``block`` consecutive row numbers; a small table of block sizes
    gives each block its offset, and only the rows of one block are numbered
    together.  A workbook of any size is thus spread over many tasks.
    """
    s = survivors.select(*ROW_KEY, "pick_order", "status_rank").withColumn(
        "blk", F.floor(F.col("row_idx") / block)
    )
    bucket = ["file_id", "status_rank", "pick_order", "blk"]
    sizes = s.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n"))
    w_off = Window.partitionBy("file_id").orderBy("status_rank", "pick_order", "blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("n").over(w_off), F.lit(0)))
    w_in = Window.partitionBy(*bucket).orderBy("row_idx")
    numbered = s.withColumn("rn", F.row_number().over(w_in)).join(
        offsets.select(*bucket, "offset"), bucket, "inner"
    )
    pos = numbered.select(*ROW_KEY, (F.col("offset") + F.col("rn")).cast("long").alias("out_order"))
    ranked = applied.select(*ROW_KEY, status_rank(F.col("active_status")).cast("int").alias("status_rank"))
    return ranked.join(pos, ROW_KEY, "left")


def canonical(rows: DataFrame) -> DataFrame:
    """The twelve canonical text columns, in order."""
    return rows.select(*[F.col(c).cast("string").alias(c) for c in CANONICAL_COLUMNS])


def extraction_stats(scrubbed: DataFrame) -> DataFrame:
    """Per chosen sheet with a body: rows in and out and filled identifiers, before dedup.

    ``scrubbed`` holds every non-blank body row, so one aggregation gives both
    rows_in and the counts over the rows that keep_identified keeps.
    """
    kept = is_identified()

    def n(c: str) -> Column:
        return F.count_if(kept & F.col(c).isNotNull()).cast("long")

    return scrubbed.groupBy(*SHEET_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("rows_in"),
        F.count_if(kept).cast("long").alias("rows_out"),
        n("email").alias("emails_nonnull"),
        n("srt_id").alias("srt_nonnull"),
        n("contributor_project_id").alias("a02_nonnull"),
        n("project_id").alias("a01_nonnull"),
        n("contact_id").alias("c003_nonnull"),
    )


# Reference SQL (DuckDB dialect, input tables as views under their names) for the projected,
# identified and deduplicated roster rows, used by the tests.
def _sql_clean(x: str) -> str:
    return SQL_CLEAN_TEMPLATE.format(c=x)


def _sql_text(col: str) -> str:
    """Cleaned text of the body cell in mapped column ``col``, null when blank or unmapped."""
    return f"nullif({_sql_clean(f'r.cells[m.{col} + 1]')}, '')"


def _sql_status(x: str) -> str:
    def isin(values):
        return ", ".join("'" + v + "'" for v in values)
    return (f"CASE WHEN {x} IS NULL THEN NULL"
            f" WHEN lower({x}) IN ({isin(DEFAULT_RULES.exact_active)}) THEN 'active'"
            f" WHEN lower({x}) IN ({isin(DEFAULT_RULES.exact_inactive)}) THEN 'inactive'"
            f" WHEN lower({x}) IN ({isin(DEFAULT_RULES.exact_on_hold)}) THEN 'on_hold'"
            f" WHEN lower({x}) IN ({isin(DEFAULT_RULES.exact_removed)}) THEN 'removed'"
            f" WHEN regexp_matches({x}, '{SQL_REMOVED_WORDS}', 'i') THEN 'removed'"
            f" WHEN regexp_matches({x}, '{SQL_HOLD_WORDS}', 'i') THEN 'on_hold'"
            f" WHEN regexp_matches({x}, '{SQL_INACTIVE_WORDS}', 'i') THEN 'inactive'"
            f" WHEN regexp_matches({x}, '{SQL_ACTIVE_WORDS}', 'i') THEN 'active' END")


def _sql_srt(t: str) -> str:
    valid = (f"list_filter(list_append(regexp_extract_all({t}, '\\p{{Nd}}{{6,}}'), "
             f"regexp_replace({t}, '[^\\p{{Nd}}]', '', 'g')), "
             "lambda x: length(x) >= 13 AND (starts_with(x, '10') OR starts_with(x, '61')))")
    return (f"CASE WHEN len({valid}) = 0 THEN NULL ELSE "
            f"list_sort(list_transform({valid}, lambda x: {{'l': length(x), 'v': x}}), 'DESC')[1].v END")


def _sql_prefixed(prefix: str, x: str) -> str:
    nw = r"[^\p{L}\p{M}\p{N}_]"
    return f"nullif(regexp_extract({x}, '(^|{nw})({prefix}[A-Za-z0-9]+)($|{nw})', 2, 'i'), '')"


_FIELD_COLS = ("email", "full_name", "first_name", "last_name", "active_status", "term_reason", "project_id",
               "contributor_project_id", "contact_id")

_APPLIED_SQL = f"""
WITH chosen AS (SELECT * FROM ({CHOOSE_SHEETS_SQL})),
heads AS (SELECT * FROM ({DETECT_HEADER_SQL})),
mapped AS (SELECT * FROM ({MAP_COLUMNS_SQL})),
srtc AS (SELECT * FROM ({CHOOSE_SRT_COLUMN_SQL})),
names AS (SELECT file_id, regexp_extract(path, '[^/]*$') AS file_name FROM workbook_files),
m AS (
  SELECT c.file_id, c.sheet_idx, c.pick_order, c.sheet_name, h.header_row_idx,
    {", ".join(f"(SELECT x.col_idx FROM mapped x WHERE x.file_id = c.file_id AND x.sheet_idx = c.sheet_idx AND x.field = '{f}') AS {f}_col" for f in _FIELD_COLS)},
    (SELECT s.col_idx FROM srtc s WHERE s.file_id = c.file_id AND s.sheet_idx = c.sheet_idx) AS srt_col
  FROM chosen c JOIN heads h ON h.file_id = c.file_id AND h.sheet_idx = c.sheet_idx
),
rows AS (
  SELECT DISTINCT g.file_id, g.sheet_idx, g.row_idx, g.cells FROM sheet_rows g
  JOIN m ON m.file_id = g.file_id AND m.sheet_idx = g.sheet_idx
  WHERE g.row_idx > m.header_row_idx
    AND list_bool_or(list_transform(g.cells, lambda x: {_sql_clean("x")} <> ''))
),
projected AS (
  SELECT r.file_id, r.sheet_idx, r.row_idx, m.pick_order, m.sheet_name AS source_sheet, nm.file_name AS source_file,
    CASE WHEN m.full_name_col IS NOT NULL THEN {_sql_text("full_name_col")}
         WHEN m.first_name_col IS NOT NULL AND m.last_name_col IS NOT NULL
         THEN nullif(trim({_sql_clean("r.cells[m.first_name_col + 1]")} || ' ' || {_sql_clean("r.cells[m.last_name_col + 1]")},
                          {WS_SQL}), '') END AS full_name,
    {_sql_text("full_name_col")} AS mapped_full_name,
    (m.full_name_col IS NULL AND m.first_name_col IS NOT NULL AND m.last_name_col IS NOT NULL) AS derived,
    {_sql_text("first_name_col")} AS first_name, {_sql_text("last_name_col")} AS last_name,
    lower({_sql_text("email_col")}) AS email,
    {_sql_srt("CASE WHEN n.value IS NOT NULL AND abs(n.value) >= 1e12 THEN CAST(CAST(round_even(n.value, 0) AS HUGEINT) AS VARCHAR) ELSE coalesce(" + _sql_text("srt_col") + ", '') END")} AS srt_id,
    coalesce({_sql_status(_sql_text("active_status_col"))},
      CASE WHEN regexp_matches(m.sheet_name, '{SQL_REMOVED_WORDS}', 'i') THEN 'removed'
           WHEN regexp_matches(m.sheet_name, '{SQL_HOLD_WORDS}', 'i') THEN 'on_hold'
           WHEN regexp_matches(m.sheet_name, '{SQL_INACTIVE_WORDS}', 'i') THEN 'inactive' ELSE 'active' END)
      AS active_status,
    {_sql_text("term_reason_col")} AS term_reason,
    {_sql_prefixed("a02", _sql_text("contributor_project_id_col"))} AS contributor_project_id,
    {_sql_prefixed("a01", _sql_text("project_id_col"))} AS project_id,
    {_sql_prefixed("003", _sql_text("contact_id_col"))} AS contact_id
  FROM rows r
  JOIN m ON m.file_id = r.file_id AND m.sheet_idx = r.sheet_idx
  JOIN names nm ON nm.file_id = r.file_id
  LEFT JOIN (SELECT DISTINCT file_id, sheet_idx, row_idx, col_idx, value FROM numeric_cells) n
    ON n.file_id = r.file_id AND n.sheet_idx = r.sheet_idx AND n.row_idx = r.row_idx AND n.col_idx = m.srt_col
),
scrubbed AS (
  SELECT * REPLACE (
    CASE WHEN lower(trim(email, {WS_SQL})) IN ('email', 'e-mail') THEN NULL ELSE email END AS email,
    CASE WHEN lower(trim(full_name, {WS_SQL})) IN ('name', 'full name') THEN NULL ELSE full_name END AS full_name)
  FROM projected
),
applied AS (
  SELECT * FROM scrubbed WHERE coalesce(email, srt_id, full_name, contributor_project_id) IS NOT NULL
)
"""

_CANONICAL_SELECT = ("full_name, first_name, last_name, email, srt_id, active_status, term_reason, "
                     "contributor_project_id, project_id, contact_id, source_file, source_sheet")

_DEDUP_SQL = f"""{_APPLIED_SQL},
keys AS (
  SELECT file_id,
    CASE WHEN count(email) > 0 THEN 'email' WHEN count(srt_id) > 0 THEN 'srt_id'
         WHEN count(contributor_project_id) > 0 THEN 'contributor_project_id' END AS key_column
  FROM applied GROUP BY file_id
),
keyed AS (
  SELECT a.*, k.key_column,
    CASE k.key_column WHEN 'email' THEN a.email WHEN 'srt_id' THEN a.srt_id
         WHEN 'contributor_project_id' THEN a.contributor_project_id END AS key_value,
    CASE a.active_status WHEN 'active' THEN 0 WHEN 'on_hold' THEN 1 WHEN 'inactive' THEN 2
         WHEN 'removed' THEN 3 ELSE 9 END AS status_rank
  FROM applied a JOIN keys k ON k.file_id = a.file_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, key_value ORDER BY status_rank, pick_order, row_idx) AS rn
  FROM keyed
)
"""

CANONICAL_ROSTER_SQL = f"""{_DEDUP_SQL}
SELECT {_CANONICAL_SELECT} FROM ranked WHERE key_column IS NULL OR rn = 1
"""

DEDUP_ROSTER_SQL = f"""{_DEDUP_SQL}
SELECT file_id, sheet_idx, row_idx, active_status FROM ranked WHERE key_column IS NULL OR rn = 1
"""

DEDUP_KEY_SQL = f"""{_DEDUP_SQL}
SELECT file_id, key_column FROM keys
"""

APPLY_MAPPING_SQL = f"""{_APPLIED_SQL}
SELECT file_id, sheet_idx, row_idx, CAST(pick_order AS INTEGER) AS pick_order, {_CANONICAL_SELECT} FROM applied
"""

KEEP_IDENTIFIED_SQL = f"""{_APPLIED_SQL}
SELECT file_id, sheet_idx, row_idx FROM applied
"""

RESOLVE_STATUS_SQL = f"""{_APPLIED_SQL}
SELECT file_id, sheet_idx, row_idx, active_status FROM projected
"""

PROJECT_ID_FIELDS_SQL = f"""{_APPLIED_SQL}
SELECT file_id, sheet_idx, row_idx, srt_id, contributor_project_id, project_id, contact_id FROM projected
"""

ROSTER_STATUS_TOTALS_SQL = f"""
SELECT source_file, active_status, count(*) AS n FROM ({CANONICAL_ROSTER_SQL}) GROUP BY source_file, active_status
"""

PROJECT_TEXT_FIELDS_SQL = f"""{_APPLIED_SQL}
SELECT file_id, sheet_idx, row_idx, mapped_full_name AS full_name, first_name, last_name, email, term_reason
FROM projected
"""

DERIVE_FULL_NAME_SQL = f"""{_APPLIED_SQL}
SELECT file_id, sheet_idx, row_idx, full_name FROM projected WHERE derived
"""

SCRUB_HEADER_ECHO_SQL = f"""{_APPLIED_SQL}
SELECT file_id, sheet_idx, row_idx, full_name, email FROM scrubbed
"""

EXTRACTION_STATS_SQL = f"""{_APPLIED_SQL},
flagged AS (
  SELECT *, coalesce(email, srt_id, full_name, contributor_project_id) IS NOT NULL AS kept FROM scrubbed
)
SELECT file_id, sheet_idx, count(*) AS rows_in, count(*) FILTER (WHERE kept) AS rows_out,
  count(email) FILTER (WHERE kept) AS emails_nonnull, count(srt_id) FILTER (WHERE kept) AS srt_nonnull,
  count(contributor_project_id) FILTER (WHERE kept) AS a02_nonnull,
  count(project_id) FILTER (WHERE kept) AS a01_nonnull, count(contact_id) FILTER (WHERE kept) AS c003_nonnull
FROM flagged GROUP BY file_id, sheet_idx
"""
