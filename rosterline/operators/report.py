"""The audit side of a run: issues, per-workbook report rows and their JSON.

Every report table starts from the discovered workbooks and left-joins small
per-workbook aggregates, so workbooks that yield nothing still get a row.
Lists that end up in one text (warnings, chosen sheets, top scores) are
bounded per workbook: a few messages per chosen sheet, at most two chosen
sheets, at most ten scores.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.names import output_name
from rosterline.operators.sheets import (
    STRATEGY_FAILED, STRATEGY_NO_FILES, STRATEGY_ROSTER_UNION, STRATEGY_UNION,
)
from rosterline.rules import DEFAULT_RULES, MAPPED_FIELDS, REPORT_COLUMNS, Rules
from rosterline.sources.workbooks import LEGACY_EXTENSION

SHEET_KEY = ["file_id", "sheet_idx"]
ISSUE_COLUMNS = ["file_id", "stage", "pick_order", "step", "seq", "severity", "message"]


def _issue(df: DataFrame, stage: int, pick: Column, step: int, seq: Column, message: Column,
           severity: str = "warning") -> DataFrame:
    return df.select(
        "file_id", F.lit(stage).alias("stage"), pick.cast("int").alias("pick_order"),
        F.lit(step).alias("step"), seq.cast("int").alias("seq"), F.lit(severity).alias("severity"),
        message.alias("message"),
    )


def _text(code: str | Column, *details: Column) -> Column:
    """Every message has one form: the code of what was found, then what it concerns, if anything."""
    code = F.lit(code) if isinstance(code, str) else code
    about = F.concat_ws("; ", *details) if details else F.lit("")
    return F.when(about == "", code).otherwise(F.concat(code, F.lit(": "), about))


def issues(
    discovered: DataFrame,
    wb_choices: DataFrame,
    headers: DataFrame,
    blank_check: DataFrame,
    body_sheets: DataFrame,
    ambiguity: DataFrame,
    validation: DataFrame,
    stats: DataFrame,
    context: DataFrame,
    damaged: Optional[DataFrame] = None,
    failed_choices: Optional[DataFrame] = None,
) -> DataFrame:
    """Every warning and error raised for each workbook, with sort keys in the order a run raises them.

    Order: workbook-level problems; sheet-choice notes; then for each chosen
    sheet in pick order: header problems, an empty body (which ends work on
    that sheet), an unmapped SRT column, candidate ambiguity, mapping checks,
    and extraction notes.
    Columns: file_id, stage, pick_order, step, seq, severity, message.
    """
    legacy = F.col("extension") == LEGACY_EXTENSION
    unreadable = ~legacy & F.col("read_error").isNotNull()
    pair_used = F.col("strategy").isin(STRATEGY_ROSTER_UNION, STRATEGY_UNION)
    placed = headers.select(*SHEET_KEY, "pick_order", "sheet_name")
    order = body_sheets.select(*SHEET_KEY, "pick_order")
    bodies = blank_check.join(placed, SHEET_KEY)
    fields = ambiguity.join(order, SHEET_KEY)
    extracted = stats.join(order, SHEET_KEY)
    joined_name = F.col("full_name_col").isNull() & F.col("first_name_col").isNotNull() & F.col("last_name_col").isNotNull()
    is_srt, field = F.col("field") == "srt_id", F.col("field")
    place = F.when(field == "email", 0).when(field == "full_name", 2).otherwise(4)
    none, pick = F.lit(0), F.col("pick_order")
    parts = [
        _issue(discovered.where(legacy), 0, none, 0, none, _text("legacy_format")),
        _issue(discovered.where(unreadable), 0, none, 0, none, _text("unreadable_workbook", F.col("read_error"))),
        _issue(wb_choices.where(pair_used), 1, none, 0, none, _text("sheet_pair_used", F.col("strategy"))),
        _issue(headers.where("fallback"), 2, pick, 3, none, _text("header_guessed", F.col("sheet_name"))),
        _issue(bodies.where("many_blank"), 2, pick, 3, F.lit(1), _text("header_mostly_blank", F.col("sheet_name"))),
        _issue(bodies.where("empty_body"), 2, pick, 4, none, _text("sheet_without_rows", F.col("sheet_name"))),
        _issue(fields.where(is_srt & ~F.col("mapped")), 2, pick, 5, none, _text("field_unmapped", field)),
        _issue(fields.where("ambiguous"), 2, pick, 6, place,
               _text("several_columns", field, F.array_join("candidates", ", "))),
        _issue(fields.where(~is_srt & ~F.col("mapped")), 2, pick, 6, place + 1, _text("field_unmapped", field)),
        _issue(validation.join(order, SHEET_KEY), 2, pick, 7, F.col("seq"),
               _text(F.col("check"), F.format_number("value", 2))),
        _issue(context.where(joined_name).join(order, SHEET_KEY), 2, pick, 8, none, _text("full_name_joined")),
        _issue(extracted.where("rows_out = 0"), 2, pick, 8, F.lit(1), _text("no_rows_kept")),
        _issue(extracted.where("srt_nonnull = 0"), 2, pick, 8, F.lit(2), _text("no_srt_ids")),
    ]
    if damaged is not None:
        about = _text("sheet_unreadable", F.col("sheet_name"), F.col("error"))
        skipped = damaged.where("not previewed").join(discovered.select("file_id"), "file_id")
        parts.append(_issue(skipped, 0, none, 1, F.col("sheet_idx"), about))
        parts.append(_issue(failed_choices, 2, pick, 0, none, about, "error"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def joined_messages(issue_rows: DataFrame, severity: str) -> DataFrame:
    """Per workbook, its messages of one severity joined with ' | ' in run order."""
    rows = issue_rows.filter(F.col("severity") == severity)
    ordered = F.array_sort(F.collect_list(F.struct("stage", "pick_order", "step", "seq", "message")))
    return rows.groupBy("file_id").agg(
        F.array_join(F.transform(ordered, lambda x: x["message"]), " | ").alias(f"{severity}s")
    )


def mapping_json(summary: DataFrame) -> DataFrame:
    """Per workbook, the field mapping as compact JSON with keys in fixed order and nulls kept."""
    wide = summary.groupBy("file_id").agg(
        *[F.max(F.when(F.col("field") == f, F.col("name"))).alias(f) for f in MAPPED_FIELDS]
    )
    return wide.select(
        "file_id",
        F.to_json(F.struct(*[F.col(f) for f in MAPPED_FIELDS]), {"ignoreNullFields": "false"})
        .alias("mapping_json"),
    )


def _json_string(c: Column) -> Column:
    """A string as a JSON literal (quoted and escaped), non-ASCII kept."""
    return F.regexp_replace(F.to_json(F.array(c)), r"^\[|\]$", "")


def scores_json(top: DataFrame) -> DataFrame:
    """Per workbook, the top sheet scores as a compact JSON array of [name, score] pairs."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "sheet_name", "score")))
    pairs = F.transform(
        ordered,
        lambda x: F.concat(F.lit("["), _json_string(x["sheet_name"]), F.lit(","),
                           x["score"].cast("string"), F.lit("]")),
    )
    return top.groupBy("file_id").agg(
        F.concat(F.lit("["), F.array_join(pairs, ","), F.lit("]")).alias("top_sheet_scores_json")
    )


def file_report(
    discovered: DataFrame,
    wb_choices: DataFrame,
    headers: DataFrame,
    roster_counts: DataFrame,
    mapping_js: DataFrame,
    scores_js: DataFrame,
    warnings: DataFrame,
    errors: DataFrame,
) -> DataFrame:
    """One audit row per discovered workbook, in the report's column order.

    Each part has a row per workbook and grows with them, so all are joined where they lie: sending whole parts to
    every task would take them through the driver.
    """
    first = headers.groupBy("file_id").agg(F.min_by("header_row_idx", "pick_order").alias("header_row_idx"))
    ch = wb_choices.select(
        "file_id", "strategy",
        F.array_join(F.transform("picks", lambda p: p["sheet_name"]), ";").alias("chosen_sheets"),
    )
    j = discovered.select("file_id", "file_name")
    for part in (ch, first, roster_counts, mapping_js, scores_js, warnings, errors):
        j = j.join(part.hint("shuffle_hash"), "file_id", "left")
    opened = F.col("strategy").isNotNull()
    empty_mapping = F.to_json(
        F.struct(*[F.lit(None).cast("string").alias(f) for f in MAPPED_FIELDS]), {"ignoreNullFields": "false"}
    )
    return j.select(
        "file_id",
        F.col("file_name").alias("file"),
        F.coalesce(F.col("strategy"), F.lit(STRATEGY_FAILED)).alias("strategy"),
        F.coalesce(F.col("chosen_sheets"), F.lit("")).alias("chosen_sheets"),
        F.col("header_row_idx").cast("int").alias("header_row_idx"),
        F.coalesce(F.col("rows_extracted"), F.lit(0)).cast("long").alias("rows_extracted"),
        F.when(~opened, F.lit("{}")).otherwise(F.coalesce(F.col("mapping_json"), empty_mapping))
        .alias("mapping_json"),
        F.coalesce(F.col("warnings"), F.lit("")).alias("warnings"),
        F.coalesce(F.col("errors"), F.lit("")).alias("errors"),
        F.coalesce(F.col("top_sheet_scores_json"), F.lit("[]")).alias("top_sheet_scores_json"),
    )


def output_names(discovered: DataFrame) -> DataFrame:
    """Output name of each discovered workbook and whether another workbook shares it."""
    named = discovered.select("file_id", "file_name", output_name(F.col("file_name")).alias("output_name"))
    counts = named.groupBy("output_name").agg(F.count(F.lit(1)).alias("n"))
    return named.join(counts, "output_name", "inner").select(
        "file_id", "file_name", "output_name", (F.col("n") > 1).alias("shared")
    )


def quarantine_failures(discovered: DataFrame, non_empty: DataFrame) -> DataFrame:
    """Discovered workbooks that cannot yield a roster, with the first matching reason."""
    has_sheet = non_empty.select("file_id").distinct().withColumn("has_sheet", F.lit(True))
    j = discovered.join(has_sheet, "file_id", "left")
    reason = (
        F.when(F.col("extension") == LEGACY_EXTENSION, "legacy_format")
        .when(F.col("read_error").isNotNull(), "open_failed")
        .when(F.col("has_sheet").isNull(), "no_sheets")
    )
    return (
        j.select("file_id", "path", reason.alias("reason"), "read_error")
        .filter(F.col("reason").isNotNull())
        .select("file_id", "path", "reason",
                F.when(F.col("reason") == "open_failed", F.col("read_error")).alias("message"))
    )


def read_failures(files: DataFrame, damaged: DataFrame, failed_choices: DataFrame) -> DataFrame:
    """Files and sheets that could not be read, by the ``stage`` at which that showed.

    ``open``: the file is no readable workbook. ``preview``: a sheet breaks off early and counts as missing.
    ``extract``: a chosen sheet breaks off later, which costs its rows and thus is an error.
    """
    def found(rows: DataFrame, stage: str, severity: str, *columns: Column) -> DataFrame:
        return rows.select("file_id", *columns, F.lit(stage).alias("stage"), F.lit(severity).alias("severity"), F.col("error").alias("message"))

    no_sheet = F.lit(None).cast("int").alias("sheet_idx"), F.lit(None).cast("string").alias("sheet_name")
    sheet = F.col("sheet_idx"), F.col("sheet_name")
    unopened = files.where("read_error is not null").withColumnRenamed("read_error", "error")
    return (
        found(unopened, "open", "warning", *no_sheet)
        .unionByName(found(damaged.where("not previewed"), "preview", "warning", *sheet))
        .unionByName(found(failed_choices, "extract", "error", *sheet))
        .select("file_id", "sheet_idx", "sheet_name", "stage", "severity", "message")
    )


def empty_run(remaining: DataFrame) -> DataFrame:
    """The single report row of a run that finds nothing to process; no rows otherwise."""
    n = remaining.agg(F.count(F.lit(1)).alias("n"))
    return n.filter(F.col("n") == 0).select(
        F.lit("").alias("file"),
        F.lit(STRATEGY_NO_FILES).alias("strategy"),
        F.lit("").alias("chosen_sheets"),
        F.lit(None).cast("int").alias("header_row_idx"),
        F.lit(0).cast("long").alias("rows_extracted"),
        F.lit("{}").alias("mapping_json"),
        F.lit("No files found.").alias("warnings"),
        F.lit("").alias("errors"),
        F.lit("[]").alias("top_sheet_scores_json"),
    )


def report_columns(report: DataFrame) -> DataFrame:
    return report.select(*REPORT_COLUMNS)


def explain_choices(
    scan_terms: DataFrame, srt_scores: DataFrame, columns: DataFrame, samples: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Diagnostics per chosen sheet: top header rows, scored SRT candidates, SRT-like columns.

    One row per (sheet, kind, rank) with a label, a score and sample values:
    kind 'header_row' (top 5 scored rows), 'srt_candidate' (first 8 by score)
    and 'srt_like_column' (top 8 columns by SRT share, with 3 samples).
    """
    from pyspark.sql import Window

    def top(df: DataFrame, order: list, k: int) -> DataFrame:
        w = Window.partitionBy(*SHEET_KEY).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)

    hdr = top(scan_terms.filter(F.col("score").isNotNull()), [F.col("score").desc(), "row_idx"], 5).select(
        *SHEET_KEY, F.lit("header_row").alias("kind"), "rank",
        F.concat(F.lit("row "), F.col("row_idx").cast("string")).alias("label"), "score",
        F.array().cast("array<string>").alias("samples"),
    )
    srt = top(srt_scores, [F.col("score").desc(), "cand_order"], 8).select(
        *SHEET_KEY, F.lit("srt_candidate").alias("kind"), "rank", F.col("name").alias("label"), "score",
        F.array().cast("array<string>").alias("samples"),
    )
    # Only the columns that are shown get their samples.
    like = top(columns.select(*SHEET_KEY, "col_idx", "name", "srt_like"), [F.col("srt_like").desc(), "col_idx"], 8)
    shown = samples.select(*SHEET_KEY, "col_idx", F.slice("sample", 1, 3).alias("sample"))
    like = like.join(shown, [*SHEET_KEY, "col_idx"], "left").select(
        *SHEET_KEY, F.lit("srt_like_column").alias("kind"), "rank", F.col("name").alias("label"),
        F.round(F.col("srt_like"), 3).alias("score"),
        F.coalesce(F.col("sample"), F.array().cast("array<string>")).alias("samples"),
    )
    return hdr.unionByName(srt).unionByName(like)
