"""Ready-made queries over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(``workbook_files.parquet``, ``workbook_sheets.parquet``, ``sheet_rows.parquet``,
``numeric_cells.parquet``, ``csv_files.parquet``, ``processed_ledger.parquet``)
and returns a DataFrame.  Queries over the same folder share one
``RosterBatch``, so stages that several queries need are computed once per
session.  Jobs that write (ingest, outputs, merge) write below the session's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster is shared
storage; each call takes a fresh sub-folder.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators import cells as C
from rosterline.operators import headers as H
from rosterline.operators import report as RP
from rosterline.operators import roster as R
from rosterline.operators import sheets as S
from rosterline.plans.batch import RosterBatch
from rosterline.plans.history import RunHistory
from rosterline.rules import CANONICAL_COLUMNS, REPORT_COLUMNS
from rosterline.sources.tables import TABLE_NAMES, RosterTables, load_tables, read_table
from rosterline.sources.workbooks import DEFAULT_FOLDER, discover_workbooks, skip_processed, uploaded_workbooks
from rosterline.sources.xlsx import as_tables, decode_workbooks, stacked_tables
from rosterline.streaming import incremental as ST
from rosterline.work import shared_root

EMPTY_FOLDER = "s3://roster-inbox.example/empty/"

_BATCHES: dict[tuple, RosterBatch] = {}


def tables_for(spark: SparkSession, folder: str) -> RosterTables:
    return load_tables(spark, folder)


def _stamp(spark: SparkSession, folder: str) -> tuple:
    """Size and time of each input table, which tell whether a table has changed."""
    found = []
    for name in TABLE_NAMES:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(path):
            found.append((name, fs.getFileStatus(path).getModificationTime(), fs.getContentSummary(path).getLength()))
    return tuple(found)


def batch_for(spark: SparkSession, folder: str, include_xls: bool = False) -> RosterBatch:
    """The shared batch of a session and its input tables as they are now (built on first use)."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), include_xls, _stamp(spark, folder))
    b = _BATCHES.get(key)
    if b is None:
        b = RosterBatch(tables_for(spark, folder), include_xls=include_xls)
        _BATCHES[key] = b
    return b


def clear_batches() -> None:
    """Forget shared batches and delete their stages; frames that read these can no longer be used."""
    for b in _BATCHES.values():
        b.release()
    _BATCHES.clear()


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a writing job, below the session's checkpoint folder."""
    return f"{shared_root(spark).rstrip('/')}/rosterline-{name}-{uuid.uuid4().hex}"


# --- cell-level -------------------------------------------------------------------

def clean_cells(spark, folder):
    return C.clean_cells(tables_for(spark, folder).grid)


def tag_emails(spark, folder):
    return C.tag_emails(tables_for(spark, folder).grid)


def digits_only(spark, folder):
    return C.digits_only(tables_for(spark, folder).grid)


def extract_srt_ids(spark, folder):
    t = tables_for(spark, folder)
    return C.extract_srt_ids(t.grid, t.numbers)


def tag_srt_like(spark, folder):
    return C.tag_srt_like(tables_for(spark, folder).grid)


def tag_person_names(spark, folder):
    return C.tag_person_names(tables_for(spark, folder).grid)


def tag_status_words(spark, folder):
    return C.tag_status_words(tables_for(spark, folder).grid)


def tag_prefixed_ids(spark, folder):
    return C.tag_prefixed_ids(tables_for(spark, folder).grid)


def extract_prefixed_ids(spark, folder):
    return C.extract_prefixed_ids(tables_for(spark, folder).grid)


def normalize_status(spark, folder):
    return C.normalize_status_cells(tables_for(spark, folder).grid)


# --- workbooks and sheets ------------------------------------------------------------

def discover_workbooks_query(spark, folder):
    b = batch_for(spark, folder)
    return b.discovered.select("file_id", "path", "file_name", "size_bytes", "modified")


def list_sheets(spark, folder):
    return batch_for(spark, folder).listed.select("file_id", "sheet_idx", "sheet_name", "hidden", "n_cols")


def sheet_preview(spark, folder):
    b = batch_for(spark, folder)
    return S.sheet_preview(b.tables.grid, b.listed, b.rules.preview_rows)


def non_empty_sheets(spark, folder):
    return S.non_empty_sheets(batch_for(spark, folder).sheet_table)


def sheet_signals(spark, folder):
    return S.sheet_signals(batch_for(spark, folder).sheet_table)


def sheet_name_scores(spark, folder):
    return S.sheet_name_scores(S.named_sheets(batch_for(spark, folder).listed))


def sheet_scores(spark, folder):
    return S.sheet_scores(batch_for(spark, folder).candidates)


def sheet_default_status(spark, folder):
    return S.sheet_default_status(S.named_sheets(batch_for(spark, folder).listed))


def choose_sheets(spark, folder):
    return batch_for(spark, folder).choices.select("file_id", "pick_order", "sheet_idx", "sheet_name", "strategy")


def best_sheet_pair(spark, folder):
    return S.best_sheet_pair(batch_for(spark, folder).workbook_choices)


def top_sheet_scores(spark, folder):
    return batch_for(spark, folder).top_scores.select("file_id", "rank", "sheet_name", "score")


# --- headers and body -------------------------------------------------------------------

def header_scores(spark, folder):
    return H.header_scores(batch_for(spark, folder).scan_terms)


def detect_header(spark, folder):
    return batch_for(spark, folder).headers.select("file_id", "sheet_idx", "header_row_idx", "fallback")


def unique_headers(spark, folder):
    return batch_for(spark, folder).column_names


def promote_header(spark, folder):
    return batch_for(spark, folder).body.select("file_id", "sheet_idx", "row_idx", "cells")


def drop_blank_rows(spark, folder):
    return batch_for(spark, folder).body_rows.select("file_id", "sheet_idx", "row_idx", "cells")


def drop_null_columns(spark, folder):
    return batch_for(spark, folder).kept_columns


def blank_header_check(spark, folder):
    return batch_for(spark, folder).blank_check


def normalize_headers(spark, folder):
    return batch_for(spark, folder).columns.select("file_id", "sheet_idx", "col_idx", "name", "norm_name")


# --- profiles ----------------------------------------------------------------------------

def column_samples(spark, folder):
    return batch_for(spark, folder).samples


def profile_patterns(spark, folder):
    return batch_for(spark, folder).columns.select(
        "file_id", "sheet_idx", "col_idx", "non_empty", "looks_like_email", "looks_like_name", "srt_like",
        "a01_like", "a02_like", "c003_like", "roster_status_like", "numeric_ratio",
    )


def profile_distribution(spark, folder):
    return batch_for(spark, folder).columns.select(
        "file_id", "sheet_idx", "col_idx", "unique_ratio", "avg_len", "mostly_constant"
    )


# --- mapping -------------------------------------------------------------------------------

def header_candidates(spark, folder):
    return batch_for(spark, folder).header_candidates


def value_candidates(spark, folder):
    return batch_for(spark, folder).value_candidates


def all_candidates(spark, folder):
    return batch_for(spark, folder).all_candidates


def map_columns(spark, folder):
    return batch_for(spark, folder).mapped


def srt_column_scores(spark, folder):
    return batch_for(spark, folder).srt_scores.select(
        "file_id", "sheet_idx", "col_idx", "valid_ratio", "score", "explicit"
    )


def choose_srt_column(spark, folder):
    return batch_for(spark, folder).srt_choice


def validate_mapping(spark, folder):
    return batch_for(spark, folder).validation.select("file_id", "sheet_idx", "check")


def mapping_ambiguity(spark, folder):
    return batch_for(spark, folder).ambiguity


def mapping_summary(spark, folder):
    return batch_for(spark, folder).mapping_summary


# --- rows ------------------------------------------------------------------------------------

def project_text_fields(spark, folder):
    """Cleaned text of the mapped name, email and reason cells; full_name only from a full-name column."""
    mapped_full_name = F.when(F.col("derived"), F.lit(None).cast("string")).otherwise(F.col("full_name"))
    return batch_for(spark, folder).projected.select(
        "file_id", "sheet_idx", "row_idx", mapped_full_name.alias("full_name"), "first_name", "last_name", "email",
        "term_reason",
    )


def project_id_fields(spark, folder):
    return batch_for(spark, folder).projected.select(
        "file_id", "sheet_idx", "row_idx", "srt_id", "contributor_project_id", "project_id", "contact_id"
    )


def resolve_status(spark, folder):
    return batch_for(spark, folder).projected.select("file_id", "sheet_idx", "row_idx", "active_status")


def derive_full_name(spark, folder):
    return batch_for(spark, folder).projected.filter(F.col("derived")).select(
        "file_id", "sheet_idx", "row_idx", "full_name"
    )


def scrub_header_echo(spark, folder):
    return batch_for(spark, folder).scrubbed.select("file_id", "sheet_idx", "row_idx", "full_name", "email")


def keep_identified(spark, folder):
    return batch_for(spark, folder).applied.select("file_id", "sheet_idx", "row_idx")


def apply_mapping(spark, folder):
    return batch_for(spark, folder).applied.select(
        "file_id", "sheet_idx", "row_idx", "pick_order", *CANONICAL_COLUMNS
    )


def dedup_key(spark, folder):
    return batch_for(spark, folder).dedup_keys


def dedup_roster(spark, folder):
    return batch_for(spark, folder).survivors.select("file_id", "sheet_idx", "row_idx", "active_status")


def status_conflicts(spark, folder):
    """People whom one workbook lists with different statuses, and the status its roster keeps."""
    return batch_for(spark, folder).status_conflicts


def order_by_status(spark, folder):
    return batch_for(spark, folder).order


def canonical_roster(spark, folder):
    return batch_for(spark, folder).roster


def roster_status_totals(spark, folder):
    """How many roster people each workbook has in each status."""
    return batch_for(spark, folder).roster.groupBy("source_file", "active_status").agg(
        F.count(F.lit(1)).alias("n")
    )


def extraction_stats(spark, folder):
    return batch_for(spark, folder).extraction_stats


# --- report --------------------------------------------------------------------------------

def file_report(spark, folder):
    return RP.report_columns(batch_for(spark, folder).report)


def report_json(spark, folder):
    return batch_for(spark, folder).report.select("file", "mapping_json", "top_sheet_scores_json")


def issues_log(spark, folder):
    b = batch_for(spark, folder)
    names = b.discovered.select("file_id", "file_name")
    return b.issues.join(names, "file_id", "inner").select(
        "file_id", "file_name", "stage", "pick_order", "step", "seq", "severity", "message"
    )


def explain_choices(spark, folder):
    b = batch_for(spark, folder)
    return RP.explain_choices(b.scan_terms, b.srt_scores, b.columns, b.samples, b.rules)


def output_names(spark, folder):
    return RP.output_names(batch_for(spark, folder).discovered)


def quarantine_failures(spark, folder):
    b = batch_for(spark, folder)
    return RP.quarantine_failures(b.discovered, b.candidates)


def skip_processed_query(spark, folder):
    t = tables_for(spark, folder)
    return skip_processed(discover_workbooks(t.files), t.ledger).select(
        "file_id", "path", "file_name", "size_bytes", "modified"
    )


def empty_run(spark, folder):
    """Report row of a run over the (empty) default empty folder; nothing when it has workbooks."""
    t = tables_for(spark, folder)
    return RP.empty_run(skip_processed(discover_workbooks(t.files, EMPTY_FOLDER), t.ledger))


# --- jobs ----------------------------------------------------------------------------------


def report_history(spark, folder):
    """The reports of several runs, some started more than once, written to one history and read back."""
    b = batch_for(spark, folder)
    attempts = read_table(spark, folder, "run_attempts").select("run_id", "attempt", "file_id").distinct()
    history = RunHistory(spark, work_folder(spark, "history"))
    history.add_reports(attempts.join(b.report, "file_id"))
    history.add_taken(attempts)
    return history.reports()


def arriving(folder: str, name: str) -> str:
    """Source path of a stream over an input table, which may be one Parquet file or a folder of them.

    A stream can't start from the path of a single file, but it can from a pattern that only this path matches.
    """
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def incremental_ingest_stream(spark, folder):
    """Stream the folder's workbook listing through the ingest job and return every row it produced.

    Every Parquet file of the listing is a source file of the stream; in a
    deployment new ones keep arriving and each call resumes from the checkpoint
    under its root.
    """
    root = work_folder(spark, "ingest-stream")
    ST.ingest_stream(spark, tables_for(spark, folder), arriving(folder, "workbook_files"), root, DEFAULT_FOLDER)
    return ST.ingested_rows(spark, root)


def incremental_merge_stream(spark, folder):
    """Stream the folder's roster CSV texts into the merged table and return it."""
    root = work_folder(spark, "merge-stream")
    ST.merge_stream(spark, arriving(folder, "csv_files"), root)
    return ST.merged_table(spark, root)


def with_files(tables: RosterTables, files: DataFrame) -> RosterTables:
    return dataclasses.replace(tables, files=files)


def scan_workbooks(spark, folder):
    """Cell rows of every sound sheet of the uploaded workbooks."""
    decoded = decode_workbooks(read_table(spark, folder, "workbook_bytes"))
    return decoded.grid.join(decoded.sheets.where("error is null"), ["file_id", "sheet_idx"], "left_semi").select(
        "file_id", "sheet_idx", "row_idx", "cells"
    )


def decoded_tables(spark, folder):
    """The listing, sheets, grid and numbers of the uploaded workbooks, stacked into one table."""
    files = read_table(spark, folder, "workbook_bytes")
    return stacked_tables(files, decode_workbooks(files))


def upload_failures(spark, folder):
    """Every uploaded file or sheet that could not be read, and whether it cost roster rows."""
    b = uploads_batch(spark, folder)
    return RP.read_failures(b.discovered, b.tables.damaged, b.failed_choices)


def uploads_batch(spark, folder):
    files = read_table(spark, folder, "workbook_bytes")
    tables = as_tables(files, decode_workbooks(files))
    return RosterBatch(tables, workbooks=uploaded_workbooks(tables.files))
