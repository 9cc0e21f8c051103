"""The roster batch: every stage of turning workbooks into a canonical roster.

``RosterBatch`` wires the operators into one lazy plan over all workbooks at
once.  Each stage is a DataFrame built on first use; nothing is collected to
the driver and no stage loops over files, sheets or columns.  Catalyst sees
the whole plan, pushes filters (``row_idx < 35``, ``row_idx < 200``,
``|value| >= 1e12``) into the Parquet scans and prunes unused columns; AQE
picks broadcast or sort-merge joins from runtime sizes and splits skewed join
partitions.
"""

from __future__ import annotations

from functools import cached_property
from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.operators import headers as H
from rosterline.operators import mapping as M
from rosterline.operators import profiles as PR
from rosterline.operators import report as RP
from rosterline.operators import roster as R
from rosterline.operators import sheets as S
from rosterline.operators.cells import attach_numbers, large_numbers
from rosterline.rules import DEFAULT_RULES, Rules
from rosterline.sources.tables import RosterTables, copied_rows, one_of_each
from rosterline.sources.workbooks import DEFAULT_FOLDER, discover_workbooks, list_sheets
from rosterline.work import WorkFolder, small_tasks

SHEET_KEY = ["file_id", "sheet_idx"]


class RosterBatch:
    """All stages of one roster run over a set of input tables.

    Parameters
    ----------
    tables: the run's inputs.
    folder: the input folder; only workbooks directly inside it are processed.
    include_xls: also consider legacy .xls files (they are reported, not read).
    workbooks: optional DataFrame of workbooks to process (for example, those
        left after skipping finished ones); defaults to every discovered workbook.
    """

    def __init__(
        self,
        tables: RosterTables,
        folder: str = DEFAULT_FOLDER,
        include_xls: bool = False,
        rules: Rules = DEFAULT_RULES,
        workbooks: Optional[DataFrame] = None,
        persist: bool = True,
    ):
        self.tables = tables
        self.folder = folder
        self.include_xls = include_xls
        self.rules = rules
        self._workbooks = workbooks
        self.persist = persist
        self._work: Optional[WorkFolder] = None

    def _keep(self, df: DataFrame) -> DataFrame:
        """Write a stage that several later stages read, so it is computed once.

        The stage is a Parquet table in the session's shared work folder. That cuts the lineage, so
        later plans stay small, gives AQE real sizes for the joins that follow, and lets a lost
        executor cost nothing.
        """
        if not self.persist:
            return df
        if self._work is None:
            self._work = WorkFolder(df.sparkSession)
        with small_tasks(df.sparkSession):
            return self._work.stage(df, "stage")

    def release(self) -> None:
        """Delete this batch's stages; its frames can no longer be read."""
        if self._work is not None:
            self._work.release()
            self._work = None

    # --- workbooks and sheets -------------------------------------------------
    @cached_property
    def discovered(self) -> DataFrame:
        if self._workbooks is not None:
            return self._workbooks
        return discover_workbooks(self.tables.files, self.folder, self.include_xls)

    @cached_property
    def listed(self) -> DataFrame:
        return list_sheets(self.discovered, self.tables.sheets)

    @cached_property
    def grid(self) -> DataFrame:
        """Every grid row once. Copies are looked for once per batch, so that no later stage has to move rows for it."""
        if self.tables.stored_grid is None:
            return self.tables.grid
        return one_of_each(self.tables.stored_grid, self._keep(copied_rows(self.tables.stored_grid)))

    @cached_property
    def preview_stats(self) -> DataFrame:
        return S.preview_stats(self.grid, self.rules)

    @cached_property
    def sheet_table(self) -> DataFrame:
        """Every listed sheet with preview counts, name classes, scores and default status."""
        return self._keep(S.sheet_table(self.listed, self.preview_stats, self.rules))

    @cached_property
    def candidates(self) -> DataFrame:
        """Non-empty sheets: the ones that take part in sheet selection."""
        return S.candidate_sheets(self.sheet_table)

    @cached_property
    def workbook_choices(self) -> DataFrame:
        return self._keep(S.workbook_choices(self.candidates))

    @cached_property
    def choices(self) -> DataFrame:
        """Chosen sheets with pick_order, strategy, n_cols, default_status and file_name."""
        return S.choose_sheets(self.workbook_choices)

    @cached_property
    def failed_choices(self) -> Optional[DataFrame]:
        """Chosen sheets whose rows can't be used, with the error; None if no sheet is known to be damaged."""
        if self.tables.damaged is None:
            return None
        return self.choices.join(self.tables.damaged.select(*SHEET_KEY, "error"), SHEET_KEY)

    @cached_property
    def readable_choices(self) -> DataFrame:
        if self.tables.damaged is None:
            return self.choices
        return self.choices.join(self.tables.damaged, SHEET_KEY, "left_anti")

    # --- header -----------------------------------------------------------------
    @cached_property
    def scan_terms(self) -> DataFrame:
        return self._keep(
            H.row_header_terms(H.scan_rows(self.grid, self.readable_choices, self.rules), self.rules)
        )

    @cached_property
    def headers(self) -> DataFrame:
        """Chosen sheets with header_row_idx and fallback."""
        return self._keep(H.detect_header(self.readable_choices, self.scan_terms, self.rules))

    @cached_property
    def column_names(self) -> DataFrame:
        return H.unique_headers(self.headers, self.scan_terms, self.rules)

    # --- body -----------------------------------------------------------------
    @cached_property
    def body(self) -> DataFrame:
        """promote_header rows (pick_order carried), with large stored numbers attached."""
        body = H.promote_header(self.grid, self.headers)
        return self._keep(attach_numbers(body, large_numbers(self.tables.numbers, self.rules)))

    @cached_property
    def body_rows(self) -> DataFrame:
        """drop_blank_rows: body rows with at least one non-blank cell."""
        return H.drop_blank_rows(self.body, self.rules)

    @cached_property
    def body_sheets(self) -> DataFrame:
        """Chosen sheets that have a body (at least one non-blank row)."""
        has = self.column_stats.filter(F.col("non_empty") > 0).select(*SHEET_KEY)
        return self.headers.join(has, SHEET_KEY, "left_semi")

    @cached_property
    def cells(self) -> DataFrame:
        return PR.body_cells(self.body, self.rules)

    @cached_property
    def column_stats(self) -> DataFrame:
        return self._keep(PR.column_stats(PR.value_counts(self.cells, self.rules), self.rules))

    @cached_property
    def kept_columns(self) -> DataFrame:
        """drop_null_columns: file_id, sheet_idx, col_idx, name."""
        return H.drop_null_columns(self.column_names, self.column_stats)

    @cached_property
    def columns(self) -> DataFrame:
        """Kept columns with norm_name and their full profile."""
        return self._keep(
            H.normalize_headers(self.kept_columns).join(
                self.column_stats, ["file_id", "sheet_idx", "col_idx"], "inner"
            )
        )

    # --- mapping ------------------------------------------------------------------
    @cached_property
    def header_candidates(self) -> DataFrame:
        return M.header_candidates(self.columns, self.rules)

    @cached_property
    def value_candidates(self) -> DataFrame:
        return M.value_candidates(self.columns, self.rules)

    @cached_property
    def all_candidates(self) -> DataFrame:
        return self._keep(M.all_candidates(self.header_candidates, self.value_candidates))

    @cached_property
    def scored_candidates(self) -> DataFrame:
        return M.scored_candidates(self.all_candidates, self.columns, self.rules)

    @cached_property
    def mapped(self) -> DataFrame:
        """map_columns: best column for the nine non-SRT fields."""
        return M.map_columns(self.scored_candidates)

    @cached_property
    def srt_scores(self) -> DataFrame:
        return M.srt_column_scores(self.all_candidates, self.columns, self.rules)

    @cached_property
    def srt_choice(self) -> DataFrame:
        return M.choose_srt_column(self.srt_scores, self.rules)

    @cached_property
    def mapping(self) -> DataFrame:
        """One row per mapped sheet: <field>_col and <field>_name for all ten fields."""
        return M.sheet_mapping(self.mapped, self.srt_choice)

    @cached_property
    def sheet_context(self) -> DataFrame:
        """Per chosen sheet: mapping columns, sheet name, default status and file name."""
        ctx = self.headers.select(
            *SHEET_KEY, "sheet_name", "default_status", F.col("file_name").alias("source_file")
        )
        mapping = self.mapping
        for f in M.MAPPED_FIELDS:
            if f"{f}_col" not in mapping.columns:
                mapping = mapping.withColumn(f"{f}_col", F.lit(None).cast("int"))
        return self._keep(ctx.join(mapping, SHEET_KEY, "left"))

    # --- rows -----------------------------------------------------------------
    @cached_property
    def projected(self) -> DataFrame:
        """Canonical values of every body row before scrub and filter."""
        rows = self.body_rows.join(self.sheet_context, SHEET_KEY, "inner")
        return R.project_rows(rows, self.rules)

    @cached_property
    def scrubbed(self) -> DataFrame:
        return self._keep(R.scrub_header_echo(self.projected, self.rules))

    @cached_property
    def applied(self) -> DataFrame:
        """apply_mapping: identified projected rows, one per kept body row."""
        return R.keep_identified(self.scrubbed).drop("derived")

    @cached_property
    def dedup_keys(self) -> DataFrame:
        return R.dedup_key(self.applied)

    @cached_property
    def survivors(self) -> DataFrame:
        return self._keep(R.dedup_roster(self.applied, self.dedup_keys, self.rules.null_keys))

    @cached_property
    def status_conflicts(self) -> DataFrame:
        return self._keep(R.status_conflicts(self.applied, self.dedup_keys))

    @cached_property
    def roster(self) -> DataFrame:
        """canonical_roster: deduplicated rows in the fixed 12-column schema."""
        return R.canonical(self.survivors)

    @cached_property
    def extraction_stats(self) -> DataFrame:
        return R.extraction_stats(self.scrubbed)

    @cached_property
    def order(self) -> DataFrame:
        """order_by_status: status rank and output position of every projected row."""
        return R.order_by_status(self.applied, self.survivors)

    # --- report -----------------------------------------------------------------
    @cached_property
    def samples(self) -> DataFrame:
        return self._keep(PR.column_samples(self.cells, self.kept_columns, self.rules))

    @cached_property
    def blank_check(self) -> DataFrame:
        return H.blank_header_check(self.headers, self.kept_columns, self.body_sheets, self.rules)

    @cached_property
    def validation(self) -> DataFrame:
        return M.validate_mapping(self.body_sheets, self.mapping, self.columns, self.rules)

    @cached_property
    def ambiguity(self) -> DataFrame:
        return M.mapping_ambiguity(self.body_sheets, self.all_candidates, self.columns, self.mapping)

    @cached_property
    def mapping_summary(self) -> DataFrame:
        return M.mapping_summary(self.body_sheets, self.mapping)

    @cached_property
    def top_scores(self) -> DataFrame:
        return S.top_sheet_scores(self.workbook_choices, self.candidates, self.rules.top_sheet_scores)

    @cached_property
    def issues(self) -> DataFrame:
        return RP.issues(
            self.discovered, self.workbook_choices, self.headers, self.blank_check, self.body_sheets,
            self.ambiguity, self.validation, self.extraction_stats, self.sheet_context,
            self.tables.damaged, self.failed_choices,
        )

    @cached_property
    def report(self) -> DataFrame:
        """file_report: one audit row per discovered workbook (plus file_id)."""
        counts = self.survivors.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_extracted"))
        issues = self._keep(self.issues)
        return RP.file_report(
            self.discovered, self.workbook_choices, self.headers, counts,
            RP.mapping_json(self.mapping_summary), RP.scores_json(self.top_scores),
            RP.joined_messages(issues, "warning"), RP.joined_messages(issues, "error"),
        )
