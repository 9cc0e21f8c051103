"""The input tables of a roster-ingest run.

A run reads a folder listing, the sheets of each workbook, the decoded cell
grid, the cells that workbooks stored as numbers, roster CSV texts and the
ledger of files that earlier runs finished.  All of them are plain Parquet
tables; ``RosterTables`` only names them so that every job reads the same
inputs.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass
from typing import Optional

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "workbook_files", "workbook_sheets", "sheet_rows", "numeric_cells", "csv_files",
    "processed_ledger",
)


@dataclass(frozen=True)
class RosterTables:
    """DataFrames for the run's inputs.

    files:   file_id, path, size_bytes, modified, read_error (one row per listed file)
    sheets:  file_id, sheet_idx, sheet_name, hidden, n_cols (one row per sheet)
    grid:    file_id, sheet_idx, row_idx, cells array<string> (one row per stored sheet row)
    numbers: file_id, sheet_idx, row_idx, col_idx, value (cells stored as numbers)
    csvs:    csv_name, content (one row per roster CSV file)
    ledger:  path, size_bytes, modified, processed_at, run_id (finished files)
    """

    files: DataFrame
    sheets: DataFrame
    grid: DataFrame
    numbers: DataFrame
    csvs: Optional[DataFrame] = None
    ledger: Optional[DataFrame] = None
    #: Sheets that could not be read to their end: file_id, sheet_idx, sheet_name, previewed, error.
    damaged: Optional[DataFrame] = None
    #: The grid before copies were removed, where they were.
    stored_grid: Optional[DataFrame] = None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, read from ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Key of each table whose repeated rows are exact copies (retried appends of the
# decoder): sheets per workbook position, grid rows per sheet row. Stored numbers are filtered by
# size first, so their copies are removed where they are read (``operators.cells.large_numbers``).
COPY_KEYS = {
    "sheets": ("file_id", "sheet_idx"),
    "grid": ("file_id", "sheet_idx", "row_idx"),
}


def unique_rows(grid: DataFrame) -> DataFrame:
    """Grid rows with repeated copies kept once.

    The rows are dealt out by key first. Otherwise Spark would sort them, cells included, both before and after
    it moves them, only to find a few copies.
    """
    keys = list(COPY_KEYS["grid"])
    return grid.repartition(*keys).dropDuplicates(keys)


def copied_rows(grid: DataFrame) -> DataFrame:
    """Keys of the grid rows that are stored more than once. Only keys are moved to find them, no cells."""
    keys = list(COPY_KEYS["grid"])
    return grid.groupBy(*keys).count().where("count > 1").select(*keys)


def one_of_each(grid: DataFrame, copied: DataFrame) -> DataFrame:
    """Grid rows with repeated copies kept once, where the keys of copied rows are known; the others stay in place."""
    keys = list(COPY_KEYS["grid"])
    if copied.isEmpty():
        return grid
    single = grid.join(copied, keys, "left_anti")
    return single.unionByName(unique_rows(grid.join(copied, keys, "left_semi")))


def without_copies(tables: RosterTables) -> RosterTables:
    """The same tables with repeated copies of a sheet or grid row kept once.

    Each is one aggregation on the table's key.  Filters on key columns (such
    as ``row_idx < 200``) still reach the Parquet scan, so bounded previews
    only shuffle the rows they read.
    """
    return dataclasses.replace(
        tables,
        sheets=tables.sheets.dropDuplicates(list(COPY_KEYS["sheets"])),
        grid=unique_rows(tables.grid),
        stored_grid=tables.grid,
    )


def load_tables(spark: SparkSession, folder: str) -> RosterTables:
    """All input tables stored as Parquet under one folder, copies removed."""
    return without_copies(RosterTables(
        files=read_table(spark, folder, "workbook_files"),
        sheets=read_table(spark, folder, "workbook_sheets"),
        grid=read_table(spark, folder, "sheet_rows"),
        numbers=read_table(spark, folder, "numeric_cells"),
        csvs=read_table(spark, folder, "csv_files"),
        ledger=read_table(spark, folder, "processed_ledger"),
    ))
