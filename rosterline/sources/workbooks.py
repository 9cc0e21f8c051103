"""Which listed files a run works on, and which of their sheets it can read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.names import extension_of, file_name_of

DEFAULT_FOLDER = "s3://roster-inbox.example/incoming/"
WORKBOOK_EXTENSIONS = ("xlsx", "xlsm")
LEGACY_EXTENSION = "xls"


def _folder_prefix(folder: str) -> str:
    return folder if folder.endswith("/") else folder + "/"


def discover_workbooks(
    files: DataFrame, folder: str = DEFAULT_FOLDER, include_xls: bool = False
) -> DataFrame:
    """Workbook files directly inside ``folder`` that a run should consider.

    ``modified`` is returned as a session-time-zone timestamp, whatever the
    listing stored.  Keeps .xlsx and .xlsm files in any letter case (and .xls when asked), drops
    files in subfolders and office lock files named ``~$...``.  Zero-byte and
    unreadable files stay: they get a report row later.
    Columns: file_id, path, file_name, size_bytes, modified, read_error, extension.
    """
    prefix = _folder_prefix(folder)
    exts = list(WORKBOOK_EXTENSIONS) + ([LEGACY_EXTENSION] if include_xls else [])
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    name = file_name_of(F.col("path"))
    return (
        files.filter(F.col("path").startswith(prefix))
        .filter(~rest.contains("/") & (rest != ""))
        .withColumn("file_name", name)
        .withColumn("extension", extension_of(name))
        .filter(~F.col("file_name").startswith("~$"))
        .filter(F.col("extension").isin(*exts))
        .select("file_id", "path", "file_name", "size_bytes", F.col("modified").cast("timestamp").alias("modified"),
                "read_error", "extension")
    )


def uploaded_workbooks(files: DataFrame) -> DataFrame:
    """All files as workbooks to consider, whatever their folder and name; columns as in ``discover_workbooks``."""
    return files.select(
        "file_id", "path", file_name_of(F.col("path")).alias("file_name"), "size_bytes",
        F.col("modified").cast("timestamp").alias("modified"), "read_error", F.lit(WORKBOOK_EXTENSIONS[0]).alias("extension"),
    )


def readable_workbooks(discovered: DataFrame) -> DataFrame:
    """Discovered workbooks that opened and are not in the legacy format."""
    return discovered.filter(
        F.col("read_error").isNull() & (F.col("extension") != LEGACY_EXTENSION)
    )


def list_sheets(discovered: DataFrame, sheets: DataFrame) -> DataFrame:
    """Sheets of each readable discovered workbook, in workbook order; hidden ones included.

    Columns: file_id, sheet_idx, sheet_name, hidden, n_cols, file_name.
    """
    wb = readable_workbooks(discovered).select("file_id", "file_name")
    return sheets.join(wb, "file_id", "inner").select(
        "file_id", "sheet_idx", "sheet_name", "hidden", "n_cols", "file_name"
    )


def skip_processed(discovered: DataFrame, ledger: DataFrame) -> DataFrame:
    """Discovered workbooks that no ledger entry lists with the same path, size and time.

    A changed file (other size or modification time) counts as new.  Repeated
    ledger rows and rows for files that are gone change nothing, because this is
    an anti join.
    """
    done = ledger.select("path", "size_bytes", F.col("modified").cast("timestamp").alias("modified"))
    return discovered.join(done, ["path", "size_bytes", "modified"], "left_anti")


# Reference SQL (DuckDB dialect, input tables as views under their names) for discovery with
# the default folder and without .xls files, used by the tests to check the DataFrame code.
DISCOVER_WORKBOOKS_SQL = f"""
WITH named AS (
  SELECT file_id, path, regexp_extract(path, '[^/]*$') AS file_name, size_bytes,
         CAST(modified AS TIMESTAMP) AS modified, read_error,
         substr(path, {len(DEFAULT_FOLDER) + 1}) AS rest
  FROM workbook_files
  WHERE starts_with(path, '{DEFAULT_FOLDER}')
)
SELECT file_id, path, file_name, size_bytes, modified
FROM named
WHERE rest <> '' AND strpos(rest, '/') = 0 AND NOT starts_with(file_name, '~$')
  AND lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) IN ('xlsx', 'xlsm')
"""

SKIP_PROCESSED_SQL = f"""
SELECT d.* FROM ({DISCOVER_WORKBOOKS_SQL}) d
WHERE NOT EXISTS (
  SELECT 1 FROM processed_ledger l
  WHERE l.path = d.path AND l.size_bytes = d.size_bytes AND CAST(l.modified AS TIMESTAMP) = d.modified
)
"""

LIST_SHEETS_SQL = f"""
SELECT DISTINCT s.file_id, s.sheet_idx, s.sheet_name, s.hidden, s.n_cols
FROM workbook_sheets s
JOIN ({DISCOVER_WORKBOOKS_SQL}) d ON d.file_id = s.file_id
JOIN workbook_files f ON f.file_id = s.file_id
WHERE f.read_error IS NULL
"""

OUTPUT_NAMES_SQL = f"""
WITH named AS (
  SELECT file_id, file_name,
         regexp_replace(
           regexp_replace(regexp_replace(file_name, '^(.+)\\.[^.]*$', '\\1'), '[^A-Za-z0-9._-]+', '_', 'g'),
           '^_+|_+$', '', 'g') || '__roster.csv' AS output_name
  FROM ({DISCOVER_WORKBOOKS_SQL})
)
SELECT file_id, file_name, output_name, count(*) OVER (PARTITION BY output_name) > 1 AS shared FROM named
"""
