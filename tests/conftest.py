import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from rosterline.sources.tables import RosterTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


FILES_SCHEMA = "file_id long, path string, size_bytes long, modified timestamp, read_error string"
SHEETS_SCHEMA = "file_id long, sheet_idx int, sheet_name string, hidden boolean, n_cols int"
GRID_SCHEMA = "file_id long, sheet_idx int, row_idx int, cells array<string>"
NUMBERS_SCHEMA = "file_id long, sheet_idx int, row_idx int, col_idx int, value double"
LEDGER_SCHEMA = "path string, size_bytes long, modified timestamp, processed_at timestamp, run_id long"

FOLDER = "s3://roster-inbox.example/incoming/"
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def make_tables(spark, workbooks, numbers=(), extra_files=(), ledger=()):
    """Input tables from a compact description.

    workbooks: list of (file_id, file_name, [(sheet_name, rows)]) where rows is a
    list of cell lists (None for empty cells; [] or None for a missing row).
    """
    files, sheets, grid = [], [], []
    for fid, name, sheet_list in workbooks:
        files.append((fid, FOLDER + name, 1000 + fid, T0, None))
        for si, (sname, rows) in enumerate(sheet_list):
            width = max([len(r) for r in rows if r] or [0])
            sheets.append((fid, si, sname, False, width))
            for ri, r in enumerate(rows):
                if r:
                    trimmed = list(r)
                    while trimmed and trimmed[-1] is None:
                        trimmed.pop()
                    grid.append((fid, si, ri, trimmed))
    files.extend(extra_files)
    return RosterTables(
        files=spark.createDataFrame(files, FILES_SCHEMA),
        sheets=spark.createDataFrame(sheets, SHEETS_SCHEMA),
        grid=spark.createDataFrame(grid, GRID_SCHEMA),
        numbers=spark.createDataFrame(list(numbers), NUMBERS_SCHEMA),
        ledger=spark.createDataFrame(list(ledger), LEDGER_SCHEMA),
    )
