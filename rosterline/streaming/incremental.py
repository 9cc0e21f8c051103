"""Incremental runs driven by Structured Streaming.

Both jobs read their input listing as a file stream: every new Parquet file
that lands in the source folder is a batch of arrivals.  The stream's
checkpoint records which source files were taken, so a restarted job picks
up only what it has not seen.  Each micro-batch is handed to the ordinary
batch job through ``foreachBatch``; that job writes everything it produces
under its batch id with overwrite semantics, so a micro-batch that Spark
replays after a failure replaces its own results instead of repeating them.

* ``ingest_stream``: arriving workbook listings go through the batch ingest
  job (skip finished files, build the roster, write outputs, report rows and
  ledger entries).  No roster decision crosses workbooks, so how arrivals are
  split into batches never changes a row; the ledger keeps a workbook that is
  listed again unchanged from being processed twice, while a changed path,
  size or modification time makes it a new arrival.
* ``merge_stream``: arriving roster CSV texts are parsed per file and their
  records stored in long form; the merged table is built from all stored
  records, so a file with a new header column simply adds that column.
"""

from __future__ import annotations

import dataclasses
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.plans import jobs as J
from rosterline.rules import CANONICAL_COLUMNS, DEFAULT_RULES, Rules
from rosterline.sinks.outputs import path_exists
from rosterline.sources import csv_texts as CSV
from rosterline.sources.tables import RosterTables


def _file_stream(spark: SparkSession, source: str, glob: str, schema) -> DataFrame:
    """Parquet files arriving in ``source`` (those matching ``glob``) as a stream."""
    return spark.readStream.schema(schema).option("pathGlobFilter", glob).parquet(source)


def _run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_stream(
    spark: SparkSession,
    tables: RosterTables,
    listing_source: str,
    root: str,
    folder: str,
    listing_glob: str = "*.parquet",
    include_xls: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Ingest every workbook listing that has arrived in ``listing_source`` and not yet been taken.

    ``tables`` supplies sheets, grid, numeric cells and the prior ledger; its
    ``files`` are replaced by each micro-batch of arrivals.  Outputs, report
    history, ledger and the stream checkpoint all live under ``root``, so
    calling this again with the same ``root`` resumes where it stopped.
    """
    root = root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_tables = dataclasses.replace(tables, files=batch)
        J.ingest_folder(spark, batch_tables, root, folder, include_xls, rules, run_id=batch_id)

    files = _file_stream(spark, listing_source, listing_glob, tables.files.schema)
    _run_available(files, handle, f"{root}/_stream_checkpoint")


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    """All roster rows the stream under ``root`` has produced, in the canonical columns."""
    return J.all_run_rows(spark, root).select(*CANONICAL_COLUMNS)


CSV_SCHEMA = "csv_name string, content string"


def merge_stream(spark: SparkSession, csv_source: str, root: str, csv_glob: str = "*.parquet") -> None:
    """Parse every roster CSV text that has arrived in ``csv_source`` and store its records under ``root``.

    Each micro-batch stores the header names of its files and their parsed
    records in its own ``batch_id=`` folder (overwritten on replay).
    """
    root = root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        csvs = batch.select("csv_name", "content")
        CSV.csv_headers(csvs).write.mode("overwrite").parquet(f"{root}/headers/batch_id={batch_id}")
        CSV.parse_csv_files(csvs).write.mode("overwrite").parquet(f"{root}/records/batch_id={batch_id}")

    texts = _file_stream(spark, csv_source, csv_glob, CSV_SCHEMA)
    _run_available(texts, handle, f"{root}/_stream_checkpoint")


def merged_table(spark: SparkSession, root: str) -> DataFrame:
    """The merged roster of every file the stream under ``root`` has taken, as merge_csv_folder builds it.

    Raises ValueError when no file has arrived yet.
    """
    root = root.rstrip("/")
    if not path_exists(spark, f"{root}/headers"):
        raise ValueError("No CSV files found")
    headers = spark.read.parquet(f"{root}/headers")
    if headers.limit(1).count() == 0:
        raise ValueError("No CSV files found")
    names = [r[0] for r in headers.select(F.explode("columns")).distinct().collect()]
    columns = list(CANONICAL_COLUMNS) + sorted(n for n in names if n not in CANONICAL_COLUMNS)
    records = spark.read.parquet(f"{root}/records")
    return CSV.stack_records(records, columns)
