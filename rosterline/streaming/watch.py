"""Watch a real folder of workbook files: take on each file once and report on every one.

Spark's file readers and streams leave out empty files and names that begin with ``_`` or ``.``. So new files are found
by listing the folder, and a list of files taken, written after their report, carries the progress over restarts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterline.plans.batch import RosterBatch
from rosterline.sinks.outputs import path_exists
from rosterline.sources.workbooks import discover_workbooks, skip_processed
from rosterline.sources.xlsx import as_tables, decode_workbooks
from rosterline.work import WorkFolder

REPORT = "path string, file string, size_bytes long, strategy string, chosen_sheets string, header_row_idx int, rows_extracted long, failed_sheets array<string>"


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``path, size_bytes, modified`` of each file directly inside ``folder``, whatever its name and size."""
    at = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = at.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [status for status in fs.listStatus(at) if status.isFile()] if fs.exists(at) else []
    rows = [(status.getPath().toString(), status.getLen(), status.getModificationTime()) for status in found]
    listed = spark.createDataFrame(rows, "path string, size_bytes long, modified long")
    return listed.withColumn("modified", F.timestamp_millis("modified"))


def file_contents(files: DataFrame, work: WorkFolder) -> DataFrame:
    """``files`` with their ``content``; null for empty files. Hidden files are read from a copy with a plain name."""
    spark = files.sparkSession
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    paths = [r.path for r in files.where("size_bytes > 0").select("path").collect()]
    known = {}
    for path in paths:
        if re.search(r"/[_.][^/]*$|\._COPYING_$", path):
            source, copy = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(work.new_path("hidden"))
            to = copy.getFileSystem(conf)
            jvm.org.apache.hadoop.fs.FileUtil.copy(source.getFileSystem(conf), source, to, copy, False, conf)
            known[to.makeQualified(copy).toString()] = path
        else:
            known[path] = path
    if not known:
        return files.withColumn("content", F.lit(None).cast("binary"))
    names = spark.createDataFrame(list(known.items()), "read_path string, path string")
    read = spark.read.format("binaryFile").load([re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in known])
    contents = read.select(F.col("path").alias("read_path"), "content").join(names, "read_path").select("path", "content")
    return files.join(contents, "path", "left")


def watch_folder(spark: SparkSession, folder: str, root: str) -> int:
    """Take on the workbook files in ``folder`` that are new or changed since the last call; returns their number.

    Progress and reports lie below ``root``. A call that stops half-way is made up for by the next one.
    """
    at = spark._jvm.org.apache.hadoop.fs.Path(folder)
    whole = at.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(at).toString()
    listed = list_folder(spark, folder).withColumns({"file_id": F.xxhash64("path"), "read_error": F.lit(None).cast("string")})
    found, turn = discover_workbooks(listed, whole), 0
    if path_exists(spark, f"{root}/taken"):
        taken = spark.read.parquet(f"{root}/taken")
        found, turn = skip_processed(found, taken), taken.agg(F.max("turn")).first()[0] + 1
    work = WorkFolder(spark)
    new = work.stage(found.select("file_id", "path", "size_bytes", "modified"), "new")
    count = new.count()
    if count:
        files = work.stage(file_contents(new, work), "files")
        tables = as_tables(files, decode_workbooks(files))
        batch = RosterBatch(tables, workbooks=discover_workbooks(tables.files.drop("size_bytes").join(new.select("file_id", "size_bytes"), "file_id"), whole))
        names = F.transform(F.array_sort(F.collect_list(F.struct("pick_order", "sheet_name"))), lambda s: s["sheet_name"])
        failed = batch.failed_choices.groupBy("file_id").agg(names.alias("failed_sheets"))
        report = batch.report.drop("file").join(new, "file_id").join(failed, "file_id", "left").select(
            "path", F.regexp_extract("path", "[^/]*$", 0).alias("file"), "size_bytes", "strategy", "chosen_sheets",
            "header_row_idx", "rows_extracted", F.coalesce("failed_sheets", F.array().cast("array<string>")).alias("failed_sheets"),
        )
        report.write.mode("overwrite").parquet(f"{root}/reports/turn={turn}")
        new.drop("file_id").write.mode("overwrite").parquet(f"{root}/taken/turn={turn}")
        batch.release()
    work.release()
    return count


def watched_files(spark: SparkSession, root: str) -> DataFrame:
    """The last report on every file taken so far."""
    if not path_exists(spark, f"{root}/taken"):
        return spark.createDataFrame([], REPORT)
    finished = spark.read.parquet(f"{root}/taken").select("turn").distinct()
    reports = spark.read.parquet(f"{root}/reports").join(finished, "turn", "left_semi")
    last = Window.partitionBy("path").orderBy(F.desc("turn"))
    return reports.withColumn("_n", F.row_number().over(last)).where("_n = 1").drop("_n", "turn")
