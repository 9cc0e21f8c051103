"""What many runs found: one lasting history of reports and rosters that further runs add to.

Every attempt of a run is kept as it was. On reading, a run shows its highest attempt only, so an attempt that starts
a run again replaces all that the run wrote before, even where it takes on fewer workbooks or none. The workbooks
that an attempt took on are listed beside the rows: a workbook that now gives nobody thus leaves nobody behind.

``past_batch`` runs workbooks as they were in several runs at once, since no workbook changes another's rows.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.plans.batch import RosterBatch
from rosterline.rules import CANONICAL_COLUMNS, REPORT_COLUMNS
from rosterline.sources.tables import RosterTables
from rosterline.sources.workbooks import DEFAULT_FOLDER, discover_workbooks
from rosterline.work import WorkFolder

ATTEMPT = ["run_id", "attempt"]


@dataclasses.dataclass(frozen=True)
class RunHistory:
    """The tables ``taken``, ``reports`` and ``people`` under ``root``, all by run and attempt."""

    spark: SparkSession
    root: str

    def _add(self, rows: DataFrame, table: str) -> None:
        # Each call adds one numbered folder, however many runs its rows come from. A folder for each run would
        # make more and more small files, since every task that holds rows of a run writes a file of its own.
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
        number = max((int(name.removeprefix("added=")) for name in names if name.startswith("added=")), default=0) + 1
        rows.write.parquet(f"{self.root}/{table}/added={number}")

    def _read(self, table: str) -> DataFrame:
        # An attempt that was written once more, after a stop for example, counts as it was written last.
        rows = self.spark.read.parquet(f"{self.root}/{table}")
        last = rows.groupBy(*ATTEMPT).agg(F.max("added").alias("added"))
        return rows.join(last, [*ATTEMPT, "added"], "left_semi").drop("added")

    def add_reports(self, reports: DataFrame) -> None:
        """Add report rows with ``run_id, attempt, file_id``."""
        self._add(reports.select(*ATTEMPT, "file_id", *REPORT_COLUMNS), "reports")

    def add_people(self, people: DataFrame) -> None:
        """Add roster rows with ``run_id, attempt, file_id``."""
        self._add(people.select(*ATTEMPT, "file_id", *CANONICAL_COLUMNS), "people")

    def add_taken(self, taken: DataFrame) -> None:
        """List the workbooks that attempts took on: ``run_id, attempt, file_id``; a null ``file_id`` stands for none.

        Call this last. An attempt counts from here on.
        """
        self._add(taken.select(*ATTEMPT, "file_id").distinct(), "taken")

    def taken(self) -> DataFrame:
        """``run_id, attempt, file_id`` of each run's highest attempt."""
        rows = self._read("taken")
        last = rows.groupBy("run_id").agg(F.max("attempt").alias("attempt"))
        return rows.join(last, ATTEMPT, "left_semi")

    def reports(self) -> DataFrame:
        """Report rows of all runs by ascending ``run_id``, each run as its highest attempt left it."""
        counted = self.taken().select(*ATTEMPT).distinct()
        return self._read("reports").join(counted, ATTEMPT, "left_semi").select(*ATTEMPT, *REPORT_COLUMNS).orderBy("run_id")

    def current_roster(self) -> DataFrame:
        """Everyone whom the last run that took on their workbook still found there."""
        latest = self.taken().groupBy("file_id").agg(F.max(F.struct(*ATTEMPT)).alias("last")).select("file_id", "last.*")
        rows = self._read("people").join(latest, ["file_id", *ATTEMPT], "left_semi")
        return rows.select("file_id", "run_id", *CANONICAL_COLUMNS)


def past_batch(tables: RosterTables, versions: DataFrame, folder: str = DEFAULT_FOLDER) -> tuple[RosterBatch, DataFrame]:
    """One batch over workbooks as they were in several runs, and the ``version, run_id, attempt, file_id`` behind it.

    ``versions`` lists ``run_id, attempt, file_id``. Sheets, grid and numbers have a ``run_id``, too, and hold what
    each workbook held in that run. In the batch, ``file_id`` is the number of the version.
    """
    found = discover_workbooks(tables.files, folder)
    work = WorkFolder(versions.sparkSession)
    numbered = work.stage(
        versions.join(found, "file_id").withColumn("version", F.monotonically_increasing_id()), "versions"
    )
    keys = numbered.select("run_id", "file_id", "version")

    def in_version(rows: DataFrame) -> DataFrame:
        return rows.join(keys, ["run_id", "file_id"]).drop("run_id", "file_id").withColumnRenamed("version", "file_id")

    past = RosterTables(
        files=tables.files, sheets=in_version(tables.sheets), grid=work.stage(in_version(tables.grid), "grid"),
        numbers=in_version(tables.numbers),
    )
    workbooks = numbered.drop("run_id", "attempt", "file_id").withColumnRenamed("version", "file_id")
    return RosterBatch(past, folder, workbooks=workbooks), numbered.select("version", *ATTEMPT, "file_id")
