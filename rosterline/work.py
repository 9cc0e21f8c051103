"""The shared work folder: intermediate tables that cut lineage and survive lost executors."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Folder that the driver and all executors share.

    It is ``spark.checkpoint.dir`` (or the checkpoint folder set on the context); a session
    without one uses its warehouse, which Spark requires to be shared as well.
    """
    conf = spark.sparkContext.getConf()
    return (
        conf.get("spark.checkpoint.dir")
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for what is run or listed inside the block; the session's own ones come back after it."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_tasks(spark: SparkSession, size: str = "16m"):
    """Run what is written inside the block in tasks of about ``size``, however large the tables are.

    Rows are packed tightly when stored or moved, so a task of the usual size would unpack to more than its memory
    holds, and spill. Spark joins small shuffle partitions but doesn't divide large ones, so it starts with many.
    """
    partitions = max(1000, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return settings(spark, {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
    })


def quick_listing(spark: SparkSession):
    """List many folders with a few tasks per core. Spark else starts a task for every folder, up to 10,000."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    return settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(tasks)})


class WorkFolder:
    """A new folder for one job's intermediate tables; ``release`` deletes it with its content.

    The folder has a fresh name under the shared root, so nothing else can lie in it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{shared_root(spark).rstrip('/')}/rosterline-work-{uuid.uuid4().hex}"
        self._count = 0

    def new_path(self, name: str) -> str:
        self._count += 1
        return f"{self.path}/{self._count:03d}-{name}"

    def stage(self, frame: DataFrame, name: str) -> DataFrame:
        """Write the rows once as Parquet and return the table read back."""
        path = self.new_path(name)
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def release(self) -> None:
        """Delete the folder; frames read from it can no longer be used."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
