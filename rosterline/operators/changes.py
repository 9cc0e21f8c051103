"""Who joined, left or changed status in a workbook from one run to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.rules import STATUS_RANK

KEYS = ["email", "srt_id", "contributor_project_id"]
STATUSES = [status for status, _ in STATUS_RANK]


def roster_changes(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Compare each version of a workbook with the one before it.

    ``versions`` has ``version, file_id, run_id``. ``rows`` are identified people by ``version``, before copies of a
    person are merged; a person counts with the best status on any of their rows. People are told apart by the first
    of ``KEYS`` that has a value in both versions or, if one of them has no rows, in the other. Without such a key, and
    for a workbook's first version, there is nothing to compare. Unchanged people give no row.
    """
    filled = rows.groupBy("version").agg(*[(F.count(key) > 0).alias(key) for key in KEYS])
    in_turn = Window.partitionBy("file_id").orderBy("run_id")
    known = F.when(F.col("email").isNotNull(), F.struct(*KEYS))
    pairs = versions.join(filled, "version", "left").select(
        "file_id", "run_id", "version", known.alias("known"), F.lag("run_id").over(in_turn).alias("previous_run_id"),
        F.lag("version").over(in_turn).alias("old_version"), F.lag(known).over(in_turn).alias("old_known"),
    ).where("old_version is not null")
    now, before = F.coalesce("known", "old_known"), F.coalesce("old_known", "known")
    key = F.coalesce(*[F.when(now[name] & before[name], F.lit(name)) for name in KEYS])
    sides = F.explode(F.array(
        F.struct(F.col("version"), F.lit(True).alias("newer")), F.struct(F.col("old_version").alias("version"), F.lit(False).alias("newer"))
    ))
    asked = pairs.select("file_id", "run_id", "previous_run_id", key.alias("key_column"), sides.alias("side"))
    asked = asked.where("key_column is not null").select("*", "side.*").drop("side")

    rank = F.array_position(F.array(*map(F.lit, STATUSES)), F.col("active_status"))
    status = F.struct(rank.alias("rank"), F.col("active_status").alias("name"))
    person = F.coalesce(*[F.when(F.col("key_column") == name, F.col(name)) for name in KEYS])
    people = rows.select("version", *KEYS, status.alias("status")).join(asked, "version").withColumn("person", person)
    both = people.where("person is not null").groupBy("file_id", "run_id", "previous_run_id", "key_column", "person").agg(
        F.min(F.when(~F.col("newer"), F.col("status"))).alias("old"), F.min(F.when(F.col("newer"), F.col("status"))).alias("new")
    )
    change = F.when(F.col("old").isNull(), "joined").when(F.col("new").isNull(), "left").otherwise("status")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "file_id", "run_id", "previous_run_id", "key_column", "person", change.alias("change"),
        F.col("old.name").alias("old_status"), F.col("new.name").alias("new_status"),
    )
