"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells; a row's key and text decide its cell. Every shard owns many points
on the ring, and a cell goes to the next point clockwise whose shard still has room. No shard can take
much more than its part, and a shard that is added or removed moves few cells.
"""

from __future__ import annotations

from bisect import bisect_left

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.common import running_start
from rosterline.work import WorkFolder


def assign_cells(
    loads: dict[int, int], shards: int, cells: int, points: int = 256, slack: float = 0.002
) -> dict[int, int]:
    """The shard of every cell in ``loads``, which maps cells to their bytes.

    Cells are placed in a fixed order, heavy ones first, each at the first point clockwise whose shard
    stays within the mean load and ``slack``; if none has such room, at the least loaded shard.
    """
    ring = sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{point}") % cells, shard) for shard in range(shards) for point in range(points)
    )
    spots = [spot for spot, _ in ring]
    room = (1 + slack) * sum(loads.values()) / shards
    filled = [0] * shards
    placed = {}
    for cell in sorted(loads, key=lambda c: (-loads[c].bit_length(), xxhash.xxh64_intdigest(str(c)))):
        first, size = bisect_left(spots, cell), loads[cell]
        for step in range(len(ring)):
            shard = ring[(first + step) % len(ring)][1]
            if filled[shard] + size <= room:
                break
        else:
            shard = min(range(shards), key=lambda s: (filled[s], s))
        filled[shard] += size
        placed[cell] = shard
    return placed


def shard_rows(rows: DataFrame, shards: int, size: str = "size", cells: int = 1 << 16, slack: float = 0.002) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, to rows with ``doc_id`` and ``text_hash``.

    ``size`` names the column that is to be balanced (a positive integer). Rows equal in both keys go to
    the same shard. What reaches the driver is one sum for each of ``cells`` cells at most.
    """
    rows = rows.drop("shard", "slot").withColumn(
        "__cell", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(cells)).cast("int")
    )
    rows = WorkFolder(rows.sparkSession).stage(rows, "ring-cells")
    loads = {row["__cell"]: row.load for row in rows.groupBy("__cell").agg(F.sum(size).alias("load")).collect()}
    placed = assign_cells(loads, shards, cells, slack=slack)
    table = rows.sparkSession.createDataFrame(list(placed.items()), "__cell int, shard int")
    placed_rows = rows.join(F.broadcast(table), "__cell").withColumn("__one", F.lit(1).cast("long"))
    order = ["doc_id", "text_hash"]
    return running_start(placed_rows, ["shard"], "__cell", order, "__one", "slot").drop("__cell", "__one")


def document_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with shards of nearly equal bytes.

    A document counts as the UTF-8 bytes of its text and one more; a null text has none.
    """
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.encode("text", "UTF-8")), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    return shard_rows(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write the documents as one folder per shard, ``shard=0`` and so on."""
    keys = document_shards(docs, shards).select("doc_id", "text_crc32", "shard")
    crc = F.coalesce(F.crc32(F.encode("text", "UTF-8")), F.lit(0)).cast("long")
    rows = docs.drop("shard").withColumn("__crc", crc)
    same = (F.col("d.doc_id").eqNullSafe(F.col("k.doc_id"))) & (F.col("__crc") == F.col("k.text_crc32"))
    joined = rows.alias("d").join(keys.distinct().alias("k"), same).select("d.*", "k.shard").drop("__crc")
    joined.write.partitionBy("shard").parquet(path)
