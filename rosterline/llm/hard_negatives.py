"""Hard negatives: rows of other labels that score nearly as high for an anchor as rows of its own label.

Scores are exact inner products of whole numbers, found by the method of the Four Russians. For every eight
dimensions, a table holds an anchor's sum over each of their 256 subsets. A candidate's numbers are kept as bit
planes, packed to one byte for eight dimensions. Each byte looks up its sum, and the planes' sums are shifted
and added to the whole score, without a multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.work import WorkFolder

BLOCK_ROWS = 8192
PART_ANCHORS = 128


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, codes``: vectors in steps of ``1 / scale``, rounded down, one row for each id.

    Rows are left out if label or vector is null, or if a component is null or not finite. Of several rows with
    one id, that with the smallest label and then the smallest vector stays.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    codes = F.transform(x, lambda v: F.floor(v * scale).cast("long"))
    used = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & whole)
    row = F.struct(F.col("label").cast("long").alias("label"), codes.alias("codes"))
    return used.groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")


def matrix(codes: pa.Array) -> np.ndarray:
    """One row for each vector, filled up with zeros to a multiple of eight dimensions."""
    rows = codes.to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), -(-max(map(len, rows), default=0) // 8) * 8), np.int64)
    for row, numbers in zip(out, rows, strict=True):
        row[: len(numbers)] = numbers
    return out


def bit_planes(codes: np.ndarray) -> np.ndarray:
    """Planes x rows x groups of eight dimensions, from the lowest bit to the sign."""
    count = int(np.abs(codes).max(initial=0)).bit_length() + 1
    bits = codes >> np.arange(count)[:, None, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Groups x 256 x anchors: each anchor's sum over the dimensions whose bits are set."""
    groups = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, [bit]]
    return sums


def scores(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Candidates x anchors: exact inner products, if they fit into 64 bits."""
    most = int(np.abs(anchors).sum(axis=1).max(initial=0)) << len(planes)
    sums = subset_sums(anchors.astype(np.int32 if most < 1 << 31 else np.int64))
    total = np.zeros((planes.shape[1], len(anchors)), sums.dtype)
    for number, plane in enumerate(planes[::-1]):
        total <<= 1
        for group in range(min(planes.shape[2], len(sums))):
            found = sums[group][plane[:, group]]
            if number:
                total += found
            else:  # the sign's plane counts against the others
                total -= found
    return total


def build_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """One row for each block of candidates, in order of their ids, with packed bit planes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("vec_id")
        planes = bit_planes(matrix(table.column("codes").combine_chunks()))
        yield pa.RecordBatch.from_pydict({
            "block": table.column("block")[:1].to_pylist(), "ids": [table.column("vec_id").to_numpy()],
            "labels": [table.column("label").to_numpy()], "count": [len(planes)], "planes": [planes.tobytes()],
        })

    numbered = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return numbered.groupBy("block").applyInArrow(
        build, "block long, ids array<long>, labels array<long>, count long, planes binary"
    )


def search(blocks: DataFrame, n_blocks: int, anchors: DataFrame, parts: int, pick, schema: str) -> DataFrame:
    """Score every anchor against every block, and return the rows that ``pick`` makes of each anchor's scores.

    ``pick(anchor, ids, same, scores)`` gets candidates from the highest score to the lowest, equal ones by id,
    without the anchor itself; ``same`` says which have the anchor's label. It yields tuples for ``schema``.
    """
    names = [field.split()[0] for field in schema.split(", ")]
    part = F.pmod(F.xxhash64("anchor_id"), F.lit(parts))
    packed = anchors.groupBy(part.alias("part")).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    asked = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<long>")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels = (batch.column(name)[i].values.to_numpy() for name in ("ids", "labels"))
                planes = np.frombuffer(batch.column("planes")[i].as_buffer(), np.uint8)
                planes = planes.reshape(batch.column("count")[i].as_py(), len(ids), -1)
                asking = batch.column("anchors")[i].values
                found = scores(planes, matrix(asking.field("codes"))).T.astype(np.int64)
                order = np.argsort(-found, axis=1, kind="stable")
                out = []
                for j, anchor in enumerate(asking.to_pylist()):
                    by = order[j][ids[order[j]] != anchor["anchor_id"]]
                    out += pick(anchor, ids[by], labels[by] == anchor["label"], found[j][by])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * len(names), names)

    met = asked.repartition(n_blocks, "block").join(blocks.repartition(n_blocks, "block"), "block")
    return met.select("ids", "labels", "count", "planes", "anchors").mapInArrow(run, schema)


def ranked(found: DataFrame, keys: list[str], vec_id: str, score: str, most: int) -> DataFrame:
    """Number the rows of each key by falling score, then by id, and keep the first ``most``."""
    best = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine(
    vectors: DataFrame, every: int = 100, scale: int = 256, positives: int = 5, negatives: int = 10,
    low: int = 30, high: int = 90,
) -> DataFrame:
    """Hard negatives for the anchors, which are the rows whose ``vec_id`` is divisible by ``every``.

    An anchor's positives are its best ``positives`` other rows with its label. For each of them come the best
    ``negatives`` rows of other labels that score at least ``low`` and at most ``high`` percent of it:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Equal scores go by the smaller
    id. If there are fewer rows, all are returned; an anchor alone with its label, or with no row in that
    range, gives none. Shorter vectors count as filled up with zeros.
    """
    work = WorkFolder(vectors.sparkSession)
    rows = work.stage(whole_numbers(vectors, scale), "vectors")
    anchors = rows.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "anchor_id")
    n_blocks = -(-rows.count() // BLOCK_ROWS) or 1
    parts = -(-anchors.count() // PART_ANCHORS) or 1
    blocks = work.stage(build_blocks(rows, n_blocks), "blocks")

    def nearest(anchor: dict, ids: np.ndarray, same: np.ndarray, found: np.ndarray) -> list[tuple]:
        best = np.flatnonzero(same)[:positives]
        return [(anchor["anchor_id"], *row) for row in zip(ids[best].tolist(), found[best].tolist(), strict=True)]

    def between(anchor: dict, ids: np.ndarray, same: np.ndarray, found: np.ndarray) -> list[tuple]:
        ids, found = ids[~same], found[~same]
        out = []
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            start = np.searchsorted(-found, -(high * score // 100))
            for vec_id, other in zip(ids[start : start + negatives].tolist(), found[start : start + negatives].tolist(), strict=True):
                if 100 * other >= low * score:
                    out.append((anchor["anchor_id"], positive["positive_id"], vec_id, score, other))
        return out

    near = search(blocks, n_blocks, anchors, parts, nearest, "anchor_id long, positive_id long, positive_score long")
    near = ranked(near, ["anchor_id"], "positive_id", "positive_score", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    asking = work.stage(anchors.join(near, "anchor_id"), "anchors")
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = search(blocks, n_blocks, asking, parts, between, schema)
    return ranked(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
