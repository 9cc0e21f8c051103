"""Exact top-k search by inner product over an impact-ordered index.

Vectors hold small integers. A posting segment is the list of places, over all dimensions, where one
integer (the impact) stands; segments are kept from the largest impact to the smallest. A block of queries
adds up whole segments, score at a time, and after each band of impacts bounds what the rest can still
add. It stops once few vectors can be among the best k, and scores exactly those anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.work import WorkFolder

INDEX_ROWS = 8192
QUERY_ROWS = 512


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``codes``, the vector in steps of ``1 / scale``, rounded down.

    Vectors that are null or hold a null, an infinity or no number are left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    codes = F.transform(x, lambda v: F.floor(v * scale).cast("long"))
    return vectors.where(F.col("embedding").isNotNull() & whole).select("vec_id", codes.alias("codes"))


def _matrix(codes: pa.Array, width: int = 0) -> np.ndarray:
    rows = codes.to_numpy(zero_copy_only=False)
    width = max([width, *(len(row) for row in rows)])
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def build_index(codes: DataFrame, k: int, blocks: int) -> DataFrame:
    """One row for each of ``blocks`` blocks of vectors, with its posting segments.

    ``cells`` lists the places (vector times width plus dimension) of all segments in turn, ``impacts``
    each segment's integer by falling size, and ``ends`` where it ends. Of vectors that are equal in
    every number only the ``k + 1`` with the smallest ids can be found, so only they are indexed.
    """
    rank = F.row_number().over(Window.partitionBy("codes").orderBy("vec_id"))
    useful = codes.withColumn("rank", rank).where(F.col("rank") <= k + 1).drop("rank")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("vec_id")
        matrix = _matrix(table.column("codes").combine_chunks())
        flat = matrix.ravel()
        places = np.flatnonzero(flat)
        values = flat[places]
        places = places[np.lexsort((values, -np.abs(values)))]
        values = flat[places]
        ends = np.append(np.flatnonzero(np.diff(values)) + 1, len(values)) if len(values) else np.zeros(0, int)
        yield pa.RecordBatch.from_pydict({
            "block": table.column("block")[:1].to_pylist(), "width": [matrix.shape[1]],
            "ids": [table.column("vec_id").to_numpy()], "impacts": [values[ends - 1]], "ends": [ends],
            "cells": [places.astype("<u4").tobytes()],
        }, schema=pa.schema([
            ("block", pa.int64()), ("width", pa.int64()), ("ids", pa.list_(pa.int64())),
            ("impacts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("cells", pa.binary()),
        ]))

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    return useful.withColumn("block", block).groupBy("block").applyInArrow(
        build, "block long, width long, ids array<long>, impacts array<long>, ends array<long>, cells binary"
    )


def search_block(index: dict, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query positions, vector ids and scores of each query's best ``k`` in one block."""
    ids = np.asarray(index["ids"], np.int64)
    width = max(index["width"], queries.shape[1])
    cells = np.frombuffer(index["cells"], "<u4").astype(np.int64)
    rows, dims = np.divmod(cells, max(1, index["width"]))
    impacts, ends = np.asarray(index["impacts"], np.int64), np.asarray(index["ends"], np.int64)
    values = np.repeat(impacts, np.diff(ends, prepend=0))
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    top = max(np.abs(queries).max(initial=0), np.abs(impacts).max(initial=0))
    real = np.float32 if float(top) ** 2 * width < 1 << 24 else np.float64  # either adds such integers exactly

    weights = queries.astype(real)
    norms = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    rest = np.bincount(rows, values.astype(np.float64) ** 2, len(ids))
    scores = np.zeros((len(queries), len(ids)), real)
    own = np.searchsorted(ids, query_ids)
    mine = np.flatnonzero((own < len(ids)) & (ids[np.minimum(own, len(ids) - 1)] == query_ids))
    count = min(k, len(ids))
    start = 0
    size = np.abs(impacts)
    while True:
        # A band is all segments whose impact is over half of the largest one left.
        if start < len(cells):
            segment = np.searchsorted(ends, start, "right")
            stop = int(ends[np.searchsorted(-size, -(size[segment] // 2)) - 1])
            band = np.zeros((len(ids), width), real)
            band[rows[start:stop], dims[start:stop]] = values[start:stop]
            scores += weights @ band.T
            rest -= np.bincount(rows[start:stop], values[start:stop].astype(np.float64) ** 2, len(ids))
            start = stop
        scores[mine, own[mine]] = -np.inf
        # By Cauchy-Schwarz, what is left of a vector adds or takes at most this much.
        slack = np.outer(norms, np.sqrt(np.maximum(rest, 0))).astype(real) * real(1.0001) if start < len(cells) else None
        low = scores if slack is None else scores - slack
        bar = np.partition(low, len(ids) - count, axis=1)[:, [len(ids) - count]]
        member = (scores if slack is None else scores + slack) >= bar
        member[mine, own[mine]] = False
        if start >= len(cells) or member.sum() <= 4 * count * len(queries):
            break
    q, v = np.nonzero(member)
    matrix = np.zeros((len(ids), width), np.int64)
    matrix[rows, dims] = values
    exact = np.empty(len(q), np.int64)
    for i in range(0, len(q), 1 << 16):
        exact[i : i + (1 << 16)] = (queries[q[i : i + (1 << 16)]] * matrix[v[i : i + (1 << 16)]]).sum(axis=1)
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], ids[v[place < k]], exact[place < k]


def top_k(codes: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best vectors for each query by inner product: ``query_id, rank, vec_id, score``.

    Both frames have ``vec_id`` and ``codes``. A query doesn't find the row with its own id. Equal scores
    go by the smaller id; shorter vectors count as filled up with zeros. If there are fewer than ``k``
    vectors, all are returned.
    """
    blocks = -(-codes.count() // INDEX_ROWS) or 1
    parts = -(-queries.count() // QUERY_ROWS) or 1
    index = WorkFolder(codes.sparkSession).stage(build_index(codes, k, blocks), "index")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("vec_id")
        yield pa.RecordBatch.from_pydict({
            "part": table.column("part")[:1].to_pylist(), "query_ids": [table.column("vec_id").to_pylist()],
            "queries": [table.column("codes").to_pylist()],
        }, schema=pa.schema([
            ("part", pa.int64()), ("query_ids", pa.list_(pa.int64())), ("queries", pa.list_(pa.list_(pa.int64()))),
        ]))

    packed = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).groupBy("part").applyInArrow(
        pack, "part long, query_ids array<long>, queries array<array<long>>"
    )
    # Every block of queries meets every block of the index.
    asked = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    pairs = asked.repartition(blocks, "block").join(index.repartition(blocks, "block"), "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                known = {name: row[name].values.to_numpy() for name in ("ids", "impacts", "ends")}
                known |= {"width": row["width"].as_py(), "cells": row["cells"].as_py()}
                query_ids = row["query_ids"].values.to_numpy()
                q, vec, score = search_block(known, _matrix(row["queries"].values), query_ids, k)
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[q], "vec_id": vec, "score": score})

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(vectors: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The best ``k`` of all vectors for each vector whose id is divisible by ``every``."""
    codes = WorkFolder(vectors.sparkSession).stage(quantised(vectors), "codes")
    return top_k(codes, codes.where(F.col("vec_id") % every == 0), k)
