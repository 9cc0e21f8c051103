"""Quality scores from compression: text resembles the texts whose dictionary compresses it best.

Two zstandard dictionaries are built, one from good and one from bad labelled texts. A text is compressed
with each; the difference of the sizes, relative to the text's own size, becomes a probability by a
logistic curve fitted on labelled texts that no dictionary holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.common import slices
from rosterline.work import WorkFolder

#: A text is compressed in pieces of so many bytes, each with the dictionary anew.
PIECE = 1024
#: A long text gives a dictionary pieces of about so many bytes.
SAMPLE = 128


@dataclass
class Model:
    good: bytes
    bad: bytes
    slope: float = 0.0
    level: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=3)
            made.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False))
        return made


def size_difference(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> float:
    """Bytes that the good dictionary saves over the bad one, as a share of the text; 0 if it is empty."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return 0.0
    good, bad = (
        sum(len(c.compress(data[i : i + PIECE])) for i in range(0, len(data), PIECE)) for c in compressors
    )
    return (bad - good) / len(data)


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve that fits labels ``y`` best; a small penalty keeps it finite."""
    middle, width = x.mean(), x.std() or 1.0
    design = np.stack([(x - middle) / width, np.ones_like(x)], axis=1)
    penalty = np.array([1.0, 0.01])

    def loss(weights: np.ndarray) -> float:
        z = design @ weights
        return float(np.logaddexp(0, z).sum() - y @ z + penalty @ weights**2 / 2)

    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (y - p) - penalty * weights)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0] / width), float(weights[1] - weights[0] * middle / width)


def sample(text: bytes, size: int) -> bytes:
    """``size`` bytes of a text in pieces: one from each of equal parts of it, at a place chosen by a hash."""
    if len(text) <= size:
        return text
    count, seed, pieces = -(-size // SAMPLE), xxhash.xxh3_64_digest(text), []
    for i in range(count):
        width = size * (i + 1) // count - size * i // count
        start, stop = len(text) * i // count, len(text) * (i + 1) // count
        start += xxhash.xxh3_64_intdigest(seed, i) % max(1, stop - start - width + 1)
        pieces.append(text[start : start + width])
    return b"".join(pieces)


def share(sizes: list[int], size: int) -> int:
    """Bytes that each text may give so that all give ``size`` at most: short ones all they have, longer ones equally much."""
    left = size
    for i, length in enumerate(sorted(sizes)):
        if length > left // (len(sizes) - i):
            return left // (len(sizes) - i)
        left -= length
    return size


def train(docs: DataFrame, labels: DataFrame, docs_per_label: int = 2000, dictionary_bytes: int = 500_000) -> Model:
    """Build both dictionaries and the curve from about ``docs_per_label`` texts of each quality.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1), ``docs`` the texts. Half of the texts fill the
    dictionaries, up to ``dictionary_bytes`` each and with a part of every text; the others fit the curve. Texts are
    cut and compressed where they lie: only dictionaries and numbers come together.
    """
    usable = labels.where("quality in (0, 1)").select("doc_id", "quality")
    sizes = {row.quality: row["count"] for row in usable.groupBy("quality").count().collect()}
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    limit = F.when(F.col("quality") == 1, 1_000_003 * min(1.0, docs_per_label / sizes.get(1, 1))).otherwise(
        1_000_003 * min(1.0, docs_per_label / sizes.get(0, 1))
    )
    # About docs_per_label ids of each quality, whatever the size of the tables, so they go to the texts.
    picked = F.broadcast(usable.where(spot < limit).withColumn("spot", spot))
    work = WorkFolder(docs.sparkSession)
    texts = work.stage(docs.select("doc_id", "text").where("length(text) > 0").join(picked, "doc_id"), "texts")
    listed = texts.select("spot", "doc_id", "quality", F.octet_length("text").alias("size")).distinct().orderBy("spot", "doc_id", "size").collect()
    turns = {quality: [row for row in listed if row.quality == quality] for quality in (1, 0)}
    filling = {quality: [row.size + 1 for row in rows[::2]] for quality, rows in turns.items()}
    # A longer dictionary compresses any text better, so both get the same size.
    size = max(8, min(dictionary_bytes, *map(sum, filling.values())))
    shares = {row.doc_id: share(filling[quality], size) for quality, rows in turns.items() for row in rows[::2]}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [row for row in batch.to_pylist() if row["doc_id"] in shares]
            parts = [sample(row["text"].encode("utf-8", "replace") + b"\n", shares[row["doc_id"]]) for row in rows]
            yield pa.RecordBatch.from_pydict({"quality": pa.array([row["quality"] for row in rows], pa.int32()), "spot": pa.array([row["spot"] for row in rows], pa.int64()), "part": pa.array(parts, pa.binary())})

    numbered = texts.withColumns({"quality": F.col("quality").cast("int"), "spot": F.col("spot").cast("long")})
    parts = numbered.mapInArrow(cut, "quality int, spot long, part binary").distinct().orderBy("spot", "part").collect()
    model = Model(*(b"".join(bytes(row.part) for row in parts if row.quality == quality).rjust(size, b"\n") for quality in (1, 0)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in slices(batches):
            rows = [row for row in batch.to_pylist() if row["doc_id"] not in shares]
            differences = [size_difference(row["text"], compressors) for row in rows]
            yield pa.RecordBatch.from_pydict({"quality": pa.array([row["quality"] for row in rows], pa.int32()), "x": pa.array(differences, pa.float64())})

    rest = numbered.mapInArrow(compare, "quality int, x double").orderBy("quality", "x").collect()
    work.release()
    if rest:
        x, y = np.array([row.x for row in rest]), np.array([row.quality for row in rest], float)
        model.slope, model.level = fit_curve(x, y)
        # The pick holds more of the rarer label than the tables do, so the score goes back to their proportions.
        if 0 < y.sum() < len(y):
            model.level += float(np.log(sizes[1] / sizes[0]) - np.log(y.sum() / (len(y) - y.sum())))
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability that a text is good, to ``docs``, replacing a column of this name.

    Null and empty texts get the score of a text that both dictionaries compress alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        compressors = known.compressors()
        for batch in slices(batches):
            x = np.array([size_difference(text, compressors) for text in batch.column("text").to_pylist()])
            p = 1 / (1 + np.exp(-np.clip(known.slope * x + known.level, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)


def is_held_out() -> Column:
    """Rows kept out of training, so that they can measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled rows that are not held out and score every row by its text alone."""
    scored = score(docs.select("doc_id", "text"), train(docs, labels.where(~is_held_out())))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
