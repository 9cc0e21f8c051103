"""Language identification of whole texts, mixed-language texts included.

Ranges of code points give the script of each word and so the languages that can hold it. Each word is
scored for those languages by its letter trigrams, and a Viterbi search with a penalty for switching
labels every word. A text's language is the one with the most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.common import slices

UNKNOWN = "und"
BUCKETS = 1 << 17
#: First code point of each script's range and the script; letters elsewhere are "other".
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "other"), (0x0750, "arabic"), (0x0780, "other"), (0x0900, "devanagari"),
    (0x0980, "bengali"), (0x0A00, "other"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "other"),
    (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x2C60, "latin"), (0x2C80, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x30000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@cache
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            small = char.lower()
            table[code] = ord(small) if len(small) == 1 else code
    return table


@dataclass
class Words:
    """The words of one text: bounds in characters, script numbers and trigram buckets of each letter."""

    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    buckets: np.ndarray
    first: np.ndarray


def split_words(text: str | None) -> Words:
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    letters = np.concatenate([[0], letter_table()[codes], [0]]).astype(np.uint32)
    is_letter = letters > 0
    edges = np.flatnonzero(np.diff(is_letter))
    start, end = edges[::2], edges[1::2]
    mixed = letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA6B) ^ letters[2:] * np.uint32(0xC2B2AE35)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    bounds = np.array([first for first, _ in SCRIPTS])
    number = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
    script = number[np.searchsorted(bounds, letters[start + 1], "right") - 1]
    kept = is_letter[1:-1]
    sizes = end - start
    return Words(start, end, script, (mixed >> np.uint32(15))[kept] % BUCKETS, np.cumsum(sizes) - sizes)


@dataclass
class Model:
    """Log-probability of each trigram bucket, and which scripts each language is written in."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray
    switch: float

    def word_scores(self, words: Words) -> np.ndarray:
        scores = np.add.reduceat(self.scores[words.buckets], words.first, axis=0)
        allowed = self.uses[words.script]
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, scores.min(axis=1, keepdims=True) - 50)

    def label_words(self, words: Words) -> np.ndarray:
        """The best sequence of languages, one number for each word."""
        scores = self.word_scores(words)
        best = int(scores.sum(axis=0).argmax())
        # A path with other languages has at least one switch for every two runs of words in them. So it
        # pays only if some run gains more than half of what a switch costs.
        gain = np.cumsum(scores - scores[:, [best]], axis=0)
        low = np.minimum.accumulate(np.vstack([np.zeros((1, gain.shape[1])), gain[:-1]]), axis=0)
        if (gain - low).max() <= self.switch / 2:
            return np.full(len(scores), best)
        return viterbi(scores, self.switch)

    def predict(self, text: str | None) -> tuple[str, float, list[dict]]:
        words = split_words(text)
        if not len(words.start):
            return UNKNOWN, 0.0, []
        labels = self.label_words(words)
        letters = np.bincount(labels, words.end - words.start, len(self.languages))
        best = int(letters.argmax())
        cuts = np.flatnonzero(np.diff(labels)) + 1
        spans = [
            {"start": int(words.start[a]), "end": int(words.end[b - 1]), "lang": self.languages[labels[a]]}
            for a, b in zip([0, *cuts], [*cuts, len(labels)], strict=True)
        ]
        return self.languages[best], float(letters[best] / letters.sum()), spans


def viterbi(scores: np.ndarray, switch: float) -> np.ndarray:
    """The path with the highest sum of scores less ``switch`` for each change of label."""
    total = scores[0].copy()
    came = np.zeros(scores.shape, np.int32)
    own = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = int(total.argmax())
        jump = total[top] - switch
        came[i] = np.where(total >= jump, own, top)
        total = np.maximum(total, jump) + scores[i]
    path = np.empty(len(scores), np.int64)
    path[-1] = total.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = came[i, path[i]]
    return path


def train(labelled: DataFrame, docs_per_language: int = 3000, switch: float = 12.0) -> Model:
    """Count trigrams of about ``docs_per_language`` texts for each value of ``lang``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a null text or language are left out.
    The texts are picked by a hash of their id, so the same rows give the same model.
    """
    usable = labelled.where("lang is not null and text is not null")
    sizes = {row.lang: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPT_NAMES), 0), bool), switch)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_language / n))])
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * share[F.col("lang")])

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, scripts = np.zeros(BUCKETS, np.int64), np.zeros(len(SCRIPT_NAMES), np.int64)
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                words = split_words(text)
                counts += np.bincount(words.buckets, minlength=BUCKETS)
                scripts += np.bincount(words.script, minlength=len(SCRIPT_NAMES))
        yield pa.RecordBatch.from_pydict({
            "lang": [key[0].as_py()], "counts": [counts.astype("<i8").tobytes()], "scripts": [scripts.tolist()],
        })

    rows = (
        picked.select("lang", "text").groupBy("lang")
        .applyInArrow(count, "lang string, counts binary, scripts array<bigint>").collect()
    )
    rows.sort(key=lambda row: row.lang)
    counts = np.stack([np.frombuffer(row.counts, "<i8") for row in rows], axis=1)
    scripts = np.array([row.scripts for row in rows]).T
    smooth = 0.5
    scores = np.log((counts + smooth) / (counts.sum(axis=0) + smooth * max(1, (counts.sum(axis=1) > 0).sum())))
    return Model(
        [row.lang for row in rows], scores.astype(np.float32), scripts > 0.01 * scripts.sum(axis=0), switch
    )


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to ``docs``, replacing columns of these names.

    The score is the share of letters in the predicted language. A text that is null or has no letter
    gets ``und``, a score of 0 and no spans, and so does every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score", "lang_spans")
    kind = "struct<lang_pred:string,score:double,lang_spans:array<struct<start:bigint,end:bigint,lang:string>>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            found = [
                known.predict(text) if known.languages else (UNKNOWN, 0.0, [])
                for text in batch.column("text").to_pylist()
            ]
            langs, scores, spans = zip(*found, strict=True) if found else ([], [], [])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, span)],
                names=[*batch.schema.names, "lang_pred", "score", "lang_spans"],
            )

    added = docs.sparkSession.createDataFrame([], f"_ {kind}").select("_.*").schema
    return docs.mapInArrow(run, type(docs.schema)([*docs.schema.fields, *added.fields]))


def is_held_out() -> Column:
    """Rows kept out of training, so that they can measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def language_labels(docs: DataFrame) -> DataFrame:
    """Train on the rows that are not held out and label every row by its text alone."""
    model = train(docs.where(F.coalesce(~is_held_out(), F.lit(True))))
    labelled = identify(docs.select("doc_id", "text"), model)
    return labelled.select(
        "doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told; a missing ``lang`` is filled with the one found."""
    model = train(docs.where(F.coalesce(~is_held_out(), F.lit(True))))
    # The other columns are wrapped, as some may have names that ``identify`` replaces. The text is sent only once.
    rest = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("__row")
    found = identify(docs.select("text", rest), model).where(F.col("lang_pred") != UNKNOWN)
    kept = found.select("text", "__row.*", F.col("lang_pred").alias("__found"))
    return kept.withColumn("lang", F.coalesce("lang", "__found")).select(*[F.col(f"`{name}`") for name in docs.columns])
