"""Quality rules for texts that repeat themselves.

The words of each text are put into a suffix array. Neighbours in it share the longest prefixes, and these
are the maximal repeated passages: no wording repeats for longer at their place. The union of their spans
says how much of a text is repeated, and the longest one whether a whole part of it comes twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.common import slices

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
#: Texts are taken together until they have so many words; a longer text is worked through alone.
BATCH_WORDS = 1 << 19
NUMBERS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; each turn doubles the sorted length of those still tied."""
    order = np.argsort(codes)
    rank = np.empty(len(codes), np.int64)
    tied, key, length = np.arange(len(codes)), codes[order], 0
    while len(tied):
        new = np.append(True, key[1:] != key[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~(new & np.append(new[1:], True))]
        length = max(1, 2 * length)
        starts = order[tied]
        after = np.where(starts + length < len(codes), rank[np.minimum(starts + length, len(codes) - 1)] + 1, 0)
        key = rank[starts] * (len(codes) + 1) + after
        by = np.argsort(key)
        order[tied], key = starts[by], key[by]
    return order


def shared_before(codes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each start, how many codes its suffix shares with the one before it in ``order``.

    Where the codes before both suffixes are equal, the number is one less than that of the start before.
    Only the other places are compared code by code, which is little work even if everything repeats.
    """
    size = len(codes)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    here = np.arange(size)
    follows = (here > 0) & (before > 0) & (codes[here - 1] == codes[np.maximum(before - 1, 0)])
    left = np.flatnonzero(~follows & (before >= 0))
    shared = np.zeros(size, np.int64)
    step = 1
    while len(left):
        a, b = (start[left, None] + shared[left, None] + np.arange(step) for start in (here, before))
        equal = (a < size) & (b < size) & (codes[np.minimum(a, size - 1)] == codes[np.minimum(b, size - 1)])
        run = np.where(equal.all(axis=1), step, equal.argmin(axis=1))
        shared[left] += run
        left = left[run == step]
        step = min(2 * step, 64)
    last = np.maximum.accumulate(np.where(follows, 0, here))
    return np.where(follows, shared[last] - (here - last), shared)


def repeat_lengths(codes: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest passage from there that also starts at another place."""
    order = suffix_array(codes)
    lengths = shared_before(codes, order)
    longest = lengths.copy()
    longest[order[:-1]] = np.maximum(lengths[order[:-1]], lengths[order[1:]])
    return longest


def measure(texts: list[str], least: int) -> list[tuple]:
    """The measures of each text, without its id, in the order of ``NUMBERS`` and with ``repeats``; repeats of ``least`` words or more count."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    words = [text.encode("utf-8", "replace").split() for text in texts]  # bytes split at ASCII white space only
    sizes = np.array([len(found) for found in words])
    codes = np.fromiter((numbers[word] for found in words for word in found), np.int64, int(sizes.sum()))
    # Words of different texts get different codes, so that no passage is found in two texts.
    lengths = repeat_lengths(codes + np.repeat(np.arange(len(texts)), sizes) * len(numbers))
    lengths[lengths < least] = 0
    reach = np.maximum.accumulate(np.arange(len(codes)) + lengths)
    inside = reach > np.arange(len(codes))
    out, end = [], 0
    for text, size in zip(texts, sizes.tolist(), strict=True):
        start, end = end, end + size
        edges = np.flatnonzero(np.diff(inside[start:end], prepend=False, append=False)).reshape(-1, 2)
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        out.append((
            size, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            int(inside[start:end].sum()), int(lengths[start:end].max(initial=0)),
            [{"start": a, "end": b} for a, b in edges.tolist()],
        ))
    return out


def repetition(docs: DataFrame, least: int = 8) -> DataFrame:
    """How much each text repeats itself, with the places of its repeated passages.

    ``repeats`` are spans of word numbers from 0, ends left out, and ``longest_repeat`` is the longest
    passage that comes twice; passages of fewer than ``least`` words don't count. Null texts have no words.
    Each row is judged by itself, so repeated rows give repeated results, and no other column is read.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([*((name, pa.int64()) for name in NUMBERS), ("repeats", spans)])

    def rows(ids: list, texts: list[str]) -> pa.RecordBatch:
        columns = [ids, *zip(*measure(texts, least), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                text = text or ""
                if texts and size + len(text) > 6 * BATCH_WORDS:
                    yield rows(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
        if texts:
            yield rows(ids, texts)

    return docs.select("doc_id", "text").mapInArrow(
        run, ", ".join(f"{name} long" for name in NUMBERS) + ", repeats array<struct<start: long, end: long>>"
    )


def judged(
    docs: DataFrame, least_words: int = 20, most_repeated: int = 30, long_repeat: int = 50, long_share: int = 10
) -> DataFrame:
    """All rows of ``repetition`` with ``base_failed`` and ``kept``.

    Texts of fewer than ``least_words`` words, or with over ``most_repeated`` percent of their words in repeated
    passages, fail at once. Of the others, those go whose longest repeat has over ``long_repeat`` words and
    over ``long_share`` percent of the text: such a text holds one of its parts twice.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    twice = (F.col("longest_repeat") > long_repeat) & (100 * F.col("longest_repeat") > long_share * F.col("n_words"))
    return repetition(docs).withColumns({"base_failed": failed, "kept": ~failed & ~twice})
