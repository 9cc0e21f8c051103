"""Benchmark decontamination: find the passages of test items that occur in documents.

One Aho-Corasick automaton holds every window of consecutive words of every test item. Each distinct
word of the items becomes one character, any other word of a document becomes a character that no
window holds; a text is thus scanned once, word by word, whatever the length of its words. Matches are
mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.llm.common import slices
from rosterline.work import WorkFolder

#: Lower-cases A to Z and turns every other ASCII character that is no letter or digit into a space.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
#: Stands for every word that no test item has.
OTHER = "\0"

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    ]))),
])


def normal_words(text: str | None) -> list[bytes]:
    """Words of a text: lower-case letters, digits and all characters beyond ASCII, in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


class Scanner:
    """The automaton over all windows of ``window`` words; shorter items are one window each."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int):
        windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = normal_words(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                windows[tuple(words[i : i + window])].add(item)
        self.letters: dict[bytes, str] = {}
        self.automaton = ahocorasick.Automaton()
        for words, owners in windows.items():
            for word in words:
                if word not in self.letters:
                    code = len(self.letters) + 1
                    self.letters[word] = chr(code if code < 0xD800 else code + 0x800)
            self.automaton.add_word("".join(map(self.letters.__getitem__, words)), (len(words), sorted(owners)))
        if windows:
            self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, set[int], set[str]]:
        """Number of words, positions of words inside a window, and the items whose windows occur."""
        words = normal_words(text)
        hits: set[int] = set()
        items: set[str] = set()
        if self.letters:
            letter = self.letters.get
            line = "".join([letter(word, OTHER) for word in words])
            for last, (length, owners) in self.automaton.iter(line):
                hits.update(range(last - length + 1, last + 1))
                items.update(owners)
        return len(words), hits, items


def spans_of(text: str, hits: list[int]) -> list[dict[str, int]]:
    """Character offsets in the text of each run of neighbouring hit words."""
    data = text.encode("utf-8", "replace")
    places = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(FOLD))]
    runs: list[list[int]] = []
    for i in hits:
        if runs and i == runs[-1][1] + 1:
            runs[-1][1] = i
        else:
            runs.append([i, i])
    return [
        {"start": len(data[: places[a][0]].decode("utf-8")), "end": len(data[: places[b][1]].decode("utf-8"))}
        for a, b in runs
    ]


def find_test_items(
    docs: DataFrame, items: DataFrame, window: int = 13, automaton_bytes: int = 32 << 20
) -> DataFrame:
    """Every row of ``docs`` with ``__found``: words, hit word positions, items and character spans.

    ``docs`` has a column ``text`` and any others; ``items`` has ``item_id`` and ``text``.
    A null text has no words. Items without words or without an id match nothing; rows that repeat an
    id count as one item. Items of up to ``automaton_bytes`` of text are scanned in one pass; a larger
    set is dealt over as many automata and passes as it needs, with the results merged.
    """
    items = items.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text"
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // automaton_bytes) or 1
    found = docs.withColumn("__found", F.lit(None).cast(FOUND))
    work = WorkFolder(docs.sparkSession) if passes > 1 else None
    for part in range(passes):
        # Of a bounded size: one part's texts come to about automaton_bytes.
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        found = _scan(found, [(row.item_id, row.text) for row in mine], window)
        if part + 1 < passes:
            found = work.stage(found, f"pass-{part}")
    return found


def _scan(docs: DataFrame, items: list[tuple[str, str]], window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(shared.value, window)
        for batch in slices(batches):
            at = batch.schema.get_field_index("__found")
            rows = []
            for text, old in zip(batch.column("text").to_pylist(), batch.column("__found").to_pylist(), strict=True):
                n, hits, owners = scanner.scan(text)
                if old:
                    hits.update(old["hits"])
                    owners.update(old["items"])
                places = sorted(hits)
                rows.append({
                    "n_words": n, "hits": places, "items": sorted(owners),
                    "spans": spans_of(text, places) if places else [],
                })
            yield batch.set_column(at, batch.schema.field(at), pa.array(rows, batch.schema.field(at).type))

    return docs.mapInArrow(run, schema)


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One digest row per document: its words, hit words and items, and whether it is contaminated.

    A document is contaminated when at least one word in twenty lies inside a test passage.
    """
    found = find_test_items(docs.select("doc_id", "text"), items).select("doc_id", "__found.*")
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), n_hit).alias("contaminated"), "spans",
    )


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    found = find_test_items(docs, items)
    return found.where(~is_contaminated(F.col("__found.n_words"), F.size("__found.hits"))).drop("__found")
