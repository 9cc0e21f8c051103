"""Token ids of a corpus in grammar-compressed shards with random access.

Every shard holds documents with neighbouring ids. Its token stream is shortened by Re-Pair: pairs of
neighbouring symbols that are frequent become new symbols, again and again, until no pair is frequent.
The rules are stored with the number of tokens that each expands to, so any document, or any token of it,
is found and decoded without expanding the rest.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import cache
from itertools import islice
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.common import even_slices, running_start, slices
from rosterline.work import WorkFolder

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: A shard is closed after so many tokens; one longer document is a shard of its own.
SHARD_TOKENS = 1 << 21
#: Documents are encoded together up to so many bytes, or one by one if longer.
ENCODED_BYTES = 4 << 20
#: Pairs of symbols are looked up in a table of two to the power of this many slots.
SLOT_BITS = 16
#: Lower-cases A to Z and turns line ends into spaces.
FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 10 else b for b in range(256))
SHARD_SCHEMA = (
    "part int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>, places array<long>, "
    "first_rule long, rules binary, sizes binary, symbols binary"
)


class WordIds(dict):
    """Little-endian 32-bit ids of words, each encoded once; ``limit`` words are remembered."""

    def __init__(self, tokenizer_json: str, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer_json), limit
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        #: Whether an id ends a word; empty if the tokenizer doesn't mark that.
        self.closes = np.zeros(self.tokenizer.get_vocab_size() if suffix else 0, bool)
        if suffix:
            self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        #: The same model for words of a to z, which need no changes before it; None if this tokenizer changes them.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        line = " ".join([string.ascii_lowercase, string.ascii_lowercase[::-1], *string.ascii_lowercase])
        if self.plain.encode(line).ids != self.tokenizer.encode(line, add_special_tokens=False).ids:
            self.plain = None

    def __missing__(self, word: str) -> bytes:
        head = word.rstrip(string.punctuation)
        # The tokenizer may turn a letter into several characters, and a mark at their end belongs to what follows.
        plain = head if head.isascii() else self.tokenizer.normalizer.normalize_str(head)
        if head != word and plain[-1:].isalnum():
            data = self[head] + self[word[len(head) :]]
        else:
            data = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) < 64:
            self[word] = data
        return data

    def learn(self, words: set[str]) -> None:
        """Encode many new words in long lines, which is much faster than one by one."""
        plain = [word for word in words if word.isalpha() and len(word) < 64 and word not in self]
        if len(self) + len(plain) > self.limit:
            for word in [*islice(reversed(self), len(self) // 2)]:  # frequent words came early and stay
                del self[word]
            plain = [word for word in words if word.isalpha() and len(word) < 64 and word not in self]
        if not len(self.closes):
            return
        simple = [word for word in plain if self.plain and word.isascii() and word.islower()]
        self._learn(simple, self.plain)
        self._learn([word for word in plain if word not in self], self.tokenizer)

    def _learn(self, words: list[str], tokenizer: Tokenizer) -> None:
        lines = [words[i : i + 1000] for i in range(0, len(words), 1000)]
        found = tokenizer.encode_batch_fast([" ".join(line) for line in lines], add_special_tokens=False)
        for line, encoding in zip(lines, found, strict=True):
            ids = np.array(encoding.ids, "<u4")
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(line):  # else some word was split, and all are left to be encoded alone
                data, places = ids.tobytes(), [0, *(4 * ends).tolist()]
                self.update((word, data[a:b]) for word, a, b in zip(line, places, places[1:], strict=False))

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, for a tokenizer that drops white space and ignores case.

        Such a tokenizer treats words apart from each other, and marks apart from the letters before
        them, so the ids of the pieces are those of the text. Each distinct piece is looked up once.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = pc.match_substring(texts, "<|")  # the name of a special token may reach over spaces
        pieces, ends = split_words(pc.if_else(whole, "", texts))
        pieces = pieces.dictionary_encode()
        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = [*map(self.get, words)]
        new = [i for i, data in enumerate(known) if data is None]
        self.learn({words[i].rstrip(string.punctuation) for i in new})
        for i in new:
            known[i] = self[words[i]]
        found = pa.array(known, pa.large_binary()).take(pieces.indices)
        _, places, data = found.buffers()
        ids, ends = np.frombuffer(data or b"", "<u4"), np.frombuffer(places, "<i8")[ends] // 4
        encoded = [ids[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)]
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            encoded[i] = np.frombuffer(self[texts[i].as_py()], "<u4")
        return encoded


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts at spaces, line ends, and stops or commas after a word: pieces, and where each text's begin.

    A to Z become lower-case, unless the next character is a mark that can merge with the letter into another one.
    """
    _, places, data = texts.buffers()
    bounds = np.frombuffer(places, "<i8")[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    folded = np.frombuffer(bytearray(raw.tobytes().translate(FOLD)), np.uint8)
    marks = np.flatnonzero((raw[1:] == 0xCC) | (raw[1:] == 0xCD))  # U+0300 to U+037F in UTF-8
    marks = marks[raw[marks] != 10]
    folded[marks] = raw[marks]
    spaces = np.flatnonzero(folded == 32)
    cuts = spaces - np.arange(len(spaces))  # as places in the bytes without spaces
    last, letter = folded[spaces - 1], folded[spaces - 2]
    stops = cuts[((last == 46) | (last == 44)) & (letter >= 97) & (letter <= 122) & (spaces > 1)] - 1
    bounds = bounds - bounds[0]
    bounds = bounds - np.searchsorted(spaces, bounds)
    cuts = np.sort(np.concatenate([cuts, stops, bounds]))
    cuts = cuts[np.diff(cuts, prepend=-1) > 0]
    words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(folded[folded != 32]))
    return words, np.searchsorted(cuts, bounds)


@cache
def word_ids(tokenizer_json: str) -> WordIds:
    """One memory of words for each Python worker, kept from task to task."""
    return WordIds(tokenizer_json)


def frequent_pairs(pairs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that occur ``least`` times or more, in order, with their numbers."""
    found, counts = np.unique(pairs, return_counts=True)
    return found[counts >= least], counts[counts >= least]


def slots(pairs: np.ndarray) -> np.ndarray:
    """A number of ``SLOT_BITS`` bits for each pair, spread evenly."""
    bits = 8 * pairs.itemsize
    return pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> 64 - bits | 1) >> bits - SLOT_BITS


def compress(symbols: np.ndarray, lengths: np.ndarray, first_rule: int, least: int = 32) -> tuple:
    """Replace frequent pairs by rules: returns rules (n x 2), shortened symbols and new lengths.

    ``lengths`` are the documents' parts of ``symbols``; no pair reaches over their ends. Rule ``i`` is
    symbol ``first_rule + i``. Each turn replaces the pairs that are at least an eighth as frequent as the most
    frequent one, until no pair occurs ``least`` times or symbols would need over 16 bits. Only pairs beside a replacement
    are counted anew.
    """
    n_rules, room = 0, max(1 << 16, first_rule + (1 << 14)) - first_rule
    # Two symbols of 16 bits make a pair of 32 bits, which is sorted and compared much faster than one of 64 bits.
    bits, kind = (16, np.uint32) if first_rule + room <= 1 << 16 else (32, np.uint64)
    symbols = symbols.astype(kind)
    ends = np.zeros(len(symbols), bool)
    ends[np.cumsum(lengths)[lengths > 0] - 1] = True
    rules: list[np.ndarray] = []
    pairs = symbols[:-1] << bits | symbols[1:]
    found, counts = frequent_pairs(pairs[~ends[:-1]], least)
    while len(found) and n_rules < room:
        top = np.flatnonzero(8 * counts >= counts.max())
        chosen = found[np.sort(top[np.argsort(-counts[top], kind="stable")[: room - n_rules]])]
        # Each pair is looked up in one slot of a table. Of pairs that share a slot, one is replaced now, the others later.
        owner, number = np.full(1 << SLOT_BITS, chosen[0]), np.zeros(1 << SLOT_BITS, np.int64)
        owner[slots(chosen)] = chosen
        chosen = chosen[owner[slots(chosen)] == chosen]
        number[slots(chosen)] = np.arange(len(chosen))
        spots = np.flatnonzero((owner[slots(pairs)] == pairs) & ~ends[:-1])
        rule = number[slots(pairs[spots])]
        # Of overlapping pairs in a row, every second one is replaced.
        runs = np.cumsum(np.diff(spots, prepend=-2) > 1) - 1
        starts = spots[np.flatnonzero(np.diff(spots, prepend=-2) > 1)]
        even = (spots - starts[runs]) % 2 == 0
        spots, rule = spots[even], rule[even]

        beside = np.zeros(len(symbols) + 1, bool)
        beside[spots - 1] = beside[spots] = beside[spots + 1] = True
        gone = pairs[beside[: len(pairs)] & ~ends[:-1]]
        gone.sort()
        counts = counts - np.searchsorted(gone, found, "right") + np.searchsorted(gone, found)
        symbols[spots] = first_rule + n_rules + rule
        ends[spots] = ends[spots + 1]
        keep = np.ones(len(symbols), bool)
        keep[spots + 1] = False
        symbols, ends = symbols[keep], ends[keep]
        pairs = symbols[:-1] << bits | symbols[1:]
        new = symbols >= first_rule + n_rules
        more, more_counts = frequent_pairs(pairs[(new[:-1] | new[1:]) & ~ends[:-1]], least)
        found, counts = np.append(found[counts >= least], more), np.append(counts[counts >= least], more_counts)
        order = np.argsort(found)
        found, counts = found[order], counts[order]
        rules.append(np.stack([chosen >> bits, chosen & (1 << bits) - 1], axis=1).astype(np.int64))
        n_rules += len(chosen)
    new = np.zeros(len(lengths), np.int64)
    new[lengths > 0] = np.diff(np.flatnonzero(ends), prepend=-1)
    return np.concatenate(rules) if rules else np.zeros((0, 2), np.int64), symbols, new


def expansion_sizes(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of tokens that each rule stands for."""
    sizes = np.ones(len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        sizes[i] = (sizes[a - first_rule] if a >= first_rule else 1) + (sizes[b - first_rule] if b >= first_rule else 1)
    return sizes


class Grammar:
    """Decodes symbols of one shard."""

    def __init__(self, rules: np.ndarray, sizes: np.ndarray, first_rule: int):
        self.first_rule, self.sizes = first_rule, sizes
        self.starts = np.cumsum(sizes) - sizes
        self.tokens = np.empty(int(sizes.sum()), np.uint32)
        at, size = self.starts.tolist(), sizes.tolist()
        for i, pair in enumerate(rules.tolist()):
            to = at[i]
            for symbol in pair:
                if symbol < first_rule:
                    self.tokens[to] = symbol
                    to += 1
                else:
                    j = symbol - first_rule
                    self.tokens[to : to + size[j]] = self.tokens[at[j] : at[j] + size[j]]
                    to += size[j]

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        if not len(self.sizes):
            return np.ones(len(symbols), np.int64)
        rule = symbols.astype(np.int64) - self.first_rule
        return np.where(rule >= 0, self.sizes[np.maximum(rule, 0)], 1)

    def decode(self, symbols: np.ndarray, start: int = 0, count: int | None = None) -> np.ndarray:
        """Tokens ``start`` to ``start + count`` of the symbols, expanding only those that hold them."""
        lengths = self.lengths(symbols)
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        stop = total if count is None else min(total, start + count)
        if start >= stop:
            return np.zeros(0, np.uint32)
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop) + 1
        skipped = int(ends[a] - lengths[a])
        symbols, lengths = symbols[a:b].astype(np.int64), lengths[a:b]
        rule = symbols - self.first_rule
        out = np.repeat(symbols, lengths).astype(np.uint32)
        inside = np.repeat(rule >= 0, lengths)
        if inside.any():
            offset = np.arange(len(out)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            first = np.repeat(self.starts[np.maximum(rule, 0)], lengths)
            out[inside] = self.tokens[(first + offset)[inside]]
        return out[start - skipped : stop - skipped]


def pack(numbers: np.ndarray) -> bytes:
    """Numbers in 16 bits each if they fit, else in 32; the first byte says which."""
    wide = bool(len(numbers)) and int(numbers.max()) >= 1 << 16
    return bytes([4 if wide else 2]) + numbers.astype("<u4" if wide else "<u2").tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1)


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, shard_tokens: int = SHARD_TOKENS, order: str = "doc_id"
) -> None:
    """Encode every text, close it with ``end_id``, and write shards in ascending order of the column ``order``.

    Null texts are empty; a null in ``order`` comes first, and repeated rows are written as often as they stand. ``tokenizer_file`` is read where this is called. Its
    tokenizer must ignore case and drop white space.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())

    def shard(part: int, number: int, ids: list, streams: list[np.ndarray], first_rule: int) -> pa.RecordBatch:
        lengths = np.array([len(stream) for stream in streams], np.int64)
        rules, symbols, new = compress(np.concatenate(streams), lengths, first_rule)
        return pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "shard": pa.array([number], pa.int32()),
            "n_tokens": [int(lengths.sum())], "doc_ids": pa.array([ids], pa.list_(pa.int64())), "lengths": [lengths],
            "places": [np.cumsum(new) - new], "first_rule": [first_rule], "rules": [pack(rules.ravel())],
            "sizes": [pack(expansion_sizes(rules, first_rule))], "symbols": [pack(symbols)],
        })

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(source.value)
        first_rule = words.tokenizer.get_vocab_size()
        part, number, ids, streams, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in even_slices(batches, ENCODED_BYTES):
            encoded = words.encode_all(batch.column("text"))
            for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                tokens = np.append(tokens, np.uint32(end_id))
                if streams and size + len(tokens) > shard_tokens:
                    yield shard(part, number, ids, streams, first_rule)
                    number, ids, streams, size = number + 1, [], [], 0
                ids.append(doc_id)
                streams.append(tokens)
                size += len(tokens)
        if streams:
            yield shard(part, number, ids, streams, first_rule)

    ordered = docs.select("doc_id", "text", F.col(order).alias("_order")).repartitionByRange("_order")
    ordered.sortWithinPartitions("_order", "doc_id", "text").drop("_order").mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


def read_tokens(shards: DataFrame) -> DataFrame:
    """Every document of the shards, with ``start`` in its shard and its ``tokens`` in 32 bits each."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            rules, sizes = unpack(row["rules"]).astype(np.int64).reshape(-1, 2), unpack(row["sizes"]).astype(np.int64)
            tokens = Grammar(rules, sizes, row["first_rule"]).decode(unpack(row["symbols"])).astype("<u4").tobytes()
            ends = np.cumsum(row["lengths"])
            for i in range(0, len(ends), 1024):
                some = range(i, min(i + 1024, len(ends)))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(some), pa.int32()),
                    "shard": pa.array([row["shard"]] * len(some), pa.int32()), "start": [int(ends[j]) - row["lengths"][j] for j in some],
                    "doc_id": pa.array([row["doc_ids"][j] for j in some], pa.int64()),
                    "n_tokens": [row["lengths"][j] for j in some],
                    "tokens": [tokens[4 * (int(ends[j]) - row["lengths"][j]) : 4 * int(ends[j])] for j in some],
                })

    return shards.mapInArrow(decode, "part int, shard int, start long, doc_id long, n_tokens long, tokens binary")


def read_passage(shards: DataFrame, doc_id: int, start: int = 0, count: int | None = None) -> list[int] | None:
    """Tokens ``start`` to ``start + count`` of one document, or None if no shard has it."""
    row = shards.where(F.array_contains("doc_ids", doc_id)).limit(1).collect()
    if not row:
        return None
    row, at = row[0], row[0].doc_ids.index(doc_id)
    symbols = unpack(row.symbols)
    end = row.places[at + 1] if at + 1 < len(row.places) else len(symbols)
    rules, sizes = unpack(row.rules).astype(np.int64).reshape(-1, 2), unpack(row.sizes).astype(np.int64)
    return Grammar(rules, sizes, row.first_rule).decode(symbols[row.places[at] : end], start, count).tolist()


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents' tokens, read them back, and give each document's place and checksum.

    ``start`` counts the tokens of all documents with smaller ids, end ids included.
    """
    spark = docs.sparkSession
    path = WorkFolder(spark).new_path("tokens")
    write_tokens(docs, path, tokenizer_file)
    shards = spark.read.parquet(path)
    heads = shards.select("part", "shard", "n_tokens", F.lit(0).alias("all"))
    starts = running_start(heads, ["all"], "part", ["shard"], "n_tokens", "base").select("part", "shard", "base")
    read = read_tokens(shards).select("part", "shard", "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
    return read.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_rows(docs: DataFrame, tokenizer_file: str, order: str = "doc_id") -> DataFrame:
    """Write the documents' tokens in ``order`` and return them as read back, with their ``part, shard, start`` there.

    ``tokens`` are 32-bit little-endian ids, and ``start`` is the place in the document's shard.
    """
    path = WorkFolder(docs.sparkSession).new_path("tokens")
    write_tokens(docs, path, tokenizer_file, order=order)
    return read_tokens(docs.sparkSession.read.parquet(path))
