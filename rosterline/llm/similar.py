"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

A document's shingles are hashed into groups, and the numbers per group make it a point. The smaller of two
points' numbers, summed over all groups, bounds the shingles that the documents share. An R-tree over the
points applies this bound to whole boxes of documents at once; pairs that survive are compared exactly.

One tree over a whole corpus would have to compare almost everything with everything, because texts of like
size have like points. So there is one small tree for each of the shingles with a document's smallest
hashes. Two similar documents have one of these in common: always if they are short, else but for a chance
of one in 2^64. Documents that are already known to be in one group
are not compared again, which keeps large families of copies cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.common import slices
from rosterline.work import WorkFolder

SHINGLE = 5
#: Two documents are linked if they share at least so many hundredths of their shingles.
SIMILAR = 75
#: Shingles by which a document is found. Each of the smallest in two similar sets is common to both with a
#: chance of three quarters or more. So the first common one follows less than 32 others of the two sets, but
#: for a chance of 4^-32, and always if they have less than 224 shingles together.
KEYS = 32
#: Documents of one shingle that are compared in one piece; more are dealt out by size and in parts.
BLOCK = 2048
#: Times that each node is compared with a leader before all open pairs are.
TURNS = 3
#: Partners that one task compares with a document.
PARTNERS = 256
FANOUT = 8


class WordHashes(dict):
    """64-bit hashes of words as bytes, each computed once."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_digest(word)
        return value


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; of the whole text if it has fewer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.frombuffer(b"".join(map(hashes.__getitem__, words)), np.uint64)
    width = min(SHINGLE, len(codes))
    total = np.full(len(codes) - width + 1, width, np.uint64)
    for i in range(width):
        total = (total ^ codes[i : len(codes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def identity(found: np.ndarray) -> int:
    """A number for a set of shingles; documents with equal sets share it and are one node."""
    return int.from_bytes(xxhash.xxh3_64_digest(found.tobytes()), "little", signed=True)


def _needed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least number of common shingles of two similar sets of these sizes."""
    return -(-SIMILAR * (a + b) // (100 + SIMILAR))


def point(found: np.ndarray) -> bytes:
    """Numbers of shingles per group, two bits each, with two to four groups for each shingle.

    Byte ``i`` of ``w`` has the groups ``i``, ``i + w``, ``i + 2 w`` and ``i + 3 w``, of which 3 means 3 or more.
    """
    groups = 1 << max(6, int(len(found) - 1).bit_length() + 1)
    counts = np.bincount(found & np.uint64(groups - 1), minlength=groups).clip(max=3).reshape(4, -1)
    return (counts << np.array([[0], [2], [4], [6]])).sum(axis=0).astype(np.uint8).tobytes()


def points(data: list[bytes], sizes: np.ndarray, width: int) -> np.ndarray:
    """Points as rows of four groups for each byte of ``width``; those of twice the width are folded.

    A folded number stops at 3 as well, so that a set has the same point whichever width it came in. One
    more number counts the shingles that this left out, so that the smaller numbers of two points never
    add up to less than what the sets share.
    """
    out = np.empty((len(data), 4 * width + 1), np.uint16)
    for i, row in enumerate(data):
        packed = np.frombuffer(row, np.uint8)
        groups = np.concatenate([packed & 3, packed >> 2 & 3, packed >> 4 & 3, packed >> 6])
        out[i, :-1] = groups.reshape(-1, 4 * width).sum(axis=0).clip(max=3)
    out[:, -1] = np.minimum(sizes - out[:, :-1].sum(axis=1, dtype=np.int64), 65535)
    return out


def packed(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One bit for each number that isn't 0, in words of 64, and the sum of what exceeds these ones.

    The bits that two points share and the smaller of their sums never add up to less than the smaller numbers.
    """
    bits = np.zeros((len(points), -(-points.shape[1] // 64) * 8), np.uint8)
    bits[:, : -(-points.shape[1] // 8)] = np.packbits(points > 0, axis=1)
    bits = bits.view(np.uint64)
    return bits, points.sum(axis=1, dtype=np.int64) - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


def profile(docs: DataFrame) -> DataFrame:
    """Number of shingles, identity, point and keys of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            sets = [shingles(text, hashes) for text in batch.column("text").to_pylist()]
            # Signed numbers in the order of the hashes.
            keys = [(s[: min(KEYS, len(s) - -(-SIMILAR * len(s) // 100) + 1)] ^ np.uint64(1 << 63)).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([identity(s) for s in sets], pa.int64()),
                "point": pa.array([point(s) for s in sets], pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64())),
            })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, node long, point binary, keys array<long>")


def common_keys(nodes: DataFrame) -> DataFrame:
    """``key, node`` for the keys that at least two nodes have."""
    keys = nodes.select(F.explode("keys").alias("key"), "node")
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    return keys.join(shared.select("key"), "key")


def labelled_keys(common: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The keys with the ``label`` of each node; a node that is in no group yet is its own label."""
    if labels is None:
        return common.withColumn("label", F.col("node"))
    return common.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def nearest_leaders(common: DataFrame, labels: DataFrame | None, nodes: DataFrame, turn: int) -> DataFrame:
    """Pairs ``a, b``: for each node ``b`` the node of another group that leads most of their common keys.

    A key is led by some node of its first group, another one each turn. Large groups tend to be first.
    """
    named = labelled_keys(common, labels)
    first = named.groupBy("key").agg(
        F.min(F.struct("label", F.xxhash64("node", F.lit(turn)).alias("order"), "node")).alias("lead"), F.max("label").alias("last")
    ).where("lead.label != last")
    led = named.join(first, "key").where("label != lead.label")
    counts = led.groupBy(F.col("lead.node").alias("a"), F.col("node").alias("b")).count()
    open_leaders = possible(counts.select("a", "b", "count"), nodes)
    return open_leaders.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", "b")


def possible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs ``a, b``, with their ``count``, whose points don't rule out that they are similar."""
    first, second = (nodes.select(F.col("node").alias(x), F.struct("n", "point").alias(f"{x}_")) for x in ("a", "b"))
    full = pairs.join(first, "a").join(second, "b").where(
        f"100 * least(a_.n, b_.n) >= {SIMILAR} * greatest(a_.n, b_.n)"
    ).select("a", "b", "count", "a_.n", "a_.point", F.col("b_.n").alias("m"), F.col("b_.point").alias("other"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, one, m, two in zip(*(batch.column(name).to_pylist() for name in ("n", "point", "m", "other")), strict=True):
                both = points([one, two], np.array([n, m]), min(len(one), len(two)))
                keep.append(bool(both.min(axis=0).sum() >= _needed(n, m)))
            yield batch.select(["a", "b", "count"]).filter(pa.array(keep, pa.bool_()))

    return full.mapInArrow(run, "a long, b long, count long")


def packed_texts(docs: DataFrame, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, packed`` for every node of the pairs: the compressed text of one of its documents.

    A bitmap of a fixed size tells which documents to read; the few others that it lets through do no harm.
    """
    wanted = nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24))
    pieces = wanted.select(F.floor(spot / 32768).alias("piece"), (spot % 32768).alias("bit")).groupBy("piece").agg(
        F.bitmap_construct_agg("bit").alias("bits")
    )
    bitmap = np.zeros((512, 4096), np.uint8)
    for row in pieces.collect():  # 512 rows of 4,096 bytes at most
        bitmap[row.piece] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap.tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bits, packer = WordHashes(), np.unpackbits(np.frombuffer(shared.value, np.uint8), bitorder="little").view(bool), zstandard.ZstdCompressor(1)
        for batch in slices(batches):
            texts = batch.filter(pa.array(bits[batch.column("spot").to_numpy()])).column("text").to_pylist()
            yield pa.RecordBatch.from_pydict({
                "node": pa.array([identity(shingles(text, hashes)) for text in texts], pa.int64()),
                "packed": pa.array([packer.compress((text or "").encode("utf-8", "replace")) for text in texts], pa.binary()),
            })

    found = docs.select("text", spot.alias("spot")).mapInArrow(run, "node long, packed binary")
    return found.groupBy("node").agg(F.first("packed").alias("packed"))


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of nodes that are similar enough, by an exact comparison.

    The texts of all partners of ``a`` follow its own; a node with very many partners meets them in parts.
    """
    counts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).alias("parts"))
    dealt = pairs.join(counts, "a").select("a", "b", F.expr("pmod(xxhash64(b), parts)").alias("part"))
    own = dealt.select("a", "part").distinct().withColumn("b", F.col("a"))
    rows = own.withColumn("role", F.lit(0)).union(dealt.select("a", "part", "b", F.lit(1)))
    full = rows.join(texts, F.col("b") == F.col("node")).select("a", "part", "role", "b", "packed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, hashes, packer = np.zeros(0, np.uint64), WordHashes(), zstandard.ZstdDecompressor()
        for batch in slices(batches):
            a, b = [], []
            for first, _, role, node, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                theirs = shingles(packer.decompress(data).decode("utf-8"), hashes)
                if role == 0:
                    mine = theirs
                    continue
                both = len(np.intersect1d(mine, theirs, assume_unique=True))
                if 100 * both >= SIMILAR * (len(mine) + len(theirs) - both):
                    a.append(first)
                    b.append(node)
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    together = full.repartition("a", "part").sortWithinPartitions("a", "part", "role")
    return together.mapInArrow(run, "a long, b long")


def components(edges: DataFrame, work: WorkFolder) -> DataFrame:
    """``node, label`` for every node of the edges ``a, b``; the label is the smallest node reached.

    Each round ties every node's neighbours to the smallest of them, first the larger ones, then the
    smaller ones, until all edges of a group lead to one node.
    """
    edges = work.stage(edges.select("a", "b").where("a != b").distinct(), "edges")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = work.stage(larger, "larger")
        # Now every edge leads from a node to a smaller one.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        edges = work.stage(smaller.union(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
        size = edges.agg(F.count("*").alias("edges"), F.countDistinct("a").alias("nodes")).first()
        if size.edges == size.nodes and edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return nodes.union(nodes.select("label", "label").distinct())


class Tree:
    """An R-tree over points; each node's box is the largest number in each group and the smallest size.

    Boxes are kept as packed bits, so that their bound takes a few machine words; what they leave is
    compared by the numbers themselves.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.points, self.levels = points, [(*packed(points), sizes)]
        while len(self.levels[-1][0]) > FANOUT:
            bits, more, least = self.levels[-1]
            starts = np.arange(0, len(bits), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(bits, starts), np.maximum.reduceat(more, starts), np.minimum.reduceat(least, starts)
            ))

    def search(self, points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and an indexed point that may be similar."""
        bits, more = packed(points)
        found = [self._search(bits, more, sizes, i, i + 256) for i in range(0, len(points), 256)]
        query, place = (np.concatenate([np.zeros(0, int), *x]) for x in (zip(*found, strict=True) if found else ([], [])))
        keep, step = np.zeros(len(query), bool), max(1, (1 << 20) // points.shape[1])
        for i in range(0, len(query), step):
            q, p = query[i : i + step], place[i : i + step]
            shared = np.minimum(points[q], self.points[p]).sum(axis=1, dtype=np.int64)
            keep[i : i + step] = shared >= _needed(sizes[q], self.levels[0][2][p])
        return query[keep], place[keep]

    def _search(
        self, bits: np.ndarray, more: np.ndarray, sizes: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        top, step = len(self.levels[-1][0]), max(1, (1 << 18) // bits.shape[1])
        query, box = (x.ravel() for x in np.indices((len(bits[start:stop]), top)))
        query += start
        for level, (tops, most, least) in reversed([*enumerate(self.levels)]):
            near = SIMILAR * least[box] <= 100 * sizes[query]
            query, box = query[near], box[near]
            keep = np.zeros(len(query), bool)
            for i in range(0, len(query), step):
                q, b = query[i : i + step], box[i : i + step]
                shared = np.bitwise_count(bits[q] & tops[b]).sum(axis=1, dtype=np.int64) + np.minimum(more[q], most[b])
                keep[i : i + step] = shared >= _needed(sizes[q], least[b])
            query, box = query[keep], box[keep]
            if level:
                below = len(self.levels[level - 1][0])
                query, box = np.repeat(query, FANOUT), (box[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                query, box = query[box < below], box[box < below]
        return query, box


def compare(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes with different labels that share a key and that no tree rules out.

    Rows of sides 0 and 1 only meet each other. Similar sets have points of one width, or one has twice
    the other's. Each pair is found at the first key that it shares. One of the two has few smaller keys
    then, so only such nodes are looked up in the tree.
    """
    label, node, n, side = (table.column(name).to_numpy() for name in ("label", "node", "n", "side"))
    order = np.sort(n)
    if (label == label[0]).all() or (SIMILAR * order[1:] > 100 * order[:-1]).all():  # no two have like sizes
        return (np.zeros(0, np.int64),) * 2
    data, key = table.column("point").to_pylist(), table.column("key")[0].as_py()
    widths, keys = np.array([len(row) for row in data]), table.column("keys").combine_chunks()
    earlier = np.full((len(data), KEYS), key)
    earlier[np.arange(KEYS) < keys.value_lengths().to_numpy()[:, None]] = np.minimum(keys.flatten().to_numpy(), key)
    place = (earlier < key).sum(axis=1)
    a, b = [], []
    for width in np.unique(widths):
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        rows = rows[np.argsort(n[rows], kind="stable")]
        fine = points([data[i] for i in rows], n[rows], width)
        early = np.flatnonzero(place[rows] < KEYS // 2)
        q, p = Tree(fine, n[rows]).search(fine[early], n[rows][early])
        q = early[q]
        i, j = rows[q], rows[p]
        keep = (label[i] != label[j]) & ((side[i] == 2) | (side[i] != side[j])) & ((widths[i] == width) | (widths[j] == width))
        keep &= (place[i] + place[j] < KEYS) & ((q < p) | (place[j] >= KEYS // 2))  # each pair once
        q, p = q[keep], p[keep]
        step = (1 << 21) // (KEYS * KEYS)
        for start in range(0, len(q), step):
            i, j = rows[q[start : start + step]], rows[p[start : start + step]]
            met = ((earlier[i][:, :, None] == earlier[j][:, None]) & (earlier[i] < key)[:, :, None]).any(axis=(1, 2))
            a.append(np.minimum(node[i], node[j])[~met])
            b.append(np.maximum(node[i], node[j])[~met])
    return (np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, np.int64),) * 2


def open_pairs(common: DataFrame, labels: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of nodes with different labels that share a key and that no tree rules out."""
    named = labelled_keys(common, labels)
    split = named.groupBy("key").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("size")
    ).where("low != high").select("key", F.when(F.col("size") > BLOCK, F.ceil(F.col("size") / (4 * BLOCK))).otherwise(0).alias("parts"))
    rows = named.join(split, "key").join(nodes.select("node", "n", "point", "keys"), "node")
    # A frequent key's nodes meet those of their own and the next width, part by part.
    meetings = F.expr("""
        if(parts = 0, array(named_struct('width', 0, 'i', 0L, 'j', 0L, 'side', 2)), flatten(transform(sequence(0L, parts - 1), o -> array(
            named_struct('width', width, 'i', least(part, o), 'j', greatest(part, o), 'side', if(part = o, 2, int(part > o))),
            named_struct('width', width + 1, 'i', part, 'j', o, 'side', 0),
            named_struct('width', width div 2 + 1, 'i', o, 'j', part, 'side', 1)))))
    """)
    placed = rows.withColumns({"width": F.length("point"), "part": F.expr("if(parts = 0, 0L, pmod(xxhash64(node), parts))")})
    dealt = placed.withColumn("at", F.explode(meetings)).select("key", "at.width", "at.i", "at.j", "at.side", "label", "node", "n", "point", "keys")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
            ids = np.stack([table.column(name).to_numpy() for name in ("key", "width", "i", "j")])
            cuts = [0, *(np.flatnonzero((np.diff(ids) != 0).any(axis=0)) + 1)]
            yield found(table, [*cuts])
            held = table.slice(cuts[-1]).combine_chunks().to_batches()[0]
        if held:
            yield found(pa.Table.from_batches([held]), [0, held.num_rows])

    def found(table: pa.Table, cuts: list[int]) -> pa.RecordBatch:
        pairs = [compare(table.slice(i, j - i)) for i, j in zip(cuts, cuts[1:], strict=False) if j - i > 1]
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*pairs, strict=True) if pairs else ([], [])))
        return pa.RecordBatch.from_pydict({"a": a, "b": b})

    ordered = dealt.repartition("key", "width", "i", "j").sortWithinPartitions("key", "width", "i", "j")
    return ordered.mapInArrow(run, "a long, b long")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    The component is named by the smallest ``doc_id`` that links lead to. Documents with equal shingles
    are one node from the start. Texts that are null or have no words are linked with nothing. Hashes
    have 64 bits; among a billion different texts, two get the same number with a chance of 3 %.
    """
    work = WorkFolder(docs.sparkSession)
    profiles = work.stage(profile(docs), "profiles")
    known = profiles.select("doc_id", "n", "node")
    nodes = work.stage(
        profiles.where("n > 0").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.first(F.struct("n", "point", "keys")).alias("set")
        ).select("node", "doc_id", "set.*"), "nodes",
    )
    common = work.stage(common_keys(nodes), "common")
    # First each node is compared with one that leads its keys, a few times over, then with all that are left.
    links, labels = None, None
    for turn in range(TURNS):
        near = work.stage(nearest_leaders(common, labels, nodes, turn), "near")
        stars = work.stage(linked(near, packed_texts(docs, near, nodes)), "stars")
        links = links.union(stars) if links else stars
        labels = work.stage(components(links, work), "labels")
    rest = work.stage(open_pairs(common, labels, nodes), "open-pairs")
    links = links.union(linked(rest, packed_texts(docs, rest, nodes)))
    groups = components(links, work)

    labelled = known.join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    names = labelled.where("n > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(names, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, less all but the first of each group of near copies. Rows that repeat id and text leave one."""
    keep = duplicate_groups(docs).where("component_id = doc_id or doc_id is null").select(F.col("doc_id").alias("__id"))
    kept = docs.join(keep.distinct(), F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi")
    repeated = docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("__id"))
    if repeated.isEmpty():
        return kept
    same = F.col("doc_id").eqNullSafe(F.col("__id"))
    return kept.join(repeated, same, "left_anti").unionByName(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
