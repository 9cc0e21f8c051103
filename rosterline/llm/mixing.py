"""Mixing sources to target weights with a low-discrepancy schedule.

Each source is shuffled into one stream of words and cut into blocks of equal length. The slots of the mix
follow the golden ratio: slot i falls on the fraction of i times it, and the source whose part of the
cumulative weights holds that point comes next. The n-th slot of a source takes its n-th block, so every
stretch of the mix has the sources close to their weights. A stream may be read twice, never more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.common import running_start, word_count
from rosterline.work import WorkFolder

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 1024
CELLS = 1 << 12
#: Slots are ranked in runs of so many, so that no source is numbered in one task.
RUN = 1 << 14


def source_targets(rows: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2), repeats: int = 2) -> DataFrame:
    """One row per source: its number, size and target in words.

    ``weights`` are dealt out in turn to the sources by name, null last. A target stops at ``repeats``
    times the source's size; what is left over goes to the others by weight.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source, so these windows are small whatever the number of documents.
    named = sizes.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighted = named.withColumn("weight", table[F.col("number") % len(weights)]).withColumn(
        "limit", F.lit(float(repeats)) * F.col("source_size")
    )
    # Sources fill up in order of limit per weight. ``level`` is what one unit of weight gets if all
    # sources before this one are full; the first source that it doesn't fill sets it for the rest.
    fills = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    onward = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.lit(share) * F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = weighted.withColumn("level", level)
    holds = F.when(
        F.col("level") * F.col("weight") <= F.col("limit"),
        F.struct((F.col("limit") / F.col("weight")).alias("fills"), "number", "level"),
    )
    final = F.min(holds).over(everything)["level"]
    # ``least`` skips a null, which stands for no source left to share by weight.
    return levels.withColumn("target", F.least("limit", final * F.col("weight"))).select(
        "source", "number", "source_size", "target"
    )


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix in order: ``slot``, the source's ``number`` and the ``block`` it takes.

    A source gets as many slots as its target has blocks, the last one perhaps cut short. Where the
    sequence leaves a source short of that, by a few slots at most, these follow at the end. Where it gives
    one too many, their numbers are left out. No two blocks have the same slot.
    """
    need = targets.select("number", F.ceil(F.floor("target") / block_words).alias("need")).where("need > 0")
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bounds = need.withColumn("upto", F.sum("need").over(upto)).withColumn("from", F.col("upto") - F.col("need"))
    total = bounds.agg(F.coalesce(F.max("upto"), F.lit(0)).alias("n")).first().n
    point = F.floor(F.pmod((F.col("id") + 1) * F.lit(GOLDEN), F.lit(1.0)) * total)
    slots = targets.sparkSession.range(total).select(F.col("id").alias("slot"), point.alias("point")).select(
        "*", F.floor(F.col("slot") / RUN).alias("run"), F.floor(F.col("point") / RUN).alias("part")
    )
    # Sources are looked up by the parts of the number line that they reach into.
    reach = F.sequence(F.floor(F.col("from") / RUN), F.floor((F.col("upto") - 1) / RUN))
    owned = slots.join(bounds.withColumn("part", F.explode(reach)), "part").where("point >= from and point < upto")
    ranked = running_start(
        owned.select("slot", "run", "number", "need", F.lit(1).cast("long").alias("one")),
        ["number"], "run", ["slot"], "one", "block",
    )
    counts = owned.groupBy("number").agg(F.count("*").alias("got"))
    short = need.join(counts, "number", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < need")
    missing = F.sum(F.col("need") - F.col("got")).over(upto)
    rest = short.withColumn("upto", missing).select(
        "need", "upto", "number", F.explode(F.sequence("got", F.col("need") - 1)).alias("block")
    ).select((F.lit(total) + F.col("upto") - F.col("need") + F.col("block")).alias("slot"), "number", "block")
    return ranked.where("block < need").select("slot", "number", "block").unionByName(rest)


def place(rows: DataFrame, keys: list[str], targets: DataFrame) -> DataFrame:
    """The rows with their source's columns and ``__start``, their place in its shuffled stream of words."""
    named = targets.withColumnRenamed("source", "__source")
    known = rows.join(named, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    spot = F.xxhash64(*keys, F.lit("mix"))
    dealt = known.withColumn("__spot", spot).withColumn("__cell", F.pmod("__spot", F.lit(CELLS)))
    return running_start(dealt, ["number"], "__cell", ["__spot", *keys], "size", "__start")


def pieces(placed: DataFrame, keys: list[str], targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row for each piece of a text that the mix takes; by ``slot`` and ``offset`` they are in its order.

    ``offset`` counts the words of the slot before the piece. The piece has the words from ``first_word`` up
    to, but without, ``end_word`` of its text, on the first ``reading`` of the source, 0, or the second, 1.
    """
    readings = placed.where("size > 0").select(
        *keys, "number", "__start", "size", "target",
        F.posexplode(F.array(F.lit(0).cast("long"), F.col("source_size"))).alias("reading", "shift"),
    )
    begin = F.col("__start") + F.col("shift")
    spans = readings.select(
        *keys, "number", "__start", "reading", begin.alias("begin"),
        F.least(begin + F.col("size"), F.floor("target")).alias("end"),
    ).where("begin < end")
    first, last = F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)
    cut = spans.withColumn("block", F.explode(F.sequence(first, last)))
    start, stop = F.greatest("begin", F.col("block") * block_words), F.least("end", (F.col("block") + 1) * block_words)
    return cut.join(schedule(targets, block_words), ["number", "block"]).select(
        "slot", (start - F.col("block") * block_words).alias("offset"), *keys, "number", "__start", "reading",
        (start - F.col("begin")).alias("first_word"), (stop - F.col("begin")).alias("end_word"),
    )


def mix(rows: DataFrame, keys: list[str], block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of each row the mix takes on each reading of its source, and from which slot on.

    ``rows`` has ``source``, ``size`` in words, and ``keys``, which fix the shuffled order. Returned are
    these, ``source_size``, ``target``, ``first`` and ``second``: words taken on the first and second
    reading, from the start of the text, and ``first_slot`` and ``second_slot``, where each reading begins
    in the mix. Rows without words are kept and give nothing; what isn't taken has no slot.
    """
    targets = WorkFolder(rows.sparkSession).stage(source_targets(rows), "targets")
    placed = place(rows, keys, targets)
    words, again = F.col("end_word") - F.col("first_word"), F.col("reading") == 1
    starts = F.when(F.col("first_word") == 0, F.col("slot"))
    taken = pieces(placed, keys, targets, block_words).groupBy("number", "__start").agg(
        F.sum(F.when(~again, words).otherwise(0)).alias("first"), F.sum(F.when(again, words).otherwise(0)).alias("second"),
        F.min(F.when(~again, starts)).alias("first_slot"), F.min(F.when(again, starts)).alias("second_slot"),
    )
    # Within a source, a row with words is the only one that starts at its place.
    joined = placed.join(taken, ["number", "__start"], "left")
    counted = [F.when(F.col("size") > 0, F.coalesce(c, F.lit(0))).otherwise(0).cast("long").alias(c) for c in ("first", "second")]
    slots = [F.when(F.col("size") > 0, F.col(c)).alias(c) for c in ("first_slot", "second_slot")]
    return joined.select(*rows.columns, "source_size", "target", *counted, *slots)


def document_pieces(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: ``slot, offset, doc_id, source, reading, first_word, end_word`` for each piece."""
    work = WorkFolder(docs.sparkSession)
    rows = work.stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = work.stage(source_targets(rows), "targets")
    placed = place(rows, ["doc_id"], targets)
    return pieces(placed, ["doc_id", "source"], targets, block_words).drop("number", "__start")


def document_mix(docs: DataFrame) -> DataFrame:
    """For every document its size, its source's size and target, the words that the mix takes, and its slot.

    ``first_slot`` is where the document first begins in the mix; null if the mix takes nothing of it.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    rows = WorkFolder(docs.sparkSession).stage(rows, "sizes")
    return mix(rows, ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("first") + F.col("second")).alias("taken"),
        F.least("first_slot", "second_slot").alias("first_slot"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, with their columns: one row for each reading that takes any words.

    ``slot``, which replaces a column of this name, is where the reading begins: it gives the mix's order.
    A text of which the mix takes a part is cut after that many words. Documents without words are left
    out, as are those that lie beyond their source's target. Rows that repeat id and text fare alike.
    """
    docs = docs.drop("slot")
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
    rows = WorkFolder(docs.sparkSession).stage(rows, "sizes")
    taken = mix(rows, ["doc_id", "text_hash"]).where("first + second > 0").groupBy("doc_id", "text_hash", "size").agg(
        F.max(F.struct("first", "first_slot")).alias("first"), F.max(F.struct("second", "second_slot")).alias("second")
    )
    renamed = taken.select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("size").alias("__size"),
        F.inline(F.array(*[
            F.struct(F.col(f"{x}.{x}").alias("__take"), F.col(f"{x}.{x}_slot").alias("slot")) for x in ("first", "second")
        ])),
    ).where("__take > 0")
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    joined = docs.join(renamed, same)
    lead = F.length(F.regexp_extract("text", r"^[\x20\x09-\x0D]*", 0))
    tail = F.expr(r"element_at(split(substr(text, __lead + 1), '[\\x20\\x09-\\x0D]+', int(__take) + 1), -1)")
    cut = F.when(
        F.col("__take") < F.col("__size"), F.expr("left(text, length(text) - length(__tail))")
    ).otherwise(F.col("text"))
    joined = joined.withColumn("__lead", lead).withColumn("__tail", F.when(F.col("__take") < F.col("__size"), tail))
    return joined.select(*[cut.alias("text") if name == "text" else name for name in docs.columns], "slot")
