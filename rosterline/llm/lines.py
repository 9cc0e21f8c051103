"""Removal of repeated passages, found as windows of up to three lines that occur anywhere earlier.

Every three consecutive lines of a document are hashed together, and so are one or two lines that are long
enough to be a passage by themselves; a window that any earlier place has too is a repeat. A text of one or
two lines is a window as a whole. Repeats overlap, so the lines that they cover are merged before they are
removed. Blank lines don't count as lines of a window, and those inside a removed passage go with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.common import word_count

WINDOW = 3
#: One or two lines are a passage from so many words on. Six characters count as a word at least, for
#: scripts that are written without spaces.
PASSAGE_WORDS = 50
#: A text of less than three lines can be a repeat as a whole from so many words on.
TEXT_WORDS = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per window: document, its first and last line, and a 96-bit hash of its trimmed lines."""
    trimmed = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("i"), F.trim(line).alias("line")))
    lines = F.transform(F.filter(trimmed, lambda x: x.line != ""), lambda x: F.struct(
        x.i.alias("i"), x.line.alias("line"), F.greatest(word_count(x.line), F.floor(F.length(x.line) / 6)).alias("words")
    ))
    full = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("x"))
    windows = F.expr(f"""
        flatten(transform(x, (line, i) -> filter(
            transform(sequence(1, least({WINDOW}, size(x) - i)), n -> slice(x, i + 1, n)),
            w -> size(w) = {WINDOW} or aggregate(w, 0L, (sum, line) -> sum + line.words)
                >= if(size(w) = size(x), {TEXT_WORDS}, {PASSAGE_WORDS}))))
    """)
    each = full.select("doc_id", "text_hash", F.explode(windows).alias("w"))
    return each.select(
        "doc_id", "text_hash", F.col("w")[0]["i"].alias("first"), F.element_at("w", -1)["i"].alias("last"),
        F.xxhash64("w.line").alias("h"), F.hash("w.line").alias("g"),
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``covered``: for each document with repeats, the positions of the lines to remove."""
    place = F.struct("doc_id", "text_hash", "first")
    windows = line_windows(docs)
    # Only hashes that occur at two places are joined back; each is first reduced within its task.
    origins = windows.groupBy("h", "g").agg(F.min(place).alias("origin"), F.max(place).alias("other"))
    origins = origins.where("origin != other").drop("other")
    later = windows.join(origins, ["h", "g"]).where(place != F.col("origin"))
    return later.groupBy("doc_id", "text_hash").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("covered")
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages removed from ``text``, and ``n_lines`` and ``n_removed``.

    "Earlier" is by ``doc_id``, then by place in the text; the first occurrence always stays. Texts that
    are null or empty stay as they are, and so do those of one or two words. Rows that repeat both id and
    text count as one document, so both keep the same lines.
    """
    docs = docs.drop("n_lines", "n_removed")
    names = docs.columns
    covered = repeated_lines(docs).withColumnRenamed("doc_id", "__id").withColumnRenamed("text_hash", "__hash")
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    joined = docs.join(covered, same, "left").withColumn("__lines", F.split("text", "\n"))
    places = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("covered"))
    kept = F.array_join(F.transform(places, lambda i: F.col("__lines")[i]), "\n")
    n_removed = F.coalesce(F.size("covered"), F.lit(0))
    return joined.select(
        *[F.when(F.col("covered").isNull(), F.col("text")).otherwise(kept).alias("text") if n == "text" else n for n in names],
        F.coalesce(F.size("__lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("covered").isNull(), 0).otherwise(n_removed).cast("long").alias("n_removed"),
    )
