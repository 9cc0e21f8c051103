"""Groups of spelling variants: rare words lead to the frequent word that is one letter away.

A word counts as the set of its letters, each with its number of occurrence. One letter inserted, deleted or
replaced changes at most two members of that set. So, if the alphabet is cut into three parts, one part's
letters are equal in both words: they are a signature, and near words share at least one. The edit also leaves
the first or the last half of the spelling as it was, which belongs to the signature, too. Words with an equal
signature are joined and verified.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.work import WorkFolder

#: Letters of words: ASCII and Latin-1. Capital letters beyond ASCII stay capital.
LETTERS = string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
PARTS = [LETTERS[i::3] for i in range(3)]


def word_counts(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word, n``: words of ``shortest`` letters or more that occur ``least`` times or more in all texts."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(text, F.lit(f"[a-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def signatures(word: Column, shorter: Column) -> Column:
    """Signatures to meet words with which the shorter of the two has ``shorter`` letters."""
    half = F.floor(shorter / 2).cast("int")
    ends = [F.concat(F.lit("<"), F.left(word, half)), F.concat(F.lit(">"), F.right(word, half))]
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    kept = [F.translate(letters, "".join(part for part in PARTS if part != own), "") for own in PARTS]
    return F.array(*[F.xxhash64(shorter, F.lit(i), some, end) for i, some in enumerate(kept) for end in ends])


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs, both ways round, that differ by exactly one letter."""
    size = F.length("word")
    own = counts.select("word", "n", F.explode(signatures(F.col("word"), size)).alias("key"))
    longer = F.concat(signatures(F.col("word"), size), signatures(F.col("word"), size - 1))
    others = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(longer).alias("key"))
    # Words of one length meet both ways round; one way is enough.
    once = (F.length("near") > F.length("word")) | (F.col("near") > F.col("word"))
    met = own.join(others, "key").where(once & (F.levenshtein("word", "near", 1) == 1))
    pairs = met.select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")
    ))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def variants(docs: DataFrame, times: int = 10) -> DataFrame:
    """Each word with the form that it is likely a variant of: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent near word, equal ones by code points, if it occurs at least ``times`` as often;
    else null. ``root`` is found by following forms to the last one, and is the word itself if it has none.
    ``n_near`` counts the near words. Null texts have no words; repeated rows count as often as they stand.
    """
    work = WorkFolder(docs.sparkSession)
    counts = work.stage(word_counts(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word")))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form = -F.col("best.rank") >= times * F.col("n")
    found = work.stage(
        counts.join(near, "word", "left").select(
            "word", F.when(form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(form, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    # Every form occurs ``times`` as often as the word before it, which bounds the steps; each turn doubles them.
    most = found.agg(F.max("n")).first()[0] or 1
    steps = math.ceil(math.log(most, times)) + 1
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        after = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = work.stage(
            links.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots"
        )
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
