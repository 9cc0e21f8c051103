"""Repeated passages against a comparison of all places with each other. All texts are made up for the tests."""

import random
import re

import numpy as np

from rosterline.llm import repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text, least=8):
    words = WORD.findall(text or "")
    places = {}
    for i in range(len(words) - least + 1):
        places.setdefault(tuple(words[i : i + least]), []).append(i)
    inside = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(least)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    chars = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), chars, len(lines) - len(set(lines)), len(inside)


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "one", "a " * 500, "x" * 50_000, "# a\n\n# a\r\n# a\n \n", "é\xa0b c é\x1cd", "one"]
    texts += [" ".join(rng.choice("abc|") for _ in range(rng.randrange(120))) for _ in range(60)]
    passage = " ".join(f"w{i}" for i in range(60))
    texts += [f"{passage} end {passage}", " ".join(f"v{i}" for i in range(900)) + f" {passage} and {passage}"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = {r.doc_id: r for r in repetition.judged(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(text), text
        assert sum(s.end - s.start for s in r.repeats) == r.n_repeat_words
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert rows[4].longest_repeat == 499 and not rows[4].kept
    assert rows[len(texts) - 2].longest_repeat == 60 and not rows[len(texts) - 2].kept
    assert rows[len(texts) - 1].longest_repeat == 60 and rows[len(texts) - 1].kept


def test_a_long_part_that_comes_twice_fails(spark):
    words = [f"w{i}" for i in range(600)]
    text = " ".join(words + words[:80])
    (row,) = repetition.judged(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert not row.base_failed and not row.kept and [tuple(s) for s in row.repeats] == [(0, 80), (600, 680)]


def test_longest_repeats_of_every_place():
    rng = np.random.default_rng(0)
    for _ in range(200):
        codes = rng.integers(0, rng.integers(1, 5), rng.integers(0, 40))
        text = codes.tolist()

        def shared(i, j):
            n = 0
            while max(i, j) + n < len(text) and text[i + n] == text[j + n]:
                n += 1
            return n

        want = [max((shared(i, j) for j in range(len(text)) if j != i), default=0) for i in range(len(text))]
        assert repetition.repeat_lengths(codes).tolist() == want


def test_no_texts(spark):
    assert repetition.judged(spark.createDataFrame([], "doc_id long, text string")).collect() == []
