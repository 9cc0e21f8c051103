"""Spelling variants against a comparison of all words with each other. All texts are made up for the tests."""

import random
import re
from collections import Counter

from rosterline.llm import spelling


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts):
    words = Counter(
        word for text in texts for word in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    )
    n = {word: count for word, count in words.items() if len(word) >= 7 and count > 1}
    near = {word: [other for other in n if one_letter_apart(word, other)] for word in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-n[other], other), default=None)
        if best and n[best] >= 10 * n[word]:
            form[word] = best
    out = []
    for word in n:
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n[word], len(near[word]), n.get(form.get(word))))
    return sorted(out, key=str)


def test_equals_a_plain_comparison(spark):
    rng = random.Random(4)
    words = []
    for _ in range(60):
        word = "".join(rng.choice("abéÀ") for _ in range(rng.randrange(7, 10)))
        words += [word] * rng.choice([1, 2, 30])
        for _ in range(4):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", "éa"]) + word[at + 1 :]
            words += [word] * rng.choice([1, 2, 3, 40])
    # A chain of forms, each at least ten times as frequent as the one before.
    words += ["chainaaa"] * 2 + ["chainaab"] * 20 + ["chainabb"] * 200 + ["chainbbb"] * 2000
    rng.shuffle(words)
    texts = [" ".join(words[i::7]) for i in range(7)] + [None, "", "12 ... ", "Aaaaaaaa-aaaaaaaa", "x" * 50_000, "x" * 50_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = sorted(map(tuple, spelling.variants(docs).collect()), key=str)
    assert found == plain(texts)
    assert ("chainaaa", "chainaab", "chainbbb", 2, 1, 20) in found


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect() == []
