"""Mined negatives against a plain search over all pairs."""

import math

import numpy as np

from rosterline.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


def plain(rows, every, positives=5, negatives=10):
    used = {}
    for vec_id, label, vector, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            found = (label, [math.floor(256 * x) for x in vector])
            used[vec_id] = min(found, used.get(vec_id, found))
    out = []
    for anchor, (label, codes) in used.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(codes, c)), i, l) for i, (l, c) in used.items() if i != anchor)
        for p, positive, _ in [row for row in scored if row[2] == label][:positives]:
            fit = [(n, i) for n, i, l in scored if l != label and -30 * p <= -100 * n <= -90 * p]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit[:negatives], 1)]
    return sorted(out)


def test_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "PART_ANCHORS", 3)
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(3)), [float(x) for x in rng.normal(0.1, 0.3, 11)], "extra") for i in range(400)]
    rows += [(400 + i, 1, rows[20][2], "tied") for i in range(30)]
    rows += [rows[40], (60, 0, rows[3][2], "same id"), (500, 2, [1.0, -0.5], "short"), (520, 9, rows[1][2], "alone")]
    rows += [(540, None, rows[1][2], None), (560, 1, None, None), (580, 1, [None] * 11, None)]
    rows += [(600, 1, [math.nan] * 11, None), (620, 1, [math.inf] * 11, None), (640, 1, [], None), (None, 1, [1.0], None)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), every=20)
    assert sorted(map(tuple, found.collect())) == plain([row for row in rows if row[0] is not None], 20)


def test_lookups_give_exact_scores():
    rng = np.random.default_rng(6)
    for top in (1, 300, 1 << 27):
        rows, anchors = rng.integers(-top, top + 1, (50, 24)), rng.integers(-top, top + 1, (7, 24))
        rows[0], anchors[0] = -top, top
        assert (hard_negatives.scores(hard_negatives.bit_planes(rows), anchors) == rows @ anchors.T).all()


def test_no_vectors(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA)).collect() == []
