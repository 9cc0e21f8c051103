"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterline.llm import archives, common, decontaminate, languages, lines, mixing, quality, shards, similar, token_store, vectors

DOCS = "doc_id long, text string, lang string, source string"


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(count))


def docs(spark, texts, **more):
    rows = [(i, text, "en", None if i % 3 else "web") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, DOCS)
    return frame.withColumns({name: F.lit(value) for name, value in more.items()})


ODD = [None, "", " \n ", "!!! ...", "one", "x" * 50_000, "one two\x00three", "one"]


def test_near_duplicates_link_through_a_third_text(spark):
    base = words(1, 60).split()
    texts = [" ".join(base), " ".join(base[:54] + ["p"] * 6), " ".join(["q"] * 6 + base[6:54] + ["p"] * 6), *ODD]
    found = {r.doc_id: r for r in similar.duplicate_groups(docs(spark, texts, n="clash")).collect()}
    assert [found[i].component_id for i in range(3)] == [0, 0, 0]
    assert found[3].n_shingles == found[5].n_shingles == 0
    assert found[10].component_id == found[7].component_id == 7
    assert len(similar.keep_one_of_each(docs(spark, texts)).collect()) == len(texts) - 3


def test_tree_loses_no_similar_pair():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 5, (200, 64))
    points[100:] = points[:100] + rng.integers(0, 2, (100, 64)) * (rng.random((100, 1)) < 0.5)
    sizes = points.sum(axis=1)
    q, p = similar.Tree(points, sizes).search(points, sizes)
    shared = np.minimum(points[:, None], points[None]).sum(axis=2)
    want = shared >= similar._needed(sizes[:, None], sizes[None])
    assert want[q, p].all() and len(set(zip(q.tolist(), p.tolist()))) == want.sum()


@pytest.mark.parametrize(("small", "large", "both"), [(30, 33, 27), (32, 38, 30), (64, 69, 57), (128, 131, 111), (512, 517, 441)])
def test_points_of_two_widths_keep_pairs_at_the_threshold(small, large, both):
    assert 100 * both == similar.SIMILAR * (small + large - both)
    rng = np.random.default_rng(small + large)
    for _ in range(300):
        codes = rng.integers(0, 1 << 63, small + large - both, dtype=np.uint64)
        sets, sizes = [codes[:small], codes[small - both :]], np.array([small, large])
        data = [similar.point(found) for found in sets]
        fine = similar.points(data, sizes, min(map(len, data)))
        assert fine.min(axis=0).sum() >= both
        assert len(similar.Tree(fine[1:], sizes[1:]).search(fine[:1], sizes[:1])[0]) == 1


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 8]) for i in range(300)]
    rows += [(i, rows[20][1]) for i in range(300, 360)]
    rows += [(1000, None), (1020, [None, 1.0]), (1040, [float("nan")] * 6), (1060, [float("inf")] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in vectors.nearest_vectors(frame, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    codes = {i: np.floor(np.array(v) * 64).astype(int) for i, v in rows if i < 1000}
    for query in range(0, 360, 20):
        best = sorted((-int(codes[query] @ v), i) for i, v in codes.items() if i != query)[:5]
        assert got[query] == [(i, -score) for score, i in best]
    assert len(got) == 18


def test_tokens_survive_the_grammar(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(file)
    rng = random.Random(3)
    signs = "aBz .,!'\")-1½İıſßéΣςカ\u0323\u0307\u09dd\u0f4d\u0301\u200d漢🧭\x85\n"
    texts = [*ODD, "Ça ǰ J̌ It's... (well), don't! A_B c.d <|endoftext|> İstanbul", (words(4, 30) + " ") * 200, "ALİ, AYŞE"]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 30))) for _ in range(1500)]
    frame = docs(spark, texts)
    rows = token_store.token_digests(frame, file).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_random_access_reads_a_passage(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = (words(5, 20) + " ") * 100
    token_store.write_tokens(docs(spark, ["first", text, "last"]), str(tmp_path / "t"), file)
    shards_read = spark.read.parquet(str(tmp_path / "t"))
    whole = token_store.read_passage(shards_read, 1)
    assert token_store.read_passage(shards_read, 1, 701, 33) == whole[701:734]
    assert token_store.read_passage(shards_read, 9) is None


def test_ring_balances_and_moves_little():
    loads = {cell: 50 + cell % 100 for cell in range(4000)}
    eight, nine = (shards.assign_cells(loads, n, 4000) for n in (8, 9))
    sizes = [sum(loads[c] for c in loads if eight[c] == s) for s in range(8)]
    assert max(sizes) <= 1.01 * sum(sizes) / 8 and min(sizes) >= 0.95 * sum(sizes) / 8
    assert sum(eight[c] != nine[c] for c in loads) < 0.4 * len(loads)


def test_shards_number_their_rows(spark):
    rows = shards.document_shards(docs(spark, [*ODD, *(words(i, 50) for i in range(60))], shard=1, size=2)).collect()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(rows) == 68


def test_archives_refer_equal_payloads_to_the_last_page(spark, tmp_path):
    long = "<p>\r\n\r\nWARC/1.1 é</p>" * 60
    rows = [(1, "https://www.a.example/x", long), (2, None, long), (3, "no url", "short"), (4, "http://[bad", "short"), (5, "https://www.a.example/x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in archives.archived_pages(pages).collect()}
    assert (got[1].record_type, got[1].refers_to, got[1].payload_bytes) == ("revisit", 2, len(long.encode()))
    assert [got[i].record_type for i in (2, 3, 4, 5)] == ["response"] * 4 and got[5].payload_bytes == 0
    archive, index = str(tmp_path / "a"), str(tmp_path / "i")
    archives.write_archives(pages, archive)
    archives.index_archives(spark, archive, index)
    found = archives.find_captures(spark, index, "http://a.example/x")
    assert sorted(c["page_id"] for c in found) == [1, 5]
    assert archives.read_capture(spark, found[0]).startswith(b"WARC/1.1\r\n")


def test_passages_are_found_with_their_places(spark):
    item = words(7, 20)
    text = "Before, " + item.upper() + "! " + words(8, 30)
    items = spark.createDataFrame([("a", item), ("b", "two words"), ("c", ""), ("d", None), (None, item)], "item_id string, text string")
    for size in (32 << 20, 100):
        found = decontaminate.find_test_items(docs(spark, [text, "TWO, words", *ODD], hits=1), items, automaton_bytes=size)
        rows = {r.doc_id: r["__found"] for r in found.collect()}
        assert (len(rows[0]["hits"]), rows[0]["items"], rows[1]["items"]) == (20, ["a"], ["b"])
        assert text[rows[0].spans[0].start : rows[0].spans[0].end] == item.upper()
        assert rows[2].n_words == 0 and len(decontaminate.drop_contaminated(docs(spark, [text, *ODD]), items).collect()) == len(ODD)


def test_languages_and_mixed_spans(spark):
    english, german = "the cat sat on the mat with the hat ", "der hund und die katze sind nicht dort "
    rows = [(i, (english, german)[i % 2] * 5, ("en", "de")[i % 2], None) for i in range(40)]
    model = languages.train(spark.createDataFrame(rows, DOCS))
    assert [model.predict(t)[0] for t in (english, german, "123 !", None)] == ["en", "de", "und", "und"]
    assert [s["lang"] for s in model.predict(english * 5 + german * 5)[2]] == ["en", "de"]
    assert len(languages.keep_identified(docs(spark, ODD, score=1)).collect()) == 4
    scores = np.random.default_rng(2).normal(size=(7, 2))
    path = languages.viterbi(scores, 0.7)
    value = lambda p: sum(scores[i, k] for i, k in enumerate(p)) - 0.7 * sum(a != b for a, b in zip(p, p[1:]))
    assert value(path) == pytest.approx(max(value([n >> i & 1 for i in range(7)]) for n in range(128)))


def test_two_languages_may_beat_a_third_that_is_best_overall(monkeypatch):
    monkeypatch.setattr(languages.Model, "word_scores", lambda self, scores: scores)
    model = languages.Model(["a", "b", "c"], np.zeros((0, 3)), np.zeros((0, 3), bool), 12.0)
    scores = np.array([[2.0, -9.0, 0.0]] * 5 + [[-9.0, 2.0, 0.0]] * 5)
    assert model.label_words(scores).tolist() == [0] * 5 + [1] * 5
    rng = np.random.default_rng(4)
    for _ in range(500):
        scores = np.repeat(rng.normal(size=(3, 3)), 5, axis=0) * 2
        assert model.label_words(scores).tolist() == languages.viterbi(scores, 12.0).tolist()


def test_quality_tells_noise_from_prose(spark):
    rows = [(i, words(i % 7, 40) if i % 2 else "### %% " * 40, i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table, table.drop("text"))
    scored = {r.doc_id: r.score for r in quality.score(docs(spark, [words(3, 40), "### %% " * 30, *ODD]), model).collect()}
    assert scored[0] > 0.5 > scored[1] and all(0 <= s <= 1 for s in scored.values())


def test_quality_learns_from_all_of_every_text(spark):
    rows = [(i, f"{words(i, 1500)} {'' if i % 2 else '### %% ' * 800}", i % 2) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table, table.drop("text"), dictionary_bytes=20_000)
    assert len(model.good) == len(model.bad) == 20_000
    assert model.bad.count(b"### %%") > 400 and b"#" not in model.good
    sizes = [10 if i % 2 else 5000 for i in range(100)]
    most = quality.share(sizes, 10_000)
    assert 9_900 < sum(min(size, most) for size in sizes) <= 10_000
    text = bytes(range(100)) * 50
    assert len(quality.sample(text, most)) == most and quality.sample(text[:10], most) == text[:10]


def test_scores_keep_the_proportions_of_the_labels(spark):
    # Nine in ten texts are good, and every third label is wrong, so no text is certain.
    rng = random.Random(8)
    rows = []
    for i in range(600):
        good = i % 10 > 0
        rows.append((i, words(i % 9, 30) if good == (rng.random() < 0.67) else "### %% " * 20, int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.score(table, quality.train(table, table.drop("text"), docs_per_label=50)).agg(F.avg("score")).first()[0]
    assert abs(scored - 0.9) < 0.05


def test_mix_meets_its_targets(spark):
    texts = [*ODD, *(words(i, 20 + i) for i in range(80))]
    rows = mixing.document_mix(docs(spark, texts, target=1)).collect()
    assert len(rows) == len(texts) and all(r.taken <= 2 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 1
    mixed = mixing.mixed_documents(docs(spark, texts)).collect()
    assert abs(sum(len((r.text or "").split()) for r in mixed) - sum(r.taken for r in rows)) <= 2


def test_mix_has_an_order_that_keeps_the_weights(spark):
    frame = docs(spark, [*ODD, *(words(i, 20 + i) for i in range(80))], slot=-1)
    rows = {r.doc_id: r for r in mixing.document_mix(frame).collect()}
    pieces = mixing.document_pieces(frame, 16).orderBy("slot", "offset").collect()
    taken, blocks = dict.fromkeys(rows, 0), {}
    for r in pieces:
        taken[r.doc_id] += r.end_word - r.first_word
        assert blocks.setdefault(r.slot, [r.source, 0]) == [r.source, r.offset]  # slots have no gap and one source
        blocks[r.slot][1] += r.end_word - r.first_word
    assert taken == {i: r.taken for i, r in rows.items()} and max(size for _, size in blocks.values()) == 16
    order = [source for source, _ in blocks.values()]
    share = order.count("web") / len(order)
    assert all(abs(order[i : i + 40].count("web") - 40 * share) <= 4 for i in range(len(order) - 39))
    assert all((r.first_slot is None) == (r.taken == 0) for r in rows.values())
    starts = {}
    for r in mixing.document_pieces(frame).where("first_word = 0").collect():
        starts[r.doc_id] = min(r.slot, starts.get(r.doc_id, r.slot))
    assert starts == {i: r.first_slot for i, r in rows.items() if r.taken}
    assert all(r.slot >= 0 for r in mixing.mixed_documents(frame).collect())


def test_repeated_passages_go_but_the_first_stays(spark):
    passage = "first line\nsecond line\n\nthird line"
    got = lines.drop_repeated_lines(docs(spark, [f"a\n{passage}\nb", f"c\n{passage}\nd", "x\nx\nx\nx\nx", *ODD], n_lines=0))
    text = {r.doc_id: r.text for r in got.collect()}
    assert text[0] == f"a\n{passage}\nb" and text[1] == "c\nd" and text[2] == "x"
    assert [text[i + 3] for i in range(len(ODD))] == ODD


def test_repeated_passages_of_one_and_two_lines_go(spark):
    long, half, other = words(60, 60), words(61, 30), words(62, 25)
    texts = [
        f"a\n{long}\nb\nc\n{half}\n\n{other}\nd", f"e\n {long}\nf", f"g\n{half}\n{other}\nh", f"i\n{half}\nj", long,
        "three short words\nhere", "three short words\nhere", "\u6587" * 400, "k\n" + "\u6587" * 400, f"{long}\n{half}",
    ]
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.drop_repeated_lines(docs(spark, texts)).collect()}
    assert [got[i] for i in range(10)] == [
        (texts[0], 0), ("e\nf", 1), ("g\nh", 2), (texts[3], 0), ("", 1), (texts[5], 0), ("", 2), (texts[7], 0), ("k", 1), (half, 1),
    ]


def test_empty_tables(spark):
    none = docs(spark, ["x"]).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id string, text string")
    frames = [
        similar.duplicate_groups(none), shards.document_shards(none), mixing.document_mix(none), lines.drop_repeated_lines(none),
        decontaminate.contamination(none, items), languages.language_labels(none),
        quality.quality_scores(none, spark.createDataFrame([], "doc_id long, quality int")),
        vectors.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        archives.archived_pages(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [frame.count() for frame in frames] == [0] * len(frames)


def test_frequent_passages_and_large_families_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 8)
    monkeypatch.setattr(similar, "PARTNERS", 4)
    passage, rng, texts = words(50, 60), random.Random(6), []
    for i in range(40):
        texts.append(passage + " " + words(100 + i, 30 + 5 * i))  # all share a passage, none is a copy
    for i in range(60):  # one family, whose members differ from each other in a few words
        text = words(51, 150).split()
        for place in rng.sample(range(150), i % 4):
            text[place] = f"new{i}"
        texts.append(" ".join(text))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    want = [*range(len(texts))]
    for _ in range(4):
        for i, a in enumerate(sets):
            want[i] = min(want[j] for j, b in enumerate(sets) if 100 * len(a & b) >= 75 * len(a | b))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.duplicate_groups(docs(spark, texts)).collect()}
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_the_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(7)
    passage = rng.integers(0, 50, 3000)
    streams = [np.concatenate([passage, rng.integers(0, 50, 40)]) for _ in range(40)] + [np.zeros(0, np.int64), np.full(5000, 7)]
    lengths = np.array([len(s) for s in streams])
    rules, symbols, new = token_store.compress(np.concatenate(streams), lengths, 50)
    inside = np.ones(len(symbols), bool)
    inside[np.cumsum(new)[new > 0] - 1] = False
    counts = np.unique(np.stack([symbols[:-1], symbols[1:]])[:, inside[:-1]], axis=1, return_counts=True)[1]
    assert counts.max(initial=0) < 32
    grammar = token_store.Grammar(rules, token_store.expansion_sizes(rules, 50), 50)
    assert (grammar.decode(symbols) == np.concatenate(streams)).all()
    assert new[40] == 0 and new[41] < 100 and symbols.size < 4000


def test_one_of_each_repeated_row_stays(spark):
    frame = docs(spark, [words(1, 60), words(1, 60), words(2, 60), None])
    kept = similar.keep_one_of_each(frame.union(frame))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_empty_tables_give_no_tokens(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_store.token_digests(docs(spark, []), file).collect() == []


def test_repeated_words_are_looked_up_once():
    class Counted(token_store.WordIds):
        lookups = 0

        def get(self, word):
            self.lookups += 1
            return super().get(word)

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = Counted(file.read())
    texts = pa.array(["Some words, some more. " * 500, None, "more words " * 500])
    first, empty, last = words.encode_all(texts)
    assert first.tolist() == words.tokenizer.encode(texts[0].as_py()).ids and not len(empty)
    assert last.tolist() == words.tokenizer.encode(texts[2].as_py()).ids
    assert words.lookups < 50


def test_finished_batches_leave_no_memory_behind(monkeypatch):
    class Pool:
        released = 0

        def release_unused(self):
            self.released += 1

    pool = Pool()
    monkeypatch.setattr(common.pa, "default_memory_pool", lambda: pool)
    batch = pa.RecordBatch.from_pydict({"text": ["a", "b", "c"]})
    assert [part.num_rows for part in common.slices(iter([batch]), 2)] == [2, 1] and pool.released == 1
    assert [part.num_rows for part in common.even_slices(iter([batch]), 1)] == [1, 1, 1] and pool.released == 2


def test_texts_are_sent_once_to_find_their_language(spark, monkeypatch):
    frame = docs(spark, ["the cat and the dog", "le chat et le chien", "..."], score="own").withColumn("lang", F.lit(None).cast("string"))
    sent = []
    monkeypatch.setattr(languages, "identify", lambda rows, model, real=languages.identify: sent.append(rows.schema) or real(rows, model))
    labelled = frame.withColumn("lang", F.when(F.col("doc_id") == 0, "en"))
    kept = languages.keep_identified(labelled)
    assert sent[0].simpleString().count("text:") == 1
    assert kept.columns == frame.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == {0, 1} and rows[1].text.startswith("le chat") and rows[1].score == "own" and rows[1].lang == "en"
