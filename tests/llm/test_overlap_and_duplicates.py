"""Benchmark windows and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re

from inkstone.llm import minhash, overlap
from inkstone.llm.components import components


def _low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_windows_match_brute_force(spark, data_dir, tmp_path):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    folder = os.path.join(data_dir, "sf0.001")
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    # Made up: short items, shared ones, odd letters, repeats of one word, and nothing at all.
    items += [(900, "Zed"), (901, "É zed one"), (902, None), (903, "..."), (904, "a b c d e f g h i j k"), (905, "A-B c. d e f g h i j"), (906, "x x"), (907, "x " * 12)]
    texts += [(10**6 + i, t) for i, t in enumerate([None, "", "zed", "É ZED, one", "é zed one", "0 a b c d e f g h i j k", "x x x", "x " * 15, "b c d e f g h i j k"])]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = word.findall(_low(text))
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    rows = {r.doc_id: r for r in overlap.benchmark_overlap(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for doc, text in texts:
        w, hit, found = word.findall(_low(text)), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i : i + n])):
                    hit |= {*range(i, i + n)}
                    found |= own
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(rows[doc])[1:] == (len(w), len(hit), len(found), digest, bool(hit)), text
    docs = spark.read.parquet(str(tmp_path / "documents.parquet")).withColumnRenamed("text", "text")
    assert overlap.drop_contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == len(texts)


def test_documents_are_cut_by_compiled_code(spark):
    texts = spark.createDataFrame([(1, "A b. c d"), (2, "É B"), (3, None)], "doc_id long, text string")
    places = overlap.shingle_places(texts.select("doc_id", overlap.words_of(texts["text"]).alias("words")), 3)
    assert "lambda" not in places._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.doc_id, r.n, r.place) for r in places.collect()) == [(1, 4, 0), (1, 4, 1)]


def test_overlap_of_odd_rows(spark, tmp_path):
    # Made up: ids that are missing or shared, texts without words, and letters beyond A to Z.
    items = [(1, "One two three four"), (2, "É zed"), (None, "lone"), (4, None), (5, "one TWO three four")]
    texts = [(None, "x ONE, two three four"), (None, None), (7, "É ZED"), (7, "é zed"), (7, "É ZED"), (8, "lone"), (9, ".."), (10, "éOne two three four"), (11, "İI É zEd one-two")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report = overlap.benchmark_overlap(spark, str(tmp_path))
    assert "regexp" not in report._jdf.queryExecution().optimizedPlan().toString()  # slower than a split for counting words
    got = [(r.doc_id, r.n_words, r.n_hit, r.n_items) for r in report.collect()]
    want = [(None, 5, 4, 2), (None, 0, 4, 2), (7, 2, 2, 1), (7, 2, 2, 1), (7, 2, 2, 1), (8, 1, 1, 0), (9, 0, 0, 0), (10, 4, 0, 0), (11, 5, 2, 1)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert overlap.contamination(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def _groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", _low(text))
        sets[i] = {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if w else set()
    group = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                least, most = sorted((group[i], group[j]))
                group = {k: least if g == most else g for k, g in group.items()}
    return group


def test_groups_match_brute_force(spark, data_dir):
    chance = random.Random(5)
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).collect()}
    for i, text in enumerate([None, None, "", "one", "ONE", "one two", "One  two", "é x", "É x"]):
        texts[2000 + i] = text
    base = [f"w{i}" for i in range(60)]
    for i in range(120):  # a crowd of near copies, most of them too far from each other to link directly
        own = list(base)
        for k in chance.sample(range(60), 1 + i % 6):
            own[k] = f"new{i}"
        texts[3000 + i] = " ".join(own)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(table, shingle=2).collect()}
    assert got == _groups(texts)


def test_filtering_keeps_columns_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", 1), (2, "a b c", 2), (None, "a b c", 3), (4, None, 4)], "doc_id long, text string, component_id long")
    kept = minhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.component_id for r in kept.collect()) == [1, 3, 4]
    assert minhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(900, 800), (5, 5)], "a long, b long"))
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(301)}, 800: 800, 900: 800}
