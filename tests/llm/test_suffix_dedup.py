"""Repeated strings against a search through all strings."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from inkstone.llm.suffix_dedup import LENGTH, remove_repeats


def plain(texts: dict[int, str | None]) -> dict[int, bytes]:
    data = {i: (t or "").encode() for i, t in texts.items()}
    often = Counter(d[p : p + LENGTH] for d in data.values() for p in range(len(d) - LENGTH + 1))
    kept = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for p in range(len(d) - LENGTH + 1):
            if often[d[p : p + LENGTH]] > 1:
                gone[p : p + LENGTH] = b"\1" * LENGTH
        kept[i] = bytes(b for b, g in zip(d, gone) if not g)
    return kept


@pytest.mark.parametrize("batches", [1, 3])
def test_what_is_left_matches_a_plain_search(spark, data_dir, batches):
    chance = random.Random(3)
    made = lambda n: "".join(chance.choices("etaoin shrdlé", k=n))
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).limit(100).collect()}
    exact, longer, crowd = made(LENGTH), made(900), made(500)
    odd = [None, "", "short", "x" * 450, "ab" * 150, exact, "a" + exact + "b", exact[:-1] + "!", longer, made(40) + longer[300:700] + made(50), longer[:350], made(2000)]
    odd += [crowd[: 100 + 13 * k] + made(30) + crowd[250 + k :] for k in range(25)]
    texts |= {5000 + i: t for i, t in enumerate(odd)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(table, batches).collect()}
    wanted = plain(texts)
    assert {i for i in texts if got[i] != wanted[i]} == set()


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
