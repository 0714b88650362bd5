"""Repeated lines against comparing all lines with each other."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pandas as pd
from hypothesis import given
from hypothesis import strategies as st

from inkstone.llm import line_dedup
from inkstone.llm.line_dedup import LEAST_CHARS, PAIRED, Comparison, allowed_edits, cut_repeated_lines, drop_repeated_lines, run_keys, within_edits


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@given(st.text("ab", max_size=12), st.text("ab", max_size=12), st.integers(1, 4))
def test_banded_distance(a, b, edits):
    assert within_edits(a, b, edits) == (distance(a, b) <= edits)


def test_distances_of_many_pairs():
    # Made up: random letters, edited up to and beyond what is allowed.
    chance = random.Random(8)
    lines = ["".join(chance.choices("abcdef", k=n)) for n in (0, 1, 60, 149, 150, 400)]
    lines += [edited(x, k, chance) for x in lines[2:] for k in (1, 2, 3, 8, 9)]
    a, b = (x.ravel() for x in np.indices((len(lines), len(lines))))
    edits = np.array([chance.choice([1, 2, 3, 8]) for _ in a])
    assert Comparison(lines).within(a, b, edits).tolist() == [within_edits(lines[i], lines[j], k) for i, j, k in zip(a, b, edits)]


def test_lines_that_meet_by_many_keys_are_compared_once(monkeypatch):
    # Made up: all lines share a long passage, and every other one is an edited copy of the line before it.
    chance = random.Random(9)
    letters = lambda n: "".join(chance.choices("abcdefghij", k=n))
    passage, lines, compared = letters(400), [], Counter()
    for _ in range(20):
        lines.append(passage + letters(100))
        lines.append(edited(lines[-1], 5, chance))

    def similar(self, a, b, whole=Comparison.similar):
        compared.update(frozenset(x) for x in zip(a.tolist(), b.tolist()))
        return whole(self, a, b)

    monkeypatch.setattr(Comparison, "similar", similar)
    # All lines are in every group, so that they have the same numbers.
    keys, number, (at, until) = run_keys(lines)
    table = pd.DataFrame({"key": keys, "line": number, "at": at, "until": until, "said": [lines[i] for i in number]})
    groups = [group for _, group in table.groupby("key") if group["line"].nunique() == len(lines)]
    shared = pd.concat(map(line_dedup._links_within, groups))
    assert len(groups) > 1 and max(compared.values()) == 1
    monkeypatch.undo()
    links = pd.concat(line_dedup._links_within(group) for _, group in table.groupby("key"))
    assert {frozenset(x) for x in zip(links.a, links.b)} == {frozenset((i, i + 1)) for i in range(0, 40, 2)}
    assert len(shared) <= len(links)


def plain(texts: dict[int, str | None]) -> dict[int, str | None]:
    places = [(doc, i, x.strip()) for doc in sorted(texts) for i, x in enumerate((texts[doc] or "").split("\n")) if x.strip()]
    distinct = list(dict.fromkeys(x for *_, x in places))
    group = {x: x for x in distinct}
    for i, x in enumerate(distinct):
        for y in distinct[i + 1 :]:
            if min(len(x), len(y)) >= LEAST_CHARS and group[x] != group[y] and within_edits(x, y, allowed_edits(min(len(x), len(y)))):
                old = group[y]
                group = {k: group[x] if g == old else g for k, g in group.items()}
    seen, gone = set(), set()
    for doc, i, x in places:
        if group[x] in seen:
            gone.add((doc, i))
        seen.add(group[x])
    return {d: t if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in texts.items()}


def test_what_is_left_matches_all_comparisons(spark, data_dir):
    chance = random.Random(2)
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).limit(80).collect()}
    base = "a line of text that very many others resemble"
    vary = lambda: "".join(chance.choice("xyz") if chance.random() < 0.04 else c for c in base)
    longer = lambda: "".join(chance.choice(["", "x", "y" + c]) if chance.random() < 0.012 else c for c in base * 3)
    drop = lambda: base[: (k := chance.randrange(len(base)))] + base[k + 1 :]
    for i in range(60):
        texts[7000 + i] = "\n".join([vary(), drop(), "short", "  " + vary() + " ", longer(), f"é {i} a line with a number in it"])
    texts |= {8000: None, 8001: "", 8002: "\n\n", 8003: base + "\n" + base, 8004: base}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.row.doc_id: r.left for r in cut_repeated_lines(table).collect()}
    wanted = plain(texts)
    assert {i for i in texts if got[i] != wanted[i]} == set()


def test_dropping_keeps_columns_and_whole_documents(spark):
    line = "some line of a text that is long enough"
    rows = [(1, line, 7), (2, line, 8), (3, line + "\nmore", 9), (None, line, 10), (5, None, 11), (6, "", 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places long")
    kept = drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r.places: r.text for r in kept.collect()} == {7: line, 9: "more", 10: line, 11: None, 12: ""}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_crowd_that_differs_in_one_place(spark):
    # Made up: 40 lines that differ in one character alone, some with two characters there, and one with two of its own.
    line = "the same words stand here {} and here too".format
    letters = [chr(0x430 + i) for i in range(40)]
    inserted = [line(x + y) for x, y in zip(letters[:20], letters[20:])]
    texts = [line("?!"), *map(line, letters), *inserted]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert left == {0: texts[0], 1: texts[1]}


def test_short_lines_go_when_equal(spark):
    docs = spark.createDataFrame([(1, "Menu\n\nfirst\n\nMenu"), (2, " Menu \nMenus\n\nsecond")], "doc_id long, text string")
    left = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert left == {1: "Menu\n\nfirst\n", 2: "Menus\n\nsecond"}


def edited(line: str, edits: int, chance: random.Random) -> str:
    """``line``, not shortened, with evenly spread edits, which leave the shortest runs."""
    for i in range(edits, 0, -1):
        at = i * len(line) // (edits + 1)
        line = line[:at] + chance.choice(["#", "#" + line[at : at + 1]]) + line[at + 1 :]
    return line


def test_long_lines_meet_and_match(spark):
    # Made up: random letters, so that lines are similar only where a copy was edited.
    chance = random.Random(5)
    lines = ["".join(chance.choices("abcdefghij", k=n)) for n in (100, 101, 149, 150, 237, 500, 1203, 5000)]
    near = [edited(x, len(x) // 50 - 1, chance) + "#" for x in lines]
    far = ["".join("#" if i % 40 == 0 else c for i, c in enumerate(x)) for x in lines]
    for x, y in zip(lines, near):
        keys, number, _ = run_keys([x, y])
        assert set(keys[number == 0]) & set(keys[number == 1])
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(near + ["end"])), (3, "\n".join(far))], "doc_id long, text string")
    left = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert left == {1: "\n".join(lines), 2: "end", 3: "\n".join(far)}


def test_many_long_lines_that_share_a_phrase(spark):
    # Made up: all lines have one phrase in common, and every third is an edited copy of the line before it.
    chance = random.Random(6)
    phrase, texts, kept = "all of these lines have this same long phrase in common", [], []
    for i in range(2 * PAIRED):
        line = phrase + "".join(chance.choices("abcdefghij", k=100))
        texts += [line, edited(line, 2, chance)] if i % 2 else [line]
        kept.append(line)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.text for r in drop_repeated_lines(docs).collect()) == sorted(kept)


def test_few_keys_for_long_lines():
    # Made up: a line of random letters, and one that says the same over and over.
    chance = random.Random(7)
    line, same = "".join(chance.choices("abcdefghij", k=20_000)), "over and " * 2000
    _, number, places = run_keys([line, same])
    assert sum(number == 0) < len(line) / 15
    assert sum(number == 1) <= 9
    assert (places[0] <= places[1]).all() and places[1].max() < len(line)
