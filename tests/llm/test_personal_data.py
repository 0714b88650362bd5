"""Patterns against their plain definition, gradients against differences, and the tagger on unseen text."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from inkstone.llm import personal_data as pd_
from inkstone.llm.tagger import Tagger, codes

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(d: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            d = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in re.findall("[0-9]+", m[0])), "card": 14 <= len(d) <= 19 and _luhn(d), "phone": 10 <= len(d) <= 15}[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return [(s, e, k) for s, _, e, k in sorted(found)]


# Made-up fragments that come near the patterns from all sides.
PIECES = ["a.b@c.de", "x@y", "@", "1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 123-4567", "+", "0", "00000000000000", ".", "-", " ", "(", "é", "a" * 70, "%", "1.", "7"]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_patterns_match_their_definition(text):
    assert pd_.pattern_spans(text) == plain_spans(text)


def test_gradients_match_differences():
    tagger = Tagger.untrained(3, 4, 5, 1)
    chars, tags = np.array([codes("ab1@ x"), codes("zz 9.9")]).T, np.array([[0, 1, 2, 2, 0, 0], [0, 0, 1, 0, 1, 2]]).T
    _, grads = tagger.gradients(chars, tags)
    for name, weights in tagger.weights.items():
        place = np.unravel_index(np.abs(grads[name]).argmax(), weights.shape)
        old, losses = weights[place], []
        for step in (1e-5, -1e-5):
            weights[place] = old + step
            losses.append(tagger.gradients(chars, tags)[0])
        weights[place] = old
        assert abs((losses[0] - losses[1]) / 2e-5 - grads[name][place]) < 1e-5, name


def test_tagger_labels_unseen_windows():
    tagger, chance = pd_.trained_tagger(), np.random.default_rng(999)
    rows = [pd_.labelled_window(chance) for _ in range(300)]
    found = tagger.marginals(tagger.scores(np.array([codes(t) for t, _ in rows]).T)[0])[3].argmax(2).T
    wanted = np.array([tags for _, tags in rows])
    assert ((found > 0) == (wanted > 0)).mean() > 0.95
    assert (found == wanted)[wanted > 0].mean() > 0.85


def test_report_over_odd_rows(spark):
    # Made up for the test; the second number is a phone number that no fixed pattern knows.
    far = "word " * 9000
    texts = [None, "", "x", f"{far}me@mail.example.com", "please call the office at (555) 123-4567 or come, then go", "a clean text about 12 things from 2024-01-15", "1" * 50_000]
    table = spark.createDataFrame([*enumerate(texts), (1, ""), (None, "a@b.cd")], "doc_id long, text string")
    rows = pd_.find_personal_data(table).collect()
    assert len(rows) == len(texts) + 2
    by_id = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in rows}
    assert by_id[3] == [("email", 45_000, 45_019)]
    assert by_id[4] == [("phone", 26, 40)]
    assert by_id[0] == by_id[1] == by_id[2] == by_id[5] == by_id[6] == []
    assert by_id[None] == [("email", 0, 6)]
