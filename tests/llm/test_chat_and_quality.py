"""Chat formatting and quality statistics against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

from inkstone.llm import chat, quality

# Conversations made up for the test: texts that hold marks, escapes and nothing at all.
HARD = ["", None, "<|end|>", "\\", "<\\|turn|>", "a<", "|b", "<|more|>\n<|says|>", "\\<|", "x\\\\|", "$1 \\$0", "plain"]


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_loss_text_come_back(spark):
    rows = [(1, i, ["user", "assistant", None, "a<|says|>"][i // 2 % 4], text) for i, text in enumerate(HARD)]
    rows += [(2, 0, "assistant", text) for text in HARD] + [(3, None, "user", "x"), (3, 0, "user", "x"), (3, 0, "user", "x"), (None, 1, "assistant", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = {r.conv_id: r for r in chat.chat_digests(table).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv in got:
        own = [(-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv]
        own.sort()
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == _sha("".join(f"{r}\n{x}\n" for _, r, x in own))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), _sha(loss))


def test_turns_of_one_role_share_a_header(spark):
    table = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(table).first()
    assert row.formatted == "<|turn|>user<|says|>a<|more|>b<|end|><|turn|>assistant<|says|>c<|end|>"
    assert [p.text for p in row.pieces if p.loss] == ["c"]


def plain_statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    places = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(places)


def test_statistics_match_plain_counting(spark, data_dir):
    made_up = [None, "", " ", "a", "a b c", "a b c a b c", "x x x x", "a b\n\n a b\na b\n", "é #$ \x0b\x85 ü|", "a a a b a a a", "\n\n"]
    texts = made_up + [r.text for r in spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).collect()]
    table = spark.createDataFrame(list(enumerate(texts)), "n_words long, text string")
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for row in quality.with_statistics(table).collect():
        assert tuple(row[c] for c in columns) == plain_statistics(texts[row.row.n_words]), texts[row.row.n_words]


def test_rules_find_bad_documents_not_seen_in_learning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    texts, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.labelled_statistics(texts, labels).collect()
    learning, held_out = [r for r in rows if r.doc_id % 3], [r for r in rows if r.doc_id % 3 == 0]
    rules = quality.learn_rules(learning)
    tests = {True: lambda a, b: a > b, False: lambda a, b: a <= b}
    rejected = [r for r in held_out if any(all(tests[c.above](r[c.feature], c.threshold) for c in rule) for rule in rules)]
    assert sum(r.bad for r in rejected) >= 0.95 * len(rejected)
    assert sum(r.bad for r in rejected) >= 0.5 * sum(r.bad for r in held_out)


def test_filtering_keeps_columns_and_needs_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(1, good, "x", 5), (1, good, "x", 5), (2, "short", "y", 6), (3, None, None, None), (None, good, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, n_words long")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.n_words for r in kept.collect()) == [5, 5, 7]
    assert quality.keep_good(docs.limit(0), labels).count() == 0
