"""Byte-pair coding and token files against the tokenizers library and exact round trips."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from inkstone.llm import bpe, token_files
from inkstone.llm.corpus import tokenizer_json

# Made-up texts with the oddities that split patterns and merges can trip over.
TEXTS = [
    None, "", " ", "   \n\n\t x", "it's we'll  they'RE", "a" * 700, "ab" * 90 + " end", "naïve 東京 ١٢٣ ½ 　x\x85y\x1cz  ​",
    "pre<|endoftext|> post<|endoftext|>", "<|endoftext|>", "<|endof", "trailing  ", "🙂🙂 é", "x\r\n y\x0b\x0c", "same", "same",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_texts_encode_like_the_library_and_decode_to_themselves(spark, library):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(table)).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids
        assert rows[i].text == library.decode(ids, skip_special_tokens=False) == (text or "")


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_any_text_encodes_like_the_library(library, text):
    assert bpe.coder(tokenizer_json()).encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_beside_signs_are_merged_once():
    own = bpe.BytePairCoder(tokenizer_json())
    own.encode(["Cabin, a cabin. A cabin!\nCabin (cabin)"])
    assert set(own.known) == {"Cabin", ",", " a", " cabin", ".", " A", "!", "\n", " (cabin", ")"}


# White space and signs in every order, where chunks of a text may meet at a wrong place.
@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\t\r.,'sa1é\xa0\u3000"), max_size=12), max_size=4))
def test_texts_of_a_batch_keep_apart(library, texts):
    found = bpe.coder(tokenizer_json()).encode(texts)
    assert [ids.tolist() for ids in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


@given(st.lists(st.sampled_from(list(b"aethin ")), min_size=1, max_size=bpe.SHORT_WORD))
def test_both_ways_of_merging_agree(letters):
    own = bpe.coder(tokenizer_json())
    word = own.byte_ids[letters].tolist()
    parts, kept = own.merge_scanning(np.array(word)[:, None], np.array([len(word)]))
    assert parts[kept].tolist() == own.merge_with_heap(word)


def test_digests_over_a_table(spark, library, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = bpe.bpe_round_trip(spark, folder).collect()
    files = {r.doc_id: r for r in token_files.token_file_index(spark, folder).collect()}
    assert len(rows) == len(texts) == len(files)
    start = 0
    encoded = {r.doc_id: r for r in rows}
    for doc_id in sorted(texts):
        ids = library.encode(texts[doc_id], add_special_tokens=False).ids
        row, stored = encoded[doc_id], files[doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[doc_id].encode()).hexdigest()
        assert (stored.start, stored.n_tokens) == (start, len(ids) + 1)
        assert stored.ids_crc32 == zlib.crc32(np.array([*ids, 0], "<u4").tobytes())
        start += len(ids) + 1


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=200))
def test_packed_integers_come_back(values):
    words = token_files.pack(np.array(values, np.uint64))
    assert token_files.unpack(words, len(values)).tolist() == values


def test_small_ids_share_words():
    assert len(token_files.pack(np.ones(600, np.uint64))) == 10
    assert len(token_files.pack(np.full(600, 30_000))) == 150


def test_token_files_of_odd_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(empty, str(tmp_path / "empty"))
    assert token_files.read_token_files(spark, str(tmp_path / "empty")).count() == 0
    rows = [(2, "b"), (1, None), (2, "a"), (None, "first")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_token_files(table, str(tmp_path / "few"))
    read = token_files.read_token_files(spark, str(tmp_path / "few")).orderBy("part", "block", "offset").collect()
    assert [r.doc_id for r in read] == [None, 1, 2, 2]
    assert np.frombuffer(read[1].ids, "<u4").tolist() == [0]
