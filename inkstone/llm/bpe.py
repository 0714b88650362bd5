"""Byte-level BPE encoding and decoding of whole texts.

Words are merged in contiguous arrays: the parts of a word and, beside them, the
ranks of adjacent pairs. The smallest rank is found by scanning, its boundary
deleted, and the ranks of the two neighbours are looked up again. A task does
this for all new words of a batch at once, one array column for each word. That
is quick while words are short; a word of more than ``SHORT_WORD`` bytes takes a
heap of pairs instead, as scanning would grow with the square of its length.
Both give the same ids.

Null texts count as empty and have no ids. Rows keep their number and may
repeat; other columns are not read.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.corpus import documents, map_batches, slices, tokenizer_json

SHORT_WORD = 31
#: Chunks whose ids a task remembers, and the longest chunk that it remembers.
REMEMBERED, REMEMBERED_LENGTH = 600_000, 48
#: Ids that are decoded at once.
DECODED_AT_ONCE = 1 << 20

#: Unicode white space, as the inside of a character class.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space with the characters up to the next white space. Words never span two chunks.
CHUNKS = re.compile(rf"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: White space of more than one byte in UTF-8.
WIDE_WHITE = [chr(c) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
#: Kinds of bytes: a space, other white space, a letter or digit, any other sign, and a part of a wider character.
SPACE, BREAK, LETTER, SIGN, WIDE = range(5)
KINDS = np.array([SPACE if b == 32 else BREAK if 9 <= b <= 13 else WIDE if b > 127 else LETTER if chr(b).isalnum() else SIGN for b in range(256)], np.uint8)
#: The split pattern of byte-level vocabularies.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)


def byte_characters() -> list[str]:
    """The character that byte-level vocabulary files write for each byte: itself if visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class Pairs:
    """Rank and result of each pair of ids that merges."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        pairs = np.array([*merges, (1 << 30, 0)], np.int64)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = np.array([*(rank for rank, _ in merges.values()), 0], np.int64)[order]
        self.merged = np.array([merged for _, merged in merges.values()], np.int64)  # by rank

    def rank(self, left: np.ndarray, right: np.ndarray, none: int) -> np.ndarray:
        wanted = left << 32 | right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.ranks[at], none)


class BytePairCoder:
    """Encodes and decodes with the vocabulary, merges and added tokens of a tokenizer file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        vocab = model["vocab"]
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        self.added = {t["content"]: t["id"] for t in parsed.get("added_tokens") or []}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.pairs = Pairs(self.merges)
        self.byte_ids = np.array([vocab[c] for c in byte_characters()], np.int64)
        bytes_of = [b""] * (1 + max([*vocab.values(), *self.added.values()]))
        for token, i in vocab.items():
            bytes_of[i] = bytes(to_byte[c] for c in token)
        for token, i in self.added.items():
            bytes_of[i] = token.encode("utf-8")
        self.lengths = np.array([len(b) for b in bytes_of])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(bytes_of), np.uint8)
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None
        #: Texts with one of these are cut by patterns, others by their bytes.
        self.unusual = [*WIDE_WHITE, *self.added]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text."""
        texts = list(texts)
        written = [text.encode("utf-8") for text in texts]
        starts = np.cumsum([0, *map(len, written)])
        data = b"".join(written)
        firsts = self._chunk_starts(texts, starts, np.frombuffer(data, np.uint8))
        offsets = np.append(firsts, len(data))
        chunks = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        ids, sizes = self._remembered(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())
        which = chunks.indices.to_numpy()
        lengths = sizes[which]
        before = np.concatenate([[0], np.cumsum(lengths)])
        shifts = (np.cumsum(sizes) - sizes)[which] - before[:-1]
        found = ids[np.repeat(shifts, lengths) + np.arange(before[-1])]
        limits = before[np.searchsorted(firsts, starts)]
        return [found[start:end] for start, end in zip(limits[:-1], limits[1:])]

    def _remembered(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different chunks in a row, and how many each one has."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = list(map(self.known.get, chunks))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._encode_chunks([chunks[i] for i in new])):
            found[i] = ids
            if len(chunks[i]) <= REMEMBERED_LENGTH:
                self.known[chunks[i]] = ids
        return np.frombuffer(b"".join(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)) // 4

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for; invalid UTF-8 becomes U+FFFD."""
        pieces = []
        for start in range(0, len(ids), DECODED_AT_ONCE):
            some = ids[start : start + DECODED_AT_ONCE]
            lengths = self.lengths[some]
            shifts = self.starts[some] - (np.cumsum(lengths) - lengths)
            pieces.append(self.letters[np.repeat(shifts, lengths) + np.arange(lengths.sum())].tobytes())
        return b"".join(pieces).decode("utf-8", "replace")

    def _chunk_starts(self, texts: list[str], starts: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Where chunks start in the UTF-8 bytes of all texts, which start at ``starts``."""
        kinds = KINDS[letters]
        white = kinds <= BREAK
        begins = white.copy()
        begins[1:] &= ~white[:-1]
        begins[1:] |= (kinds[1:] == SIGN) & (kinds[:-1] == LETTER)
        # A single break before a word is a word itself; of several, only the last one is.
        begins[2:] |= ~white[2:] & (kinds[1:-1] == BREAK) & ~white[:-2]
        begins[starts[:-1][np.diff(starts) > 0]] = True
        for text, start, end in zip(texts, starts[:-1].tolist(), starts[1:].tolist()):
            if any(map(text.__contains__, self.unusual)):
                sizes = [len(chunk.encode("utf-8")) for chunk in self._chunks(text)]
                begins[start:end] = False
                begins[start + np.cumsum([0, *sizes[:-1]])] = True
        return np.flatnonzero(begins)

    def _chunks(self, text: str) -> list[str]:
        """Pieces of the text that meet where words meet."""
        pieces = self.split_added.split(text) if self.added else [text]
        return [c for p in pieces for c in ([p] if p in self.added else CHUNKS.findall(p))]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        # A chunk of letters, after a space or not, is a word as it is.
        several = {c: WORDS.findall(c) for c in chunks if not c.removeprefix(" ").isalpha() if c not in self.added}
        words = list(set(chunks).difference(several).union(*several.values()))
        ids = dict(zip(words, self._encode_words(words)))
        return [b"".join([ids[w] for w in several[c]]) if c in several else ids[c] for c in chunks]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        written = [w.encode("utf-8") for w in words]
        sizes = np.array([len(w) for w in written], np.int64)
        out: list[bytes] = [b""] * len(words)
        for least, most in ((1, 7), (8, 15), (16, SHORT_WORD)):
            rows = np.flatnonzero((sizes >= least) & (sizes <= most))
            if len(rows):
                letters = np.frombuffer(b"".join(written[i].ljust(most, b"\0") for i in rows), np.uint8).reshape(-1, most)
                parts, kept = self.merge_scanning(self.byte_ids[letters].T.copy(), sizes[rows])
                ends = np.cumsum(kept.sum(0)).tolist()
                ids = parts.T[kept.T].astype(np.int32).tobytes()
                for i, start, end in zip(rows.tolist(), [0, *ends], ends):
                    out[i] = ids[4 * start : 4 * end]
        for i in np.flatnonzero(sizes > SHORT_WORD).tolist():
            out[i] = np.array(self.merge_with_heap(self.byte_ids[list(written[i])].tolist()), np.int32).tobytes()
        for i, word in enumerate(words):
            if word in self.added:
                out[i] = np.array([self.added[word]], np.int32).tobytes()
        return out

    def merge_scanning(self, parts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the adjacent pair of lowest rank, the leftmost of equals, until none has a rank.

        ``parts`` has a column for each word. Returns the parts and which of them still start one.
        """
        longest, n = parts.shape
        place = np.arange(longest)[:, None]
        kept = place < sizes
        none = 1 << 40
        # A rank and its place make one number, so the smallest one is the leftmost pair of lowest rank.
        ranks = np.full((longest, n), none)
        ranks[:-1] = np.where(kept[1:], self.pairs.rank(parts[:-1], parts[1:], none >> 5) << 5 | place[:-1], none)
        after, before = np.repeat(place + 1, n, 1), np.repeat(place - 1, n, 1)
        lowest = ranks.min(0)
        word = np.flatnonzero(lowest < none)
        while len(word):
            i = lowest[word] & 31
            j = after[i, word]
            parts[i, word] = self.pairs.merged[lowest[word] >> 5]
            kept[j, word] = False
            ranks[j, word] = none
            following = after[j, word]
            after[i, word] = following
            more = following < sizes[word]
            before[following[more], word[more]] = i[more]
            right = np.where(more, parts[np.minimum(following, longest - 1), word], 1 << 29)
            ranks[i, word] = self.pairs.rank(parts[i, word], right, none >> 5) << 5 | i
            left = before[i, word]
            has = left >= 0
            l, w = left[has], word[has]
            ranks[l, w] = self.pairs.rank(parts[l, w], parts[i[has], w], none >> 5) << 5 | l
            lowest = ranks.min(0)
            word = np.flatnonzero(lowest < none)
        return parts, kept

    def merge_with_heap(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, for one word of any length."""
        n, merges = len(parts), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(merges[pair][0], i, merges[pair][1], pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
        heapq.heapify(heap)
        while heap:
            _, i, merged, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (parts[i], parts[j]) != pair:
                continue  # one of the two has been merged since
            parts[i], parts[j] = merged, -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (found := merges.get((parts[left], parts[right]))):
                    heapq.heappush(heap, (found[0], left, found[1], (parts[left], parts[right])))
        return [p for p in parts if p >= 0]


@functools.lru_cache(maxsize=2)
def coder(spec: str) -> BytePairCoder:
    """One coder for each vocabulary and Python worker."""
    return BytePairCoder(spec)


def encode(texts: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of each row's whole ``text``, without special tokens added.

    ``tokenizer`` is the path of a byte-level tokenizer file.
    """
    spec = texts.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(spec.value)
        for batch in slices(batches):
            ids = own.encode(t or "" for t in batch.column(1).to_pylist())
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["doc_id", "ids"])

    return map_batches(texts.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for; invalid UTF-8 becomes U+FFFD."""
    spec = encoded.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(spec.value)
        for batch in slices(batches):
            lists = batch.column(1)
            texts = pa.array([own.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in lists], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, texts], ["doc_id", "ids", "text"])

    return map_batches(encoded.select(F.col("doc_id").cast("long"), "ids"), run, "doc_id long, ids array<int>, text string")


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of the ids and of the decoded text."""
    decoded = decode(encode(documents(spark, tables_dir), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
