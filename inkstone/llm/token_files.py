"""Token ids as packed binary blocks, written in document order and read back.

Ids are packed by word-aligned coding: each 64-bit word has a 4-bit selector
and 60 bits that hold as many ids as fit at the selector's width. Selector 0 is
the escape: the next word holds one value of more than 60 bits as it is.

A token folder is a Parquet table with one row for each block of whole
documents: its place (``part``, ``block``), the documents' ids and the offset
at which each one starts, the number of ids, and the packed words. Blocks follow
ascending ``doc_id``, so a reader can find a document or decode a block alone.
Spark's own writer commits the files; a lost executor leaves no half-written one.

Null texts count as empty and give only the end id. Rows with equal ``doc_id``
are kept, ordered by text; a null ``doc_id`` comes first. An empty table gives
an empty folder.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstone.llm.bpe import coder
from inkstone.llm.corpus import documents, map_batches, slices, tokenizer_json
from inkstone.session import job_dir

#: Ids in a word and bits of each, by selector; the first is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
#: A block is closed when it has so many ids.
BLOCK_IDS = 1 << 16

BLOCK_SCHEMA = "part int, block int, doc_ids array<long>, offsets array<long>, n_ids long, words binary"


def pack(values: np.ndarray) -> np.ndarray:
    """Pack unsigned integers into 64-bit words, the densest selector first at each place."""
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    if not n:
        return np.empty(0, np.uint64)
    choice = np.zeros(n, np.int64)
    largest, span = values.copy(), 1
    for selector in range(len(COUNTS) - 1, 0, -1):  # from few wide ids to many narrow ones
        count, width = int(COUNTS[selector]), int(WIDTHS[selector])
        while span < count:  # largest[i] covers values[i : i + span]
            step = min(span, count - span)
            if step < n:
                largest[: n - step] = np.maximum(largest[: n - step], largest[step:])
            span += step
        fits = largest < np.uint64(1 << width)
        if not fits.any():
            break
        choice[fits] = selector
    jumps = COUNTS[choice].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += jumps[at]
    firsts = np.array(starts)
    chosen = choice[firsts]
    escaped = chosen == 0
    places = np.arange(len(firsts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(firsts) + int(escaped.sum()), np.uint64)
    padded = np.concatenate([values, np.zeros(int(COUNTS.max()), np.uint64)])
    for selector in np.unique(chosen):
        rows = np.flatnonzero(chosen == selector)
        if selector == 0:
            words[places[rows] + 1] = values[firsts[rows]]
            continue
        word = np.full(len(rows), int(selector) << 60, np.uint64)
        for k in range(COUNTS[selector]):
            word |= padded[firsts[rows] + k] << np.uint64(k * WIDTHS[selector])
        words[places[rows]] = word
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` values of packed words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    escapes: list[int] = []
    for i in np.flatnonzero(selectors == 0).tolist():  # a raw word may look like an escape itself
        if not escapes or i != escapes[-1] + 1:
            escapes.append(i)
    if escapes:
        raw = np.array(escapes) + 1
        heads = np.ones(len(words), bool)
        heads[raw] = False
        following = np.zeros(len(words), np.uint64)
        following[raw - 1] = words[raw]
        words, selectors, following = words[heads], selectors[heads], following[heads]
    ends = np.cumsum(COUNTS[selectors])
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        if selector == 0:
            out[ends[rows] - 1] = following[rows]
            continue
        count, width = int(COUNTS[selector]), int(WIDTHS[selector])
        mask = np.uint64((1 << width) - 1)
        for k in range(count):
            out[ends[rows] - count + k] = (words[rows] >> np.uint64(k * width)) & mask
    return out[:n]


def write_token_files(texts: DataFrame, folder: str, end_id: int = 0, tokenizer: str | None = None) -> None:
    """Encode every row's whole ``text``, append ``end_id`` and write the ids to ``folder`` by ascending ``doc_id``."""
    spec = texts.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    end = np.array([end_id], np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, block = coder(spec.value), TaskContext.get().partitionId(), 0
        docs: list = []
        offsets: list[int] = []
        held: list[np.ndarray] = []
        n_ids = 0

        def closed() -> pa.RecordBatch:
            row = {"part": part, "block": block, "doc_ids": docs, "offsets": offsets, "n_ids": n_ids, "words": pack(np.concatenate(held)).tobytes()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in slices(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), own.encode(t or "" for t in batch.column(1).to_pylist())):
                docs.append(doc_id)
                offsets.append(n_ids)
                held += [ids, end]
                n_ids += len(ids) + 1
                if n_ids >= BLOCK_IDS:
                    yield closed()
                    docs, offsets, held, n_ids, block = [], [], [], 0, block + 1
        if docs:
            yield closed()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("words", pa.binary())])
    ordered = texts.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, run, BLOCK_SCHEMA).write.parquet(folder)


def block_starts(spark: SparkSession, folder: str) -> DataFrame:
    """``first``: the number of ids in all blocks before each block of a token folder.

    Sums run within parts, then over one row for each part.
    """
    sizes = spark.read.schema(BLOCK_SCHEMA).parquet(folder).select("part", "block", "n_ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("parts_before"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.select("part", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("blocks_before"))
    return blocks.join(parts, "part").select("part", "block", (F.col("parts_before") + F.col("blocks_before")).alias("first"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder: ``part``, ``block``, ``offset`` in the block, ``doc_id`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers in a row.
    """
    columns = ["part", "block", "offset", "doc_id", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            for row in batch.to_pylist():
                ids = unpack(np.frombuffer(row["words"], np.uint64), row["n_ids"]).astype("<u4")
                limits = [*row["offsets"], row["n_ids"]]
                n = len(row["doc_ids"])
                place = [pa.array([row[c]] * n, pa.int32()) for c in ("part", "block")]
                each = pa.array([ids[a:b].tobytes() for a, b in zip(limits, limits[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*place, pa.array(row["offsets"], pa.int64()), pa.array(row["doc_ids"], pa.int64()), each], columns)

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    return map_batches(blocks, run, "part int, block int, offset long, doc_id long, ids binary")


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' ids as token files, read them back and list each document's place, size and checksum."""
    folder = os.path.join(job_dir(spark, "token_files"), "blocks")
    write_token_files(documents(spark, tables_dir), folder, tokenizer=tokenizer)
    read = read_token_files(spark, folder).select(
        "part", "block", "offset", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return read.join(block_starts(spark, folder), ["part", "block"]).select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
