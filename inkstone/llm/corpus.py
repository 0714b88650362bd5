"""Shared pieces of the corpus operators: table access and Arrow batch plumbing."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from inkstone.session import hadoop_path, job_dir, ship_package
from inkstone.sources.tables import read_table

#: Rows handled at once inside a task. Arrow batches are cut to this size, so that results stay small.
ROWS_AT_ONCE = 256


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``text`` of every document."""
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's text; the default is the byte-level vocabulary in the folder ``TOKENIZER_DIR``.

    The file is read where the job starts and travels to the tasks, so executors need no copy.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


#: Folder for tables that one piece of work stores on its way.
_ON_THE_WAY: ContextVar[str | None] = ContextVar("on_the_way", default=None)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Later steps start from the files, so a lost executor costs no recomputation,
    and, other than for a checkpoint, the rows are computed once.
    """
    path = os.path.join(_ON_THE_WAY.get() or job_dir(df.sparkSession, "tables"), uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, work: Callable[[], DataFrame]) -> DataFrame:
    """What ``work`` returns, stored; tables that it stored on the way are removed once they aren't needed."""
    outer, own = _ON_THE_WAY.get(), job_dir(spark, "on_the_way")
    _ON_THE_WAY.set(own)
    try:
        found = work()
        _ON_THE_WAY.set(outer)
        return stored(found)
    finally:
        _ON_THE_WAY.set(outer)
        files, path, _ = hadoop_path(spark, own)
        files.delete(path, True)
