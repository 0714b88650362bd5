"""Standing tables that grow by batches.

Each batch is a folder of its own, which a replay overwrites, so nothing is ever merged in place: a
killed job leaves the other batches as they are, and writing its batch again completes it. Which row of
a key is current is worked out on reading, by an aggregate.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from inkstone.session import claim_dir


def write_batch(rows: DataFrame, path: str, batch: str | int) -> None:
    """Store ``rows`` as ``batch`` of the table at ``path``, in the place of an earlier batch of that name."""
    claim_dir(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(os.path.join(path, "rows", f"batch={batch}"))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all batches."""
    return spark.read.parquet(os.path.join(path, "rows")).drop("batch")
