"""Seeded, partition-independent randomness as column expressions.

``rand(seed)`` depends on how rows fall into partitions, so a retried task or a
different cluster size would give other draws. Here every random number is a
function of (seed, salt, row key) through the JVM-side ``xxhash64``, so a row
gets the same draw wherever and however often it is computed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def seeded_hash(seed: int, salt: str, *cols) -> Column:
    """64-bit hash of the seed, a salt naming the purpose, and key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(str(salt)), *cols)


def seeded_uniform(seed: int, salt: str, *cols) -> Column:
    """Uniform double in [0, 1) from the top 53 bits of :func:`seeded_hash`."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *cols), 11).cast("double") / F.lit(_TWO_53)


def seeded_between(seed: int, salt: str, low: float, high: float, *cols) -> Column:
    """Uniform double in [low, high)."""
    return F.lit(float(low)) + (F.lit(float(high)) - F.lit(float(low))) * seeded_uniform(seed, salt, *cols)


def seeded_int(seed: int, salt: str, low, high, *cols) -> Column:
    """Uniform integer in [low, high], both inclusive; bounds may be columns."""
    low_c = low if isinstance(low, Column) else F.lit(int(low))
    high_c = high if isinstance(high, Column) else F.lit(int(high))
    span = (high_c - low_c + F.lit(1)).cast("double")
    return (low_c + F.floor(seeded_uniform(seed, salt, *cols) * span)).cast("int")
