"""Reading vector columns inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def finite_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: the rows that hold only finite numbers, and their vectors as doubles."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        found = values[starts[rows][:, None] + np.arange(length)]
        whole = np.isfinite(found).all(1)
        if whole.any():
            yield rows[whole], found[whole]


def as_lists(vectors: np.ndarray) -> pa.ListArray:
    """A matrix as an Arrow column with one list for each row."""
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(vectors).ravel()))
