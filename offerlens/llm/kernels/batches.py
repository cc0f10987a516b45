"""Small helpers for Arrow batches and sorted arrays."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `size` bytes of `column` each, to limit working memory."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        starts = np.flatnonzero(run_start_mask((np.cumsum(lengths) - lengths) // size))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is True at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty sequence of NumPy arrays to an Arrow ListArray with one list per array."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays)
    )
