"""Content-defined chunking, so that identical passages are split the same way regardless of their offset."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from offerlens.llm.kernels.batches import slice_batches, run_start_mask

CHUNK_SCHEMA = "start int, length int, digest binary"
PIECE_SCHEMA = f"{CHUNK_SCHEMA}, anchor long, recurs boolean"

# Hash texts in segments of this many windows to bound memory use on long inputs.
_SEGMENT_BYTES = 2**17
_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_WINDOW = 24


class RollingHash:
    """Polynomial hash, modulo 2**64, of every `width`-byte window in an input of up to `max_length` bytes."""

    def __init__(self, width: int, max_length: int):
        self._width = width
        self._powers = np.cumprod(np.full(max_length + 1, _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(max_length, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def __call__(self, data: bytes) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(data, np.uint8) * self._inverse_powers[: len(data)],
            out=prefix_sums[1:],
        )
        return (
            prefix_sums[self._width :] - prefix_sums[: -self._width]
        ) * self._powers[self._width : len(prefix_sums)]


def cut_chunks(
    batches: Iterable[pa.RecordBatch], mean_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split (key, data) rows into chunks wherever the rolling hash is at or below a threshold.

    Boundaries never fall inside a UTF-8 character. Chunks shorter than an eighth of `mean_bytes` are not worth
    reusing and are dropped.
    """
    hasher = RollingHash(_CHUNK_WINDOW, _SEGMENT_BYTES + _CHUNK_WINDOW)
    threshold = np.uint64((2**64 - 1) // mean_bytes)
    for batch in slice_batches(batches, "data"):
        records = []
        for row_index, data in enumerate(batch["data"].to_pylist()):
            boundaries = [0]
            for offset in range(1, len(data) - _CHUNK_WINDOW + 1, _SEGMENT_BYTES):
                candidates = (
                    np.flatnonzero(
                        hasher(
                            data[offset : offset + _SEGMENT_BYTES + _CHUNK_WINDOW - 1]
                        )
                        <= threshold
                    )
                    + offset
                )
                boundaries += [
                    pos for pos in candidates.tolist() if data[pos] & 0xC0 != 0x80
                ]
            chunks = (
                (start, end)
                for start, end in pairwise([*boundaries, len(data)])
                if 8 * (end - start) >= mean_bytes
            )
            records += [
                (row_index, start, end - start, xxh3_128_digest(data[start:end]))
                for start, end in chunks
            ]
        if records:
            yield _build_keyed_batch(batch, records, CHUNK_SCHEMA)


def cut_pieces(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split (key, data) rows into overlapping pieces, assigning each sliding window to exactly one piece.

    A window's anchor is its minimizer: the smallest hash of any `anchor_bytes`-byte substring. Identical windows
    therefore have the same anchor. A piece is a run of at most `window` windows that share an anchor. `recurs`
    is true if the anchor occurs more than once in the segment, which is always the case when a window repeats
    within its own piece.
    """
    hasher = RollingHash(anchor_bytes, _SEGMENT_BYTES + window)
    for batch in slice_batches(batches, "data"):
        records = []
        for row_index, data in enumerate(batch["data"].to_pylist()):
            for offset in range(0, len(data) - window + 1, _SEGMENT_BYTES):
                segment = data[offset : offset + _SEGMENT_BYTES + window - 1]
                records += [
                    (
                        row_index,
                        offset + start,
                        end - start,
                        xxh3_128_digest(segment[start:end]),
                        anchor,
                        is_repeated,
                    )
                    for start, end, anchor, is_repeated in _split_into_pieces(
                        hasher(segment).view(np.int64), window, anchor_bytes
                    )
                ]
        if records:
            yield _build_keyed_batch(batch, records, PIECE_SCHEMA)


def _split_into_pieces(
    hashes: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[tuple[int, int, int, bool]]:
    anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)
    run_starts = np.flatnonzero(run_start_mask(anchors))
    run_anchors = anchors[run_starts]
    candidate_hashes = np.sort(hashes[hashes <= run_anchors.max()])
    repeated_hashes = set(candidate_hashes[~run_start_mask(candidate_hashes)].tolist())
    for (run_start, run_end), anchor in zip(
        pairwise([*run_starts.tolist(), len(anchors)]),
        run_anchors.tolist(),
        strict=True,
    ):
        for start in range(run_start, run_end, window):
            yield start, min(
                start + window, run_end
            ) + window - 1, anchor, anchor in repeated_hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_keyed_batch(
    batch: pa.RecordBatch, records: list[tuple], columns: str
) -> pa.RecordBatch:
    row_indices, starts, lengths, *extra_columns = zip(*records, strict=True)
    arrays = [
        batch["key"].take(pa.array(row_indices)),
        pa.array(starts, pa.int32()),
        pa.array(lengths, pa.int32()),
    ]
    names = ["key", *(column.split()[0] for column in columns.split(","))]
    return pa.record_batch([*arrays, *map(pa.array, extra_columns)], names)
