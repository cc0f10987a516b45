"""Burrows-Wheeler transforms (BWTs) of string collections, and BWT merging by interleave refinement.

A shard is a collection of strings, each terminated by its own end marker. Its rows are its sorted suffixes,
and its BWT holds the symbol preceding each suffix. The merge follows Holt and McMillan (2014) and needs
only the BWTs. Their algorithm extends the sort context by one symbol per pass; here the last-to-first (LF)
mapping is composed with itself between passes, so each pass doubles the context length.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from offerlens.llm.kernels.batches import to_list_array, slice_batches, run_start_mask

SHARD_SCHEMA = "bucket long, digests array<binary>, lengths array<long>, transform binary, marker_rows array<long>"
SPAN_SCHEMA = "digest binary, span_start long, span_end long"

# Symbols are byte values plus one, which reserves 0 for end markers.
_MARKER, _SYMBOL_BITS = 0, 9
_SYMBOLS_PER_SORT = 100_000


def transform_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a BWT shard for each run of consecutive rows (bucket, digest, data) with the same bucket."""
    for batch in slice_batches(batches, "data", _SYMBOLS_PER_SORT):
        strings, digests = batch["data"].to_pylist(), batch["digest"].to_pylist()
        shard_starts = np.flatnonzero(run_start_mask(batch["bucket"].to_numpy()))
        shards = [slice(*bounds) for bounds in pairwise([*shard_starts, len(batch)])]
        bwts = compute_bwts([strings[shard] for shard in shards])
        yield pa.record_batch(
            {
                "bucket": batch["bucket"].take(shard_starts),
                "digests": [digests[shard] for shard in shards],
                "lengths": [list(map(len, strings[shard])) for shard in shards],
                "transform": [
                    (symbols - 1).astype(np.uint8).tobytes() for symbols in bwts
                ],
                "marker_rows": to_list_array(
                    [np.flatnonzero(symbols == _MARKER) for symbols in bwts]
                ),
            }
        )


def repeated_spans(shards: pa.Table, window: int) -> pa.Table:
    """Return the spans covered by `window`-byte substrings that occur more than once in the bucket."""
    bwts = [
        np.frombuffer(data, np.uint8) + np.uint16(1)
        for data in shards["transform"].to_pylist()
    ]
    for symbols, marker_rows in zip(
        bwts, shards["marker_rows"].to_pylist(), strict=True
    ):
        symbols[marker_rows] = _MARKER
    merged = merge(bwts, shards["lengths"].to_pylist(), window)

    # Adjacent suffixes with a common prefix of at least `window` symbols both start a repeated window.
    is_repeated = np.zeros(len(merged.positions), bool)
    matches_next = merged.common_prefixes >= window
    is_repeated[merged.positions[:-1][matches_next]] = is_repeated[
        merged.positions[1:][matches_next]
    ] = True
    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    string_ids = np.searchsorted(merged.string_starts, starts, "right") - 1
    offsets = merged.string_starts[string_ids]
    digests = shards["digests"].combine_chunks().flatten()
    return pa.table(
        {
            "digest": digests.take(string_ids),
            "span_start": starts - offsets,
            "span_end": stops - offsets + window - 1,
        }
    )


def compute_bwts(shards: Sequence[Sequence[bytes]]) -> list[np.ndarray]:
    """Compute the BWT of each shard. Supports up to two million symbols across all shards."""
    strings = [string for shard in shards for string in shard]
    sizes = np.array([len(string) + 1 for string in strings])
    marker_positions = np.cumsum(sizes) - 1
    symbols = np.frombuffer(b" ".join([*strings, b""]), np.uint8) + np.uint16(1)
    symbols[marker_positions] = _MARKER
    shard_ids = np.repeat(
        np.repeat(np.arange(len(shards)), list(map(len, shards))), sizes
    )
    suffix_array = _sort_suffixes(
        symbols, np.repeat(marker_positions, sizes) - np.arange(len(symbols)), shard_ids
    )
    return np.split(
        symbols[suffix_array - 1], np.flatnonzero(run_start_mask(shard_ids))[1:]
    )


@dataclass(frozen=True)
class MergedSuffixArray:
    """The combined suffix array of several shards.

    positions        start offset of each suffix in the concatenated strings, including end markers
    common_prefixes  longest common prefix (LCP) length of each suffix and the next; exact up to the merge depth
    string_starts    start offset of each string
    """

    positions: np.ndarray
    common_prefixes: np.ndarray
    string_starts: np.ndarray


def merge(
    bwts: Sequence[np.ndarray], lengths: Sequence[Sequence[int]], depth: int
) -> MergedSuffixArray:
    """Merge shard BWTs, given their string lengths, into a suffix array sorted on at least `depth` symbols."""
    symbols = np.concatenate(bwts)
    sizes = np.array(list(map(len, bwts)))
    lf_mapping = _invert_permutation(
        _stable_argsort(
            np.repeat(np.arange(len(sizes)), sizes) << _SYMBOL_BITS | symbols
        )[0]
    )
    interleave, block_levels = _refine_interleave(symbols, lf_mapping, depth)

    offsets = np.cumsum(sizes) - sizes
    marker_rows = np.concatenate(
        [
            offset + np.arange(len(lens))
            for offset, lens in zip(offsets, lengths, strict=True)
        ]
    )
    all_lengths = np.concatenate(lengths)
    string_starts = np.cumsum(all_lengths + 1) - all_lengths - 1
    suffix_rows = _recover_suffix_rows(
        lf_mapping, marker_rows, string_starts, all_lengths
    )
    positions = _invert_permutation(suffix_rows)[interleave]

    lcp = np.zeros(len(positions) - 1, np.int64)
    while block_levels:
        block_ids = block_levels.pop()[suffix_rows]
        lcp += (block_ids[positions[:-1] + lcp] == block_ids[positions[1:] + lcp]) * (
            1 << len(block_levels)
        )
    return MergedSuffixArray(positions, lcp, string_starts)


def _refine_interleave(
    symbols: np.ndarray, lf_mapping: np.ndarray, depth: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return all rows in merged order, and each row's block id for context lengths 1, 2, 4, ...

    A block is a group of rows with equal context. Each pass maps the interleave to the rows starting one
    context length earlier and sorts those by block. The sort is stable, so rows keep their order within a
    shard; only the interleaving of the shards changes.
    """
    order = np.argsort(symbols, kind="stable")
    interleave = lf_mapping[order]
    block_start = run_start_mask(symbols[order]) | (symbols[order] == _MARKER)
    block_levels = []
    while 1 << len(block_levels) <= depth and not block_start.all():
        block_by_rank = np.cumsum(block_start, dtype=np.int32)
        block_by_row = np.empty(len(symbols), np.int32)
        block_by_row[interleave] = block_by_rank
        block_levels.append(block_by_row)
        prev_rows = lf_mapping[interleave]
        order, target_blocks = _stable_argsort(block_by_row[prev_rows])
        interleave = prev_rows[order]
        block_start = run_start_mask(target_blocks) | run_start_mask(
            block_by_rank[order]
        )
        lf_mapping = lf_mapping[lf_mapping]
    return interleave, block_levels


def _recover_suffix_rows(
    lf_mapping: np.ndarray,
    marker_rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the BWT row of the suffix at each position by walking all strings backwards in lockstep."""
    longest_first = np.argsort(-lengths)
    rows = marker_rows[longest_first]
    ends = (starts + lengths)[longest_first]
    suffix_rows = np.empty_like(lf_mapping)
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max() + 1), "right"
    )
    for step, count in enumerate(active_counts.tolist()):
        suffix_rows[ends[:count] - step] = rows[:count]
        rows = lf_mapping[rows[:count]]
    return suffix_rows


def _sort_suffixes(
    symbols: np.ndarray, suffix_lengths: np.ndarray, shard_ids: np.ndarray
) -> np.ndarray:
    """Sort the suffixes within each shard by prefix doubling, re-sorting only those that are still tied."""
    size = len(symbols)
    depth = (63 - size.bit_length() - int(shard_ids[-1]).bit_length()) // _SYMBOL_BITS
    keys = shard_ids
    padded = np.pad(symbols, (0, depth))
    for offset in range(depth):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size] * (
            suffix_lengths > offset
        )
    order, keys = _stable_argsort(keys)
    group_start = run_start_mask(keys) | (suffix_lengths[order] < depth)
    slots = np.arange(size)
    rank = np.empty_like(order)
    while True:
        rank[order[slots]] = np.maximum.accumulate(slots * group_start)
        slots = slots[~(group_start & np.append(group_start[1:], True))]
        if not len(slots):
            return order
        tied = order[slots]
        tied_order, keys = _stable_argsort(rank[tied] * size + rank[tied + depth])
        order[slots], group_start, depth = (
            tied[tied_order],
            run_start_mask(keys),
            2 * depth,
        )


def _stable_argsort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and the sorted keys. Packing indices into the low bits is faster than argsort."""
    index_bits = len(keys).bit_length()
    packed = np.left_shift(keys, index_bits, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1), packed >> index_bits


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse
