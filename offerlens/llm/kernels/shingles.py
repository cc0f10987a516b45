"""Word shingling and prefix filtering for set-similarity joins.

Each shingle is encoded as a 64-bit token: its inverted byte length followed by a 56-bit hash. Sorting
tokens therefore puts long shingles first, and long shingles tend to be rare.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from xxhash import xxh3_64_intdigest

from offerlens.llm.kernels.batches import to_list_array, slice_batches, run_start_mask

TOKEN_COUNT_SCHEMA = "token long, documents long, hub long"
PREFIX_SCHEMA = (
    "doc_id long, n_shingles long, spare long, tokens array<long>, hubs array<long>"
)

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_MIN_OCCURRENCES = 3


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct tokens of each text. A text shorter than `width` words forms a single shingle."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    lengths = pc.binary_length(words).to_numpy()
    encoded_words = words.filter(lengths > 0).dictionary_encode()
    vocabulary = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded_words.indices.to_numpy()
    ]
    byte_offsets = np.cumsum(np.append(0, lengths[lengths > 0]))
    bounds = np.searchsorted(
        word_lists.value_parent_indices().to_numpy()[lengths > 0],
        np.arange(len(texts) + 1),
    )
    return [
        _hash_shingles(hashes[start:stop], byte_offsets[start : stop + 1], width)
        for start, stop in pairwise(bounds)
    ]


def _hash_shingles(
    hashes: np.ndarray, byte_offsets: np.ndarray, width: int
) -> np.ndarray:
    width = min(width, len(hashes))
    if not width:
        return np.empty(0, np.int64)
    shingle_hashes = np.zeros(len(hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingle_hashes += hashes[offset : offset + len(shingle_hashes)]
        shingle_hashes *= _HASH_MULTIPLIER
    lengths = np.minimum(byte_offsets[width:] - byte_offsets[:-width], 255)
    tokens = np.sort(
        (127 - lengths) << 56 | (shingle_hashes >> np.uint64(8)).view(np.int64)
    )
    return tokens[run_start_mask(tokens)]


def whole_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the full shingle set of each (doc_id, text) row as `tokens`."""
    for batch in slice_batches(batches, "text"):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "tokens": to_list_array(shingle_sets(batch["text"], width)),
            }
        )


def common_tokens(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the tokens that are frequent in each slice of (doc_id, text) rows, with their lowest doc_id as `hub`."""
    for batch in slice_batches(batches, "text"):
        batch = batch.sort_by("doc_id")
        token_sets = shingle_sets(batch["text"], width)
        tokens, first_indices, doc_counts = np.unique(
            np.concatenate(token_sets), return_index=True, return_counts=True
        )
        is_frequent = doc_counts >= _MIN_OCCURRENCES
        hub_indices = np.searchsorted(
            np.cumsum(list(map(len, token_sets))), first_indices[is_frequent], "right"
        )
        hubs = batch["doc_id"].take(hub_indices)
        yield pa.record_batch(
            {
                "token": tokens[is_frequent],
                "documents": doc_counts[is_frequent],
                "hub": hubs,
            }
        )


def prefixes(
    batches: Iterable[pa.RecordBatch],
    width: int,
    threshold: Fraction,
    frequent: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield the size and prefix of the shingle set of each (doc_id, text) row.

    Prefixes are longer than standard prefix filtering requires, so a set's prefix shares more than `spare`
    tokens with the prefix of every similar set (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).

    `frequent` holds the sorted frequent tokens with their counts and hubs. These tokens are ordered last in
    every set, by ascending frequency. Any that fall within a prefix are emitted as `hubs` instead of `tokens`.
    """
    frequent_tokens, counts, hubs = (
        np.append(column, np.iinfo(np.int64).max) for column in frequent.value
    )
    for batch in slice_batches(batches, "text"):
        token_sets = shingle_sets(batch["text"], width)
        spare_counts = []
        prefix_tokens = []
        prefix_hubs = []
        for tokens in token_sets:
            # Lower bound on both the size of a similar set and its overlap with this one.
            min_overlap = _min_overlap(len(tokens), threshold)
            prefix_length = (
                len(tokens)
                - min_overlap
                + 1
                + _prefix_extension(len(tokens), threshold)
            )
            spare_counts.append(
                max(0, min(_prefix_extension(min_overlap, threshold), min_overlap - 1))
            )
            indices = frequent_tokens.searchsorted(tokens)
            is_frequent = frequent_tokens[indices] == tokens
            prefix_tokens.append(tokens[~is_frequent][:prefix_length])
            indices_by_count = indices[is_frequent][
                counts[indices[is_frequent]].argsort(stable=True)
            ]
            prefix_hubs.append(
                hubs[indices_by_count[: prefix_length - len(prefix_tokens[-1])]]
            )
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": list(map(len, token_sets)),
            "spare": spare_counts,
        }
        yield pa.record_batch(
            columns
            | {
                "tokens": to_list_array(prefix_tokens),
                "hubs": to_list_array(prefix_hubs),
            }
        )


def _min_overlap(size: int, threshold: Fraction) -> int:
    return -(-size * threshold.numerator // threshold.denominator)


def _prefix_extension(size: int, threshold: Fraction) -> int:
    return 3 + (size - _min_overlap(size, threshold)) // 4
