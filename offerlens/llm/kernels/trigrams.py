"""Count and score hashed byte trigrams."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from offerlens.llm.kernels.batches import to_list_array, slice_batches

NUM_BUCKETS = 2**16

_SEGMENT_BYTES = 2**14
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _iter_trigram_buckets(data: bytes) -> Iterator[np.ndarray]:
    """Yield a text's trigram hash buckets one segment at a time, after normalising ASCII case and whitespace."""
    data = b" ".join([b"", *data.lower().split(), b""])
    for start in range(0, len(data) - 2, _SEGMENT_BYTES):
        codes = np.frombuffer(
            data[start : start + _SEGMENT_BYTES + 2], np.uint8
        ).astype(np.uint32)
        yield (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * _HASH_MULTIPLIER >> 16


def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's (lang, data) rows into (lang, bucket, count) rows."""
    counts_by_language = defaultdict(lambda: np.zeros(NUM_BUCKETS, np.int64))
    for batch in slice_batches(batches, "data"):
        for language, data in zip(
            batch["lang"].to_pylist(), batch["data"].to_pylist(), strict=True
        ):
            for buckets in _iter_trigram_buckets(data):
                np.add.at(counts_by_language[language], buckets, 1)
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "count": counts[nonzero],
            }
        )


def score_trigrams(
    batches: Iterable[pa.RecordBatch], log_probabilities: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Replace `data` with `text_evidence`: per-language log-likelihoods, shifted so that the maximum is 0."""
    log_probs = log_probabilities.value
    for batch in slice_batches(batches, "data"):
        scores = np.zeros((len(batch), log_probs.shape[1]))
        for row_index, data in enumerate(batch["data"].to_pylist()):
            for buckets in _iter_trigram_buckets(data):
                scores[row_index] += log_probs.take(buckets, axis=0).sum(
                    axis=0, dtype=float
                )
        # Each byte appears in three trigrams, so divide by 3 to avoid overcounting.
        evidence = (scores - scores.max(axis=1, keepdims=True)) / 3
        yield batch.drop_columns("data").append_column(
            "text_evidence", to_list_array(evidence)
        )
