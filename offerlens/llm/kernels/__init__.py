"""Executor-side kernels that process a bounded number of rows within a Spark task.

These modules depend only on NumPy, PyArrow, xxhash and the tokenizer libraries. They are pickled by value
and shipped with each task, so this package does not need to be installed on executors.
"""

from pyspark import cloudpickle

from offerlens.llm.kernels import (
    batches,
    burrows_wheeler,
    chunk_codec,
    projection_forest,
    rolling_hash,
    shingles,
    signature_tree,
    trigrams,
    warc_records,
)

for _module in (
    batches,
    burrows_wheeler,
    chunk_codec,
    projection_forest,
    rolling_hash,
    shingles,
    signature_tree,
    trigrams,
    warc_records,
):
    cloudpickle.register_pickle_by_value(_module)
