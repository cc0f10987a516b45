"""Materialise intermediate tables in the cluster's shared storage so that they survive executor loss."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from offerlens.sources.scratch import new_scratch_path

# Applied while a table is being written. Neither setting affects results.
_WRITE_CONF = {
    # Shuffle files are not reused after the table is written, so Spark can delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are held off-heap in both the JVM and Python, and tasks process them in small slices anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise `rows` to a new table that is not cleaned up, for results returned to the caller."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, purpose))


class StagingArea:
    """Context manager for a temporary directory of one operator's intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._tables = 0

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialise `rows` to a temporary table that is readable until the context exits."""
        self._tables += 1
        return _write_and_read(rows, f"{self._folder}/{self._tables}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with using_settings(rows.sparkSession, _WRITE_CONF):
        # By default Parquet buffers 100 rows before checking the page size, and a single row here can be megabytes.
        rows.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for actions run inside the context, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
