"""Read and write Parquet tables: typed campaign inputs and job outputs."""

from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from offerlens import schemas
from offerlens.session import run_concurrently
from offerlens.sources.paths import get_stream_path

INPUT_SCHEMAS = {
    "portfolio": schemas.PORTFOLIO_SCHEMA,
    "member_profile": schemas.MEMBER_PROFILE_SCHEMA,
    "transcript": schemas.TRANSCRIPT_SCHEMA,
    "portfolio_lines": schemas.LINES_SCHEMA,
    "profile_lines": schemas.LINES_SCHEMA,
    "transcript_lines": schemas.LINES_SCHEMA,
}

# Spark's default minimum file split size is 4 MB, which can hold 200,000 compressed lines.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_PARTITION_BYTES = 256 * 2**10

# Narrow rows per task: the maximum fits comfortably in sorts and hash tables; the minimum justifies task overhead.
TASK_ROWS = 400_000
_MIN_TASK_ROWS = 20_000


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table `<folder>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(schemas.to_ddl(INPUT_SCHEMAS[name])).parquet(
        f"{folder}/{name}.parquet"
    )


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up files as they arrive."""
    reader = spark.readStream.schema(schemas.to_ddl(INPUT_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(get_stream_path(folder, f"{name}.parquet"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and requires no scan."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table by `key` to increase parallelism before expensive per-row work.

    A table that is already large enough to use every core is returned unchanged.
    """
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // _MIN_PARTITION_BYTES, num_cores)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def compute_num_partitions(*tables: DataFrame) -> int:
    """Count the tables' rows and return a partition count that keeps each task within `TASK_ROWS`.

    The session's shuffle partition count is fixed and AQE only lowers it, so its partitions grow with the table.
    """
    row_count = sum(df.count() for df in tables)
    num_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(row_count // TASK_ROWS + 1, min(row_count // _MIN_TASK_ROWS, num_cores))


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows to `<folder>/<name>`, overwriting any existing table, and read it back."""
    path = f"{folder}/{name}"
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several tables concurrently and return the stored tables by name."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_table, df, folder, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_actions), strict=True))


def get_latest_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order`. Uses an aggregation to tolerate skewed keys."""
    latest_row = max_by(struct(*rows.columns), order)
    return rows.groupBy(*key).agg(latest_row.alias("latest")).select("latest.*")


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as the parameters of a fitted model."""
    values_by_column = {
        name: [row[index] for row in rows] for index, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(values_by_column), schemas.to_ddl(columns))
