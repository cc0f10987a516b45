"""Versioned Parquet tables for incremental and streaming jobs.

Each write goes to a new folder, named after the versions it contains, and is committed once Spark adds the
`_SUCCESS` marker. Interrupted writes are therefore invisible, rewriting a version is idempotent, and readers
are unaffected by writes because no file is modified or deleted. Each table supports a single writer at a time.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from math import inf

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from offerlens.schemas import to_ddl
from offerlens.sources.paths import (
    SUCCESS_MARKER,
    SUCCESS_MARKER_OPTIONS,
    glob_paths,
    list_folder,
)
from offerlens.sources.tables import get_latest_per_key, create_small_table

# Number of versions per folder, by tier. Every 8 versions are compacted into one folder, then every 64, and so on.
_COMPACTION_TIER_SPANS = {"batch": 1} | {
    f"merged{8**tier}": 8**tier for tier in range(1, 9)
}

# Up to this many person ids are pushed down as an IN filter, so the scan can skip row groups without them.
_MAX_PUSHDOWN_PERSON_IDS = 1000


class AppendTable:
    """An append-only table that is the union of all its versions, with each file sorted by `sort_by`.

    With tiered compaction, a read opens at most seven folders for each power of eight.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.columns = dict(columns)
        self.sort_by = list(sort_by)

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 for an empty table."""
        return next((version for version, _ in self._finished({"batch": 1})), -1)

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write the rows as the given version, or as the next version by default.

        Only the latest version may be rewritten, and only with the same rows, as when a batch is replayed.
        """
        latest_version = self.latest_version()
        if version is not None and version < latest_version:
            raise ValueError(
                f"{self.folder} is past version {version}; it belongs to another job or an earlier start"
            )
        version = latest_version + 1 if version is None else version
        self._store(df.withColumn("version", lit(version)), "batch", version)
        self._compact(version)

    def batches(self, first: int = 0, last: float = inf) -> DataFrame:
        """Return the rows written in versions `first` to `last` inclusive, with a `version` column."""
        return self._scan(
            [
                folder
                for _, folder in self._finished(_COMPACTION_TIER_SPANS, first, last)
            ]
        )

    def _compact(self, version: int) -> None:
        span, tier = max(
            (span, tier)
            for tier, span in _COMPACTION_TIER_SPANS.items()
            if (version + 1) % span == 0
        )
        if span > 1:
            self._store(self.batches(version + 1 - span, version), tier, version)

    def _store(self, df: DataFrame, tier: str, version: int) -> None:
        writer = self._writer(df.select(*self.columns, col("version").cast("bigint")))
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.folder}/{tier}-{version:08d}-{uuid.uuid4().hex}"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (df.sortWithinPartitions(self.sort_by) if self.sort_by else df).write

    def _finished(
        self, tier_spans: Mapping[str, int], first: int = 0, last: float = inf
    ) -> Iterator[tuple[int, str]]:
        """Yield (last version, path) for the fewest committed folders in these tiers covering the range, newest first."""
        name_parts = [name.split("-") for name in list_folder(self.spark, self.folder)]
        candidates = [
            (int(parts[1]), tier_spans[parts[0]], "-".join(parts))
            for parts in name_parts
            if parts[0] in tier_spans
        ]
        for version, span, name in sorted(candidates, reverse=True):
            if first + span - 1 <= version <= last and glob_paths(
                self.spark, f"{self.folder}/{name}/{SUCCESS_MARKER}"
            ):
                last = version - span
                yield version, f"{self.folder}/{name}"

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = {**self.columns, "version": "bigint"}
        if not folders:
            return create_small_table(self.spark, [], schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(*folders)


class PersonBucketedTable(AppendTable):
    """An append-only table that supports lookups by person without a full scan.

    Folders are partitioned by `bucket`, a hash of `person`, and files are sorted by person. Rows with a null
    person go to bucket -1. `num_buckets` must not change for the lifetime of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        sort_by: Sequence[str] = (),
        num_buckets: int = 16,
    ):
        super().__init__(
            spark, folder, {**columns, "bucket": "int"}, ["bucket", "person", *sort_by]
        )
        self._bucket = expr(
            f"if(person IS NULL, -1, int(pmod(xxhash64(person), {num_buckets})))"
        )

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write the rows, partitioned by person bucket."""
        super().write(df.withColumn("bucket", self._bucket), version)

    def around(self, person_ids_df: DataFrame, last: float = inf) -> DataFrame:
        """Return the given people's rows up to version `last`. Above the pushdown limit, whole buckets are returned."""
        lookup_keys = (
            person_ids_df.select("person", self._bucket)
            .distinct()
            .limit(_MAX_PUSHDOWN_PERSON_IDS + 1)
            .collect()
        )
        if len(lookup_keys) > _MAX_PUSHDOWN_PERSON_IDS:
            buckets = [
                bucket
                for (bucket,) in person_ids_df.select(self._bucket).distinct().collect()
            ]
            return self.batches(0, last).filter(col("bucket").isin(buckets))
        person_ids = [person_id for person_id, _ in lookup_keys]
        buckets = list({bucket for _, bucket in lookup_keys})
        return self.batches(0, last).filter(
            col("bucket").isin(buckets) & col("person").isin(person_ids)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df.hint("rebalance", "bucket")).partitionBy("bucket")

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        scan = super()._scan
        return reduce(
            DataFrame.unionByName, [scan([folder]) for folder in folders] or [scan([])]
        )


class UpsertTable(AppendTable):
    """A merge-on-read table that upserts rows by `key`. Keys must be non-null and unique within each write.

    A write stores only its own rows. A read merges later versions into the latest full snapshot,
    and a new snapshot is written every `compact_every` versions to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        key: Sequence[str],
        compact_every: int = 32,
    ):
        super().__init__(spark, folder, columns)
        self.key = list(key)
        self.compact_every = compact_every

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the latest row for each key, optionally as of an earlier version."""
        as_of = self.latest_version() if as_of is None else as_of
        snapshot_version, snapshot_path = next(
            self._finished({"full": 1}, last=as_of), (0, None)
        )
        base_df = (
            self._scan([snapshot_path])
            if snapshot_path
            else self.batches(0, min(0, as_of))
        )
        if as_of <= snapshot_version:
            return base_df.drop("version")
        updates_df = self.batches(snapshot_version + 1, as_of)
        unchanged_df = base_df.join(updates_df.select(self.key), self.key, "left_anti")
        if as_of > snapshot_version + 1:
            updates_df = get_latest_per_key(updates_df, self.key, "version")
        return unchanged_df.select(*self.columns).unionByName(
            updates_df.select(*self.columns)
        )

    def _compact(self, version: int) -> None:
        snapshot_version, _ = next(self._finished({"full": 1}), (0, None))
        if version - snapshot_version >= self.compact_every:
            self._store(
                self.read().withColumn("version", lit(version)), "full", version
            )


def drop_already_stored_lines(lines: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Drop lines whose `line_id` is already stored. Only stored ids within the incoming id range are read."""
    min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    return lines.join(
        stored_df.select("line_id").filter(col("line_id").between(min_id, max_id)),
        "line_id",
        "left_anti",
    )
