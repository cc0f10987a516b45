"""Persistent member and offer tables that are updated incrementally from feed deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from offerlens import schemas
from offerlens.functions.events import is_offer_event
from offerlens.operators import attribution
from offerlens.operators.attribution import PERSON_OFFER_KEYS, STAGE_TIME_COLUMNS
from offerlens.operators.cleaning import clean_profiles
from offerlens.operators.skew import semi_join_tables
from offerlens.sources.scratch import materialize
from offerlens.sources.tables import get_latest_per_key, compute_num_partitions
from offerlens.sources.versioned import (
    AppendTable,
    UpsertTable,
    PersonBucketedTable,
    drop_already_stored_lines,
)


class MemberStore:
    """The cleaned member table, updated incrementally from the profile feed.

    Each row stores its source `line_id`, so deliveries may be replayed, split or out of order.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._table = UpsertTable(
            spark,
            f"{base_dir}/members",
            {**schemas.PROFILES_SCHEMA, "line_id": "bigint"},
            ["person"],
        )

    def create(self, profiles: DataFrame) -> None:
        """Write the cleaned profiles as the initial snapshot, unless the table already exists."""
        if self._table.latest_version() < 0:
            self._table.write(profiles.withColumn("line_id", lit(None).cast("bigint")))

    def upsert(self, records: DataFrame) -> None:
        """Upsert members from the feed's current records, skipping any no newer than the stored `line_id`."""
        applied_line_ids = (
            self._table.read()
            .filter("line_id IS NOT NULL")
            .selectExpr("person", "line_id AS applied")
        )
        changes = clean_profiles(records, "line_id").join(
            applied_line_ids, "person", "left"
        )
        self._table.write(changes.filter("applied IS NULL OR line_id > applied"))

    def read(self) -> DataFrame:
        """Return the current members."""
        return self._table.read().drop("line_id")

    def changes(self) -> DataFrame:
        """Return the current members, labelled 'inserted', 'updated' or 'unchanged' since the initial snapshot."""
        profile_struct = struct(*schemas.PROFILES_SCHEMA)
        initial_snapshot = self._table.read(as_of=0).select(
            "person", profile_struct.alias("first")
        )
        change_type = (
            when(isnull("first"), "inserted")
            .when(profile_struct == col("first"), "unchanged")
            .otherwise("updated")
        )
        return (
            self.read()
            .join(initial_snapshot, "person", "left")
            .select(*schemas.PROFILES_SCHEMA, change_type.alias("change"))
        )


class OfferTermsStore:
    """Offer terms from the feed, used as a fallback for ids missing from the catalogue."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._table = AppendTable(
            spark,
            f"{base_dir}/delivered_offers",
            {**schemas.PORTFOLIO_SCHEMA, "line_id": "bigint"},
        )

    def record(self, records: DataFrame) -> None:
        """Append the feed's current records."""
        self._table.write(records)

    def catalogue(self, portfolio: DataFrame) -> DataFrame:
        """Return the catalogue plus the latest delivered terms for each offer missing from it."""
        if self._table.latest_version() < 0:
            return portfolio
        latest_terms = get_latest_per_key(
            self._table.batches(), ["id"], "line_id"
        ).select(*schemas.PORTFOLIO_SCHEMA)
        return portfolio.select(*schemas.PORTFOLIO_SCHEMA).unionByName(
            latest_terms.join(portfolio, "id", "left_anti")
        )


class OfferStore:
    """The offer table, updated incrementally from new and late-arriving events.

    Events are first written to a journal as hourly counts; `refresh` then upserts the new or changed
    instances, reading history only for the affected people. A job interrupted between the two steps
    resumes where it left off. Terms and flags are applied at read time, so a catalogue correction takes
    effect without rewriting any instance.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        instance_schema = {
            "person": "string",
            "id_unique": "string",
            "id": "string",
            **dict.fromkeys(STAGE_TIME_COLUMNS, "double"),
        }
        # A journal row holds either an event count or a processed line id, so one write commits both atomically.
        journal_schema = {**attribution.EVENT_COUNT_SCHEMA, "line_id": "bigint"}
        self._journal = PersonBucketedTable(
            spark, f"{base_dir}/journal", journal_schema, sort_by=["line_id"]
        )
        self._instances = UpsertTable(
            spark, f"{base_dir}/instances", instance_schema, ["person", "id_unique"]
        )
        self._terms = OfferTermsStore(spark, base_dir)

    def create(self, events: DataFrame) -> None:
        """Write an event log's instances as the initial snapshot, unless the table already exists."""
        if self._journal.latest_version() < 0:
            self.record_batch(events, 0)
        self.refresh()

    def record_batch(self, events: DataFrame, batch_id: int) -> None:
        """Record a batch of events idempotently: replaying the same `batch_id` does not double-count it."""
        event_counts = attribution.count_offer_events(events)
        self._journal.write(
            event_counts.withColumn("line_id", lit(None).cast("bigint")), batch_id
        )

    def record_lines(self, events: DataFrame) -> None:
        """Record delivered events, deduplicating by `line_id` and skipping lines already recorded."""
        unseen_events = drop_already_stored_lines(
            events.filter(is_offer_event()),
            self._journal.batches().filter("bucket < 0"),
        )
        new_events = materialize(unseen_events.dropDuplicates(["line_id"]))
        event_counts = attribution.count_offer_events(new_events)
        self._journal.write(
            event_counts.unionByName(
                new_events.select("line_id"), allowMissingColumns=True
            )
        )

    def record_offers(self, records: DataFrame) -> None:
        """Record delivered offer terms, used as a fallback for ids missing from the catalogue."""
        self._terms.record(records)

    def refresh(self) -> None:
        """Apply all pending journal batches to the instance table."""
        applied_version = self._instances.latest_version()
        latest_version = self._journal.latest_version()
        if applied_version == latest_version:
            return
        new_counts = (
            self._journal.batches(applied_version + 1, latest_version)
            .filter("bucket >= 0")
            .select(*attribution.EVENT_COUNT_SCHEMA)
        )
        if applied_version < 0:
            partitions = compute_num_partitions(new_counts)
            runs = attribution.pair_by_ordinal(
                attribution.merge_event_counts(new_counts, partitions),
                partitions=partitions,
            )
        else:
            runs = compute_changed_runs(
                self._journal.around(new_counts, applied_version).select(
                    *attribution.EVENT_COUNT_SCHEMA
                ),
                new_counts,
            )
        self._instances.write(attribution.explode_runs(runs), latest_version)

    def read(self, portfolio: DataFrame) -> DataFrame:
        """Return the current offer table, using catalogue terms and falling back to the latest delivered terms."""
        return attribution.build_offer_table(
            self._instances.read(), self._terms.catalogue(portfolio)
        )


def compute_changed_runs(
    existing_counts: DataFrame, new_counts: DataFrame
) -> DataFrame:
    """Return the runs of instances that are added or changed by merging `new_counts` into `existing_counts`.

    A late-arriving event shifts the ordinals of all later events, but most shifted instances keep their
    hours. Pairing the old stages alongside the new ones isolates the instances whose hours change, so one
    late event for a hot key updates at most one instance per campaign hour.
    """
    partitions = compute_num_partitions(existing_counts, new_counts)
    (affected_counts,) = semi_join_tables(
        new_counts.select(PERSON_OFFER_KEYS).distinct(), [existing_counts], partitions
    )
    current_and_previous_counts = affected_counts.withColumn(
        "stage", expr(f"explode(array(stage, stage + {len(STAGE_TIME_COLUMNS)}))")
    )
    previous_columns = [f"{name}_before" for name in STAGE_TIME_COLUMNS]
    merged_counts = attribution.merge_event_counts(
        current_and_previous_counts.unionByName(new_counts), partitions
    )
    runs = attribution.pair_by_ordinal(
        merged_counts, [*STAGE_TIME_COLUMNS, *previous_columns], partitions
    )
    return runs.filter(
        " OR ".join(f"{name} != {name}_before" for name in STAGE_TIME_COLUMNS)
    ).drop(*previous_columns)
