"""Track segment drift while a campaign is running."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    map_from_arrays,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from offerlens import schemas
from offerlens.operators import attribution, customers
from offerlens.operators.cleaning import normalize_events
from offerlens.operators.missing import Imputer
from offerlens.operators.skew import semi_join_tables
from offerlens.segmentation.audiences import classify_audience
from offerlens.segmentation.encoding import unpivot_features
from offerlens.segmentation.model import FeatureSpace, refine_segments
from offerlens.session import run_concurrently
from offerlens.sources.scratch import materialize
from offerlens.sources.tables import compute_num_partitions
from offerlens.sources.versioned import AppendTable, UpsertTable, PersonBucketedTable
from offerlens.streaming.job import StreamJob

_TRANSITIONS_SCHEMA = {"previous": "int", "segments": "int", "customers": "bigint"}
_CENTRES_SCHEMA = {
    "segments": "int",
    "feature": "string",
    "mean": "double",
    "population_std": "double",
}

# Centroid features included in the drift report.
_REPORTED_FEATURES = ("bogo_cvr", "discount_cvr", "total_amount")


class SegmentDrift(StreamJob):
    """Consumes the event stream and updates segment assignments after every micro-batch.

    Members are initially assigned to their rule-based audience; new members are assigned in the next batch.
    Each batch updates the features, recomputes every centroid from its current members, and runs k-means
    until no assignment changes. Imputation and scaling are refitted on every batch, because members
    join and all counts grow during a campaign.
    """

    def __init__(self, portfolio: DataFrame, profiles: DataFrame, folder: str):
        super().__init__(portfolio.sparkSession, folder)
        self._portfolio = portfolio
        self._profiles = profiles
        self._tallies = PersonBucketedTable(
            self.spark, f"{folder}/tallies", attribution.EVENT_COUNT_SCHEMA
        )
        self._spend = PersonBucketedTable(
            self.spark, f"{folder}/spend", customers.SPEND_SCHEMA
        )
        self._features = UpsertTable(
            self.spark, f"{folder}/features", schemas.CUSTOMERS_SCHEMA, ["person"]
        )
        self._members = UpsertTable(
            self.spark,
            f"{folder}/members",
            {"person": "string", "segments": "int"},
            ["person"],
        )
        self._centres = AppendTable(self.spark, f"{folder}/centres", _CENTRES_SCHEMA)
        self._flows = AppendTable(self.spark, f"{folder}/flows", _TRANSITIONS_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return normalize_events(stream).writeStream.foreachBatch(self._take_in)

    def memberships(self) -> DataFrame:
        """Return each member's current segment."""
        return self._members.read()

    def flows(self) -> DataFrame:
        """Return per-batch transition counts from each `previous` segment (null for new members) to each segment."""
        return self._flows.batches().withColumnRenamed("version", "batch")

    def read(self) -> DataFrame:
        """Return the size, members gained and lost, and centroid for each batch and segment.

        `centre_shift` is the distance the centroid moved since the previous batch, in standard deviations.
        """
        inflow_exprs = "segments, customers, moved, 0L"
        outflow_exprs = "previous, 0L, 0L, moved"
        segment_sizes = (
            self.flows()
            .withColumn("moved", expr("if(previous <=> segments, 0, customers)"))
            .selectExpr(
                "batch",
                f"stack(2, {inflow_exprs}, {outflow_exprs}) AS (segments, customers, gained, lost)",
            )
            .dropna()
            .groupBy("batch", "segments")
            .agg(*[F.sum(name).alias(name) for name in ("customers", "gained", "lost")])
        )
        previous_mean = lag("mean").over(
            Window.partitionBy("segments", "feature").orderBy("version")
        )
        centroids = (
            self._centres.batches()
            .withColumn(
                "step", try_divide(col("mean") - previous_mean, "population_std")
            )
            .groupBy(col("version").alias("batch"), "segments")
            .agg(
                expr("sqrt(sum(step * step)) AS centre_shift"),
                *[
                    expr(f"max(if(feature = '{name}', mean, NULL)) AS {name}")
                    for name in _REPORTED_FEATURES
                ],
            )
        )
        return segment_sizes.join(centroids, ["batch", "segments"], "left")

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            [
                lambda: self._tallies.write(
                    attribution.count_offer_events(events), batch_id
                ),
                lambda: self._spend.write(customers.customer_spend(events), batch_id),
            ],
        )
        self._update_features(batch_id)
        self._adjust_segments(batch_id)

    def _update_features(self, batch_id: int) -> None:
        """Upsert the features, without imputation, of members who are new or active in this batch."""
        existing_ids = self._features.read(as_of=batch_id - 1).select("person")
        new_ids = self._profiles.select("person").join(
            existing_ids, "person", "left_anti"
        )
        affected_ids = materialize(
            self._spend.batches(batch_id, batch_id)
            .select("person")
            .union(new_ids)
            .distinct()
        )
        tables = [
            self._profiles,
            self._tallies.around(affected_ids, batch_id),
            self._spend.around(affected_ids, batch_id),
        ]
        num_partitions = compute_num_partitions(*tables)
        profiles, event_counts, spend = semi_join_tables(
            affected_ids, tables, num_partitions
        )
        pairings = attribution.pair_by_ordinal(
            attribution.merge_event_counts(event_counts, num_partitions),
            partitions=num_partitions,
        )
        offer_runs = attribution.apply_offer_terms(pairings, self._portfolio)
        rollup = customers.customer_rollup(
            profiles, offer_runs, customers.merge_customer_spend(spend)
        )
        self._features.write(customers.customer_features(rollup), batch_id)

    def _adjust_segments(self, batch_id: int) -> None:
        previous_assignments = self._members.read(as_of=batch_id - 1).withColumnRenamed(
            "segments", "previous"
        )
        members = materialize(
            self._features.read(as_of=batch_id).join(
                previous_assignments, "person", "left"
            )
        )
        members = Imputer.fit(members).fill(members)
        feature_space = FeatureSpace.fit(members.drop("previous"))
        # Seed a new segment for any audience that has none yet, e.g. because nobody had converted before.
        existing_segments = [
            row.segments
            for row in self._flows.batches(batch_id - 1, batch_id - 1)
            .select("segments")
            .collect()
        ]
        initial_segment = coalesce(
            when(classify_audience().isin(existing_segments), col("previous")),
            classify_audience(),
        )
        segmentation = refine_segments(
            members.withColumn("start", initial_segment), feature_space, "start"
        )
        segmented_df = materialize(segmentation.customers)

        std_by_feature = map_from_arrays(
            lit(feature_space.names), lit(feature_space.scaler.std)
        )
        centroids = (
            unpivot_features(
                segmented_df,
                feature_space.encoder.vector(),
                feature_space.names,
                "segments",
            )
            .groupBy("segments", "feature")
            .agg(avg("value").alias("mean"))
            .withColumn("population_std", try_element_at(std_by_feature, "feature"))
        )
        transitions = segmented_df.groupBy("previous", "segments").agg(
            count("*").alias("customers")
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._members.write(
                    segmented_df.filter("NOT previous <=> segments"), batch_id
                ),
                lambda: self._centres.write(centroids, batch_id),
                lambda: self._flows.write(transitions, batch_id),
            ],
        )
