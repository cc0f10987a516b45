"""Refresh job: incrementally update the customer table from a delivery and assign members to existing segments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offerlens import schemas
from offerlens.operators import attribution, customers
from offerlens.operators.cleaning import normalize_events
from offerlens.operators.incremental import MemberStore, OfferTermsStore
from offerlens.plans.campaign import Campaign
from offerlens.plans.modelling import assign_customers, refine_audiences
from offerlens.plans.preparation import Delivery
from offerlens.session import run_concurrently
from offerlens.sources.json_lines import PORTFOLIO_FEED, PROFILE_FEED, Feed
from offerlens.sources.scratch import materialize
from offerlens.sources.versioned import (
    UpsertTable,
    PersonBucketedTable,
    drop_already_stored_lines,
)

_EVENTS_SCHEMA = {
    "person": "string",
    "event": "string",
    "time": "int",
    "id": "string",
    "amount": "double",
    "rewarded": "double",
    "line_id": "bigint",
}
_SEGMENTED_CUSTOMERS_SCHEMA = schemas.CUSTOMERS_SCHEMA | {
    "previous_segment": "int",
    "segments": "int",
}


class CustomerStore:
    """Stores the customer table, with each member's initial and current segment, along with its source tables.

    Every step deduplicates repeated lines, so an interrupted refresh can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._members = MemberStore(spark, folder)
        self._terms = OfferTermsStore(spark, folder)
        self._events = PersonBucketedTable(spark, f"{folder}/events", _EVENTS_SCHEMA)
        self._customers = UpsertTable(
            spark, f"{folder}/customers", _SEGMENTED_CUSTOMERS_SCHEMA, ["person"]
        )

    def create(self, campaign: Campaign) -> None:
        """Initialize the store with the campaign's customers, refined segments and model, if not already present."""
        self._members.create(campaign.profiles)
        if self._events.latest_version() < 0:
            self._events.write(
                campaign.events.withColumn("line_id", lit(None).cast("bigint"))
            )
        if self._customers.latest_version() < 0:
            segmentation = refine_audiences(campaign)
            segmentation.model.save(self._spark, self._folder)
            original_demographics = campaign.profiles.drop("became_member_on")
            unimputed_customers = segmentation.customers.drop(
                "gender", "age", "income"
            ).join(original_demographics, "person")
            self._customers.write(
                unimputed_customers.withColumn("previous_segment", col("segments"))
            )

    def apply(self, delivery: Delivery, portfolio: DataFrame) -> None:
        """Store a delivery, then recompute and upsert the members whose profile, events or offers it affects."""
        offers = delivery.records(PORTFOLIO_FEED)
        profiles = delivery.records(PROFILE_FEED)
        events = normalize_events(delivery.transcript(), "line_id")
        new_events = drop_already_stored_lines(
            events, self._events.batches(1)
        ).dropDuplicates(["line_id"])
        writes = [
            (self._terms.record, offers),
            (self._members.upsert, profiles),
            (self._events.write, new_events),
        ]
        run_concurrently(self._spark, [partial(*write) for write in writes])

        affected_ids = events.select("person").union(profiles.select("id"))
        new_offers = offers.join(portfolio, "id", "left_anti")
        if not new_offers.isEmpty():
            affected_ids = affected_ids.union(
                self._events.batches()
                .join(new_offers, "id", "left_semi")
                .select("person")
            )
        updated_customers = materialize(
            self._features_of(
                materialize(affected_ids.distinct()), self._terms.catalogue(portfolio)
            )
        )
        segments = assign_customers(updated_customers, self._folder).drop("distance")
        initial_segments = self._customers.read(as_of=0).select(
            "person", "previous_segment"
        )
        self._customers.write(
            updated_customers.join(segments, "person").join(
                initial_segments, "person", "left"
            )
        )

    def read(self) -> DataFrame:
        """Return the current customers. `previous_segment` is null for members added after the table was created."""
        return self._customers.read().select(*_SEGMENTED_CUSTOMERS_SCHEMA)

    def _features_of(self, member_ids: DataFrame, catalogue: DataFrame) -> DataFrame:
        profiles = self._members.read().join(member_ids, "person", "left_semi")
        events = self._events.around(profiles)
        runs = attribution.apply_offer_terms(attribution.pair_events(events), catalogue)
        return customers.customer_features(
            customers.customer_rollup(profiles, runs, customers.customer_spend(events))
        )


def refresh_customer_segments(
    campaign: Campaign, lines_by_feed: dict[Feed, DataFrame], folder: str, delivery: str
) -> DataFrame:
    """Apply the three feeds to the store in `folder`, initialized from `campaign` if new, and return its customers.

    Parsed and quarantined lines are written to `<folder>/deliveries/<delivery>`.
    """
    spark = campaign.portfolio.sparkSession
    store = CustomerStore(spark, folder)
    ingest_task = partial(
        Delivery.land, lines_by_feed, f"{folder}/deliveries/{delivery}"
    )
    parsed_delivery, _ = run_concurrently(
        spark, [ingest_task, partial(store.create, campaign)]
    )
    store.apply(parsed_delivery, campaign.portfolio)
    return store.read()
