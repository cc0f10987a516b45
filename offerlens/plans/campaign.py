"""A campaign's three input tables and the lazily evaluated DataFrames derived from them."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from offerlens.functions.events import is_monetary_event
from offerlens.operators import attribution, cleaning, customers
from offerlens.operators.missing import Imputer
from offerlens.operators.skew import find_hot_keys
from offerlens.session import run_concurrently
from offerlens.sources.scratch import materialize
from offerlens.sources.tables import read_input


@dataclass
class Campaign:
    """The offer catalogue, raw member profiles and raw event log of one campaign.

    Apart from hot key detection on large event logs, nothing is computed until an action runs on a table.
    """

    portfolio: DataFrame
    member_profile: DataFrame
    transcript: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Campaign":
        """Load a campaign from the typed Parquet tables in `folder`."""
        return cls(
            *(
                read_input(spark, folder, name)
                for name in ("portfolio", "member_profile", "transcript")
            )
        )

    def attributed_once(self) -> "Campaign":
        """Return a copy with the event pairings materialized, for jobs that derive several outputs."""
        campaign = Campaign(self.portfolio, self.member_profile, self.transcript)
        campaign.pairings = materialize(self.pairings)
        return campaign

    def probed_once(self, key_sample: DataFrame | None = None) -> "Campaign":
        """Return a copy that detects hot keys only once, for jobs that both enrich and pair events.

        Jobs that have already probed the event log in their own pass can supply the result as `key_sample`.
        """
        campaign = Campaign(self.portfolio, self.member_profile, self.transcript)
        hot_keys = find_hot_keys(self.events, "person", key_sample)
        campaign.enriched_events = cleaning.enrich_events(
            self.events, self.profiles, self.portfolio, hot_keys
        )
        campaign.pairings = attribution.pair_events(self.events, hot_keys)
        return campaign

    def imputer(self) -> Imputer:
        """Fit an imputer for missing demographics. Only the profiles are read."""
        return Imputer.fit(self.profiles)

    def modelling_input(self) -> tuple[DataFrame, Imputer]:
        """Return the materialized customer table and the imputer for its missing demographics."""
        tasks = [partial(materialize, self.customers), self.imputer]
        materialized_customers, imputer = run_concurrently(
            self.portfolio.sparkSession, tasks
        )
        return materialized_customers, imputer

    def imputed_customers(self) -> DataFrame:
        """Return the materialized customer table with missing values imputed, suitable for repeated reads."""
        materialized_customers, imputer = self.modelling_input()
        return imputer.fill(materialized_customers)

    @cached_property
    def profiles(self) -> DataFrame:
        """Cleaned member profiles."""
        return cleaning.clean_profiles(self.member_profile)

    @cached_property
    def events(self) -> DataFrame:
        """The event log with its payload flattened."""
        return cleaning.normalize_events(self.transcript)

    @cached_property
    def enriched_events(self) -> DataFrame:
        """Events joined with member profiles and offer terms."""
        return cleaning.enrich_events(self.events, self.profiles, self.portfolio)

    @cached_property
    def pairings(self) -> DataFrame:
        """Receipt, view and completion events matched into runs of offer instances."""
        return attribution.pair_events(self.events)

    @cached_property
    def runs(self) -> DataFrame:
        """Attributed offers in compact form, one row per run. Use this table for aggregations."""
        return attribution.apply_offer_terms(self.pairings, self.portfolio)

    @cached_property
    def offers(self) -> DataFrame:
        """Attributed offers, one row per instance."""
        return attribution.build_offer_table(self.pairings, self.portfolio)

    @cached_property
    def spend(self) -> DataFrame:
        """Spend, purchases and rewards paid for every person in the event log."""
        return customers.customer_spend(self.events)

    @cached_property
    def spend_of_buyers(self) -> DataFrame:
        """Like `spend`, but only for people with a purchase or reward, to avoid shuffling all-zero rows."""
        return customers.customer_spend(self.events.filter(is_monetary_event()))

    @cached_property
    def rollup(self) -> DataFrame:
        """Counts and totals per member."""
        return customers.customer_rollup(self.profiles, self.runs, self.spend_of_buyers)

    @cached_property
    def customers(self) -> DataFrame:
        """The customer feature table before imputation, with missing demographics left null."""
        return customers.customer_features(self.rollup)

    @cached_property
    def customers_with_costs(self) -> DataFrame:
        """The customer feature table including the unearned rewards paid to each member."""
        rollup = customers.customer_rollup(
            self.profiles, self.runs, self.spend_of_buyers, with_costs=True
        )
        return customers.customer_features(rollup)
