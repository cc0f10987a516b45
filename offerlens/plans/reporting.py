"""Reporting job: build data profiles, funnels and financial metrics from the saved tables and raw event log."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from offerlens.functions.numbers import to_cents, money_sum
from offerlens.operators import financials, funnels, profiling
from offerlens.plans.campaign import Campaign
from offerlens.session import run_concurrently
from offerlens.sources import delimited
from offerlens.sources.scratch import materialize
from offerlens.sources.tables import write_tables

# Values of the `kind` column, identifying which metric an unpivoted event row contributes to.
_NAME, _REWARD, _PERSON, _HOUR = range(4)


def _aggregate_events_by_name(events: DataFrame) -> DataFrame:
    """Count events per name as `copies`, adding null-name rows for total `rewarded`, distinct `people` and max `time`.

    Unpivots to compute all four in one pass. With grouping sets, every per-person row would carry all the aggregates.
    """
    unpivoted = events.withColumn("cents", to_cents("rewarded")).selectExpr(
        f"""stack(4, {_NAME}, event, 1L,
                     {_REWARD}, '', cents,
                     {_PERSON}, person, 0L,
                     {_HOUR}, string(time), 0L) AS (kind, key, amount)"""
    )
    return (
        unpivoted.filter("amount IS NOT NULL")
        .groupBy("kind", "key")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("kind", expr(f"if(kind = {_NAME}, key, '') AS name"))
        .agg(
            F.sum("amount").alias("amount"),
            expr(f"count(if(kind = {_PERSON}, key, NULL)) AS people"),
            expr(f"max(double(if(kind = {_HOUR}, key, NULL))) AS time"),
        )
        .selectExpr(
            f"if(kind = {_NAME}, name, NULL) AS event",
            f"if(kind = {_NAME}, amount, 0) AS copies",
            f"if(kind = {_REWARD}, amount, 0) / 100 AS rewarded",
            "people",
            "time",
        )
    )


def _aggregate_offers_by_outcome(offers: DataFrame) -> DataFrame:
    """Count offer instances as `copies`, grouped by the offer funnel's columns. Yields a few rows per catalogue offer."""
    group_columns = [
        "offer_type",
        "reward",
        "viewed_on_time",
        "completed_binary",
        "completed_after_viewing",
    ]
    return offers.groupBy(group_columns).agg(count("*").alias("copies"))


def _aggregate_profiles_by_cohort(profiles: DataFrame) -> DataFrame:
    """Count members as `copies`, grouped by gender and signup date."""
    return profiles.groupBy("gender", "became_member_on").agg(
        count("*").alias("copies")
    )


def _aggregate_customers_by_funnel_stage(customers: DataFrame) -> DataFrame:
    """Count customers as `copies` and sum their metrics, grouped by the funnel stages they reached."""
    stages = ["offers_received", "offers_viewed", "offers_completed"]
    return customers.groupBy(
        [(col(stage) > 0).alias(f"any_{stage}") for stage in stages]
    ).agg(
        count("*").alias("copies"),
        *[F.sum(name).alias(name) for name in (*stages, "transactions_num")],
        *[money_sum(name).alias(name) for name in ("total_amount", "total_rewarded")],
    )


def compute_headline_metrics(
    events: DataFrame, offers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the funnel and financial metrics as one long-format table of (section, item, measure, value)."""

    def unpivot_section(
        name: str, report: DataFrame, item_column: str | None = None
    ) -> DataFrame:
        id_columns = [
            lit(name).alias("section"),
            (col(item_column) if item_column else lit("all")).alias("item"),
        ]
        metric_columns = [
            col(column).cast("double").alias(column)
            for column in profiling.numeric_columns(report)
        ]
        return report.select(*id_columns, *metric_columns).unpivot(
            ["section", "item"], None, "measure", "value"
        )

    sections = [
        unpivot_section(
            "events", funnels.recorded_vs_corrected(events, customers), "event"
        ),
        unpivot_section("offers", funnels.offer_funnel(offers), "offer_type"),
        unpivot_section("customers", funnels.customer_funnel(customers)),
        unpivot_section(
            "money", financials.financials_from_saved_customers(customers, events)
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def write_campaign_report(
    campaign: Campaign, input_folder: str, output: str
) -> DataFrame:
    """Write the report tables to `output` and return the headline metrics.

    `input_folder` holds the saved customer and offer tables; `campaign` supplies the raw event log and
    full signup dates. Each input is read and aggregated once, and the report tables share those
    aggregates. Only the distributions and correlations need customer-level rows.
    """
    spark = campaign.portfolio.sparkSession
    events = campaign.events
    profiles = campaign.profiles
    customers = materialize(delimited.load_customers(spark, input_folder))
    offers = delimited.load_offers(spark, input_folder)
    aggregates = [
        _aggregate_profiles_by_cohort(profiles),
        _aggregate_events_by_name(events),
        _aggregate_offers_by_outcome(offers),
        _aggregate_customers_by_funnel_stage(customers),
    ]
    cohorts, *small_aggregates = run_concurrently(
        spark, [partial(materialize, df) for df in aggregates]
    )
    # These aggregates have only a few dozen rows, so coalesce to one partition to avoid further shuffles.
    event_totals, offer_totals, customer_totals = (
        df.coalesce(1) for df in small_aggregates
    )
    tables = {
        "headline_figures": compute_headline_metrics(
            event_totals, offer_totals, customer_totals
        ),
        "describe_customers": profiling.describe_numeric_columns(customers),
        "customer_histograms": profiling.customer_histograms(customers, cohorts),
        "feature_correlations": profiling.correlations(customers),
        "category_frequencies": profiling.category_frequencies(
            event_totals, cohorts, offer_totals
        ),
        "observation_span": profiling.observation_span(event_totals, cohorts),
    }
    return write_tables(tables, output)["headline_figures"]
