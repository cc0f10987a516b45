"""Data quality checks. Each returns its results as a DataFrame rather than failing the job."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
)

from offerlens.functions.events import is_event, is_purchase
from offerlens.functions.numbers import nan_to_null, null_to_zero, sum_if
from offerlens.operators.skew import join_offer_terms
from offerlens.operators.summaries import (
    combine_single_row_tables,
    aggregate_to_labelled_rows,
)
from offerlens.schemas import COMPLETED, MEMBER_PROFILE_SCHEMA, OFFER_EVENTS, RECEIVED


def duplicate_profile_ids(
    incoming: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return ids with multiple raw profile records, along with the number of distinct `versions` of each."""
    records = incoming.select(*MEMBER_PROFILE_SCHEMA, lit(False).alias("is_stored"))
    if existing is not None:
        records = records.unionByName(
            existing.select(*MEMBER_PROFILE_SCHEMA, lit(True).alias("is_stored"))
        )
    attributes = struct("gender", "age", "became_member_on", nan_to_null("income"))
    return (
        records.groupBy("id")
        .agg(
            F.expr("count_if(is_stored) AS stored"),
            F.expr("count_if(NOT is_stored) AS delivered"),
            count_distinct(attributes).alias("versions"),
        )
        .filter("stored + delivered > 1")
    )


def null_profile(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count present and missing (null or NaN) values in every column, in one pass per dataset."""

    def profile_dataset(name: str, df: DataFrame) -> DataFrame:
        value_exprs = {column: f"`{column}`" for column in df.columns}
        value_exprs |= {
            column: f"nanvl(`{column}`, NULL)"
            for column, dtype in df.dtypes
            if dtype in ("float", "double")
        }
        counts_sql = ", ".join(
            f"'{column}', count({expr})" for column, expr in value_exprs.items()
        )
        return (
            df.selectExpr("count(*) AS total", f"map({counts_sql}) AS counts")
            .select("total", explode("counts").alias("column_name", "present"))
            .select(
                lit(name).alias("dataset"),
                "column_name",
                "present",
                F.expr("total - present AS missing"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        [profile_dataset(name, df) for name, df in datasets.items()],
    )


def joint_missingness(customers: DataFrame) -> DataFrame:
    """Count missing demographics, and check that customers with a null gender also have a null age and income."""
    return customers.selectExpr(
        "count(*) AS customers",
        *[
            f"count_if({name} IS NULL) AS {name}_missing"
            for name in ("gender", "age", "income")
        ],
        "count_if(gender IS NULL AND age IS NULL AND income IS NULL) AS all_missing",
    ).selectExpr(
        "*",
        "try_divide(gender_missing, customers) * 100 AS gender_missing_pct",
        "all_missing = gender_missing AS passed",
    )


def event_log_aggregates() -> list[Column]:
    """Return the `transcript_rows`, `sends` and `sends_without_id` aggregate expressions over events."""
    is_received = is_event(RECEIVED)
    return [
        count("*").alias("transcript_rows"),
        count_if(is_received).alias("sends"),
        count_if(is_received & isnull("id")).alias("sends_without_id"),
    ]


def row_reconciliation(
    events: DataFrame,
    enriched: DataFrame,
    offers: DataFrame,
    profiles: DataFrame,
    customers: DataFrame,
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Reconcile actual row counts across pipeline stages to check that none drops or duplicates rows.

    To avoid rescanning the events, pass `subtotals`: partial `event_log_aggregates` results from an
    earlier pass that together cover every event.
    """
    subtotals = events.agg(*event_log_aggregates()) if subtotals is None else subtotals
    counts = combine_single_row_tables(
        subtotals.agg(
            *[
                null_to_zero(F.sum(name)).alias(name)
                for name in ("transcript_rows", "sends", "sends_without_id")
            ]
        ),
        enriched.selectExpr("count(*) AS enriched_rows"),
        offers.selectExpr(
            "count(*) AS instance_rows",
            "count_if(offer_received_time = 0) AS instances_without_receipt",
        ),
        profiles.selectExpr("count(*) AS profile_rows"),
        customers.selectExpr("count(*) AS customer_rows"),
    )
    return counts.selectExpr(
        "transcript_rows",
        "enriched_rows",
        "sends",
        "sends_without_id",
        "instance_rows",
        "instances_without_receipt",
        "profile_rows",
        "customer_rows",
        """enriched_rows = transcript_rows AND customer_rows = profile_rows
           AND instance_rows = sends - sends_without_id + instances_without_receipt AS passed""",
    )


def event_log_audit(
    events: DataFrame, profiles: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Count the events and people affected by each data quality issue that distorts attribution, revenue or cost."""
    is_offer_event = col("event").isin(*OFFER_EVENTS)
    has_id = isnotnull("id")
    in_portfolio = isnotnull("reward")
    issue_conditions = {
        "unknown_event": ~is_offer_event & ~is_purchase(),
        "missing_offer_id": is_offer_event & ~has_id,
        "unknown_offer": is_offer_event & has_id & ~in_portfolio,
        "missing_amount": is_purchase() & isnull("amount"),
        "negative_amount": is_purchase() & (col("amount") < 0),
        "reward_mismatch": is_event(COMPLETED)
        & in_portfolio
        & ~equal_null("rewarded", "reward"),
    }
    distinct_events = events.groupBy(events.columns).agg(count("*").alias("copies"))
    issues_per_person = (
        join_offer_terms(distinct_events, portfolio, "reward")
        .groupBy("person")
        .agg(
            F.sum("copies").alias("events"),
            F.expr("sum(copies - 1) AS repeated"),
            *[
                sum_if(condition, "copies").alias(name)
                for name, condition in issue_conditions.items()
            ],
        )
        .join(profiles.select("person", lit(True).alias("is_member")), "person", "left")
        .withColumn("no_profile", F.expr("if(is_member, 0, events)"))
    )
    issue_aggregates = {
        issue: {
            "events": null_to_zero(F.sum(issue)),
            "people": F.expr(f"count_if({issue} > 0)"),
        }
        for issue in ("repeated", "no_profile", *issue_conditions)
    }
    return aggregate_to_labelled_rows(issues_per_person, "issue", issue_aggregates)
