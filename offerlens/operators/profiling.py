"""Exploratory data profiling: summary statistics, frequencies, histograms and correlations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
)
from pyspark.sql.types import NumericType

from offerlens.functions.events import HOURS_PER_DAY
from offerlens.functions.funnel import FunnelMetrics
from offerlens.functions.numbers import count_rows, null_to_zero
from offerlens.operators.quantiles import (
    unpivot_numeric,
    quantile,
    rank_values,
    value_counts,
)
from offerlens.operators.summaries import combine_single_row_tables
from offerlens.schemas import RATES
from offerlens.sources.tables import create_small_table

# Demographic, spend and conversion rate features shown in the report's correlation matrix.
CORRELATION_FEATURES = (
    "age",
    "income",
    "total_amount",
    "avg_order_size",
    "transactions_num",
    "offers_cvr",
    "bogo_cvr",
    "discount_cvr",
)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def observation_span(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return event, person and profile counts, the days observed, and the range of membership dates.

    Either input may be pre-aggregated, with row counts in `copies`. Pre-aggregated events have a
    `people` count instead of the `person` column.
    """
    people_count = (
        count_distinct("person")
        if "person" in events.columns
        else null_to_zero(F.sum("people"))
    )
    event_stats = events.agg(
        count_rows(events).alias("events"),
        people_count.alias("people"),
        expr(f"max(time) / {HOURS_PER_DAY} AS experiment_days"),
    )
    profile_stats = profiles.agg(
        count_rows(profiles).alias("profiles"),
        F.min("became_member_on").alias("earliest_member"),
        F.max("became_member_on").alias("latest_member"),
    )
    return combine_single_row_tables(event_stats, profile_stats).selectExpr(
        "events",
        "people",
        "profiles",
        "experiment_days",
        "earliest_member",
        "latest_member",
        "year(earliest_member) AS earliest_year",
        "year(latest_member) AS latest_year",
    )


def category_frequencies(
    events: DataFrame, profiles: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return ranked frequencies of event names, genders and the types of the offers sent.

    `after_top` is true for all but the top-ranked category of each field.
    """

    def count_categories(df, field, count_expr):
        counts = (
            df.dropna(subset=field)
            .groupBy(col(field).alias("category"))
            .agg(count_expr.alias("frequency"))
        )
        return counts.select(lit(field).alias("field"), "*")

    rank_window = Window.partitionBy("field").orderBy(desc("frequency"), "category")
    return (
        count_categories(events, "event", count_rows(events))
        .unionByName(count_categories(profiles, "gender", count_rows(profiles)))
        .unionByName(
            count_categories(
                offers, "offer_type", FunnelMetrics(offers).measure("received")
            )
        )
        .withColumn("position", row_number().over(rank_window))
        .withColumn("after_top", col("position") > 1)
    )


def describe_numeric_columns(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of every numeric column."""
    columns = numeric_columns(df)
    counts = value_counts(unpivot_numeric(df, columns, "feature"), ["feature"])
    summary = (
        rank_values(counts, ["feature"])
        .groupBy("feature")
        .agg(
            F.max("n").alias("n"),
            F.max("mean").alias("mean"),
            expr(
                "sqrt(try_divide(sum(copies * pow(value - mean, 2)), max(n) - 1)) AS std"
            ),
            F.min("value").alias("min"),
            *[
                quantile(percentile / 100).alias(f"p{percentile}")
                for percentile in (25, 50, 75)
            ],
            F.max("value").alias("max"),
        )
    )
    features = df.sparkSession.tvf.explode(lit(columns)).toDF("feature")
    return features.join(summary, "feature", "left").fillna({"n": 0})


def correlations(
    df: DataFrame, columns: Sequence[str] = CORRELATION_FEATURES
) -> DataFrame:
    """Return the Pearson correlation matrix as (x, y, n, r) rows, using pairwise complete observations.

    `r` is null where either column is constant.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{pair_id}, double(`{x}`), double(`{y}`)"
        for pair_id, (x, y) in enumerate(pairs)
    )
    upper_triangle = (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (cell, a, b)")
        .dropna()
        .groupBy("cell")
        .agg(
            count("*").alias("n"),
            expr("min(a) < max(a) AND min(b) < max(b) AS varies"),
            expr("try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS r"),
        )
    )
    symmetric_pairs = sorted(
        {
            (pair_id, *pair)
            for pair_id, (x, y) in enumerate(pairs)
            for pair in ((x, y), (y, x))
        }
    )
    matrix = create_small_table(
        df.sparkSession, symmetric_pairs, {"cell": "int", "x": "string", "y": "string"}
    )
    return matrix.join(upper_triangle, "cell", "left").selectExpr(
        "x",
        "y",
        "coalesce(n, 0) AS n",
        "if(varies, if(x = y, 1, greatest(-1, least(1, r))), NULL) AS r",
    )


def histograms(values: DataFrame, bins: int = 10) -> DataFrame:
    """Count (feature, value) rows in equal-width bins, including empty bins, weighted by `copies` if present.

    Bins are left-closed, and the last bin also includes the maximum. The range of a constant
    feature is widened by 0.5 on each side.
    """
    weight = col("copies") if "copies" in values.columns else None
    # Only values with a positive count affect the range, so ranges and bins both come from one aggregation.
    counts = value_counts(values, ["feature"], weight).filter("copies > 0")
    ranges = counts.groupBy("feature").agg(
        expr("min(value) - if(min(value) = max(value), 0.5D, 0) AS lo"),
        expr("max(value) + if(min(value) = max(value), 0.5D, 0) AS hi"),
    )
    # Safe to broadcast: features are column names, so there is at most one range per column.
    binned_counts = counts.join(broadcast(ranges), "feature").selectExpr(
        "feature",
        "lo",
        "hi",
        f"int(least(floor({bins} * (value - lo) / (hi - lo)), {bins - 1})) AS bin",
        "copies",
    )
    empty_bins = ranges.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin", "0L AS copies"
    )
    return (
        binned_counts.unionByName(empty_bins)
        .groupBy("feature", "lo", "hi", "bin")
        .agg(F.sum("copies").alias("customers"))
        .selectExpr(
            "feature",
            "bin",
            f"lo + bin * (hi - lo) / {bins} AS bin_start",
            f"lo + (bin + 1) * (hi - lo) / {bins} AS bin_end",
            "customers",
        )
    )


def customer_histograms(
    customers: DataFrame, profiles: DataFrame, bins: int = 10
) -> DataFrame:
    """Return histograms of membership date (in days since the Unix epoch), age, income and the seven rates.

    `profiles` may be pre-aggregated, with row counts in `copies`.
    """
    weight_expr = "copies" if "copies" in profiles.columns else "1L AS copies"
    membership_dates = profiles.dropna(subset="became_member_on").selectExpr(
        "'became_member_on' AS feature",
        "double(unix_date(became_member_on)) AS value",
        weight_expr,
    )
    features = unpivot_numeric(
        customers, ["age", "income", *RATES], "feature"
    ).withColumn("copies", lit(1))
    return histograms(membership_dates.unionByName(features), bins)
