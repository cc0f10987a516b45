"""Exact quantiles for groups of any size.

Spark's `percentile` and `median` hold all distinct values of a group in one task's memory. This module
counts each distinct value first, then ranks the counts at two levels: within narrow value buckets,
which are distributed across the cluster, and over the few thousand bucket totals of each group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

# Log-scale buckets with a relative width of about 1/256.
_LOG_BUCKET_SQL = "rint(signum(value) * log1p(abs(value)) * 256)"


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric columns into (`id_cols`..., `variable_col`, value) rows, dropping null and NaN values."""
    value_cols = [expr(f"double(`{column}`) AS `{column}`") for column in columns]
    return df.unpivot(list(id_cols), value_cols, variable_col, "value").filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )


def value_counts(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Count the occurrences of each `value` per group, as `copies`. Rows with a null key are dropped."""
    count_expr = count("*") if weight is None else F.sum(weight)
    valid_df = df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    return valid_df.groupBy(*keys, "value").agg(count_expr.alias("copies"))


def rank_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the number of smaller values (`below`) and the group's `n` and `mean` to the output of `value_counts`."""
    # A non-nullable bucket key needs no null filter before the join, so both levels reuse the same shuffle.
    bucketed = counts.withColumn("band", expr(f"coalesce({_LOG_BUCKET_SQL}, 0)"))
    group_window = Window.partitionBy(*keys)
    bucket_stats = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("size"), expr("sum(value * copies) AS total"))
        .select(
            *keys,
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - col("size")).alias(
                "below_band"
            ),
            F.sum("size").over(group_window).alias("n"),
            F.sum("total").over(group_window).alias("total"),
        )
    )
    running_count = F.sum("copies").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    return (
        bucketed.withColumn("within_band", running_count)
        .join(bucket_stats, [*keys, "band"])
        .selectExpr(
            *keys,
            "value",
            "copies",
            "below_band + within_band - copies AS below",
            "n",
            "total / n AS mean",
        )
    )


def quantile(share: float) -> Column:
    """Return an aggregate over `rank_values` output: the linearly interpolated value at position `share * (n - 1)`."""
    position = f"({share}D * (n - 1))"
    lower = f"max(if(below <= floor({position}), value, NULL))"
    upper = f"max(if(below <= ceil({position}), value, NULL))"
    interpolated = (
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )
    return expr(f"if({lower} = {upper}, {lower}, {interpolated})")
