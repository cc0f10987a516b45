"""Offer uplift: compare each send day's recipients with the members who were sent no offer that day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lead,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from offerlens.functions.events import (
    HOURS_PER_DAY,
    is_monetary_event,
    is_event,
    cumulative_window,
)
from offerlens.functions.numbers import Z_95, to_cents, null_to_zero, safe_divide
from offerlens.schemas import RECEIVED
from offerlens.sources.tables import compute_num_partitions


def send_uplift(events: DataFrame, profiles: DataFrame, days: int = 7) -> DataFrame:
    """Return treatment and control mean spend over `days` days, uplift with a 95% CI, and net gain per send day.

    The uplift is causal only to the extent that recipients were randomly assigned. Members with no events
    in the window are counted as zeros, which avoids a cross join of members and days.
    """
    sent = col("sent")
    daily_totals = (
        _forward_window_spend(events, profiles, days)
        .groupBy("day")
        .agg(
            count_if(sent).alias("recipients"),
            _moments(sent).alias("treated"),
            _moments(~sent).alias("untreated"),
        )
        .filter("recipients > 0")
        .withColumn("controls", profiles.agg(count("*")).scalar() - col("recipients"))
    )
    spend, cost, se_squared = _group_statistics(col("treated"), col("recipients"))
    control_spend, control_cost, control_se_squared = _group_statistics(
        col("untreated"), col("controls")
    )
    uplift = spend - control_spend
    margin = Z_95 * sqrt(se_squared + control_se_squared)
    return daily_totals.select(
        "day",
        "recipients",
        "controls",
        spend.alias("recipient_spend"),
        control_spend.alias("control_spend"),
        uplift.alias("uplift"),
        (uplift - margin).alias("ci_low"),
        (uplift + margin).alias("ci_high"),
        (cost - control_cost).alias("extra_reward"),
        ((uplift - (cost - control_cost)) * col("recipients")).alias("net_gain"),
    )


def _forward_window_spend(
    events: DataFrame, profiles: DataFrame, days: int
) -> DataFrame:
    """Return a `sent` flag and forward-window sums of cents `spent` and `paid` for each member and day.

    Uses a single running sum per member in descending day order: each day's totals are added on that day and
    subtracted `days` days earlier. Days with no offer sent and zero sums are omitted.
    """
    daily_totals = (
        events.filter(is_monetary_event() | is_event(RECEIVED))
        .groupBy(
            "person", floor(col("time") / HOURS_PER_DAY).cast("int").alias("own_day")
        )
        .agg(
            bool_or(is_event(RECEIVED)).alias("sent"),
            null_to_zero(F.sum(to_cents("amount"))).alias("spent"),
            null_to_zero(F.sum(to_cents("rewarded"))).alias("paid"),
        )
    )
    num_partitions = compute_num_partitions(events, profiles)
    # A semi join would be pushed below the repartition and add its own shuffle with the session's partition count.
    member_ids = (
        profiles.select("person").repartition(num_partitions, "person").distinct()
    )
    add_row = "own_day, sent IS TRUE, spent, paid"
    subtract_row = f"own_day - {days}, false, -spent, -paid"
    desc_window = Window.partitionBy("person").orderBy(desc("last_day"), "sent")
    running_sums = {
        name: F.sum(name).over(cumulative_window(desc_window))
        for name in ("spent", "paid")
    }
    has_activity = expr("sent OR spent != 0 OR paid != 0")
    return (
        daily_totals.repartition(num_partitions, "person")
        .selectExpr(
            "person",
            f"stack(2, {add_row}, {subtract_row}) AS (last_day, sent, spent, paid)",
        )
        .withColumns(
            {**running_sums, "first_day": lead("last_day").over(desc_window) + 1}
        )
        .filter(has_activity & expr("first_day <= last_day"))
        .join(member_ids, "person")
        .withColumn("day", explode(sequence("first_day", "last_day")))
        .selectExpr("person", "day", "sent AND day = last_day AS sent", "spent", "paid")
        .filter(has_activity)
    )


def _moments(in_group: Column) -> Column:
    spent = when(in_group, col("spent"))
    return struct(
        count(spent).alias("active"),
        (null_to_zero(F.sum(spent)) / 100).alias("spent"),
        (null_to_zero(F.sum(when(in_group, col("paid")))) / 100).alias("paid"),
        null_to_zero(var_pop(spent / 100)).alias("variance"),
    )


def _group_statistics(
    moments: Column, group_size: Column
) -> tuple[Column, Column, Column]:
    """Return mean spend, mean cost and the squared standard error of mean spend, counting inactive members as zero."""
    spend = try_divide(moments.spent, group_size)
    active_spend = safe_divide(moments.spent, moments.active)
    sum_of_squares = moments.active * moments.variance + moments.spent * (
        active_spend - spend
    )
    return (
        spend,
        try_divide(moments.paid, group_size),
        try_divide(sum_of_squares, (group_size - 1.0) * group_size),
    )
