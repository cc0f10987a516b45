"""Offer attribution: determine which offers were viewed and then completed before they expired.

The log records a completion whenever someone spends enough, whether or not they viewed the offer,
and it has no join key linking a view or completion to a specific send. For each person and offer, the
n-th receipt, n-th view and n-th completion are therefore treated as one *instance*.

Most events are numbered after a single shuffle by person. For a hot key, such as a shared id, that would
put all of its events in one task, so those events are pre-aggregated into hourly counts and run-length
encoded as *runs*: ranges of consecutive instances with the same three event hours. Each person and offer
then has at most three runs per campaign hour, regardless of its event count. Reports aggregate the runs
directly, weighted by `copies`; only the offer table explodes them into one row per instance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, expr, get, lead, lit, row_number

from offerlens import schemas
from offerlens.functions.events import (
    event_index,
    expiry_hour,
    is_event,
    is_offer_event,
    event_hour,
    cumulative_window,
)
from offerlens.functions.numbers import indicator, null_to_zero
from offerlens.operators.skew import (
    apply_with_skew_handling,
    explode_copies,
    join_offer_terms,
)

PERSON_OFFER_KEYS = ["person", "id"]
STAGE_TIME_COLUMNS = (
    "offer_received_time",
    "offer_viewed_time",
    "offer_completed_time",
)
EVENT_COUNT_SCHEMA = {
    "person": "string",
    "id": "string",
    "stage": "int",
    "hour": "double",
    "events": "bigint",
}


def count_offer_events(events: DataFrame) -> DataFrame:
    """Count events per person, offer, hour and stage (0 = receipt, 1 = view, 2 = completion)."""
    return (
        _select_offer_stages(events)
        .groupBy(*PERSON_OFFER_KEYS, "stage", "hour")
        .agg(F.count("*").alias("events"))
    )


def _select_offer_stages(events: DataFrame) -> DataFrame:
    stage = event_index(schemas.OFFER_EVENTS)
    return events.filter(is_offer_event()).select(
        *PERSON_OFFER_KEYS, stage.alias("stage"), event_hour().alias("hour")
    )


def merge_event_counts(
    event_counts: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Sum event counts across batches. Pairing the result with the same `partitions` needs no extra shuffle."""
    return (
        _repartition_by_person_offer(event_counts, partitions)
        .groupBy(*PERSON_OFFER_KEYS, "stage", "hour")
        .agg(F.sum("events").alias("events"))
    )


def _repartition_by_person_offer(
    event_counts: DataFrame, partitions: int | None
) -> DataFrame:
    return (
        event_counts.repartition(partitions, *PERSON_OFFER_KEYS)
        if partitions
        else event_counts.repartition(*PERSON_OFFER_KEYS)
    )


def _cumulative_event_count() -> Column:
    """Return the running event count per person, offer and stage, which is each row's exclusive end ordinal."""
    return F.sum("events").over(
        cumulative_window(
            Window.partitionBy(*PERSON_OFFER_KEYS, "stage").orderBy("hour")
        )
    )


def event_ordinals(events: DataFrame) -> DataFrame:
    """Label each offer event with its instance id, so the offer table can be traced back to the log."""
    event_counts = count_offer_events(events).withColumn(
        "ordinal", _cumulative_event_count() - col("events")
    )
    event_name = get(lit(list(schemas.OFFER_EVENTS)), "stage")
    numbered_events = explode_runs(event_counts.withColumnRenamed("events", "copies"))
    return numbered_events.select(
        *PERSON_OFFER_KEYS, event_name.alias("event"), "hour", "id_unique"
    )


def pair_by_ordinal(
    event_counts: DataFrame,
    stage_columns: Sequence[str] = STAGE_TIME_COLUMNS,
    partitions: int | None = None,
) -> DataFrame:
    """Match the n-th event of every stage, per person and offer.

    Returns runs: the starting `ordinal` (zero-based), the run length in `copies`, and one hour column per
    stage, named by `stage_columns`. The hour is 0 if that stage has no n-th event.

    Each count row covers the ordinals up to its running total, `stop`. Every `stop` in any stage ends a run,
    and the run takes from each stage the earliest hour whose running total is at least that `stop`.
    """
    stop_desc_window = Window.partitionBy(*PERSON_OFFER_KEYS).orderBy(desc("stop"))
    stage_hours = [
        null_to_zero(
            expr(f"min(if(stage = {stage}, hour, NULL))").over(
                cumulative_window(stop_desc_window)
            )
        ).alias(name)
        for stage, name in enumerate(stage_columns)
    ]
    return (
        _repartition_by_person_offer(event_counts, partitions)
        .withColumn("stop", _cumulative_event_count())
        .select(
            *PERSON_OFFER_KEYS,
            "stop",
            lead("stop", 1, 0).over(stop_desc_window).alias("ordinal"),
            *stage_hours,
        )
        .filter("ordinal < stop")
        .selectExpr(
            *PERSON_OFFER_KEYS, "ordinal", "stop - ordinal AS copies", *stage_columns
        )
    )


def pair_events(events: DataFrame, busy: Sequence[str] | None = None) -> DataFrame:
    """Pair a flattened event log into runs, without applying offer terms.

    `busy` lists the hot person keys, which are paired from hourly counts to avoid skew. It defaults to
    everyone with a very high event count.
    """
    return apply_with_skew_handling(
        events,
        "person",
        _pair_individual_events,
        lambda hot_key_events: pair_by_ordinal(count_offer_events(hot_key_events)),
        busy,
    )


def _pair_individual_events(events: DataFrame) -> DataFrame:
    """Return single-instance runs, partitioned by person so that per-person aggregations need no extra shuffle."""
    ordinal = (
        row_number()
        .over(Window.partitionBy(*PERSON_OFFER_KEYS, "stage").orderBy("hour"))
        .cast("bigint")
        - 1
    )
    return (
        _select_offer_stages(events)
        .repartition("person")
        .withColumn("ordinal", ordinal)
        .groupBy(*PERSON_OFFER_KEYS, "ordinal")
        .agg(
            *[
                expr(f"sum(if(stage = {stage}, hour, 0)) AS {name}")
                for stage, name in enumerate(STAGE_TIME_COLUMNS)
            ]
        )
        .selectExpr(*PERSON_OFFER_KEYS, "ordinal", "1L AS copies", *STAGE_TIME_COLUMNS)
    )


def apply_offer_terms(paired_events: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Add each offer's terms, its expiry and the five 0/1 flags to paired events.

    Comparisons are strict: a completion in the same hour as the view, or at expiry, is not attributed.
    An offer missing from the catalogue has a null expiry and is never on time.
    """
    viewed_time = col(STAGE_TIME_COLUMNS[1])
    completed_time = col(STAGE_TIME_COLUMNS[2])
    end_time = expiry_hour(STAGE_TIME_COLUMNS[0])
    was_viewed = viewed_time > 0
    was_completed = completed_time > 0
    term_columns = [name for name in schemas.PORTFOLIO_SCHEMA if name != "id"]
    return join_offer_terms(paired_events, portfolio, *term_columns).withColumns(
        {
            "offer_end_time": end_time,
            "viewed_binary": indicator(was_viewed),
            "viewed_on_time": indicator(was_viewed & (viewed_time < end_time)),
            "completed_binary": indicator(was_completed),
            "completed_on_time": indicator(was_completed & (completed_time < end_time)),
            "completed_after_viewing": indicator(
                was_viewed
                & (viewed_time < completed_time)
                & (completed_time < end_time)
            ),
        }
    )


def explode_runs(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per instance, identified by `id_unique` (e.g. 'abc-0.0' for the first).

    Only multi-instance runs are shuffled. Input that is already exploded is returned unchanged.
    """
    if "copies" not in runs.columns:
        return runs
    exploded = explode_copies(runs.filter("copies > 1"), PERSON_OFFER_KEYS, "ordinal")
    instances = runs.filter("copies = 1").drop("copies").unionByName(exploded)
    return instances.withColumn(
        "id_unique", expr("concat(id, '-', ordinal, '.0')")
    ).drop("ordinal")


def build_offer_table(paired_events: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return one row per instance with its three event hours, terms, expiry and flags."""
    return apply_offer_terms(explode_runs(paired_events), portfolio).select(
        *schemas.OFFERS_SCHEMA
    )


def attribute_offers(events: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Build the offer table from a flattened event log."""
    return build_offer_table(pair_events(events), portfolio)


def first_attributed_offers(offers: DataFrame, count: int = 5) -> DataFrame:
    """Return the first `count` attributed instances in key order, as a spot check of attribution."""
    sort_keys = ["person", "id_unique"]
    first_offers = (
        explode_runs(offers.filter("completed_after_viewing = 1"))
        .orderBy(sort_keys)
        .limit(count)
    )
    position = row_number().over(Window.orderBy(sort_keys))
    return first_offers.select(
        position.alias("position"), *sort_keys, *STAGE_TIME_COLUMNS, "offer_end_time"
    )


def latest_receipt_attribution(events: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Attribute each view and completion to the most recent send, as a cross-check on ordinal pairing.

    Returns one row per person, catalogue offer and receipt hour. Views and completions before the first
    receipt are ignored, and duplicate events have no effect.
    """
    hourly_flags = (
        events.filter(is_offer_event())
        .groupBy(*PERSON_OFFER_KEYS, event_hour().alias("hour"))
        .agg(
            *[
                bool_or(is_event(name)).alias(name.removeprefix("offer "))
                for name in schemas.OFFER_EVENTS
            ]
        )
    )
    latest_receipt_time = expr("max(if(received, hour, NULL))").over(
        cumulative_window(Window.partitionBy(*PERSON_OFFER_KEYS).orderBy("hour"))
    )
    sends = (
        hourly_flags.withColumn("received_time", latest_receipt_time)
        .filter("received_time IS NOT NULL")
        .groupBy(*PERSON_OFFER_KEYS, "received_time")
        .agg(
            expr("min(if(viewed, hour, NULL)) AS viewed_time"),
            expr("min(if(completed, hour, NULL)) AS completed_time"),
        )
    )
    viewed_time = col("viewed_time")
    completed_time = col("completed_time")
    end_time = expiry_hour("received_time")
    return join_offer_terms(sends, portfolio, "duration", how="inner").select(
        *sends.columns,
        end_time.alias("end_time"),
        indicator(viewed_time < end_time).alias("viewed_on_time"),
        indicator((viewed_time < completed_time) & (completed_time < end_time)).alias(
            "completed_after_viewing"
        ),
    )
