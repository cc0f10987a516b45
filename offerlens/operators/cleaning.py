"""Clean profiles, flatten events and join the three input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, try_to_date, when

from offerlens.functions.events import is_event
from offerlens.functions.numbers import indicator, nan_to_null
from offerlens.operators.skew import join_dimension, join_offer_terms
from offerlens.schemas import OFFER_EVENTS, OFFER_TYPES, TRANSACTION, UNKNOWN_AGE


def clean_profiles(member_profile: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per member, keyed by `person`, with a parsed join date and nulls for unknown values.

    A join date that is not a valid yyyyMMdd value becomes null. `passthrough_columns` are kept unchanged.
    """
    raw_join_date = col("became_member_on")
    join_date = when(
        raw_join_date.between(10_000_000, 99_999_999),
        try_to_date(raw_join_date.cast("string"), "yyyyMMdd"),
    )
    return member_profile.select(
        col("id").alias("person"),
        join_date.alias("became_member_on"),
        "gender",
        nullif("age", lit(UNKNOWN_AGE)).alias("age"),
        nan_to_null("income").alias("income"),
        *passthrough_columns,
    )


def normalize_events(transcript: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Flatten the payload into `id`, `amount` and `rewarded`.

    The app logs the offer key as 'offer id' on receipts and views and as 'offer_id' on completions; the
    former takes precedence if both are set. `passthrough_columns` are kept unchanged.
    """
    return transcript.select(
        "person",
        "event",
        "time",
        coalesce("value.`offer id`", "value.offer_id").alias("id"),
        nan_to_null("value.amount").alias("amount"),
        nan_to_null("value.reward").alias("rewarded"),
        *passthrough_columns,
    )


def enrich_events(
    events: DataFrame,
    profiles: DataFrame,
    portfolio: DataFrame,
    hot_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Join events to member profiles and offer terms, and add 0/1 indicators for event and offer type.

    Events with no matching person or offer are kept. Events for the person ids in `hot_keys` (by default,
    everyone with a very high event count) are joined without a shuffle.
    """
    enriched = join_offer_terms(
        join_dimension(events, profiles, "person", hot_keys),
        portfolio,
        "offer_type",
        "duration",
        "reward",
    )
    return enriched.select(
        "person",
        "became_member_on",
        "age",
        "gender",
        "income",
        "time",
        col("id").alias("offer_id"),
        col("duration").alias("offer_duration"),
        col("reward").alias("offer_reward"),
        "amount",
        "rewarded",
        *[
            indicator(is_event(name)).alias(name.replace(" ", "_"))
            for name in sorted([*OFFER_EVENTS, TRANSACTION])
        ],
        *[
            indicator(col("offer_type") == offer_type).alias(offer_type)
            for offer_type in OFFER_TYPES
        ],
    )
