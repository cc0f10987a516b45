"""Offer funnel metrics shared by all reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_ATTRIBUTED = "completed_after_viewing = 1"
_MISATTRIBUTED = "completed_binary = 1 AND completed_after_viewing = 0"

# SQL predicate selecting the offer instances included in each count.
_COUNT_CONDITIONS = {
    "received": "true",
    "viewed": "viewed_on_time = 1",
    "not_viewed": "viewed_on_time = 0",
    "recorded": "completed_binary = 1",
    "on_time": "completed_on_time = 1",
    "completed": _ATTRIBUTED,
    "misattributed": _MISATTRIBUTED,
}
# SQL predicate selecting the offer instances whose catalogue reward is included in each reward total.
_REWARD_CONDITIONS = {"reward_attributed": _ATTRIBUTED, "reward_wasted": _MISATTRIBUTED}


class FunnelMetrics:
    """Aggregate expressions over attributed offers.

    The table may have one row per instance, or identical instances collapsed into one row with a `copies`
    count (see `operators.attribution`). Both layouts produce the same metrics.
    """

    def __init__(self, offers: DataFrame):
        self._copies = "copies" if "copies" in offers.columns else "1L"

    @property
    def copies(self) -> Column:
        """The number of offer instances a row represents."""
        return expr(self._copies)

    def measure(self, name: str, offer_type: str | None = None) -> Column:
        """Return the named count or reward total, optionally filtered by offer type; 0 if no rows match."""
        type_filter = "true" if offer_type is None else f"offer_type = '{offer_type}'"
        if name in _REWARD_CONDITIONS:
            sum_expr = f"sum(if({type_filter} AND {_REWARD_CONDITIONS[name]}, reward * {self._copies}, 0))"
            return expr(f"double(coalesce({sum_expr}, 0))")
        return expr(
            f"coalesce(sum(if({type_filter} AND {_COUNT_CONDITIONS[name]}, {self._copies}, 0)), 0)"
        )

    def measures(self, *names: str) -> list[Column]:
        """Return the named metrics across all offer types, each aliased to its name."""
        return [self.measure(name).alias(name) for name in names]
