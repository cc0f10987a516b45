"""Minimum covariance determinant (MCD) estimation for many groups at once, using grouped aggregations.

The search runs the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999) from deterministic
initial estimates. Each step is a single pass that sums moments over narrow distance bins, so no task has to
hold all of a group's points. Matrices are stored as flat arrays in row-major order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    log1p,
    median,
    min_by,
    rint,
    struct,
    when,
)

from offerlens.llm.staging import StagingArea, stage
from offerlens.operators.skew import join_dimension

# Squared distances within one bin differ by about 2%.
_BINS_PER_LOG_UNIT = 50
_REWEIGHTING_COVERAGE = 0.975

# Sweeping every pivot of `scatter` yields its negated inverse, and the product of the pivots is its determinant.
_SWEEP_OPERATOR_SQL = """
aggregate(sequence(0, {d} - 1), named_struct('m', scatter, 'log_det', 0D), (s, k) -> named_struct(
    'm', transform(s.m, (value, at) -> CASE
        WHEN at = k * {d} + k THEN -1 / value
        WHEN at div {d} = k OR at % {d} = k THEN value / s.m[k * {d} + k]
        ELSE value - s.m[at - at % {d} + k] * s.m[k * {d} + at % {d}] / s.m[k * {d} + k] END),
    'log_det', s.log_det + ln(s.m[k * {d} + k])))
"""


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with `dof` degrees of freedom at `value`, which must be positive."""
    total = 0.0
    for power in count(dof / 2):
        term = math.exp(
            power * math.log(value / 2) - value / 2 - math.lgamma(power + 1)
        )
        total += term
        if power > value / 2 and term < 1e-18:
            return total


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) with `dof` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """Estimates location and scatter, tolerating an outlier fraction of up to `1 - support` per group.

    floors     positive noise floor (a standard deviation) for each dimension. Its square is added to the
               variance, which keeps the scatter matrix invertible when most points are identical.
    support    fraction of each group that the minimum-determinant subset must cover
    tolerance  a search converges when a step reduces the log determinant by no more than this
    """

    floors: Sequence[float]
    support: float = 0.6
    tolerance: float = 1e-3

    def fit(self, points: DataFrame) -> DataFrame:
        """Estimate the `centre` and `precision` (inverse scatter matrix) per `group` from (group, point) rows."""
        with StagingArea(points.sparkSession, "covariance") as staging:
            candidates = staging.stage(self._starts(points))
            while not candidates.filter("improving").isEmpty():
                updated = self._concentrate(points, candidates.filter("improving"))
                candidates = staging.stage(
                    candidates.filter("NOT improving").unionByName(updated)
                )
            best = min_by(struct("centre", "precision"), struct("log_det", "start"))
            raw_estimates = staging.stage(
                candidates.groupBy("group")
                .agg(best.alias("best"))
                .select("group", "best.*")
            )
            return stage(self._reweight(points, raw_estimates), "covariance")

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of `point`, given the `centre` and `precision` columns."""
        terms = (
            f"{1 if i == j else 2} * precision[{i * self._size + j}]"
            f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
            for i, j in self._pairs
        )
        return F.abs(expr(" + ".join(terms)))

    @property
    def _size(self) -> int:
        return len(self.floors)

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(self._size), 2))

    @property
    def _moments(self) -> dict[str, str]:
        """SQL expressions to sum for the count and the first and second moments, keyed by output column."""
        first_moments = {f"sum_{i}": f"point[{i}]" for i in range(self._size)}
        return (
            {"n": "1D"}
            | first_moments
            | {f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in self._pairs}
        )

    def _sums(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self._moments.items()]

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates per group: the mean and covariance, and the medians with the floors as scale."""
        medians = array(
            *(median(rint(col("point")[i] * 200) / 200) for i in range(self._size))
        )
        group_stats = points.groupBy("group").agg(
            *self._sums(), medians.alias("medians")
        )
        is_mean_start = col("start") == "mean"
        starts = group_stats.selectExpr(
            "*", "explode(array('mean', 'median')) AS start"
        )
        return self._estimate(starts, widening=is_mean_start.cast("int")).select(
            "group",
            "start",
            when(is_mean_start, col("centre"))
            .otherwise(col("medians"))
            .alias("centre"),
            "precision",
            lit(math.inf).alias("log_det"),
            lit(True).alias("improving"),
        )

    def _concentrate(self, points: DataFrame, candidates: DataFrame) -> DataFrame:
        """Run one C-step: refit on the closest `support` fraction of each group, weighting the last bin partially."""
        distance_bin = floor(log1p(100 * self.squared_distance()) * _BINS_PER_LOG_UNIT)
        window_spec = Window.partitionBy("group", "start")
        remaining_quota = (
            self.support * F.sum("n").over(window_spec)
            - F.sum("n").over(window_spec.orderBy("shell"))
            + col("n")
        )
        moment_sums = (
            join_dimension(points, candidates, "group")
            .filter(isnotnull("start"))
            .groupBy(
                "group",
                "start",
                col("log_det").alias("previous"),
                distance_bin.alias("shell"),
            )
            .agg(*self._sums())
            .withColumn("part", least(remaining_quota / col("n"), lit(1.0)))
            .filter("part > 0")
            .groupBy("group", "start", "previous")
            .agg(*(expr(f"sum(part * {name}) AS {name}") for name in self._moments))
        )
        is_improving = (col("previous") - col("log_det") > self.tolerance).alias(
            "improving"
        )
        estimates = self._estimate(moment_sums, self._consistency(self.support))
        return estimates.select(
            "group", "start", "centre", "precision", "log_det", is_improving
        )

    def _reweight(self, points: DataFrame, raw_estimates: DataFrame) -> DataFrame:
        """Compute the final estimate from all points that are inliers under the raw estimate."""
        is_inlier = self.squared_distance() <= chi_square_quantile(
            _REWEIGHTING_COVERAGE, self._size
        )
        moment_sums = (
            join_dimension(points, raw_estimates, "group")
            .filter(is_inlier)
            .groupBy("group")
            .agg(*self._sums())
        )
        return self._estimate(
            moment_sums, self._consistency(_REWEIGHTING_COVERAGE)
        ).select("group", "centre", "precision")

    def _consistency(self, coverage: float) -> Column:
        """Return the consistency factor that corrects the covariance of a normal truncated to its central `coverage`."""
        return lit(
            coverage
            / chi_square_cdf(chi_square_quantile(coverage, self._size), self._size + 2)
        )

    def _estimate(self, moment_sums: DataFrame, widening: Column) -> DataFrame:
        """Add centre, precision and log_det columns computed from moment sums, scaling the covariance by `widening`."""
        dims = range(self._size)
        centre_sql = ", ".join(f"sum_{i} / n" for i in dims)
        scatter_sql = ", ".join(
            f"widening * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {(i == j) * self.floors[i] ** 2}D"
            for i in dims
            for j in dims
        )
        return (
            moment_sums.withColumn("widening", widening)
            .selectExpr(
                "*",
                f"array({centre_sql}) AS centre",
                f"array({scatter_sql}) AS scatter",
            )
            .selectExpr("*", f"{_SWEEP_OPERATOR_SQL.format(d=self._size)} AS swept")
            .selectExpr(
                "*",
                "transform(swept.m, value -> -value) AS precision",
                "swept.log_det AS log_det",
            )
        )
