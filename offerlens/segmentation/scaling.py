"""Standard and min-max feature scaling.

MLlib's scalers divide by the sample standard deviation and map constant features to 0.5. Segmentation uses
the population standard deviation and maps constant features to 0, so scaling is written as column expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, stddev_pop

from offerlens.segmentation.encoding import unpivot_features
from offerlens.sources.tables import create_small_table

SCALERS = ("standard", "minmax")


@dataclass(frozen=True)
class Scaler:
    """Per-feature statistics and the scaling method: unit variance ('standard') or the range 0..1 ('minmax')."""

    kind: str
    mean: Sequence[float]
    std: Sequence[float]
    min: Sequence[float]
    max: Sequence[float]

    def __post_init__(self):
        if self.kind not in SCALERS:
            raise ValueError(f"scaler must be one of {SCALERS}, not {self.kind!r}")

    @classmethod
    def fit(cls, encoded_df: DataFrame, width: int, kind: str = "standard") -> "Scaler":
        """Compute statistics for the `features` arrays, each of length `width`, in a single pass."""
        vectors = array_to_vector(col("features"))
        summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
            vectors
        )
        # Grouping by a constant returns no rows for empty input, where a global aggregation would fail.
        summary_rows = (
            encoded_df.groupBy(lit(True))
            .agg(summary.alias("summary"))
            .select("summary.*")
            .collect()
        )
        if not summary_rows:
            return cls(kind, *np.zeros((4, width)).tolist())
        count, (mean, variance, mins, maxs) = summary_rows[0][0], np.array(
            summary_rows[0][1:]
        )
        if not np.isfinite([mean, variance]).all():
            raise ValueError("Features must be finite to be scaled")
        std = np.where(mins < maxs, np.sqrt(variance * (count - 1) / count), 0)
        return cls(
            kind,
            np.where(mins < maxs, mean, mins).tolist(),
            std.tolist(),
            mins.tolist(),
            maxs.tolist(),
        )

    @property
    def offset(self) -> np.ndarray:
        """The value subtracted from each feature: its mean or minimum."""
        return np.array(self.mean if self.kind == "standard" else self.min)

    @property
    def unit(self) -> np.ndarray:
        """The divisor for each feature: its standard deviation or range, which is 0 for a constant feature."""
        return (
            np.array(self.std)
            if self.kind == "standard"
            else np.subtract(self.max, self.min)
        )

    @property
    def scaled_mean(self) -> np.ndarray:
        """The population mean of each feature after scaling."""
        return np.divide(
            self.mean - self.offset,
            self.unit,
            out=np.zeros(len(self.mean)),
            where=self.unit > 0,
        )

    def scaled(self) -> Column:
        """Return a column expression that scales the `features` array."""
        expressions = [
            f"(features[{i}] - ({offset!r}D)) / {scale!r}D" if scale else "0D"
            for i, (offset, scale) in enumerate(
                zip(self.offset.tolist(), self.unit.tolist(), strict=True)
            )
        ]
        return expr(f"array({', '.join(expressions)})")

    def restore(self, scaled_values: np.ndarray) -> np.ndarray:
        """Inverse-transform scaled values to their original units."""
        return scaled_values * self.unit + self.offset


def scaling_check(
    encoded_df: DataFrame, feature_names: Sequence[str], scaler: Scaler
) -> DataFrame:
    """Report a standard scaler's statistics and whether each scaled feature has mean 0 and std 1 (0 if constant)."""
    statistics = {name: getattr(scaler, name) for name in ("mean", "std", "min", "max")}
    schema = {"feature": "string", **dict.fromkeys(statistics, "double")}
    fitted_stats_df = create_small_table(
        encoded_df.sparkSession,
        list(zip(feature_names, *statistics.values(), strict=True)),
        schema,
    )
    scaled_stats_df = (
        unpivot_features(encoded_df, scaler.scaled(), feature_names)
        .groupBy("feature")
        .agg(
            F.round(avg("value"), 6).alias("scaled_mean"),
            F.round(stddev_pop("value"), 6).alias("scaled_std"),
        )
    )
    passed = expr("scaled_mean = 0 AND scaled_std = if(min < max, 1, 0)")
    return fitted_stats_df.join(scaled_stats_df, "feature").withColumn("passed", passed)
