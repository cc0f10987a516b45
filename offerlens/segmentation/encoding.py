"""Encode customers as feature vectors: numeric columns pass through and string columns are one-hot encoded."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, equal_null, expr, get, lit, posexplode

from offerlens.operators.profiling import numeric_columns

# Exceeding this limit indicates that a column holds free text or IDs rather than categories.
MAX_ONE_HOT_COLUMNS = 2000


@dataclass(frozen=True)
class Encoder:
    """A fitted feature encoder: the numeric columns and the (column, level) pairs to one-hot encode."""

    numeric: Sequence[str]
    levels: Sequence[Sequence[str]]

    @classmethod
    def fit(cls, customers: DataFrame) -> "Encoder":
        """Collect the numeric columns and the distinct levels of every string column except `person`."""
        string_columns = [
            name
            for name, dtype in customers.dtypes
            if dtype == "string" and name != "person"
        ]
        levels = []
        if string_columns:
            levels_df = (
                customers.unpivot([], string_columns, "column", "level")
                .dropna()
                .distinct()
            )
            levels = levels_df.limit(MAX_ONE_HOT_COLUMNS + 1).collect()
        if len(levels) > MAX_ONE_HOT_COLUMNS:
            raise ValueError(
                f"The columns {string_columns} have more than {MAX_ONE_HOT_COLUMNS} levels; leave out free text"
            )
        sorted_levels = sorted(
            levels, key=lambda row: (string_columns.index(row.column), row.level)
        )
        return cls(numeric_columns(customers), [list(row) for row in sorted_levels])

    @property
    def names(self) -> list[str]:
        """The feature names in order: numeric columns, then one-hot columns such as `gender_F`."""
        return [*self.numeric, *(f"{column}_{level}" for column, level in self.levels)]

    def vector(self) -> Column:
        """Return the features as one array column. Nulls and unseen levels are encoded as 0."""
        return array(*self._features())

    def matrix(self, customers: DataFrame) -> DataFrame:
        """Return the feature matrix: `person` and one named column per feature."""
        return customers.select("person", *self._features()).toDF("person", *self.names)

    def _features(self) -> list[Column]:
        numeric_features = [
            expr(f"coalesce(nanvl(double(`{name}`), NULL), 0)") for name in self.numeric
        ]
        return numeric_features + [
            equal_null(column, lit(level)).cast("double")
            for column, level in self.levels
        ]


def unpivot_features(
    customers: DataFrame, vector: Column, feature_names: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot a feature array into rows of (`id_columns`..., feature, value)."""
    exploded_df = customers.select(
        *id_columns, posexplode(vector).alias("place", "value")
    )
    return exploded_df.select(
        *id_columns, get(lit(list(feature_names)), "place").alias("feature"), "value"
    )
