"""Handle missing customer demographics by imputing the values or dropping incomplete rows."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from offerlens.functions.numbers import nan_to_null
from offerlens.operators.quantiles import (
    unpivot_numeric,
    quantile,
    rank_values,
    value_counts,
)
from offerlens.session import run_concurrently

MISSING_VALUE_MODES = ("impute", "drop")


@dataclass(frozen=True)
class Imputer:
    """Fill values for missing demographics. A field is None if its column has no observed values."""

    age: float | None = None
    income: float | None = None
    gender: str | None = None

    @classmethod
    def fit(cls, customers: DataFrame) -> "Imputer":
        """Compute the exact median age and income, and the most frequent gender (ties go to the smallest value)."""
        counts = value_counts(
            unpivot_numeric(customers, ["age", "income"], "feature"), ["feature"]
        )
        medians = rank_values(counts, ["feature"]).groupBy("feature").agg(quantile(0.5))
        gender_counts = customers.filter("gender IS NOT NULL").groupBy("gender").count()
        mode = (
            gender_counts.orderBy(desc("count"), "gender")
            .limit(1)
            .select(lit("gender"), "gender")
        )
        results = run_concurrently(
            customers.sparkSession, [medians.collect, mode.collect]
        )
        return cls(**{name: value for rows in results for name, value in rows})

    def fill(self, customers: DataFrame) -> DataFrame:
        """Impute age, income and gender if those columns exist. Age is cast to double, as medians can be fractional."""
        source_cols = {
            "age": nan_to_null(col("age").cast("double")),
            "income": nan_to_null("income"),
            "gender": col("gender"),
        }
        fill_values = {
            name: value
            for name, value in asdict(self).items()
            if name in customers.columns
        }
        return customers.withColumns(
            {
                name: coalesce(source_cols[name], lit(value))
                for name, value in fill_values.items()
            }
        )


def incomplete_customers(customers: DataFrame) -> DataFrame:
    """Return one row per customer and missing demographic column, with the imputed value as a string."""

    def build_missing_entry(name: str, fill_value) -> Column:
        entry = struct(
            lit(name).alias("column_name"),
            lit(fill_value).cast("string").alias("stand_in"),
        )
        return when(isnull(name), entry)

    missing_entries = [
        build_missing_entry(name, fill_value)
        for name, fill_value in asdict(Imputer.fit(customers)).items()
    ]
    return customers.select("person", inline(array_compact(array(*missing_entries))))


def handle_missing(
    customers: DataFrame, how: str = "impute", imputer: Imputer | None = None
) -> DataFrame:
    """Prepare customers for modelling: 'impute' fills missing values, 'drop' keeps only complete rows.

    If no `imputer` is given, one is fitted on `customers`.
    """
    if how not in MISSING_VALUE_MODES:
        raise ValueError(f"how must be one of {MISSING_VALUE_MODES}, not {how!r}")
    return (
        customers.dropna()
        if how == "drop"
        else (imputer or Imputer.fit(customers)).fill(customers)
    )
