"""Column expressions for ratios, rounding and monetary amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

type ColumnOrName = Column | str

# Z-score for a two-sided 95% confidence interval under the normal approximation.
Z_95 = 1.96


def _to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark propagates NaN through sums and sorts it above every number."""
    return nanvl(value, lit(None))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with zero, preserving the data type."""
    return coalesce(value, lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return null_to_zero(try_divide(numerator, denominator))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or 0 when `total` is 0."""
    return safe_divide(part, total) * 100


def round_two_decimals(value: ColumnOrName) -> Column:
    """Round half to even at two decimal places, using double arithmetic to match NumPy.

    Spark's `round` and `bround` operate on the decimal representation and differ on values such as 0.575.
    """
    return rint(_to_column(value) * 100) / 100


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, or null if it is not finite."""
    return rint(_to_column(amount) * 100).try_cast("bigint")


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts using integer cents so the result is independent of row order; 0 if there are none."""
    return null_to_zero(F.sum(to_cents(amount))) / 100


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows that match the condition; 0 if none match."""
    return null_to_zero(F.sum(when(condition, _to_column(value))))


def count_rows(rows: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate counting rows that match the optional condition, weighted by `copies` if present."""
    predicate = lit(True) if condition is None else condition
    return (
        sum_if(predicate, "copies") if "copies" in rows.columns else count_if(predicate)
    )


def roi_percent(revenue: ColumnOrName, cost: ColumnOrName) -> Column:
    """Compute return on investment as a percentage, or null when the cost is zero."""
    return try_divide(_to_column(revenue) - _to_column(cost), cost) * 100
