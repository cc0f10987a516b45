"""Export and import the customer and offer tables as semicolon-delimited CSV for use in other tools.

The round trip is lossless: null is written as an empty field, an empty string as a pair of quotes, and
whitespace, quotes, semicolons and line breaks inside strings are preserved.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, to_json

from offerlens import schemas
from offerlens.sources.paths import SUCCESS_MARKER_OPTIONS, is_incomplete_write

CUSTOMER_TABLE = "customer_level.csv"
OFFER_TABLE = "offer_level.csv"

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap their size.
_MAX_ROWS_PER_FILE = 1_000_000

# Spark's CSV reader converts empty strings to null unless `nullValue` is set to something else. Empty
# unquoted fields are still read as null. Unicode reserves U+FFFF for internal uses such as this sentinel.
_NULL_MARKER = "\uffffnull\uffff"


def _write_csv(df: DataFrame, path: str) -> None:
    df.write.options(
        **_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_FILE
    ).csv(path, mode="overwrite")


def _read_csv(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Read CSV in FAILFAST mode, but accept integers formatted like 3.0, as DataFrame libraries write them."""
    if is_incomplete_write(spark, path):
        raise ValueError(
            f"{path} was not saved completely; run the job that writes it again"
        )
    int_columns = {
        name: dtype for name, dtype in schema.items() if dtype in ("int", "bigint")
    }
    strict_options = {
        "multiLine": True,
        "nullValue": _NULL_MARKER,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    reader = spark.read.schema(
        schemas.to_ddl({**schema, **dict.fromkeys(int_columns, "double")})
    ).options(**_CSV_OPTIONS, **strict_options)
    cast_exprs = {
        name: f"if({name} != rint({name}), raise_error('{name} is not a whole number'), {dtype}({name})) AS {name}"
        for name, dtype in int_columns.items()
    }
    return reader.csv(path).selectExpr([cast_exprs.get(name, name) for name in schema])


def save_customers(customers: DataFrame, folder: str) -> None:
    """Write the customer feature table to `folder`, overwriting any previous export."""
    _write_csv(
        customers.select(*schemas.CUSTOMERS_SCHEMA), f"{folder}/{CUSTOMER_TABLE}"
    )


def load_customers(
    spark: SparkSession, folder: str, year_as_date: bool = False
) -> DataFrame:
    """Read exported customers, with the membership year as a string or, if `year_as_date`, as 1 January."""
    customers = _read_csv(spark, f"{folder}/{CUSTOMER_TABLE}", schemas.CUSTOMERS_SCHEMA)
    if year_as_date:
        return customers.withColumn(
            "became_member_on", expr("make_date(int(became_member_on), 1, 1)")
        )
    return customers


def save_offers(offers: DataFrame, folder: str) -> None:
    """Write the offer table to `folder`, serializing the `channels` array as JSON."""
    serialized_df = offers.select(*schemas.OFFERS_SCHEMA).withColumn(
        "channels", to_json("channels")
    )
    _write_csv(serialized_df, f"{folder}/{OFFER_TABLE}")


def load_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported offers, parsing `channels` back into an array."""
    serialized_df = _read_csv(
        spark,
        f"{folder}/{OFFER_TABLE}",
        {**schemas.OFFERS_SCHEMA, "channels": "string"},
    )
    return serialized_df.withColumn(
        "channels", from_json("channels", schemas.OFFERS_SCHEMA["channels"])
    )
