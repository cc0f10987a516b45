"""Schemas, strict parsing and quarantining of invalid lines for the three JSON Lines feeds.

Spark's JSON reader is permissive: it coerces numbers to strings and ignores anything after the first
object. Feeds are therefore parsed as VARIANT values, which preserve each field's JSON type, and validated
against the schemas below. Every line is classified as accepted, rejected with a reason, or blank.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from offerlens.sources.paths import get_stream_path
from offerlens.sources.tables import get_latest_per_key, write_table

# SQL predicate per declared type: checks that the VARIANT {json} has that type, given that it casts to {value}.
_TYPE_CHECKS = {
    "string": "schema_of_variant({json}) = 'STRING'",
    "int": "schema_of_variant({json}) = 'BIGINT'",
    "double": "schema_of_variant({json}) NOT IN ('STRING', 'BOOLEAN')",
    "array<string>": (
        "schema_of_variant({json}) IN ('ARRAY<STRING>', 'ARRAY<VOID>') AND {value} = array_compact({value})"
    ),
}


@dataclass(frozen=True)
class Field:
    """A feed column. `kind` is its Spark SQL type, and `key` is its JSON key if that differs from `name`."""

    name: str
    kind: str
    required: bool = False
    key: str | None = None


@dataclass(frozen=True)
class Feed:
    """A feed's schema: its top-level fields and those of the optional payload object nested under "value".

    If `key` is set, records are deduplicated on that field and the last line is kept.
    """

    name: str
    fields: tuple[Field, ...]
    payload: tuple[Field, ...] = ()
    key: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        """The column names and types of an accepted record."""
        return {field.name: field.kind for field in (*self.fields, *self.payload)}


PORTFOLIO_FEED = Feed(
    "portfolio",
    (
        Field("id", "string", required=True),
        Field("offer_type", "string", required=True),
        Field("difficulty", "int", required=True),
        Field("reward", "int", required=True),
        Field("duration", "double", required=True),
        Field("channels", "array<string>", required=True),
    ),
    key="id",
)
PROFILE_FEED = Feed(
    "profile",
    (
        Field("id", "string", required=True),
        Field("gender", "string"),
        Field("age", "int"),
        Field("became_member_on", "int"),
        Field("income", "double"),
    ),
    key="id",
)
TRANSCRIPT_FEED = Feed(
    "transcript",
    (
        Field("person", "string", required=True),
        Field("event", "string", required=True),
        Field("time", "int", required=True),
    ),
    payload=(
        Field("offer_id_spaced", "string", key="offer id"),
        Field("offer_id", "string"),
        Field("amount", "double"),
        Field("reward", "double"),
    ),
)
FEEDS = (PORTFOLIO_FEED, PROFILE_FEED, TRANSCRIPT_FEED)


def read_lines(spark: SparkSession, path: str, ordered: bool = True) -> DataFrame:
    """Read text files as (line_id, file_name, line), with a unique id per line.

    If `ordered`, ids increase by file path and then by position in the file, which feeds with corrections
    require. Ordering costs a join, so event feeds can skip it.
    """
    text_df = spark.read.text(path)
    columns = [
        monotonically_increasing_id().alias("line_id"),
        "_metadata.file_name",
        col("value").alias("line"),
    ]
    if not ordered:
        return text_df.select(columns)
    lines = text_df.select(
        *columns, "_metadata.file_path", "_metadata.file_block_start"
    )
    split_keys = ["file_path", "file_block_start"]
    splits = (
        lines.select(split_keys)
        .distinct()
        .withColumn("split", row_number().over(Window.orderBy(split_keys)))
    )
    # The low 33 bits are the row index within the partition, in file order; the split rank replaces the partition id.
    line_id = col("split").cast("bigint") * 2**33 + col("line_id") % 2**33
    return lines.join(splits, split_keys).select(
        line_id.alias("line_id"), "file_name", "line"
    )


def stream_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the lines of text files as they arrive in `<folder>/<name>`.

    The file source processes each file exactly once, so no id is needed and `line_id` is null.
    """
    text_df = spark.readStream.text(get_stream_path(folder, name))
    return text_df.selectExpr(
        "bigint(NULL) AS line_id", "_metadata.file_name", "value AS line"
    )


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate every line of a batch or streaming feed, without a shuffle.

    Returns line_id, file_name, the feed's typed columns, `reason`, `line` and `status` ('accepted',
    'rejected' or 'blank'). Only rejected lines keep their raw text and have a reason: 'malformed'
    (not exactly one JSON object, or a declared key is duplicated), 'missing_field' or 'wrong_type'.
    Duplicate undeclared keys are allowed. Spark only supports that as a session config, so this function sets it.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    field_paths = {
        field: f"record.`{field.key or field.name}`" for field in feed.fields
    }
    field_paths |= {
        field: f"payload.`{field.key or field.name}`" for field in feed.payload
    }
    typed_df = _extract_json_fields(lines, feed).selectExpr(
        "*",
        *[
            f"try_cast({field_paths[field]} AS {field.kind}) AS {field.name}"
            for field in field_paths
        ],
    )
    missing_checks = [
        _is_json_null(field_paths[field]) for field in field_paths if field.required
    ]
    type_checks = [
        f"if({field.name} IS NULL, {_is_json_null(path)}, {_TYPE_CHECKS[field.kind].format(json=path, value=field.name)})"
        for field, path in field_paths.items()
    ]
    if feed.payload:
        type_checks.append(f"(payload IS NOT NULL OR {_is_json_null('record.value')})")
    validation_expr = rf"""CASE WHEN record IS NULL THEN if(line RLIKE r'(?U)\S', 'malformed', 'blank')
                        WHEN {" OR ".join(missing_checks)} THEN 'missing_field'
                        WHEN {" AND ".join(type_checks)} THEN 'accepted'
                        ELSE 'wrong_type' END"""
    is_rejected = "verdict NOT IN ('accepted', 'blank')"
    return _with_column_evaluated_once(typed_df, "verdict", validation_expr).selectExpr(
        "line_id",
        "file_name",
        *[f"if(verdict = 'accepted', {name}, NULL) AS {name}" for name in feed.columns],
        f"if({is_rejected}, verdict, NULL) AS reason",
        f"if({is_rejected}, line, NULL) AS line",
        f"if({is_rejected}, 'rejected', verdict) AS status",
    )


def _extract_json_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add `record` and `payload` structs with the declared keys as VARIANTs, each null if there is no such object."""

    def build_struct_ddl(fields: tuple[Field, ...], *extra_keys: str) -> str:
        keys = [*(field.key or field.name for field in fields), *extra_keys]
        return f"struct<{', '.join(f'`{key}`: variant' for key in keys)}>"

    # The JSON parser stops after the first value. To detect trailing content, wrap the line in an array
    # with its own hash: if the hash is the second element, the line contained exactly one value.
    wrapped_df = _with_column_evaluated_once(
        lines, "listed", "try_parse_json(concat('[', line, ',', xxhash64(line), ']'))"
    )
    is_single_value = "try_variant_get(listed, '$[1]', 'bigint') = xxhash64(line)"
    record_expr = (
        f"try_variant_get(listed, '$[0]', '{build_struct_ddl(feed.fields, 'value')}')"
    )
    records = wrapped_df.selectExpr(
        "*",
        f"if({is_single_value} AND NOT {_has_duplicate_key(feed)}, {record_expr}, NULL) AS record",
    )
    return records.selectExpr(
        "*", f"try_cast(record.value AS {build_struct_ddl(feed.payload)}) AS payload"
    )


def _has_duplicate_key(feed: Feed) -> str:
    """Build a SQL predicate for duplicated declared keys. A regex prefilter avoids reparsing most lines."""
    record_keys, payload_keys = (
        [field.key or field.name for field in fields]
        for fields in (feed.fields, feed.payload)
    )
    keys_by_object = (
        {
            "line": [*record_keys, "value"],
            "get_json_object(line, '$.value')": payload_keys,
        }
        if payload_keys
        else {"line": record_keys}
    )
    declared_key_exprs = [
        f"filter(json_object_keys({json_expr}), k -> k IN ({str(keys)[1:-1]}))"
        for json_expr, keys in keys_by_object.items()
    ]
    has_duplicates = " OR ".join(
        f"{keys_expr} != array_distinct({keys_expr})"
        for keys_expr in declared_key_exprs
    )
    # A duplicate key either appears verbatim twice or is written at least once with a Unicode escape.
    prefilter_regex = (
        rf'(?s)"({"|".join([*record_keys, "value", *payload_keys])})".*"\1"|\\u00[2-7]'
    )
    return f"coalesce(line RLIKE r'{prefilter_regex}' AND ({has_duplicates}), false)"


def _with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column via `explode` so that the optimizer does not inline it into downstream filters."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def _is_json_null(variant_expr: str) -> str:
    return f"({variant_expr} IS NULL OR is_variant_null({variant_expr}))"


def land_feed(lines: DataFrame, feed: Feed, folder: str) -> DataFrame:
    """Parse a feed once, write it to `<folder>/<feed>_feed` and return the stored table.

    The `status=accepted` partition holds the typed records, and `status=rejected` is the quarantine.
    """
    return write_table(
        parse_lines(lines, feed), folder, f"{feed.name}_feed", partition_by=["status"]
    )


def get_accepted_lines(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the line_id and typed columns of every accepted line."""
    return parsed_df.filter("status = 'accepted'").select("line_id", *feed.columns)


def get_current_records(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return all accepted records or, for a keyed feed, the latest record per key."""
    accepted_df = get_accepted_lines(parsed_df, feed)
    if feed.key is None:
        return accepted_df
    return get_latest_per_key(accepted_df, [feed.key], "line_id").select(
        *feed.columns, "line_id"
    )


def rejected_lines(parsed_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the rejected lines of one or more feeds, with their source, rejection reason and raw text."""
    rejected_dfs = [
        parsed_df.filter("status = 'rejected'").select(
            lit(feed.name).alias("feed"), "line_id", "file_name", "reason", "line"
        )
        for feed, parsed_df in parsed_by_feed.items()
    ]
    return reduce(DataFrame.unionByName, rejected_dfs)


def to_transcript(records: DataFrame) -> DataFrame:
    """Convert accepted event records to the transcript schema, keeping line_id."""
    payload = struct(
        col("offer_id_spaced").alias("offer id"), "offer_id", "amount", "reward"
    )
    return records.select("person", "event", "time", payload.alias("value"), "line_id")
