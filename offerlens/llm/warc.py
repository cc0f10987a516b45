"""Write fetches as WARC records, read WARC files, and assemble their records into captures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    current_timezone,
    date_format,
    explode,
    get,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    map_entries,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sort_array,
    split,
    struct,
    to_json,
    to_utc_timestamp,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offerlens.llm.components import connected_components, relabel
from offerlens.llm.documents import bloom_join
from offerlens.llm.kernels import warc_records
from offerlens.llm.staging import StagingArea, stage, using_settings

_LINE_END = "\r\n"
_BLANK_LINE = warc_records.BLANK_LINE.decode()
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_RECORD_TYPES = ("response", "revisit", "resource")
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")

# WARC files are not splittable: a record's offset depends on the lengths of all preceding records.
_ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def write_archives(
    fetches: DataFrame, output_dir: str, min_revisit_bytes: int = 1000
) -> None:
    """Write a request, a response and a metadata record per fetch, as gzipped WARC 1.1 files in a new directory.

    `fetches` has fetch_id, url, fetched_at, request_head and response_head (HTTP start line and header
    lines), the binary payload, and metadata (a map of strings). Payloads of at least `min_revisit_bytes` are
    deduplicated: the fetch with the largest fetch_id stores the payload and the others become revisit records.

    A null payload, head or map is treated as empty, and a null url or timestamp omits that field. Line breaks in
    fields are percent-encoded. Duplicate rows are all written, with the same record ids. Spark commits the
    files, so task retries do not duplicate output. An empty input produces a directory with no records.
    """
    payload = coalesce("payload", lit(b""))
    fetch_columns = [
        "fetch_id",
        "url",
        "fetched_at",
        "request_head",
        "response_head",
        "metadata",
    ]
    fetches = fetches.select(
        *fetch_columns, payload.alias("payload"), sha1(payload).alias("digest")
    )
    fetches = fetches.withColumn(
        "identity", md5(to_json(struct(*fetch_columns, "digest")))
    )
    with StagingArea(fetches.sparkSession, "revisits") as staging:
        canonical_fetches = staging.stage(
            fetches.where(length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(
                count("*").alias("copies"),
                F.max(struct("fetch_id", "identity")).alias("last"),
            )
            .where("copies > 1")
            .selectExpr("digest", "last.identity AS stored_as")
        )
        records = bloom_join(fetches, canonical_fetches, "digest", "left").select(
            _format_transaction().cast("string")
        )
        writer = records.write.option("zlib.compress.level", "BEST_SPEED")
        writer.text(output_dir, compression="gzip", lineSep=_BLANK_LINE)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under `path` into one row per record.

    Columns: file, record_id, record_type, url, date, refers_to, content_type, concurrent_to, the http_head
    of an HTTP message, and the payload with its payload_bytes and SHA-1 payload_digest. Missing fields are
    null. Unparseable bytes, such as the end of a truncated file, are returned as the payload of a row with
    a null record_type.

    Files may be uncompressed, or gzipped per file or per record. All are streamed, so only one record has to fit
    in task memory. Spark would split uncompressed files, so if there are any, the records are eagerly read into
    a staged table.
    """
    chunk = concat(col("value").cast("binary"), lit(warc_records.BLANK_LINE))
    chunks = spark.read.text(path, lineSep=_BLANK_LINE).select(
        "_metadata.file_path", chunk.alias("bytes")
    )
    records = chunks.mapInArrow(
        warc_records.read_records, from_arrow_schema(warc_records.SCHEMA)
    )
    if not all(file.endswith(".gz") for file in chunks.inputFiles()):
        with using_settings(spark, _ONE_TASK_PER_FILE_CONF):
            records = stage(records, "plain-archives")
    return records.withColumns(
        {
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": sha1("payload"),
        }
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per capture: transaction_id, url, date, response, requests and metadata.

    A transaction is a connected component of records linked by WARC-Concurrent-To, in either direction and
    across files. Each of its response, revisit or resource records is a capture, and includes the
    transaction's distinct request and metadata records. A revisit takes the payload of the record it refers
    to, with that record's transaction id in `revisited`; both are null if the record is missing.

    A transaction without a response yields a row whose response fields are all null. Duplicate responses
    yield one row each. Records of other types, malformed records and records without an id are dropped.
    """
    is_valid = col("record_type").isin(
        "request", "metadata", *_CONTENT_RECORD_TYPES
    ) & isnotnull("record_id")
    columns = [
        "record_id",
        "record_type",
        "url",
        "date",
        "refers_to",
        "concurrent_to",
        "http_head",
        *_PAYLOAD_COLUMNS,
    ]
    records = _with_transaction_ids(
        stage(records.where(is_valid).select(columns), "warc-records")
    )
    is_content = col("record_type").isin(*_CONTENT_RECORD_TYPES)
    content_records = _resolve_revisit_payloads(records.where(is_content))
    related_records = _aggregate_related_records(records.where(~is_content))
    response = struct(
        "record_id",
        "record_type",
        regexp_extract("http_head", r"\AHTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        "http_head",
        *_PAYLOAD_COLUMNS,
        "revisited",
    )
    return content_records.join(related_records, "transaction_id", "full").select(
        "transaction_id",
        coalesce("url", "companion_url").alias("url"),
        coalesce("date", "companion_date").try_cast("timestamp").alias("date"),
        response.alias("response"),
        *(coalesce(name, array()).alias(name) for name in ("requests", "metadata")),
    )


def metadata_field(name: str) -> Column:
    """Extract a field's value from a capture's metadata records, or null if the field is missing."""
    lines = array_join("metadata.fields", _LINE_END)
    return get(regexp_extract_all(lines, lit(rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)")), 0)


def _with_transaction_ids(records: DataFrame) -> DataFrame:
    """Add `transaction_id`: the id a record references in `concurrent_to`, or its own id if it references none.

    This resolves the common case, where all records of a transaction reference the same record. Ids only need
    merging by connected components when a record has several references, or both references and is referenced.
    """
    labelled_records = records.withColumn(
        "transaction_id", coalesce(array_min("concurrent_to"), "record_id")
    )
    references = labelled_records.select(
        explode("concurrent_to").alias("record_id"), "transaction_id"
    )
    chained_records = labelled_records.where("record_id != transaction_id").join(
        references.select("record_id"), "record_id", "left_semi"
    )
    with StagingArea(records.sparkSession, "transactions") as staging:
        labels = connected_components(
            references.union(chained_records.select(references.columns)), staging
        )
        if labels.isEmpty():
            return labelled_records
        return relabel(
            labelled_records, "transaction_id", stage(labels, "transactions")
        )


def _aggregate_related_records(records: DataFrame) -> DataFrame:
    def collect_records(record_type: str, *columns: Column | str) -> Column:
        return sort_array(
            collect_set(
                when(col("record_type") == record_type, struct("record_id", *columns))
            )
        )

    return records.groupBy("transaction_id").agg(
        F.min("url").alias("companion_url"),
        F.min("date").alias("companion_date"),
        collect_records("request", "http_head", "payload").alias("requests"),
        collect_records(
            "metadata", make_valid_utf8(col("payload").cast("string")).alias("fields")
        ).alias("metadata"),
    )


def _resolve_revisit_payloads(content_records: DataFrame) -> DataFrame:
    is_revisit = col("record_type") == "revisit"
    revisits = content_records.where(is_revisit).drop(*_PAYLOAD_COLUMNS)
    payload_records = content_records.where(~is_revisit)
    originals = payload_records.selectExpr(
        "record_id AS refers_to", "transaction_id AS revisited", *_PAYLOAD_COLUMNS
    )
    # A heavily revisited payload skews the join. Spark can split the skewed partition when the other side is
    # a staged table, but not when it is an aggregate.
    with StagingArea(content_records.sparkSession, "revisits") as staging:
        referenced_originals = bloom_join(
            originals,
            staging.stage(revisits.select("refers_to").distinct()),
            "refers_to",
            "inner",
        )
        payload_lookup = stage(
            referenced_originals.dropDuplicates(["refers_to"]), "revisited-payloads"
        )
    return revisits.join(payload_lookup, "refers_to", "left").unionByName(
        payload_records, allowMissingColumns=True
    )


def _format_transaction() -> Column:
    """Serialize a fetch's request, response and metadata records, without the trailing blank line."""
    is_revisit = coalesce(col("stored_as") != col("identity"), lit(False))
    concurrent_to_header = {"WARC-Concurrent-To": _record_id("identity", "response")}
    request = _format_record(
        "request",
        concurrent_to_header,
        "application/http; msgtype=request",
        _normalise_http_head("request_head"),
    )
    response = _format_record(
        "response",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
            "WARC-Refers-To": when(is_revisit, _record_id("stored_as", "response")),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        },
        "application/http; msgtype=response",
        concat(
            _normalise_http_head("response_head"),
            when(is_revisit, lit(b"")).otherwise(col("payload")),
        ),
    )
    metadata_lines = transform(
        map_entries("metadata"),
        lambda entry: _format_header_field(
            _escape_newlines(entry.key), _escape_newlines(entry.value)
        ),
    )
    metadata = _format_record(
        "metadata",
        concurrent_to_header,
        "application/warc-fields",
        concat_ws("", metadata_lines).cast("binary"),
    )
    return concat(
        request,
        lit(warc_records.BLANK_LINE),
        response,
        lit(warc_records.BLANK_LINE),
        metadata,
    )


def _format_record(
    record_type: str, extra_headers: dict[str, Column], content_type: str, block: Column
) -> Column:
    fetched_at_utc = to_utc_timestamp("fetched_at", current_timezone())
    headers = {
        "WARC-Type": lit(record_type),
        "WARC-Record-ID": _record_id("identity", record_type),
        "WARC-Date": date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": _escape_newlines(col("url")),
        **extra_headers,
        "Content-Type": lit(content_type),
        "Content-Length": length(block).cast("string"),
    }
    lines = (_format_header_field(lit(name), value) for name, value in headers.items())
    return concat(
        concat_ws("", lit("WARC/1.1" + _LINE_END), *lines, lit(_LINE_END)).cast(
            "binary"
        ),
        block,
    )


def _format_header_field(name: Column, value: Column) -> Column:
    return concat(name, lit(": "), value, lit(_LINE_END))


def _escape_newlines(text: Column) -> Column:
    return replace(replace(text, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _normalise_http_head(column: str) -> Column:
    """Normalise an HTTP message head so that its only blank line is the terminating one."""
    lines = array_remove(split(column, r"[\r\n]+"), "")
    return concat(concat_ws(_LINE_END, lines), lit(_BLANK_LINE)).cast("binary")


def _record_id(identity_column: str, record_type: str) -> Column:
    """Build a deterministic, name-based UUID, so a retried task writes the ids that other records already reference."""
    hex_digest = md5(concat(identity_column, lit(record_type)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
