"""Tests for WARC round trips and capture assembly from handwritten records. All fetches and corrupt bytes are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from offerlens.llm import warc
from offerlens.llm.kernels.warc_records import MAX_HEADER_BYTES, split_records
from offerlens.llm.staging import using_settings
from tests.llm.corpora import to_sorted_rows, make_df, with_conflicting_columns

FETCHES_SCHEMA = pa.schema(
    {
        "fetch_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "request_head": pa.string(),
        "response_head": pa.string(),
        "payload": pa.binary(),
        "metadata": pa.map_(pa.string(), pa.string()),
    }
)
FETCHED_AT = datetime(2020, 5, 17, 12, tzinfo=UTC)


def record(
    record_type: str, record_id: str, block: bytes = b"", *extra_headers: str
) -> bytes:
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        *extra_headers,
        f"content-length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_concurrent_to_header(record_id: str) -> str:
    return f"WARC-Concurrent-To: <{record_id}>"


def make_fetch_row(fetch_id: int, payload: bytes | None) -> tuple:
    http_heads = f"GET /{fetch_id} HTTP/1.1", "HTTP/1.1 404 No\n\nA: b"
    return (
        fetch_id,
        f"http://a.test/{fetch_id}",
        FETCHED_AT,
        *http_heads,
        payload,
        {"n": str(fetch_id)},
    )


@given(
    st.lists(st.binary() | st.just(record("response", "inner", b"x")), max_size=5),
    st.integers(1, 200),
)
def test_splits_records_by_content_length_for_any_chunk_size(blocks, chunk_size):
    data = b"".join(record("resource", "r", block) for block in blocks)
    assert [
        block
        for _, block in split_records(
            data[offset : offset + chunk_size]
            for offset in range(0, len(data), chunk_size)
        )
    ] == blocks


def test_parsing_resumes_after_corrupt_data():
    valid_record = record("resource", "r", b"fine")
    data = (
        b"junk"
        + valid_record
        + valid_record.replace(b"length: 4", b"length: 9")
        + valid_record
        + valid_record[:-6]
    )
    records = list(split_records([data]))
    assert [block for header, block in records if header] == [b"fine", b"fine"]
    assert (
        b"".join(
            header + block + (b"\r\n\r\n" if header else b"")
            for header, block in records
        )
        == data
    )


def test_buffering_of_corrupt_data_is_bounded():
    corrupt_chunks = [b"?" * 100_000] * 100
    *corrupt_records, (_, block) = split_records(
        [*corrupt_chunks, record("resource", "r", b"fine")]
    )
    assert block == b"fine" and b"".join(
        part for _, part in corrupt_records
    ) == b"".join(corrupt_chunks)
    assert max(len(part) for _, part in corrupt_records) <= 2 * MAX_HEADER_BYTES


def test_uncompressed_file_larger_than_a_split_is_read_from_the_start(spark, tmp_path):
    blocks = [record("response", "inner", b"\xff" * size) * 3 for size in range(300)]
    (tmp_path / "long.warc").write_bytes(
        b"".join(record("resource", "outer", block) for block in blocks)
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        actual = to_sorted_rows(
            warc.read_records(spark, str(tmp_path)).select("record_id", "payload")
        )
    assert actual == to_sorted_rows(("<outer>", block) for block in blocks)


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path):
    large = bytes(range(250)) * 4
    small = b"s" * 999
    nested = b"\r\n\r\n" + record("response", "inner", b"x")
    payloads = {
        1: large,
        7: large,
        3: large,
        4: small,
        5: small,
        6: None,
        8: b"",
        9: nested,
        10: b"\xff\r\n" * 2**20,
    }
    rows = [make_fetch_row(*entry) for entry in payloads.items()] + [
        make_fetch_row(3, large),
        make_fetch_row(7, large),
        (None,) * 7,
    ]
    rows.append(
        (
            11,
            "http://a.test/\r\nWARC-Type: x",
            FETCHED_AT,
            "",
            "",
            b"x",
            {"n": "11", "none": None, "two": "a\nb"},
        )
    )
    warc.write_archives(
        with_conflicting_columns(make_df(spark, rows, FETCHES_SCHEMA)),
        str(tmp_path / "archives"),
    )
    captures = warc.assemble_captures(
        with_conflicting_columns(warc.read_records(spark, str(tmp_path / "archives")))
    )
    capture_rows = captures.withColumn(
        "n", warc.metadata_field("n").cast("long")
    ).collect()
    by_fetch_id = {row.n: row for row in capture_rows}

    expected = [
        (row[0], row[5] or b"", "revisit" if row[0] in (1, 3) else "response")
        for row in rows
    ]
    assert to_sorted_rows(
        (row.n, row.response.payload, row.response.record_type) for row in capture_rows
    ) == to_sorted_rows(expected)
    assert all(len(row.requests) == len(row.metadata) == 1 for row in capture_rows)
    first = by_fetch_id[1]
    assert (first.url, first.date.timestamp(), first.response.status) == (
        "http://a.test/1",
        FETCHED_AT.timestamp(),
        404,
    )
    assert (first.requests[0].http_head, first.response.http_head) == (
        "GET /1 HTTP/1.1",
        "HTTP/1.1 404 No\r\nA: b",
    )
    assert (first.response.payload_bytes, first.response.payload_digest) == (
        1000,
        hashlib.sha1(large).hexdigest(),
    )
    assert first.response.revisited == by_fetch_id[7].transaction_id
    assert (by_fetch_id[None].url, by_fetch_id[11].url) == (
        None,
        "http://a.test/%0D%0AWARC-Type: x",
    )

    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "archives").glob("*.gz")
    )
    assert (
        archive_bytes.startswith(b"WARC/1.1\r\nWARC-Type: request\r\n")
        and archive_bytes.count(large) == 2
    )


def test_joins_transaction_records_across_files_regardless_of_link_direction(
    spark, tmp_path
):
    plain_records = [
        record("warcinfo", "info"),
        record("response", "a2", b"A", make_concurrent_to_header("a1")),
        record(
            "request",
            "b1",
            b"",
            make_concurrent_to_header("b2"),
            make_concurrent_to_header("b3"),
        ),
        record(
            "request",
            "c1",
            b"",
            make_concurrent_to_header("lost"),
            "WARC-Target-URI:\r\n http://c.test/",
        ),
        record("revisit", "d1", b"", "WARC-Refers-To: <a2>"),
        record("revisit", "e1", b"", "WARC-Refers-To: <gone>"),
    ]
    gzip_records = [
        record("request", "a1"),
        record("metadata", "a3", b"", make_concurrent_to_header("a1")),
        record("metadata", "a4", b"", make_concurrent_to_header("a3")),
        record("metadata", "a4", b"", make_concurrent_to_header("a3")),
        record("response", "b2", b"B"),
        record("metadata", "b3"),
        record("metadata", "c2", b"", make_concurrent_to_header("lost")),
    ]
    (tmp_path / "one.warc").write_bytes(
        b"".join(plain_records) + b"WARC/1.0\r\nWARC-Ty"
    )
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    records = warc.read_records(spark, str(tmp_path))
    columns = ["response.record_id", "response.payload", "response.revisited"]
    columns += ["requests.record_id", "metadata.record_id", "url"]

    assert to_sorted_rows(records.filter("record_type IS NULL").select("payload")) == [
        (b"WARC/1.0\r\nWARC-Ty",)
    ]
    assert to_sorted_rows(warc.assemble_captures(records).select(columns)) == [
        ("<a2>", b"A", None, ["<a1>"], ["<a3>", "<a4>"], None),
        ("<b2>", b"B", None, ["<b1>"], ["<b3>"], None),
        ("<d1>", b"A", "<a1>", [], [], None),
        ("<e1>", None, None, [], [], None),
        (None, None, None, ["<c1>"], ["<c2>"], "http://c.test/"),
    ]


def test_handles_empty_input(spark, tmp_path):
    warc.write_archives(make_df(spark, [], FETCHES_SCHEMA), str(tmp_path / "archives"))
    assert (
        warc.assemble_captures(
            warc.read_records(spark, str(tmp_path / "archives"))
        ).collect()
        == []
    )
