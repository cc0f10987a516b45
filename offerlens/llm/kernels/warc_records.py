"""Parse WARC (ISO 28500) byte streams into records."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"

# Maps output column names to the WARC header fields they are read from.
HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
}

SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in ("file", *HEADER_FIELDS, "http_head")),
        ("concurrent_to", pa.list_(pa.string())),
        ("payload", pa.binary()),
    ]
)

_BATCH_BYTES = 4 * 2**20

# A header still unterminated after this many bytes is treated as corrupt and flushed to keep the buffer bounded.
MAX_HEADER_BYTES = 2**20

_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n(?:[^\r\n]++\r\n)++\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\n(?i:Content-Length):[ \t]*(\d{1,18})[ \t]*\r\n"
)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


def read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse WARC records from (file, bytes) rows. The parts of each file must be contiguous and in order."""
    parts = (
        part
        for batch in batches
        for part in zip(batch[0].to_pylist(), batch[1], strict=True)
    )
    rows, buffered_bytes = [], 0
    for file, file_parts in groupby(parts, key=lambda part: part[0]):
        for header, block in split_records(data.as_py() for _, data in file_parts):
            rows.append(
                _parse_record(
                    file, header, block if header else block.removesuffix(BLANK_LINE)
                )
            )
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, SCHEMA)


def split_records(parts: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Yield (header, block) for each record in a file. Malformed bytes are yielded with an empty header.

    Records are delimited by Content-Length, so a block may safely contain data that looks like another record.
    """
    buffer = bytearray()
    for part in chain(parts, [None]):
        buffer += part or b""
        while header_match := _HEADER_PATTERN.search(buffer):
            length_match = (
                None
                if header_match.start()
                else _CONTENT_LENGTH_PATTERN.search(buffer, 0, header_match.end())
            )
            block_end = header_match.end() + int(length_match[1]) if length_match else 0
            if (
                length_match
                and part is not None
                and len(buffer) < block_end + len(BLANK_LINE)
            ):
                break
            if length_match and buffer.startswith(BLANK_LINE, block_end):
                yield bytes(buffer[: header_match.end()]), bytes(
                    buffer[header_match.end() : block_end]
                )
                del buffer[: block_end + len(BLANK_LINE)]
            else:
                corrupt_end = header_match.start() or header_match.end()
                yield b"", bytes(buffer[:corrupt_end])
                del buffer[:corrupt_end]
        if not header_match and len(buffer) > 2 * MAX_HEADER_BYTES:
            yield b"", bytes(buffer[:-MAX_HEADER_BYTES])
            del buffer[:-MAX_HEADER_BYTES]
    if buffer.strip():
        yield b"", bytes(buffer)


def _parse_record(file: str, header: bytes, block: bytes) -> dict:
    fields = defaultdict(list)
    for line in _LINE_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:-2]:
        name, _, value = line.partition(":")
        fields[name.lower()].append(value.strip(" \t"))
    record = {
        column: fields[name][0]
        for column, name in HEADER_FIELDS.items()
        if name in fields
    }
    if record.get("content_type", "").lower().startswith("application/http"):
        http_head, _, block = block.partition(BLANK_LINE)
        record["http_head"] = http_head.decode(errors="replace")
    return record | {
        "file": file,
        "concurrent_to": fields["warc-concurrent-to"],
        "payload": block,
    }
