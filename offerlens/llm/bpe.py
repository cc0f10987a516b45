"""Byte-level BPE tokenization of a corpus. Duplicate text chunks are encoded once and reused."""

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    count,
    get,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    substring,
    transform,
)

from offerlens.llm.documents import (
    bloom_join,
    to_keyed_bytes,
    row_key,
    text_or_empty,
    schema_with_key,
)
from offerlens.llm.kernels import chunk_codec, rolling_hash
from offerlens.llm.staging import StagingArea, stage

# The session retains plan strings, which list every element of an array literal. To keep them small, the
# vocabulary is packed into a few pages of many tokens each.
_PAGE_BITS = 8
_PAGE_TOKENS = 2**_PAGE_BITS

# Neither byte is valid in UTF-8, so replacing the first with the second does not change how a token decodes.
_PADDING, _PADDING_STAND_IN = b"\xff", b"\xfe"


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a JSON file in the `tokenizers` library format.

    Output matches that library with no added special tokens, truncation or padding. As in that library, a
    special token's string in the text is encoded as that token. The file is read on the driver.
    """

    def __init__(self, tokenizer_path: str | Path):
        self._json = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(self._json)
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{tokenizer_path} is not a byte-level BPE without normalizer or prefix space"
            )
        self._pages = list(
            _build_vocabulary_pages(chunk_codec.build_token_bytes(config))
        )

    def encode(
        self,
        documents: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        chunk_bytes: int = 1024,
    ) -> DataFrame:
        """Tokenize each row of `documents` (doc_id, text), returning the `keep` columns, `ids` and `reused_bytes`.

        A rolling hash splits each text into chunks averaging `chunk_bytes` bytes. Duplicate chunks are encoded
        once and joined back to the documents that contain them. The remaining text is encoded per document
        and the chunk boundaries are repaired, so the ids exactly match those from encoding the full text.

        Null or empty text produces no ids. Duplicate rows are preserved, and doc_id may be null or non-unique.
        Empty input produces an empty result.
        """
        if chunk_bytes < 1:
            raise ValueError("chunk_bytes must be positive")
        tokenizer = documents.sparkSession.sparkContext.broadcast({"json": self._json})
        df = documents.select(
            struct(*keep).alias("row"),
            row_key().alias("key"),
            text_or_empty().cast("binary").alias("data"),
        )
        df = bloom_join(
            df,
            _encode_duplicate_chunks(to_keyed_bytes(documents), tokenizer, chunk_bytes),
            "key",
            "left",
        )
        output_schema = (
            df.select("row").schema.toDDL() + ", ids array<int>, reused_bytes long"
        )
        encoded_df = df.drop("key").mapInArrow(
            partial(chunk_codec.encode_texts, tokenizer=tokenizer), output_schema
        )
        return encoded_df.select("row.*", "ids", "reused_bytes")

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text, including special tokens.

        Null and unknown ids are skipped, invalid UTF-8 is replaced with U+FFFD, and a null array returns null.
        """
        widths = [len(page) // _PAGE_TOKENS for page in self._pages]
        pages = lit(self._pages)
        shifts = lit([width.bit_length() - 1 for width in widths])

        def decode_token(token_id: Column) -> Column:
            page = shiftright(token_id, _PAGE_BITS)
            slot = token_id.bitwiseAND(_PAGE_TOKENS - 1)
            start = call_function("shiftleft", slot, get(shifts, page)).bitwiseOR(1)
            page_slice = substring(get(pages, page), start, max(widths)).cast("string")
            return call_function(
                "substring_index", page_slice, lit(_PADDING).cast("string"), lit(1)
            )

        return make_valid_utf8(array_join(transform(ids, decode_token), ""))


def _build_vocabulary_pages(token_bytes: Mapping[int, bytes]) -> Iterator[bytes]:
    """Yield pages of token bytes in id order, padding each token to a power of two above the page's longest token.

    Token offsets can then be computed with bit shifts, which Spark evaluates faster than checked arithmetic.
    """
    for first_id in range(0, max(token_bytes) + 1, _PAGE_TOKENS):
        tokens = [
            token_bytes.get(token_id, b"")
            for token_id in range(first_id, first_id + _PAGE_TOKENS)
        ]
        width = 2 ** max(1, *map(len, tokens)).bit_length()
        yield b"".join(
            token.replace(_PADDING, _PADDING_STAND_IN).ljust(width, _PADDING)
            for token in tokens
        )


def _encode_duplicate_chunks(
    texts_df: DataFrame, tokenizer: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Return one row per key whose text has duplicate chunks, listing those `chunks` as (start, length, ids)."""
    chunk_fn = partial(rolling_hash.cut_chunks, mean_bytes=chunk_bytes)
    with StagingArea(texts_df.sparkSession, "chunks") as staging:
        chunks_df = staging.stage(
            texts_df.mapInArrow(
                chunk_fn, schema_with_key(texts_df, rolling_hash.CHUNK_SCHEMA)
            )
        )
        locations_df = staging.stage(
            chunks_df.groupBy("digest", "length")
            .agg(
                count("*").alias("copies"), F.min(struct("key", "start")).alias("place")
            )
            .filter("copies > 1")
            .groupBy(col("place.key").alias("key"))
            .agg(
                collect_list(struct("digest", "place.start", "length")).alias("wanted")
            )
        )
        extract_expr = "inline(transform(wanted, c -> struct(c.digest, substring(data, c.start + 1, c.length) AS data)))"
        shared_chunks_df = (
            bloom_join(texts_df, locations_df, "key", "inner")
            .selectExpr(extract_expr)
            .distinct()
        )
        encode_fn = partial(chunk_codec.encode_chunks, tokenizer=tokenizer)
        chunk_ids_df = staging.stage(
            shared_chunks_df.mapInArrow(encode_fn, "digest binary, ids array<int>")
        )
        chunks_by_key = chunks_df.distinct().join(chunk_ids_df, "digest").groupBy("key")
        return stage(
            chunks_by_key.agg(
                collect_list(struct("start", "length", "ids")).alias("chunks")
            ),
            "chunk-ids",
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a byte-level BPE whose ids follow merge order and whose options never cross word boundaries."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        return False
    unsupported = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            any(map(str.isspace, token["content"])),
        ]
    if any(unsupported):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))
