"""Tests for BPE encoding with chunk reuse and for decoding, compared with the tokenizers library on full texts."""

import hashlib
import os
import random
from itertools import batched, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from offerlens.llm import queries
from offerlens.llm.bpe import ByteBpe
from offerlens.llm.kernels.chunk_codec import ChunkCodec
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    to_sorted_rows,
    generate_text,
    read_generated_rows,
    make_df,
    with_conflicting_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_PATH = TOKENIZER_DIR / queries.TOKENIZER_FILE
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    " ",
    "\x1f",
    "'",
    "s",
    "ll",
    "the",
    "7",
    "!",
    "é",
    "語",
    "😀",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(TOKENIZER_PATH))


@pytest.fixture(scope="module")
def codec() -> ChunkCodec:
    return ChunkCodec(TOKENIZER_PATH.read_text())


@settings(deadline=None, max_examples=500)
@given(
    parts=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=30, max_size=150),
    cuts=st.lists(st.floats(0, 1), max_size=8),
)
def test_append_repairs_tokens_at_arbitrary_chunk_boundaries(
    codec, library, parts, cuts
):
    text, ids = "".join(parts), []
    for start, stop in pairwise(
        sorted(round(cut * len(text)) for cut in [0, *cuts, 1])
    ):
        codec.append(ids, codec.encode(text[start:stop].encode()))
    assert ids == library.encode(text).ids


def test_encode_matches_reference_across_unicode_scripts(codec, library):
    chars = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}'s  {char}1 " for char in batch)
        for batch in batched(chars, 256)
    ]
    for text, expected in zip(texts, library.encode_batch(texts), strict=True):
        assert (
            codec.encode(text.encode()) == expected.ids
        ), f"from U+{ord(text[0]):X} on"


@settings(deadline=None, max_examples=500)
@given(
    parts=st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, *",./+。²_"]), max_size=80),
    length=st.integers(0, 9),
)
def test_splitting_into_passages_preserves_token_ids(codec, library, parts, length):
    text = "".join(parts)
    ids = [
        token_id
        for passage in codec.passages(text, length)
        for token_id in library.encode(passage).ids
    ]
    assert ids == library.encode(text).ids


@pytest.mark.parametrize("unit", ["some words ", "語の文。", "aGk3/x9+"])
def test_unsplittable_run_does_not_enlarge_other_passages(codec, library, unit):
    text = unit * 10_000 + "x" * 20_000 + unit * 10_000
    *other_lengths, max_length = sorted(map(len, codec.passages(text)))
    assert max(other_lengths) < 5000 and max_length < 25_000
    assert codec.encode(text.encode()) == library.encode(text).ids


@pytest.mark.parametrize("chunk_bytes", [24, 1024])
def test_edge_cases_and_near_duplicates_match_reference_and_round_trip(
    spark, library, chunk_bytes
):
    edge_case_text = "".join(random.Random(0).choices(EDGE_CASE_FRAGMENTS, k=3000))
    rows = EDGE_CASE_ROWS + [
        (100 + n, replace_words(text, n, n))
        for n in range(4)
        for text in (generate_text(1500, 30), edge_case_text)
    ]
    tokenizer = ByteBpe(TOKENIZER_PATH)
    encoded_df = tokenizer.encode(
        with_conflicting_columns(make_documents_df(spark, rows)),
        ("doc_id", "key"),
        chunk_bytes,
    )
    results = encoded_df.withColumn("decoded", tokenizer.decode(col("ids"))).collect()
    expected = [
        (doc_id, "key", library.encode(text or "").ids, text or "")
        for doc_id, text, *_ in rows
    ]
    assert to_sorted_rows(
        (row.doc_id, row.key, row.ids, row.decoded) for row in results
    ) == to_sorted_rows(expected)
    assert all(row.reused_bytes > 0 for row in results if row.doc_id in range(100, 104))


def test_decode_matches_reference_for_arbitrary_ids(spark, library):
    rng = random.Random(0)
    rows = [
        ([rng.randrange(limit) for _ in range(40)],)
        for limit in (256, 600, 50_300)
        for _ in range(200)
    ]
    rows += [([],), ([50256, 60_000],), ([169, 254, 222],)]
    ids_df = make_df(spark, [*rows, (None,)], pa.schema({"ids": pa.list_(pa.int32())}))
    expected = [library.decode(ids, skip_special_tokens=False) for (ids,) in rows]
    assert to_sorted_rows(
        ids_df.select(ByteBpe(TOKENIZER_PATH).decode(col("ids")))
    ) == to_sorted_rows(zip([*expected, None]))


def test_decode_matches_reference_for_full_vocabulary_and_skips_null_and_negative_ids(
    spark, library
):
    ids = expr("array(int(id), null, int(-id - 1), int(id))")
    decoded_df = spark.range(50_500).select(
        "id", ByteBpe(TOKENIZER_PATH).decode(ids).alias("text")
    )
    expected = library.decode_batch(
        [[token_id, token_id] for token_id in range(50_500)], skip_special_tokens=False
    )
    assert dict(decoded_df.collect()) == dict(enumerate(expected))


def test_explain_output_omits_vocabulary(spark, capsys):
    spark.range(3).select(
        ByteBpe(TOKENIZER_PATH).decode(expr("array(int(id))")).alias("text")
    ).explain("formatted")
    assert len(capsys.readouterr().out) < 20_000


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark):
    assert ByteBpe(TOKENIZER_PATH).encode(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(TOKENIZER_DIR / "word_bpe_49k.json")


def test_token_round_trip_query_matches_reference(spark, medium_folder, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in read_generated_rows(
        medium_folder, "documents", "doc_id", "text"
    ):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(library.decode(ids, False)),
            )
        )
    assert to_sorted_rows(
        queries.token_round_trip(spark, medium_folder).drop("reused_bytes")
    ) == to_sorted_rows(expected)
