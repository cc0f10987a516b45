"""Tokenize text by reusing pre-tokenized chunks and re-encoding around the chunk boundaries."""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from tokenizers import Tokenizer

from offerlens.llm.kernels.batches import slice_batches

# The pattern a byte-level pre-tokenizer uses to split text before applying BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# _SPLIT_PATTERN always splits between these two characters, and text before the split never affects text after it.
_WORD_END = re.compile(r"\S[ \t\r\n]")

# The same holds between a letter or digit and one of these marks, which provide split points in text without spaces.
_PUNCTUATION_MARKS = ",./+，。、"

# Approximate passage length, in characters. tiktoken backtracks on long unbroken runs, so passages over twice
# this length fall back to the Hugging Face tokenizer, which needs about 200 bytes of memory per character.
_PASSAGE_LENGTH = 4096
_INITIAL_MARGIN = 8
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def build_token_bytes(tokenizer_config: dict) -> dict[int, bytes]:
    """Map each token id of a byte-level tokenizer to its bytes.

    The vocabulary stores printable Latin-1 bytes as themselves and the rest as consecutive code points from U+0100.
    """
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + index: byte for index, byte in enumerate(unprintable)}
    vocab = {
        id_: token.translate(byte_decoder)
        for token, id_ in tokenizer_config["model"]["vocab"].items()
    }
    added = {
        token["id"]: token["content"].encode()
        for token in tokenizer_config["added_tokens"]
    }
    return {
        id_: token.encode("latin-1") for id_, token in vocab.items() if id_ not in added
    } | added


class ChunkCodec:
    """A byte-level BPE tokenizer that splices token sequences with the same result as encoding the full text."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self._json = tokenizer_json
        self._bytes = build_token_bytes(config)
        ranks = {
            data: id_ for id_, data in self._bytes.items() if id_ not in added.values()
        }
        self._quick = tiktoken.Encoding(
            "chunks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added,
        )
        marks = "".join(
            mark for mark in _PUNCTUATION_MARKS if mark not in "".join(added)
        )
        self._safe_cut = re.compile(rf"{_WORD_END.pattern}|[^\W_][ {marks}]")

    @cached_property
    def _thorough(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, data: bytes) -> list[int]:
        """Encode a standalone text into token ids."""
        ids = []
        for passage in self.passages(data.decode(errors="replace")):
            if len(passage) <= 2 * _PASSAGE_LENGTH:
                ids += self._quick.encode(passage, allowed_special="all")
            else:
                ids += self._thorough.encode(passage, add_special_tokens=False).ids
        return ids

    def passages(self, text: str, length: int = _PASSAGE_LENGTH) -> Iterator[str]:
        """Split text into independently encodable passages, each ending at the first safe boundary past `length`."""
        start = 0
        while boundary := self._safe_cut.search(text, start + length):
            yield text[start : boundary.start() + 1]
            start = boundary.start() + 1
        yield text[start:]

    def assemble(
        self, data: bytes, chunks: Iterable[tuple[int, int, list[int]]]
    ) -> list[int]:
        """Encode a text, reusing the ordered (start, length, ids) chunks and encoding the gaps between them."""
        ids, offset = [], 0
        for start, length, chunk_ids in chunks:
            self.append(ids, self.encode(data[offset:start]) if start > offset else [])
            self.append(ids, chunk_ids)
            offset = start + length
        self.append(ids, self.encode(data[offset:]))
        return ids

    def append(self, left: list[int], right: list[int]) -> None:
        """Extend `left` in place so that it encodes its own text followed by the text of `right`.

        A margin around the boundary is re-encoded, and doubled until the new ids match the old ones across a
        word end on both sides. The encodings cannot differ beyond that point, so the result is exact.
        """
        margin = _INITIAL_MARGIN
        while left and right:
            start = max(len(left) - margin, 0)
            stop = min(margin, len(right))
            while start and self._continues_character(left[start]):
                start -= 1
            while stop < len(right) and self._continues_character(right[stop]):
                stop += 1
            before, after = left[start:], right[:stop]
            new_ids = self.encode(self._spelled(before + after))
            left_matches = not start or self._has_word_end(
                _common_prefix(before, new_ids)
            )
            right_matches = stop == len(right) or self._has_word_end(
                _common_prefix(after[::-1], new_ids[::-1])[::-1]
            )
            if left_matches and right_matches:
                left[start:], right = new_ids, right[stop:]
                break
            margin *= 2
        left += right

    def _spelled(self, ids: Sequence[int]) -> bytes:
        return b"".join([self._bytes[id_] for id_ in ids])

    def _continues_character(self, id_: int) -> bool:
        return self._bytes[id_][0] & 0xC0 == 0x80

    def _has_word_end(self, ids: Sequence[int]) -> bool:
        return _has_word_end(self._spelled(ids))


def encode_chunks(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode rows (digest, data). Chunks with no word end are skipped, as splicing would fully re-encode them."""
    for batch in slice_batches(batches, "data"):
        reusable = batch.filter(
            [_has_word_end(data) for data in batch["data"].to_pylist()]
        )
        ids = [
            _get_cached_codec(tokenizer).encode(data)
            for data in reusable["data"].to_pylist()
        ]
        yield pa.record_batch(
            {"digest": reusable["digest"], "ids": pa.array(ids, _TOKEN_IDS_TYPE)}
        )


def encode_texts(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode rows (row, data, chunks) and report how many bytes of each were covered by pre-tokenized chunks."""
    for batch in slice_batches(batches, "data", 2**19):
        ids, reused_bytes = [], []
        for data, chunk_list in zip(
            batch["data"].to_pylist(), batch["chunks"], strict=True
        ):
            chunks = [
                (
                    chunk["start"].as_py(),
                    chunk["length"].as_py(),
                    chunk["ids"].values.to_numpy().tolist(),
                )
                for chunk in chunk_list.values or ()
            ]
            ids.append(_get_cached_codec(tokenizer).assemble(data, sorted(chunks)))
            reused_bytes.append(sum(length for _, length, _ in chunks))
        yield pa.record_batch(
            {
                "row": batch["row"],
                "ids": pa.array(ids, _TOKEN_IDS_TYPE),
                "reused_bytes": reused_bytes,
            }
        )


def _get_cached_codec(tokenizer: Broadcast) -> ChunkCodec:
    """Return the codec, cached in the broadcast value. Workers keep that value across tasks, so each builds it once."""
    cache = tokenizer.value
    if "codec" not in cache:
        cache["codec"] = ChunkCodec(cache["json"])
    return cache["codec"]


def _has_word_end(data: bytes) -> bool:
    return bool(_WORD_END.search(data.decode(errors="ignore")))


def _common_prefix(ids: list[int], other_ids: list[int]) -> list[int]:
    for index, (id_, other_id) in enumerate(zip(ids, other_ids, strict=False)):
        if id_ != other_id:
            return ids[:index]
    return ids[: len(other_ids)]
