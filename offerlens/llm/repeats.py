"""Exact substring deduplication: find and remove every passage that occurs more than once in a corpus.

Duplicates are detected from merged Burrows-Wheeler transforms (BWTs). A single BWT of the whole corpus would
have to run in one task, so the corpus is first partitioned such that identical windows are always co-located:

1. Split texts into overlapping pieces by the anchors of their windows. Only positions and digests are shuffled.
2. Drop pieces whose anchor occurs nowhere else, as they contain no duplicates. Count and deduplicate identical pieces.
3. Compute BWTs in the tasks that read the remaining pieces, producing one shard per anchor bucket.
4. Shuffle the shards by bucket and merge them to obtain common prefixes and duplicate spans.

If an anchor has too much data for one merge, its pieces are processed recursively with longer anchors,
up to the window size. Pieces are identified by 128-bit digests.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from offerlens.llm.documents import (
    bloom_join,
    to_keyed_bytes,
    pack_rows,
    row_key,
    text_or_empty,
    schema_with_key,
)
from offerlens.llm.kernels import burrows_wheeler, rolling_hash
from offerlens.llm.staging import StagingArea, stage

MAX_WINDOW = 2**16

_GAPS_SQL = """
zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(data)),
         (start, stop) -> named_struct('start', start, 'stop', stop))
"""
_IS_CHAR_BOUNDARY_SQL = "at -> substring(data, at + 1, 1) NOT BETWEEN X'80' AND X'BF'"
_CHAR_ALIGNED_GAPS_SQL = f"""
transform({_GAPS_SQL}, gap -> named_struct(
    'start', get(filter(sequence(gap.start, gap.start + 3), {_IS_CHAR_BOUNDARY_SQL}), 0),
    'stop', get(filter(sequence(gap.stop, gap.stop - 3), {_IS_CHAR_BOUNDARY_SQL}), 0)))
"""
_CONCAT_GAPS_SQL = "array_join(transform({gaps}, gap -> string(substring(data, gap.start + 1, gap.stop - gap.start))), '')"


@dataclass(frozen=True)
class DuplicateSpanFinder:
    """Finds all bytes covered by a `window`-byte substring that occurs more than once in the corpus.

    Text is encoded as UTF-8. Matches never cross document boundaries, but may overlap or occur within one document.
    Every occurrence counts as a duplicate, including the first. `merge_bytes` caps the text one anchor contributes
    to a merge. It bounds task memory at roughly 150 times that size and does not affect results.

    Null text is treated as empty. Identical rows count as duplicates like any other pair of documents, and doc_id
    may be null or non-unique. Empty input gives an empty result.
    """

    window: int = 400
    merge_bytes: int = 2**20

    def __post_init__(self):
        if not 1 <= self.window <= MAX_WINDOW:
            raise ValueError(f"window must be from 1 to {MAX_WINDOW} bytes")

    def find(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, n_bytes, the maximal duplicate `spans` and the bytes `kept` for each (doc_id, text) row.

        Each span is a range of byte offsets from `start` (inclusive) to `end` (exclusive).
        """
        kept_bytes = (
            expr(_CONCAT_GAPS_SQL.format(gaps=_GAPS_SQL)).cast("binary").alias("kept")
        )
        rows = self._with_spans(documents.select("doc_id", "text"))
        return rows.select(
            "row.doc_id",
            length("data").cast("long").alias("n_bytes"),
            "spans",
            kept_bytes,
        )

    def remove(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate spans from `text`, keeping all columns. Partially covered characters are removed entirely."""
        deduplicated_text = when(
            size("spans") > 0,
            expr(_CONCAT_GAPS_SQL.format(gaps=_CHAR_ALIGNED_GAPS_SQL)),
        )
        row = (
            col("row")
            .withField("text", coalesce(deduplicated_text, "row.text"))
            .alias("row")
        )
        return self._with_spans(documents).select(row).select("row.*")

    def _with_spans(self, documents: DataFrame) -> DataFrame:
        anchor_sizes = sorted(
            {
                self.window - self.window // 2,
                self.window - self.window // 16,
                self.window,
            }
        )
        with StagingArea(documents.sparkSession, "repeats") as staging:
            spans = stage(
                _merge_overlapping_spans(
                    self._spans(to_keyed_bytes(documents), anchor_sizes, staging)
                ),
                "repeated-spans",
            )
        rows = bloom_join(pack_rows(documents, key=row_key()), spans, "key", "left")
        text_bytes = text_or_empty("row.text").cast("binary")
        return rows.withColumns(
            {"spans": coalesce("spans", array()), "data": text_bytes}
        )

    def _spans(
        self, texts: DataFrame, anchor_sizes: list[int], staging: StagingArea
    ) -> DataFrame:
        """Return (key, span_start, span_end) rows that together cover all duplicates in `texts` (key, data)."""
        anchor_bytes, *remaining_sizes = anchor_sizes
        pieces = self._pieces_with_shared_anchors(texts, anchor_bytes, staging)
        first_location = F.min(struct("key", "start")).alias("place")
        distinct_pieces = staging.stage(
            pieces.groupBy("anchor", "digest", "length").agg(
                count("*").alias("copies"), first_location
            )
        )
        candidates = staging.stage(
            _extract_candidate_pieces(distinct_pieces, texts, staging)
        )

        needs_split = (col("anchor_load") > self.merge_bytes) & lit(
            bool(remaining_sizes)
        )
        spans = self._merged_spans(candidates.filter(~needs_split))
        spans = spans.union(
            distinct_pieces.filter("copies > 1").selectExpr("digest", "0", "length")
        )
        skewed_pieces = candidates.filter(needs_split).selectExpr(
            "digest AS key", "data"
        )
        if not skewed_pieces.isEmpty():
            spans = spans.union(self._spans(skewed_pieces, remaining_sizes, staging))
        piece_spans = pieces.join(staging.stage(spans), "digest")
        return piece_spans.selectExpr(
            "key", "start + span_start AS span_start", "start + span_end AS span_end"
        )

    def _pieces_with_shared_anchors(
        self, texts: DataFrame, anchor_bytes: int, staging: StagingArea
    ) -> DataFrame:
        split_texts = partial(
            rolling_hash.cut_pieces, window=self.window, anchor_bytes=anchor_bytes
        )
        with StagingArea(texts.sparkSession, "pieces") as piece_staging:
            pieces = piece_staging.stage(
                texts.mapInArrow(
                    split_texts, schema_with_key(texts, rolling_hash.PIECE_SCHEMA)
                )
            )
            anchors = pieces.groupBy("anchor").agg(
                expr("count(*) > 1 OR bool_or(recurs) AS shared")
            )
            return staging.stage(
                pieces.join(
                    piece_staging.stage(anchors.filter("shared")), "anchor", "left_semi"
                )
            )

    def _merged_spans(self, pieces: DataFrame) -> DataFrame:
        """Find duplicate spans by merging the BWT shards of each bucket.

        Small anchors are hashed into shared buckets averaging a quarter of `merge_bytes`; larger ones get their own.
        """
        window = self.window
        total_bytes = pieces.agg(F.sum("length")).first()[0] or 0
        shared_bucket = pmod(
            xxhash64("anchor"), lit(4 * total_bytes // self.merge_bytes + 1)
        )
        bucket = when(
            col("anchor_load") > self.merge_bytes / 16, col("anchor")
        ).otherwise(shared_bucket)
        return (
            pieces.select(bucket.alias("bucket"), "digest", "data")
            .sortWithinPartitions("bucket")
            .mapInArrow(burrows_wheeler.transform_shards, burrows_wheeler.SHARD_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(
                lambda shards: burrows_wheeler.repeated_spans(shards, window),
                burrows_wheeler.SPAN_SCHEMA,
            )
        )


def _extract_candidate_pieces(
    distinct_pieces: DataFrame, texts: DataFrame, staging: StagingArea
) -> DataFrame:
    """Extract the bytes of all distinct pieces for anchors that have at least one piece with no exact duplicate."""
    anchor_stats = distinct_pieces.groupBy("anchor").agg(
        F.sum("length").alias("anchor_load"), F.min("copies").alias("fewest")
    )
    # Stage the aggregate first: Spark splits a skewed anchor when joining two materialised tables,
    # but not when joining directly to an aggregate.
    candidates = distinct_pieces.join(
        staging.stage(anchor_stats.filter("fewest = 1")), "anchor"
    )
    piece_list = collect_list(
        struct("place.start", "length", "digest", "anchor", "anchor_load")
    ).alias("wanted")
    pieces_by_key = staging.stage(
        candidates.groupBy(col("place.key").alias("key")).agg(piece_list)
    )
    extracted = transform(
        "wanted",
        lambda piece: piece.withField(
            "data", substring("data", piece.start + 1, piece.length)
        ),
    )
    return (
        bloom_join(texts, pieces_by_key, "key", "inner")
        .select(inline(extracted))
        .drop("start")
        .distinct()
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array per key."""
    window_spec = Window.partitionBy("key").orderBy("span_start")
    previous_max_end = F.max("span_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("key", "span_start")
        .agg(F.max("span_end").alias("span_end"))
        .withColumn("after_gap", col("span_start") > previous_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("key", "run")
        .agg(
            F.min("span_start").cast("int").alias("start"),
            F.max("span_end").cast("int").alias("end"),
        )
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
