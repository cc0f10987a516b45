"""Exact self-join of documents on the Jaccard similarity of their word shingles, using signature trees.

A tree must fit in a single task, so documents are first bucketed such that similar documents always share
a bucket. Similar sets share several prefix tokens, and all documents containing a token go to the bucket
keyed by their smallest doc_id; a document that shares too few tokens is never shuffled. Each bucket is
hash-partitioned into blocks. A *tile* is either one block joined with itself or a pair of blocks joined
with each other.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    inline,
    log2,
    min_by,
    reverse,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from offerlens.llm.components import connected_components, relabel
from offerlens.llm.documents import bloom_join, pack_rows, text_or_empty
from offerlens.llm.kernels import shingles, signature_tree
from offerlens.llm.staging import StagingArea, stage
from offerlens.operators.skew import join_dimension

# Maximum number of frequent shingles (12 MB) to broadcast to executors and exclude from prefixes and
# shuffles. The list only determines token order, which does not affect the result.
MAX_FREQUENT_TOKENS = 500_000

# A document takes one slot in a block per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 4096


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents (doc_id, text) whose `shingle_words`-word shingle sets have similarity >= `threshold`.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. A text that is null or has no words has an empty set and matches nothing.
    Shingles are compared by length and a 56-bit hash. `block_size`, in documents, does not affect the result.

    Rows with the same doc_id are treated as one document with the union of their matches. Rows with a null
    doc_id are excluded from matching. Empty input gives an empty result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_size: int = 256

    def __post_init__(self):
        if self.shingle_words < 1 or self.block_size < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words and block_size must be positive, and threshold above 0 and at most 1"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each row's doc_id, n_shingles and component_id (the smallest doc_id in its connected component)."""
        with StagingArea(documents.sparkSession, "jaccard") as staging:
            prefixes, labels = self._components(_select_texts(documents), staging)
            shingle_counts = prefixes.selectExpr(
                "doc_id", "n_shingles", "doc_id AS component_id"
            )
            return stage(
                relabel(shingle_counts, "component_id", labels), "near-duplicate-groups"
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the document with the smallest doc_id in each group, with all columns, and drop its duplicate rows."""
        row_counts = self.groups(documents).groupBy("doc_id", "component_id").count()
        duplicates = row_counts.filter("doc_id != component_id OR count > 1")
        duplicates = stage(
            duplicates.selectExpr("doc_id AS id", "doc_id = component_id AS stays"),
            "near-duplicates",
        )
        rows = pack_rows(documents, id=col("doc_id").cast("long"))
        repeated = bloom_join(rows, duplicates.filter("stays"), "id", "inner")
        deduped = repeated.groupBy("id", xxhash64("row.text")).agg(
            min_by("row", to_json("row")).alias("row")
        )
        return (
            bloom_join(rows, duplicates, "id", "left_anti")
            .select("row.*")
            .union(deduped.select("row.*"))
        )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct texts, and a mapping from each document to its representative.

        The first DataFrame has doc_id, the larger other_id and their similarity. Each text is identified by its
        smallest doc_id, and the second DataFrame gives that `representative` for each row. Unlike `groups`,
        which is linear in the size of a near-duplicate group, this has to enumerate every pair in the group.
        """
        texts = (
            _select_texts(documents)
            .filter("doc_id IS NOT NULL")
            .withColumn("digest", sha2("text", 256))
        )
        with StagingArea(documents.sparkSession, "jaccard") as staging:
            representatives = staging.stage(
                texts.groupBy("digest", "text").agg(F.min("doc_id").alias("doc_id"))
            )
            mapping = texts.join(
                representatives.selectExpr("digest", "doc_id AS representative"),
                "digest",
            )
            distinct_texts = representatives.select("doc_id", "text")
            members = _assign_buckets(self._prefixes(distinct_texts, staging), staging)
            tiles = self._crossing_tiles(
                members.selectExpr("*", "doc_id AS component", "false AS in_core"),
                staging,
            )
            edges = self._links(distinct_texts, tiles, staging, unite=False).distinct()
            return stage(edges, "similar-pairs"), stage(
                mapping.select("doc_id", "representative"), "copies"
            )

    @property
    def _kernel_options(self) -> dict:
        return {
            "width": self.shingle_words,
            "threshold": Fraction(self.threshold).limit_denominator(10**6),
        }

    def _components(
        self, texts: DataFrame, staging: StagingArea
    ) -> tuple[DataFrame, DataFrame]:
        """Return the text prefixes, and component labels for documents connected to a smaller doc_id.

        A single-block bucket is fully resolved by its one tile. A larger bucket is first partitioned with two
        different salts, which is enough to connect a large cluster of duplicates. Only members that are still
        disconnected need cross-block comparisons.
        """
        prefixes = self._prefixes(texts, staging)
        members = _assign_buckets(prefixes, staging)
        bucket_sizes = members.groupBy("bucket").agg(
            self._blocks().alias("blocks"), count("*").alias("size")
        )
        members = _join_bucket_stats(members, bucket_sizes.filter("size > 1"), staging)
        labels = connected_components(
            self._links(texts, _assign_tiles(members), staging).drop("similarity"),
            staging,
        )

        multi_block_members = members.filter("blocks > 1").withColumn(
            "component", col("doc_id")
        )
        pending = _flag_largest_components(
            staging.stage(relabel(multi_block_members, "component", labels)), staging
        )
        if not pending.isEmpty():
            pending = _flag_largest_components(
                self._without_loners(texts, pending.drop("in_core"), staging), staging
            )
        if not pending.isEmpty():
            edges = self._links(
                texts, self._crossing_tiles(pending, staging), staging
            ).drop("similarity")
            labels = connected_components(
                edges.union(labels.select("node", "component")), staging
            )
        return prefixes, labels

    def _prefixes(self, texts: DataFrame, staging: StagingArea) -> DataFrame:
        find_common = partial(shingles.common_tokens, width=self.shingle_words)
        partial_counts = texts.filter("doc_id IS NOT NULL").mapInArrow(
            find_common, shingles.TOKEN_COUNT_SCHEMA
        )
        counts = partial_counts.groupBy("token").agg(
            F.sum("documents").alias("documents"), F.min("hub").alias("hub")
        )
        columns = [
            column.to_numpy()
            for column in _most_frequent_tokens(staging.stage(counts))
            .toArrow()
            .sort_by("token")
            .columns
        ]
        frequent_tokens = texts.sparkSession.sparkContext.broadcast(columns)
        find_prefixes = partial(
            shingles.prefixes, frequent=frequent_tokens, **self._kernel_options
        )
        return staging.stage(texts.mapInArrow(find_prefixes, shingles.PREFIX_SCHEMA))

    def _blocks(self, condition: str = "true") -> Column:
        """Return an aggregate for the number of blocks needed by the members matching `condition`."""
        slots = ceil(col("n_shingles") / _SHINGLES_PER_SLOT)
        return ceil(F.sum(when(expr(condition), slots).otherwise(0)) / self.block_size)

    def _without_loners(
        self, texts: DataFrame, members: DataFrame, staging: StagingArea
    ) -> DataFrame:
        """Filter out members with too many unique shingles to reach the threshold with any other member.

        This prunes buckets in which many dissimilar documents collide because they quote the same passage.
        """
        member_texts = bloom_join(
            texts, staging.stage(members.select("doc_id").distinct()), "doc_id", "inner"
        )
        build_sets = partial(shingles.whole_sets, width=self.shingle_words)
        shingle_sets = member_texts.distinct().mapInArrow(
            build_sets, "doc_id long, tokens array<long>"
        )
        unshared_counts = staging.stage(
            shingle_sets.select("doc_id", explode("tokens").alias("token"))
            .groupBy("token")
            .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(count("*").alias("unshared"))
        )
        # If a doc_id has several texts, its unshared shingles cannot be attributed to a specific one.
        max_overlap = expr("n_shingles - if(single_text, coalesce(unshared, 0), 0)")
        threshold = self._kernel_options["threshold"]
        can_match = (
            max_overlap * threshold.denominator
            >= col("n_shingles") * threshold.numerator
        )
        return staging.stage(
            members.join(unshared_counts, "doc_id", "left")
            .filter(can_match)
            .drop("unshared")
        )

    def _crossing_tiles(self, members: DataFrame, staging: StagingArea) -> DataFrame:
        """Assign tiles that cover every pair of members in a bucket, except pairs where both are `in_core`."""
        block_counts = [
            self._blocks("NOT in_core").alias("outer"),
            self._blocks("in_core").alias("inner"),
        ]
        block_expr = "if(in_core, outer + pmod(xxhash64(doc_id), inner), pmod(xxhash64(doc_id), outer)) AS block"
        partner_expr = (
            "explode(sequence(0, if(in_core, outer, outer + inner) - 1)) AS partner"
        )
        tile_expr = (
            "array(bucket, least(block, partner), greatest(block, partner)) AS tile"
        )
        return (
            _join_bucket_stats(
                members, members.groupBy("bucket").agg(*block_counts), staging
            )
            .selectExpr("doc_id", "component", "bucket", block_expr, partner_expr)
            .selectExpr("doc_id", "component", tile_expr, "block > partner AS side")
        )

    def _links(
        self,
        texts: DataFrame,
        tiles: DataFrame,
        staging: StagingArea,
        unite: bool = True,
    ) -> DataFrame:
        """Shuffle each text to its tiles and traverse their signature trees to find similarity edges."""
        assignments = collect_list(struct("tile", "side", "component")).alias("places")
        find_edges = partial(
            signature_tree.join_tiles, unite=unite, **self._kernel_options
        )
        return (
            bloom_join(
                texts,
                staging.stage(tiles.groupBy("doc_id").agg(assignments)),
                "doc_id",
                "inner",
            )
            .distinct()
            .select(inline("places"), "doc_id", "text")
            .repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(find_edges, signature_tree.EDGE_SCHEMA)
        )


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def _most_frequent_tokens(token_counts: DataFrame) -> DataFrame:
    """Return the tokens in the highest frequency bins that fit in MAX_FREQUENT_TOKENS, avoiding a global sort."""
    frequency_bin = floor(16 * log2("documents"))
    histogram = sorted(
        token_counts.groupBy(frequency_bin).count().collect(), reverse=True
    )
    num_bins = sum(
        total <= MAX_FREQUENT_TOKENS
        for total in accumulate(size for _, size in histogram)
    )
    return token_counts.filter(
        frequency_bin.isin([bin_id for bin_id, _ in histogram[:num_bins]])
    )


def _assign_buckets(prefixes: DataFrame, staging: StagingArea) -> DataFrame:
    """Return rows (doc_id, bucket, n_shingles, single_text) such that similar documents share a bucket.

    Each document skips its `spare` most frequent shared tokens. These never include the rarest token it
    shares with a similar document, but do include most coincidental matches and quoted lines.
    """
    valid_prefixes = prefixes.filter("doc_id IS NOT NULL")
    by_token = Window.partitionBy("token")
    shared_buckets = (
        valid_prefixes.select("doc_id", explode("tokens").alias("token"))
        .select(
            "doc_id",
            count("*").over(by_token).alias("holders"),
            F.min("doc_id").over(by_token).alias("bucket"),
        )
        .filter("holders > 1")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("holders", "bucket"))).bucket.alias(
                "buckets"
            )
        )
    )
    documents = valid_prefixes.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"),
        expr("count(*) = 1 AS single_text"),
        expr("if(count(*) = 1, min(spare), 0) AS spare"),
        flatten(collect_set("hubs")).alias("hubs"),
    )
    most_frequent_first = reverse(concat(coalesce("buckets", array()), "hubs"))
    selected_buckets = array_distinct(
        F.filter(most_frequent_first, lambda _, index: index >= col("spare"))
    )
    members = documents.join(shared_buckets, "doc_id", "left").withColumn(
        "bucket", explode(selected_buckets)
    )
    return staging.stage(
        members.select("doc_id", "bucket", "n_shingles", "single_text")
    )


def _join_bucket_stats(
    members: DataFrame, bucket_stats: DataFrame, staging: StagingArea
) -> DataFrame:
    """Inner-join members to `bucket_stats`, handling skew so that no task has to hold a large bucket."""
    return join_dimension(members, staging.stage(bucket_stats), "bucket").dropna(
        subset=bucket_stats.columns
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per block, partitioning multi-block buckets twice with different salts."""
    salted = members.selectExpr("*", "explode(sequence(1, least(blocks, 2))) AS deal")
    tile_expr = (
        "array(bucket, deal, pmod(xxhash64(doc_id, bucket, deal), blocks)) AS tile"
    )
    return salted.selectExpr(
        "doc_id", "doc_id AS component", tile_expr, "false AS side"
    )


def _flag_largest_components(members: DataFrame, staging: StagingArea) -> DataFrame:
    """Return the members of multi-component buckets, flagging each bucket's largest component as `in_core`."""
    largest = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            count("*").alias("components"),
            F.max(struct("count", "component")).component.alias("core"),
        )
        .filter("components > 1")
    )
    return _join_bucket_stats(members, largest, staging).selectExpr(
        *members.columns, "component = core AS in_core"
    )
