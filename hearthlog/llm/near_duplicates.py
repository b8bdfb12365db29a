"""Near-duplicate document clustering by weighted Jaccard similarity of word shingles.

1. Compute a BagMinHash signature for each text and band it into LSH buckets. Identical texts share one key.
2. Compare each bucket's members with its leader only, so the cost is linear in the number of duplicates.
3. A bucket whose other members still span several clusters may contain more matches, as when thousands of unrelated
   texts share a passage. Apply an exact prefix filter to those members' rarest shingles (Xiao et al., 2008), which
   generates only cross-cluster pairs that can still meet the threshold.

Every edge is verified on the full multisets. Buckets are never capped or collected in a single task: they are reduced
by partial aggregation, and joins are structured so that adaptive query execution (AQE) can split skewed keys.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.llm.bagminhash import Bags, compute_signatures
from hearthlog.llm.columns import KeySet
from hearthlog.llm.tasks import map_text_metrics, text_or_empty
from hearthlog.llm.words import (
    NON_WHITESPACE,
    RaggedArray,
    hash_words,
    lengths_to_offsets,
    hash_shingles,
)
from hearthlog.operators.graphs import connected_components
from hearthlog.operators.joins import join_on
from hearthlog.sources.scratch import stage

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. With the defaults, LSH misses 1 in 17,000 pairs exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes must be positive"
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap >= (self.threshold - _TOLERANCE) * (
            size.cast("long") + other_size - overlap
        )


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` with its cluster's lowest id (`class_id`) and row count (`class_size`).

    A cluster is a connected component of the pairs that meet the threshold. Words are whitespace-delimited and
    case-insensitive, and a text shorter than a shingle forms a single shingle. Null texts are treated as empty, and
    texts without words match only exact duplicates. Repeated rows count as duplicates. Only text is compared, so ids
    may repeat or be null; null ids sort last. Texts are identified by a 64-bit hash. Other columns are ignored.
    """
    assignments, clusters = _classify(docs, similarity)
    return join_on(assignments, clusters, ["root"], "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )


def deduplicate_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per `find_duplicate_clusters` cluster, choosing the lowest id and preserving all columns."""
    assignments, clusters = _classify(docs, similarity)
    duplicates = stage(
        join_on(assignments, clusters, ["root"])
        .select("key", "keeper_key", "class_id")
        .distinct()
    )
    canonical_docs = (
        KeySet(
            duplicates.filter("key = keeper_key").select(F.xxhash64("key", "class_id"))
        )
        .pick(docs, F.xxhash64(_text_hash(), "doc_id"))
        .select(_text_hash().alias("key"), F.struct("*").alias("row"))
        .dropDuplicates(["key"])
    )
    return (
        KeySet(duplicates.select("key"))
        .drop(docs, _text_hash())
        .union(canonical_docs.select("row.*"))
    )


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _classify(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's text `key` and cluster `root`, and the clusters with more than one row."""
    texts = docs.select("doc_id", _text_hash().alias("key"), text_or_empty())
    doc_buckets = stage(
        map_text_metrics(
            texts,
            lambda batch: [_compute_lsh_buckets(batch, similarity)],
            "buckets array<bigint>",
        )
    )
    roots = _cluster_texts(
        texts.drop("doc_id"),
        doc_buckets.select("key", F.explode("buckets").alias("bucket")),
        similarity,
    )

    assignments = _with_root(doc_buckets.select("doc_id", "key"), roots)
    clusters = assignments.groupBy("root").agg(
        F.expr("min(doc_id) AS class_id"),
        F.expr("min_by(key, struct(doc_id IS NULL, doc_id, key)) AS keeper_key"),
        F.expr("count(*) AS class_size"),
    )
    return assignments, clusters.filter("class_size > 1")


def _cluster_texts(
    texts: DataFrame, bucket_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cluster `root` of each text `node` that is connected to one with a smaller key."""
    leaders = bucket_members.groupBy("bucket").agg(
        F.expr("min(key) AS leader"), F.expr("max(key) AS last")
    )
    collisions = stage(
        join_on(bucket_members, leaders.filter("leader != last"), ["bucket"])
        .groupBy("key")
        .agg(F.collect_set(F.struct("bucket", "leader")).alias("buckets"))
    )
    candidates = KeySet(collisions.select("key")).pick(texts, F.col("key"))
    hashed = map_text_metrics(
        candidates,
        lambda batch: [_compute_multiset_elements(batch, similarity)],
        "units array<bigint>",
    )
    multisets = stage(hashed.dropDuplicates(["key"]))

    non_leaders = collisions.select("key", F.inline("buckets")).filter("key != leader")
    roots = connected_components(
        _verify_pairs(non_leaders.select("key", "leader"), multisets, similarity)
    )

    multi_cluster_buckets = (
        _with_root(non_leaders, roots)
        .groupBy("bucket")
        .agg(F.expr("min(root) != max(root) AS torn"))
        .filter("torn")
    )
    unresolved_keys = KeySet(
        stage(
            join_on(non_leaders, multi_cluster_buckets, ["bucket"])
            .select("key")
            .distinct()
        )
    )
    if unresolved_keys.size:
        multisets = unresolved_keys.pick(multisets, F.col("key"))
        prefixes = stage(_build_prefixes(multisets, similarity))
        # Check the most likely pairs first. They connect most of each cluster, which shrinks the exhaustive search.
        for find_pairs in (_find_anchor_pairs, _find_candidate_pairs):
            pairs = find_pairs(_with_root(prefixes, roots), similarity)
            roots = connected_components(
                roots.union(_verify_pairs(pairs, multisets, similarity))
            )
    return roots


def _hash_shingles(texts: list[str], similarity: SimilarityConfig) -> RaggedArray:
    return hash_shingles(hash_words(texts, NON_WHITESPACE), similarity.shingle_words)


def _compute_lsh_buckets(
    texts: list[str], similarity: SimilarityConfig
) -> pa.ListArray:
    shingles = _hash_shingles(texts, similarity)
    has_words = shingles.lengths() > 0
    signatures = compute_signatures(
        Bags.of(shingles), similarity.bands * similarity.band_slots
    )[has_words]
    buckets = signatures.reshape(-1, similarity.band_slots).sum(axis=1)
    return RaggedArray(
        buckets, lengths_to_offsets(has_words * similarity.bands)
    ).to_arrow()


def _compute_multiset_elements(
    texts: list[str], similarity: SimilarityConfig
) -> pa.ListArray:
    shingles = _hash_shingles(texts, similarity)
    return RaggedArray(Bags.of(shingles).units(), shingles.offsets).to_arrow()


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "key"), "key", "left")
    return joined.withColumn("root", F.coalesce("root", "key"))


def _verify_pairs(
    pairs: DataFrame, multisets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return an edge for each pair of text keys whose multisets meet the similarity threshold."""
    # `other` is the skewed join key. Join it last so AQE sees the full size of its rows.
    joined = (
        pairs.toDF("key", "other")
        .distinct()
        .join(multisets, "key")
        .join(multisets.toDF("other", "other_units"), "other")
    )
    overlap = F.size(F.array_intersect("units", "other_units"))
    is_similar = similarity.reached(overlap, F.size("units"), F.size("other_units"))
    return joined.filter(is_similar).selectExpr("key AS node", "other AS root")


def _build_prefixes(multisets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's prefix: the elements that could be the rarest one it shares with a near duplicate.

    `rest` counts the text's elements from this one onwards, by ascending frequency, and is an upper bound on overlap.
    """
    elements = multisets.select(
        "key", F.size("units").alias("size"), F.explode("units").alias("unit")
    )
    return (
        join_on(
            elements, elements.groupBy("unit").count().filter("count > 1"), ["unit"]
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY key ORDER BY count DESC, unit) AS rest",
        )
        .filter(similarity.reached(F.col("rest"), F.col("size"), F.col("rest")))
        .drop("count")
    )


def _select_anchors(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select the rows eligible to be the smaller text of a pair, prefixing all columns except `unit` with `other_`."""
    anchors = prefixes.filter(
        similarity.reached(F.col("rest"), F.col("size"), F.col("size"))
    )
    return anchors.withColumnsRenamed(
        {name: f"other_{name}" for name in ("key", "root", "size", "rest")}
    )


def _candidate_condition(similarity: SimilarityConfig) -> Column:
    max_overlap = F.least("rest", "other_rest")
    return F.expr("root != other_root") & similarity.reached(
        max_overlap, F.col("size"), F.col("other_size")
    )


def _find_anchor_pairs(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair the texts containing each element with one anchor: the text with the lowest fraction of rarer elements."""
    best_anchor = F.max_by(
        F.struct("other_key", "other_root", "other_size", "other_rest"),
        F.expr("other_rest / other_size"),
    )
    anchors = (
        _select_anchors(prefixes, similarity)
        .groupBy("unit")
        .agg(best_anchor.alias("best"))
        .select("unit", "best.*")
    )
    return (
        join_on(prefixes, anchors, ["unit"])
        .filter(_candidate_condition(similarity))
        .select("key", "other_key")
    )


def _find_candidate_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all cross-cluster pairs that pass the prefix filter.

    Texts with identical filter inputs are pruned as a group, which avoids comparing every member of a large cluster.
    """
    prefix_groups = prefixes.drop("key").distinct()
    return (
        prefix_groups.join(_select_anchors(prefix_groups, similarity), "unit")
        .filter(
            _candidate_condition(similarity)
            & F.expr("other_size < size OR other_size = size AND other_root < root")
        )
        .join(prefixes, ["unit", "root", "size", "rest"])
        .join(
            _select_anchors(prefixes, similarity),
            ["unit", "other_root", "other_size", "other_rest"],
        )
        .select("key", "other_key")
    )
