"""Near-duplicate clustering with LSH over banded DartMinHash signatures.

1. Sketch each text without a shuffle, then collapse exact duplicates into a single node.
2. Bucket nodes by band key. Compute the exact similarity between each member and its bucket's
   centre only, so a bucket of any size costs one comparison per member.
3. For buckets that still span multiple clusters, find the remaining similar pairs with an exact
   prefix filter. No bucket is capped or skipped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.links import remap_roots, find_connected_components
from milepost.llm.prefix_filter import ROUNDING_TOLERANCE, find_cross_cluster_candidates
from milepost.llm.shingles import Shingles
from milepost.llm.tasks import (
    MEGABYTE,
    unique_column_name,
    sanitize_text,
    with_computed_columns,
)
from milepost.operators.skew import lookup
from milepost.storage.scratch import materialize

# Broadcast up to this many 16-byte digests to filter the corpus without shuffling it.
_MAX_BROADCAST_DIGESTS = 500_000
# Up to this many candidates per node, verifying them all is cheaper than another pruning pass.
_FEW_CANDIDATES = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity between the shingles of two matching texts, either
            weighted by frequency or unweighted.
        shingle_words: Words per shingle. Case and punctuation are ignored.
        bands: Number of LSH bands. A pair with similarity `s` shares no bucket with probability
            `(1 - s ** band_rows) ** bands`. By default that is 6e-5 at 0.8 and 3e-11 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                f"The threshold must lie in (0, 1] and all sizes be positive: {self}"
            )

    def shingles(self, texts) -> Shingles:
        return Shingles.of(texts, self.shingle_words)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with its `class_id`, the minimum id in its near-duplicate cluster.

    Clusters are the connected components of the similarity graph. The output has one row per
    input row, including duplicates. Null text is treated as empty, and a text without words is
    clustered only with identical texts. Rows with null ids are clustered normally, and a cluster
    with only null ids has a null `class_id`. Other columns are ignored, texts are never
    truncated, and empty input returns no rows.
    """
    sketches = _compute_sketches(docs, config)
    clusters = _cluster_distinct_texts(docs, sketches, config).select(
        "digest", "class_id"
    )
    return lookup(
        sketches.select("doc_id", "digest"), materialize(clusters), "digest"
    ).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) in each cluster, with all its columns.

    Uses the same clusters as `cluster_near_duplicates`, so identical rows are deduplicated too.
    """
    clusters = _cluster_distinct_texts(docs, _compute_sketches(docs, config), config)
    digest_col = unique_column_name(docs, "digest")
    row_num_col = unique_column_name(docs, "place")
    digests_to_drop = materialize(
        clusters.where(~F.col("leads")).select(F.col("digest").alias(digest_col))
    )
    digest_window = Window.partitionBy(digest_col).orderBy(F.asc_nulls_last("doc_id"))
    return (
        docs.withColumn(digest_col, _text_digest())
        .withColumn(row_num_col, F.row_number().over(digest_window))
        .where(F.col(row_num_col) == 1)
        .join(digests_to_drop, digest_col, "anti")
        .drop(digest_col, row_num_col)
    )


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(sanitize_text(), 256), 1, 32))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialize each row's `doc_id`, text `digest` and LSH `buckets`."""

    def compute_band_keys(texts):
        return [config.shingles(texts).band_keys(config.bands, config.band_rows)]

    df = docs.select("doc_id", "text")
    df = with_computed_columns(
        df,
        sanitize_text(),
        compute_band_keys,
        "buckets array<long>",
        MEGABYTE // 4,
        128,
    )
    distinct_buckets = F.array_distinct("buckets").alias("buckets")
    return materialize(
        df.select("doc_id", _text_digest().alias("digest"), distinct_buckets)
    )


def _cluster_distinct_texts(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each distinct text's `digest`, `class_id` and cluster representative flag, `leads`."""
    texts = materialize(
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _build_bucket_members(texts)
    shingle_sets = _build_shingle_sets(
        docs, texts.join(members, "node", "semi"), config
    )
    roots = _cluster_bucket_members(members, shingle_sets, config.threshold)
    clustered_texts = materialize(roots.join(texts.drop("buckets"), "node"))

    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "digest")
    representatives = materialize(
        clustered_texts.groupBy("root").agg(F.min(sort_key).alias("leader"))
    )
    assignments = lookup(clustered_texts, representatives, "root").select(
        "digest", "leader"
    )
    return texts.join(assignments, "digest", "left").select(
        "digest",
        F.coalesce("leader.doc_id", "doc_id").alias("class_id"),
        (F.coalesce("leader.digest", "digest") == F.col("digest")).alias("leads"),
    )


def _build_bucket_members(texts: DataFrame) -> DataFrame:
    """Materialize `bucket`, `node` and the bucket's `centre` for buckets with at least two nodes.

    The centre is the member whose shared buckets have the largest total size. Among edited copies
    of a text, that is the original or close to it, and so the most likely to match all the others.
    """
    node_buckets = texts.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().where(F.col("count") > 1)
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        lookup(node_buckets, shared_buckets, "bucket").withColumn(
            "company", total_bucket_size
        )
    )
    centres = materialize(
        members.groupBy("bucket").agg(
            F.max(F.struct("company", "node"))["node"].alias("centre")
        )
    )
    return materialize(lookup(members.select("bucket", "node"), centres, "bucket"))


def _build_shingle_sets(
    docs: DataFrame, wanted: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Materialize one or two shingle sets (`units`) per node in `wanted`. Most texts need none."""
    wanted = materialize(wanted.select("digest", "node"))
    df = docs.select(_text_digest().alias("digest"), "text")
    if wanted.count() <= _MAX_BROADCAST_DIGESTS:
        df = df.join(F.broadcast(wanted.select("digest")), "digest", "semi")
    row_num = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.octet_length("text"))
    )
    df = (
        df.withColumn("place", row_num)
        .where(F.col("place") == 1)
        .join(wanted, "digest")
    )
    df = with_computed_columns(
        df,
        sanitize_text(),
        lambda texts: [config.shingles(texts).units()],
        "sets array<array<long>>",
    )
    return materialize(df.select("node", F.explode("sets").alias("units")))


def _cluster_bucket_members(
    members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the cluster `root` of every `node` that shares a bucket."""
    non_centres = members.where(F.col("node") != F.col("centre"))
    centre_pairs = non_centres.select(
        F.col("node").alias("a"), F.col("centre").alias("b")
    )
    components = find_connected_components(
        _filter_similar_pairs(centre_pairs, shingle_sets, threshold)
    )
    singletons = shingle_sets.select("node", F.col("node").alias("root")).distinct()
    roots = materialize(remap_roots(singletons, components))

    multi_cluster_buckets = materialize(
        non_centres.join(roots, "node")
        .groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("is_divided"))
        .where("is_divided")
    )
    if multi_cluster_buckets.isEmpty():
        return roots
    unresolved_sets = materialize(
        shingle_sets.join(
            lookup(non_centres, multi_cluster_buckets, "bucket", "semi"), "node", "semi"
        )
    )
    return _merge_clusters(roots, unresolved_sets, threshold)


def _merge_clusters(
    roots: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Merge all clusters that are connected by a pair of similar shingle sets.

    While nodes have many candidates, only each node's nearest candidate is verified. Once that
    stops merging clusters, all remaining candidates are verified; by then most similar pairs are
    already in the same cluster.
    """
    candidate_pairs = find_cross_cluster_candidates(
        shingle_sets.join(roots, "node"), threshold
    )
    agg_exprs = F.min_by("b", "distance").alias("b"), F.count("*").alias("candidates")
    nearest_pairs = materialize(candidate_pairs.groupBy("a").agg(*agg_exprs))
    if nearest_pairs.isEmpty():
        return roots
    known_edges = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    if nearest_pairs.agg(F.avg("candidates")).first()[0] > _FEW_CANDIDATES:
        new_edges = _filter_similar_pairs(nearest_pairs, shingle_sets, threshold)
        if not new_edges.isEmpty():
            return _merge_clusters(
                find_connected_components(known_edges.unionByName(new_edges)),
                shingle_sets,
                threshold,
            )
    return find_connected_components(
        known_edges.unionByName(
            _filter_similar_pairs(candidate_pairs, shingle_sets, threshold)
        )
    )


def _filter_similar_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Materialize the node pairs (`a`, `b`) whose exact Jaccard similarity meets the threshold.

    Comparing one node's weighted set with the other's unweighted set adds no false matches: the
    intersection equals that of the two unweighted sets, and the union is at least as large.
    """
    pairs_with_sets = pairs = materialize(pairs.select("a", "b").distinct())
    if pairs.isEmpty():
        return pairs
    for side in ("a", "b"):
        pairs_with_sets = lookup(
            pairs_with_sets,
            shingle_sets.toDF(side, f"{side}_units"),
            side,
            drawn_from=pairs,
        )
    overlap = F.size(F.array_intersect("a_units", "b_units"))
    min_overlap = (F.size("a_units") + F.size("b_units")) * (
        threshold / (1 + threshold)
    )
    return materialize(
        pairs_with_sets.where(overlap >= min_overlap - ROUNDING_TOLERANCE).select(
            "a", "b"
        )
    )
