"""Approximate cosine nearest-neighbour search with an IVF index and an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. Lists are packed into cells
of bounded size, and large lists are sharded across several cells. Queries are routed in blocks to
the cells containing the lists they probe, and each task returns only its local top k per query.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    to_list_array,
    lengths_to_indices,
    from_list_array,
    splitmix64,
    run_start_mask,
)
from milepost.llm.dimension_scan import TopKNeighbours, Vectors
from milepost.llm.tasks import MEGABYTE, map_batches
from milepost.llm.vector_lists import VectorLists
from milepost.operators.frames import create_literal_df
from milepost.operators.ranking import first_per_key, top_n_per_key
from milepost.operators.skew import lookup
from milepost.sizing import shuffle_partitions
from milepost.storage.scratch import materialize

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATE_COLUMNS = ["query_id", "vec_id", "score"]
_BATCH_ROWS = 1024
_PROBE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for nearest-neighbour search.

    Attributes:
        recall: Fraction of true neighbours the probed lists must contain, measured on the sample.
        confidence: Margin of the test that prunes candidates. Infinity prunes only candidates
            that cannot reach the top k.
        sample_bytes: Size limit, at eight bytes per component, for the sample used to fit
            centroids and probes. Vectors are sampled by a hash of their id. Every row is still
            indexed.
        cell_bytes: Size limit, measured the same way, applied separately to the candidates and
            the queries of one scan.
    """

    k: int = 5
    recall: float = 0.97
    confidence: float = 2.1
    sample_bytes: int = 16 * MEGABYTE
    cell_bytes: int = 16 * MEGABYTE


@dataclass(frozen=True)
class _IndexLayout:
    """The inverted lists, with each list's row count and contiguous range of cells."""

    lists: VectorLists
    sizes: np.ndarray
    first_cells: np.ndarray
    cell_counts: np.ndarray


def find_nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query in the corpus.

    Both inputs need `vec_id` and `embedding`. Returns `query_id`, `rank`, `vec_id` and `score`,
    the cosine similarity of the input vectors in double precision. Ranks start at 1, and ties go
    to the smaller id. Each query gets `k` rows, or all candidates if fewer, excluding its own id.

    A row is skipped if its id is null, or if its vector is null, is all zeros, has a null or
    non-finite component, or does not have the corpus's most common dimension. Rows are
    deduplicated by id, keeping the vector that sorts first. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    spark = corpus.sparkSession
    corpus = materialize(_clean_vectors(corpus))
    dim_counts = corpus.groupBy(F.size("embedding").alias("length")).count()
    most_common = dim_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return create_literal_df(spark, [], _RESULT_SCHEMA)
    dim, num_rows = most_common
    has_expected_dim = F.size("embedding") == dim
    corpus = corpus.where(has_expected_dim)
    queries = _clean_vectors(queries).where(has_expected_dim)

    sample = corpus.orderBy(F.xxhash64("vec_id")).limit(
        max(2, config.sample_bytes // (8 * dim))
    )
    inverted_lists = VectorLists.fit(
        _to_embedding_matrix(sample.toArrow()), num_rows, config.k, config.recall
    )
    max_scan_rows = max(1, config.cell_bytes // (8 * dim))
    rows_per_cell = min(max_scan_rows, -(-num_rows // shuffle_partitions(spark)))
    layout_bc = spark.sparkContext.broadcast(
        _build_index_layout(corpus, inverted_lists, rows_per_cell)
    )

    cell_schema = "cell long, vec_id long, embedding array<double>"
    indexed_corpus = map_batches(corpus, partial(_place, layout_bc), cell_schema)
    routed_queries = map_batches(
        queries,
        partial(_route_queries, layout_bc, config.k),
        f"{cell_schema}, lists array<int>",
    )
    block_count = F.ceil(F.count("*") / max_scan_rows).alias("blocks")
    blocks_per_cell = materialize(routed_queries.groupBy("cell").agg(block_count))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    hashed_block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    indexed_corpus = (
        lookup(indexed_corpus, blocks_per_cell, "cell")
        .withColumn("block", all_blocks)
        .drop("blocks")
    )
    routed_queries = (
        lookup(routed_queries, blocks_per_cell, "cell")
        .withColumn("block", hashed_block)
        .drop("blocks")
    )

    def scan_block(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        return _scan_cell(layout_bc.value.lists, config, query_table, corpus_table)

    candidates = (
        routed_queries.groupBy("cell", "block")
        .cogroup(indexed_corpus.groupBy("cell", "block"))
        .applyInArrow(scan_block, "query_id long, vec_id long, score double")
    )
    ranked = top_n_per_key(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], config.k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    queries: DataFrame, corpus: DataFrame, config: SearchConfig = SearchConfig()
) -> float:
    """Return the recall of the approximate search against an exhaustive search."""
    exact = find_nearest_neighbours(
        queries, corpus, replace(config, recall=1, confidence=np.inf)
    )
    approximate = find_nearest_neighbours(queries, corpus, config).select(
        "query_id", "vec_id", "score"
    )
    joined = exact.drop("score").join(approximate, ["query_id", "vec_id"], "left")
    num_hits, num_expected = joined.agg(F.count("score"), F.count("*")).first()
    return num_hits / num_expected if num_expected else 1.0


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    df = df.where(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return first_per_key(df, ["vec_id"], ["embedding"])


def _build_index_layout(
    corpus: DataFrame, inverted_lists: VectorLists, rows_per_cell: int
) -> _IndexLayout:
    """Count the rows in each list and pack the lists into cells, sharding oversized ones evenly."""
    lists_bc = corpus.sparkSession.sparkContext.broadcast(inverted_lists)

    def assign_lists(batches):
        return (
            [lists_bc.value.nearest(_to_embedding_matrix(batch))]
            for batch in _slice_batches(batches)
        )

    list_sizes = np.zeros(len(inverted_lists.centroids), np.int64)
    for list_id, size in (
        map_batches(corpus, assign_lists, "list int").groupBy("list").count().collect()
    ):
        list_sizes[list_id] = size
    cell_counts = np.maximum(-(-list_sizes // rows_per_cell), 1)
    first_cells = []
    next_cell = 0
    remaining_capacity = -1
    for size, num_cells in zip(list_sizes, cell_counts):
        if size > remaining_capacity:
            next_cell = next_cell + num_cells
            remaining_capacity = rows_per_cell
        first_cells.append(next_cell - num_cells)
        remaining_capacity -= size
    return _IndexLayout(inverted_lists, list_sizes, np.array(first_cells), cell_counts)


def _place(shared: Broadcast, batches):
    layout = shared.value
    for batch in _slice_batches(batches):
        list_ids = layout.lists.nearest(_to_embedding_matrix(batch))
        id_hashes = splitmix64(batch["vec_id"].to_numpy().view(np.uint64)).view(
            np.int64
        )
        shard_idx = id_hashes % layout.cell_counts[list_ids]
        yield layout.first_cells[list_ids] + shard_idx, batch["vec_id"], batch[
            "embedding"
        ]


def _route_queries(shared: Broadcast, k: int, batches):
    """Emit one row per query and probed cell, with the ids of the lists to probe in that cell."""
    layout = shared.value
    batch_size = int(
        np.clip(_PROBE_BATCH_SIZE // layout.cell_counts.sum(), 1, _BATCH_ROWS)
    )
    for batch in _slice_batches(batches, batch_size):
        query_idx, probed_lists = layout.lists.probed(
            _to_embedding_matrix(batch), layout.sizes, k
        )
        probe_idx, shard_idx = lengths_to_indices(layout.cell_counts[probed_lists])
        route_keys = (layout.first_cells[probed_lists[probe_idx]] + shard_idx) * len(
            batch
        ) + query_idx[probe_idx]
        order = np.argsort(route_keys, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(route_keys[order]))
        cell_ids, route_query_idx = np.divmod(route_keys[order[run_starts]], len(batch))
        lists_to_probe = to_list_array(
            probed_lists[probe_idx[order]], np.append(run_starts, len(order))
        )
        for start in range(0, len(cell_ids), _BATCH_ROWS):
            row_slice = slice(start, start + _BATCH_ROWS)
            yield cell_ids[row_slice], *batch.take(
                route_query_idx[row_slice]
            ).columns, lists_to_probe[row_slice]


def _scan_cell(
    inverted_lists: VectorLists,
    config: SearchConfig,
    query_table: pa.Table,
    corpus_table: pa.Table,
) -> pa.Table:
    if not len(query_table) or not len(corpus_table):
        empty_ids = np.zeros(0, np.int64)
        return pa.table([empty_ids, empty_ids, np.zeros(0)], _CANDIDATE_COLUMNS)
    query_table, corpus_table = query_table.sort_by("vec_id"), corpus_table.sort_by(
        "vec_id"
    )
    queries, candidates = (
        Vectors.rotated(
            table["vec_id"].to_numpy(),
            _to_embedding_matrix(table),
            inverted_lists.rotation,
        )
        for table in (query_table, corpus_table)
    )
    candidate_list_ids = np.concatenate(
        [
            inverted_lists.nearest(_to_embedding_matrix(batch))
            for batch in _slice_batches([corpus_table])
        ]
    )
    probed_lists, offsets = from_list_array(query_table["lists"].combine_chunks())
    query_idx, probe_rank = lengths_to_indices(np.diff(offsets))

    top_k = TopKNeighbours(queries, candidates, config.k, config.confidence)
    # Scan each query's nearest list first to get a tight pruning bound for the remaining lists.
    for probe_mask in (probe_rank == 0, probe_rank > 0):
        for list_id in np.unique(candidate_list_ids):
            top_k.scan(
                query_idx[probe_mask & (probed_lists == list_id)],
                np.flatnonzero(candidate_list_ids == list_id),
            )
    is_filled = np.isfinite(top_k.scores)
    query_ids = queries.ids[np.nonzero(is_filled)[0]]
    return pa.table(
        [query_ids, top_k.ids[is_filled], top_k.scores[is_filled]], _CANDIDATE_COLUMNS
    )


def _slice_batches(batches, batch_size: int = _BATCH_ROWS):
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            yield batch.slice(start, batch_size)


def _to_embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(batch["embedding"]).to_numpy().reshape(len(batch), -1)
