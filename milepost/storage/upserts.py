"""Copy-on-write upserts and merges that avoid rewriting the whole table."""

from collections.abc import Callable, Sequence
from functools import partial
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.changes import signed_difference
from milepost.operators.ranking import deduplicate_by_key
from milepost.operators.sieve import Sieve
from milepost.sizing import is_small_table, scale_shuffle_partitions
from milepost.storage.declaration import Table
from milepost.storage.scratch import materialize
from milepost.storage.warehouse import Transaction

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


def upsert(
    tx: Transaction,
    table: Table,
    rows: DataFrame,
    order: Sequence[Column | str],
    watched: Sequence[str] = (),
    *,
    stored_batch: bool = False,
) -> DataFrame:
    """Upsert rows, keeping the existing or incoming row that ranks first by `order` for each key.

    The result is independent of batch order. On a tie, the existing row and its audit timestamp
    are kept, so replaying a batch is idempotent. See `merge` for the options and return value.
    """
    order_by = [*order, table.stamp] if table.stamp else order

    def union_and_deduplicate(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return deduplicate_by_key(existing.unionByName(incoming), table.key, order_by)

    rows = table.conform(rows, tx.run_time)
    return merge(
        tx,
        table,
        rows,
        table.key,
        union_and_deduplicate,
        watched,
        stored_batch=stored_batch,
    )


def replace_keys(
    tx: Transaction,
    table: Table,
    keys: DataFrame,
    rows: DataFrame,
    watched: Sequence[str] = (),
) -> DataFrame:
    """Delete rows matching `keys` (null-safe) and insert `rows`, which may omit some keys."""

    def delete_and_insert(existing: DataFrame, delete_keys: DataFrame) -> DataFrame:
        delete_keys = delete_keys.toDF(*(f"_{column}" for column in keys.columns))
        join_condition = [
            F.col(column).eqNullSafe(F.col(f"_{column}")) for column in keys.columns
        ]
        return existing.join(delete_keys, join_condition, "anti").unionByName(
            table.conform(rows, tx.run_time)
        )

    return merge(tx, table, keys, keys.columns, delete_and_insert, watched)


def merge(
    tx: Transaction,
    table: Table,
    incoming: DataFrame,
    match: Sequence[Column | str],
    combine: CombineFn,
    watched: Sequence[str] = (),
    *,
    stored_batch: bool = False,
) -> DataFrame:
    """Write `combine(existing, incoming)`, rewriting only the files that contain matching rows.

    `combine` must preserve rows that match no incoming row on the `match` columns. File pruning
    reads only those columns, and unmatched rows in affected files are copied without a shuffle.
    The table is fully rewritten if it is small, if its columns changed, or if it was registered
    with `adopt` and so may violate the invariants that `combine` enforces.

    Returns deleted rows with `sign` -1 and inserted rows with `sign` 1. Rows that were only copied
    are excluded, so the result does not depend on table size. If `watched` is given, only those
    columns are compared and returned.

    Args:
        stored_batch: Whether the incoming rows are a single batch read from files. If so, they
            are not materialized again or repartitioned by day before the write.
    """
    existing = tx.read_or_empty(table)
    columns = list(watched or table.columns)
    write = partial(tx.replace, table, gathered=stored_batch)
    if not (stored_batch or (is_small_table(existing) and is_small_table(incoming))):
        incoming = materialize(incoming)
    if not tx.was_written_as(table) or is_small_table(existing):
        scale_shuffle_partitions(tx.spark, existing, incoming)
        return _diff_rows(columns, existing, write(combine(existing, incoming)))

    if incoming.isEmpty():
        return empty_changes(tx, table).select(*columns, "sign")
    scale_shuffle_partitions(tx.spark, incoming)
    key_filter = Sieve.of(incoming, match)
    matched_files, retained_paths = _find_matching_files(tx, table, match, key_filter)
    candidates, unmatched = key_filter.split(tx.scan(table, matched_files), match)
    if not unmatched.isEmpty():
        tx.replace(table, unmatched, keep=retained_paths, gathered=True)
        candidates = materialize(candidates)
        retained_paths = tx.paths(table)
    return _diff_rows(
        columns, candidates, write(combine(candidates, incoming), keep=retained_paths)
    )


def read_by_keys(
    tx: Transaction, table: Table, key: Column, keys: DataFrame
) -> DataFrame:
    """Read the rows whose `key` is in `keys`, pruning most (but not all) other files and rows."""
    if is_small_table(tx.read(table)):
        return tx.read(table)
    key_filter = Sieve.of(keys, keys.columns)
    matched_files, _ = _find_matching_files(tx, table, [key], key_filter)
    return key_filter.split(tx.scan(table, matched_files), [key])[0]


def empty_changes(tx: Transaction, table: Table) -> DataFrame:
    """Return an empty change set with the output schema of `merge`."""
    return tx.scan(table, []).select(
        *table.columns, F.lit(1).cast("long").alias("sign")
    )


def replace_partitions(
    tx: Transaction, table: Table, condition: Column, rows: DataFrame
) -> DataFrame:
    """Overwrite the partitions matching `condition` with `rows` and return the written rows."""
    retained_paths = []
    if tx.holds(table):
        file_matches = tx.read(table).select(
            condition.alias("_hit"), "_metadata.file_path"
        )
        _, retained_paths = _split_paths_by_match(tx.paths(table), file_matches)
    return tx.replace(table, rows, keep=retained_paths)


def compact(tx: Transaction, table: Table) -> None:
    """Compact the small files left by many small loads, without changing the table's data."""
    rows = tx.read(table)
    if not table.cluster_by:
        ingestion_columns = [
            column for column in table.columns if column == "ingestion_timestamp"
        ]
        rows = rows.hint("rebalance", *table.partition_by, *ingestion_columns)
    tx.replace(table, rows)


def _diff_rows(columns: list[str], before: DataFrame, after: DataFrame) -> DataFrame:
    return signed_difference(before.select(columns), after.select(columns))


def _find_matching_files(
    tx: Transaction, table: Table, key: Sequence[Column | str], key_filter: Sieve
) -> tuple[list[str], list[str]]:
    candidates, unmatched = key_filter.split(
        tx.read(table).select("*", "_metadata.file_path"), key
    )
    candidate_hashes = candidates.select(F.xxhash64(*key).alias("_known"), "file_path")
    # The keys may far outnumber the candidates, and a hash join built on them cannot spill to disk.
    key_hashes = key_filter.hashes.withColumn("_hit", F.lit(True))
    file_matches = candidate_hashes.join(key_hashes, "_known", "left").select(
        "file_path", "_hit"
    )
    return _split_paths_by_match(
        tx.paths(table), file_matches.union(unmatched.select("file_path", F.lit(False)))
    )


def _split_paths_by_match(
    paths: Sequence[str], rows: DataFrame
) -> tuple[list[str], list[str]]:
    """Return the files with at least one `_hit` row, and the paths covering all other files.

    Collects one row per file to the driver. Unaffected directories replace their individual files.
    """
    files = rows.groupBy("file_path").agg(F.bool_or("_hit").alias("hit")).collect()
    matched_files = [unquote(file.file_path) for file in files if file.hit]
    unmatched_files = (unquote(file.file_path) for file in files if not file.hit)
    partial_dirs = {dirname(path) for path in (*paths, *matched_files)}
    return matched_files, sorted(
        {
            path if dirname(path) in partial_dirs else dirname(path)
            for path in unmatched_files
        }
    )
