"""Running aggregates per key, with skewed keys distributed across multiple tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.ranking import first_per_key, window_by_key
from milepost.operators.skew import find_hot_keys, lookup
from milepost.sizing import hot_key_threshold
from milepost.storage.scratch import materialize


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def max_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum, which is null for empty input."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_aggregate(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum, which is null for empty input."""
    return MergeableAggregate(value, F.min, F.least)


def row_count() -> MergeableAggregate:
    """Return a mergeable row count."""
    return MergeableAggregate(
        F.lit(1), F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered by a position column that is unique within each key.

    A plain window processes all rows of a key in one task. If `stretch` is set, it splits each key
    into buckets that are scanned separately and then merged using one partial aggregate per
    bucket. It must be non-decreasing in position order. Keys with a null `stretch` are not split.
    """

    rows: DataFrame
    key: str
    position: str
    stretch: Column | None = None

    @classmethod
    def of_events(
        cls,
        events: DataFrame,
        key: str,
        time_col: str,
        order_by: Sequence[Column | str],
        *,
        drawn_from: DataFrame | None = None,
    ) -> "Timeline":
        """Keep the first event per key and time according to `order_by`, and bucket hot keys.

        Hot keys are detected as in `lookup`. If there are none, all later steps reuse one shuffle.
        """
        is_hot = find_hot_keys(events if drawn_from is None else drawn_from, [key])
        if is_hot is None:
            return cls(
                first_per_key(events.repartition(key), [key, time_col], order_by),
                key,
                time_col,
            )
        # Bucket by sorted row position to get even buckets even when events cluster in time.
        bucket_id = F.floor(
            F.monotonically_increasing_id() / hot_key_threshold(events.sparkSession)
        )
        sorted_df = first_per_key(events, [key, time_col], order_by).orderBy(
            key, time_col
        )
        bucketed_df = materialize(sorted_df.withColumn("_piece", bucket_id))
        return cls(bucketed_df, key, time_col, F.when(is_hot, F.col("_piece")))

    def where(self, condition: Column) -> "Timeline":
        """Filter the timeline so that later steps only see rows matching the condition."""
        return replace(self, rows=self.rows.where(condition))

    def look_back(self, output_col: str, agg: MergeableAggregate) -> "Timeline":
        """Add `output_col` with the aggregate over the preceding rows of the same key."""
        return replace(self, rows=self._scan(output_col, agg, F.asc))

    def look_ahead(self, output_col: str, agg: MergeableAggregate) -> "Timeline":
        """Add `output_col` with the aggregate over the following rows of the same key."""
        return replace(self, rows=self._scan(output_col, agg, F.desc))

    def _scan(
        self,
        output_col: str,
        agg: MergeableAggregate,
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def running_agg(
            value: Column, partition_cols: list[str], order_col: str
        ) -> Column:
            window = window_by_key(*partition_cols).orderBy(direction(order_col))
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            return agg.aggregate(value).over(frame)

        if self.stretch is None:
            running_value = running_agg(agg.value, [self.key], self.position)
            return self.rows.withColumn(
                output_col, agg.combine(running_value, F.lit(None))
            )

        bucket_key = [self.key, "_stretch"]
        bucketed_df = self.rows.withColumn("_stretch", self.stretch)
        prefix_aggs = (
            bucketed_df.where(F.col("_stretch").isNotNull())
            .groupBy(*bucket_key)
            .agg(agg.aggregate(agg.value).alias("_carried"))
            .withColumn(
                "_carried", running_agg(F.col("_carried"), [self.key], "_stretch")
            )
        )
        return (
            bucketed_df.withColumn(
                output_col, running_agg(agg.value, bucket_key, self.position)
            )
            .join(prefix_aggs, bucket_key, "left")
            .withColumn(output_col, agg.combine(F.col(output_col), F.col("_carried")))
            .drop("_stretch", "_carried")
        )


def join_as_of(
    df: DataFrame,
    states_df: DataFrame,
    key: str,
    date_col: str,
    effective_date_col: str,
    state_col: str,
    *,
    daily: bool = False,
) -> DataFrame:
    """As-of join each row to its key's maximum `state_col` with `effective_date_col <= date_col`.

    Both sides are reduced to one row per key and date, so the number of dates bounds the window
    size even for skewed keys, and rows never fan out across all states of their key. `df` is read
    more than once and should be materialized.

    Args:
        daily: Whether `df` already has one row per key and date. If so, it is read once and
            windowed directly instead of being joined back, and the result is partitioned by key.
    """
    state_history = states_df.select(
        key, F.col(effective_date_col).alias(date_col), state_col
    )
    if daily:
        state_history = state_history.groupBy(key, date_col).agg(
            F.max(state_col).alias(state_col)
        )
        running_max = F.max(state_col).over(Window.partitionBy(key).orderBy(date_col))
        return (
            df.withColumn("_asked", F.lit(True))
            .unionByName(state_history, allowMissingColumns=True)
            .withColumn(
                state_col, F.when(F.isnotnull(key) & F.isnotnull(date_col), running_max)
            )
            .where("_asked")
            .drop("_asked")
        )
    lookup_keys = df.select(key, date_col, F.lit(True).alias("_asked"))
    as_of_states = (
        lookup_keys.unionByName(state_history, allowMissingColumns=True)
        .groupBy(key, date_col)
        .agg(F.max("_asked").alias("_asked"), F.max(state_col).alias(state_col))
        .withColumn(
            state_col, F.max(state_col).over(window_by_key(key).orderBy(date_col))
        )
        .where("_asked")
        .drop("_asked")
    )
    return lookup(df, as_of_states, [key, date_col], "left")
