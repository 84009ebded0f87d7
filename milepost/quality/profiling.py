"""Data profiling for the raw tables: duplicate keys, unknown codes and column statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost import codes
from milepost.functions.measures import SKETCH_PRECISION, ingestion_span
from milepost.functions.text import normalize_code, normalize_label
from milepost.operators.frames import union_all
from milepost.operators.sieve import Sieve
from milepost.operators.skew import find_hot_keys
from milepost.storage import tables

_MEMBERS = tables.RAW_MEMBER_FEED.name
_REDEMPTIONS = tables.RAW_REDEMPTION_FEED.name


def find_duplicate_keys(
    raw_members: DataFrame, raw_redemptions: DataFrame
) -> DataFrame:
    """Find duplicate ids. A `version_count` above one means that the duplicates conflict.

    Unique ids are filtered out by hash first, so their rows are not shuffled.
    """

    def find_duplicates(
        df: DataFrame, table: str, key: str, fields: tuple[str, ...]
    ) -> DataFrame:
        keyed = df.where(F.isnotnull(key))
        candidates, _ = Sieve.of_repeated(keyed, [key]).split(keyed, [key])
        is_hot = find_hot_keys(keyed, [key])
        if is_hot is None:
            counts = _count_duplicates_by_sorting(candidates, key, fields)
        else:
            counts = _count_duplicates_by_sorting(
                candidates.where(~is_hot), key, fields
            ).unionByName(
                _count_hot_key_duplicates(candidates.where(is_hot), key, fields)
            )
        return counts.where(F.col("row_count") > 1).select(
            F.lit(table).alias("table_name"), "*"
        )

    return union_all(
        [
            find_duplicates(
                raw_members, _MEMBERS, "member_id", tables.MEMBER_FEED_FIELDS
            ),
            find_duplicates(
                raw_redemptions, _REDEMPTIONS, "txn_id", tables.REDEMPTION_FEED_FIELDS
            ),
        ]
    )


def unknown_codes(raw_members: DataFrame, raw_redemptions: DataFrame) -> DataFrame:
    """List unknown tier, activity and status codes with their counts and ingestion time range."""

    def find_unknown(
        df: DataFrame, table: str, column: str, allowed: tuple[str, ...]
    ) -> DataFrame:
        return df.where(~normalize_code(column).isin(*allowed)).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            normalize_code(column).alias("bad_value"),
            "source_file_name",
            "ingestion_timestamp",
        )

    violations = union_all(
        [
            find_unknown(raw_members, _MEMBERS, "tier_code", codes.TIER_CODES),
            find_unknown(raw_members, _MEMBERS, "is_active", codes.ACTIVITY_FLAGS),
            find_unknown(raw_redemptions, _REDEMPTIONS, "status", codes.STATUSES),
        ]
    )
    return violations.groupBy("table_name", "column_name", "bad_value").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source_file_name").alias("file_count"),
        *ingestion_span(),
    )


def country_coverage(raw_members: DataFrame, mapping: DataFrame) -> DataFrame:
    """Classify the country spellings in the feed and the mapping as mapped, unmapped or unused."""
    feed_counts = raw_members.groupBy(normalize_label("country").alias("spelling")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.nullif(F.trim("member_id"), F.lit(""))).alias(
            "member_count"
        ),
    )
    coverage = (
        F.when(F.col("row_count").isNull(), "UNUSED")
        .when(F.col("standard_country_code").isNull(), "UNMAPPED")
        .otherwise("MAPPED")
    )
    country_lookup = mapping.withColumnRenamed("raw_country_code", "spelling")
    return (
        country_lookup.join(feed_counts, "spelling", "full")
        .select(
            *country_lookup.columns,
            coverage.alias("coverage"),
            "row_count",
            "member_count",
        )
        .fillna(0)
    )


def column_profile(raw_members: DataFrame, raw_redemptions: DataFrame) -> DataFrame:
    """Compute null, blank and approximate distinct counts for each feed column in one pass."""

    def profile_table(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
        # Hash the values first: the HLL sketch ignores empty strings, which must be counted here.
        statistics = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(column)).alias("null_count"),
                F.count_if(F.trim(column) == "").alias("blank_count"),
                F.max(F.length(column)).alias("max_length"),
                F.hll_sketch_estimate(
                    F.hll_sketch_agg(
                        F.when(F.isnotnull(column), F.xxhash64(column)),
                        SKETCH_PRECISION,
                    )
                ).alias("approx_distinct"),
            )
            for column in columns
        ]
        return df.agg(F.array(*statistics).alias("columns")).select(F.inline("columns"))

    return union_all(
        [
            profile_table(raw_members, _MEMBERS, tables.MEMBER_FEED_FIELDS),
            profile_table(raw_redemptions, _REDEMPTIONS, tables.REDEMPTION_FEED_FIELDS),
        ]
    )


def _count_duplicates_by_sorting(
    df: DataFrame, key: str, fields: tuple[str, ...]
) -> DataFrame:
    """Count each key's rows, files and versions in a single task, shuffling each row once."""
    key_window = Window.partitionBy(key)
    source_file = F.col("source_file_name")
    file_rank = F.dense_rank().over(key_window.orderBy(source_file.asc_nulls_last()))
    return (
        df.withColumn("_version", F.dense_rank().over(key_window.orderBy(*fields)))
        .withColumn("_file", F.when(source_file.isNotNull(), file_rank).otherwise(0))
        .groupBy(F.col(key).alias("key_value"))
        .agg(
            F.count("*").alias("row_count"),
            F.max("_file").cast("long").alias("file_count"),
            F.max("_version").cast("long").alias("version_count"),
            *ingestion_span(),
        )
    )


def _count_hot_key_duplicates(
    df: DataFrame, key: str, fields: tuple[str, ...]
) -> DataFrame:
    """Count rows, files and versions for hot keys that are too large for a single task.

    The two distinct aggregations expand each input row into three.
    """
    return df.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source_file_name").alias("file_count"),
        F.count_distinct(F.struct(*fields)).alias("version_count"),
        *ingestion_span(),
    )
