"""Row count reconciliation of the landing tables against pipeline outcomes and the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.frames import union_all
from milepost.operators.ranking import add_global_row_number
from milepost.plans import members, redemptions
from milepost.storage import tables
from milepost.storage.scratch import materialize


def landing_counts(raw_members: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the rows of both landing tables."""
    landing_tables = {
        tables.RAW_MEMBER_FEED: raw_members,
        tables.REDEMPTION_DOCUMENTS: documents,
    }
    return union_all(
        df.agg(
            F.lit(table.name.upper()).alias("table_name"),
            F.count("*").alias("record_count"),
        )
        for table, df in landing_tables.items()
    )


def load_history(audit_log: DataFrame) -> DataFrame:
    """Return the audit log newest first, with a `list_position` row number."""
    numbered = add_global_row_number(
        audit_log, [F.desc("load_timestamp"), F.desc("log_id")], "list_position"
    )
    return numbered.select("list_position", *audit_log.columns).orderBy("list_position")


def reconcile_log_counts(
    audit_log: DataFrame, raw_members: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compare audit log and landing table row counts for each source file."""
    landing_tables = {
        tables.RAW_MEMBER_FEED.qualified_name: raw_members,
        tables.REDEMPTION_DOCUMENTS.qualified_name: documents,
    }
    file_keys = ["target_table", "source_file_name"]
    logged_counts = (
        audit_log.where(F.col("target_table").isin(*landing_tables))
        .groupBy(*file_keys)
        .agg(
            F.count("*").alias("log_entries"), F.sum("rows_loaded").alias("rows_logged")
        )
    )
    actual_counts = (
        union_all(
            df.withColumn("target_table", F.lit(target)).select(
                *file_keys, "ingestion_timestamp"
            )
            for target, df in landing_tables.items()
        )
        .groupBy(*file_keys)
        .agg(
            F.count_distinct("ingestion_timestamp").alias("loads_landed"),
            F.count("*").alias("rows_landed"),
        )
    )
    count_diff = F.col("rows_landed") - F.col("rows_logged")
    status = (
        F.when(F.col("log_entries") == 0, "NOT_LOGGED")
        .when(count_diff == 0, "MATCH")
        .when(count_diff < 0, "ROWS_MISSING")
        .otherwise("ROWS_EXTRA")
    )
    return (
        logged_counts.join(actual_counts, file_keys, "full")
        .fillna(0)
        .withColumn("verdict", status)
    )


def member_row_outcomes(assessed: DataFrame) -> DataFrame:
    """Count the rejected, current and superseded member rows in each load."""
    load_keys = ["source_file_name", "ingestion_timestamp"]
    all_records = assessed.select(*load_keys, "is_valid")
    latest = members.current_members(assessed).select(
        *load_keys, F.lit(True).alias("is_current")
    )
    current_count = F.count("is_current")
    return (
        union_all([all_records, latest])
        .groupBy(*load_keys)
        .agg(
            F.count("is_valid").alias("landed_rows"),
            F.count_if(~F.col("is_valid")).alias("rejected_rows"),
            current_count.alias("current_rows"),
            (F.count_if("is_valid") - current_count).alias("superseded_rows"),
        )
    )


def redemption_row_outcomes(assessed: DataFrame, clean_members: DataFrame) -> DataFrame:
    """Total each file's redemption rows and miles as rejected, orphan, clean or superseded.

    All accepted rows are first counted as superseded, then signed adjustments move the latest
    versions to clean. Ranking every row would shuffle all versions of a transaction to one task.
    """
    typed = assessed.select(*tables.STG_REDEMPTIONS.columns, "is_valid")
    outcome = (
        F.when(~F.col("is_valid"), "REJECTED")
        .when(~F.col("has_clean_member"), "ORPHAN")
        .otherwise("SUPERSEDED")
    )
    flagged = redemptions.with_clean_member_flag(typed, clean_members)
    classified = materialize(flagged.withColumn("fate", outcome))
    latest = redemptions.latest_versions(
        classified.where(F.col("fate") == "SUPERSEDED")
    )
    columns = ["source_file_name", "miles_redeemed"]
    adjustments = latest.selectExpr(
        *columns, "stack(2, 'SUPERSEDED', -1, 'CLEAN', 1) AS (fate, sign)"
    )
    return (
        classified.select(*columns, "fate", F.lit(1).alias("sign"))
        .unionByName(adjustments)
        .groupBy("source_file_name", "fate")
        .agg(
            F.sum("sign").alias("row_count"),
            F.sum(F.col("sign") * F.zeroifnull("miles_redeemed")).alias("miles"),
        )
        .where(F.col("row_count") > 0)
    )
