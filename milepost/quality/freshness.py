"""Feed freshness monitoring."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.frames import create_literal_df, union_all
from milepost.plans import audit
from milepost.sources.feeds import FEEDS


def feed_freshness(
    audit_log: DataFrame, run_date: date, allowed_days: int = 1
) -> DataFrame:
    """Report each feed's last load time and unresolved load failures from the audit log.

    A feed `is_overdue` if it has never loaded or has no load within `allowed_days` of the run date.
    `longest_gap_days` is the longest interval between consecutive load dates, and
    `files_never_loaded` counts files for which every attempt failed. Loads after the run date are
    ignored, so a past date gives a point-in-time view.
    """
    target_tables = [feed.table.qualified_name for feed in FEEDS]
    is_within_cutoff = F.to_date("load_timestamp") <= F.lit(run_date)
    attempts = audit_log.where(
        F.col("target_table").isin(target_tables) & is_within_cutoff
    )
    succeeded = F.col("status").isin(audit.LOADED, audit.PARTIALLY_LOADED)
    previous_load_date = F.lag("day").over(
        Window.partitionBy("target_table").orderBy("day")
    )
    load_days = (
        attempts.where(succeeded)
        .groupBy("target_table", F.to_date("load_timestamp").alias("day"))
        .agg(F.max("load_timestamp").alias("loaded_at"))
        .withColumn("gap", F.datediff("day", previous_load_date))
    )
    failed_files = (
        attempts.groupBy("target_table", "source_file_name")
        .agg(F.bool_or(succeeded).alias("was_loaded"))
        .where("NOT was_loaded")
    )
    feeds_df = create_literal_df(
        audit_log.sparkSession,
        [(target,) for target in target_tables],
        "target_table string",
    )
    days_since_load = F.datediff(F.lit(run_date), F.max("day"))
    return (
        union_all([feeds_df, load_days, failed_files])
        .groupBy("target_table")
        .agg(
            F.max("loaded_at").alias("last_loaded_at"),
            days_since_load.alias("days_since_load"),
            F.coalesce(days_since_load > allowed_days, F.lit(True)).alias("is_overdue"),
            F.count("day").alias("load_days"),
            F.max("gap").alias("longest_gap_days"),
            F.count("source_file_name").alias("files_never_loaded"),
        )
    )
