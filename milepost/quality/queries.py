"""Data quality and feed monitoring queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.inputs import DEFAULT_RUN_SETTINGS, Inputs
from milepost.jobs.build import DERIVED_TABLES
from milepost.quality import (
    drift,
    failures,
    freshness,
    profiling,
    reconciliation,
    schemas,
)
from milepost.settings import RunSettings
from milepost.storage import tables
from milepost.storage.warehouse import Warehouse

_STAGING_TABLES = (tables.STG_MEMBERS, tables.STG_REDEMPTIONS)
_QUARANTINE_TABLES = (
    tables.QUARANTINE_MEMBERS,
    tables.QUARANTINE_REDEMPTIONS,
    tables.ORPHAN_REDEMPTIONS,
)
_MART_TABLES = (tables.COUNTRY_MEMBERS, tables.REDEMPTION_FACT, tables.COUNTRY_SUMMARY)
_OUTCOME_COLUMNS = ("rows_checked", "failures", "passed")


def check_declared_schemas(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the staging and fact tables and list violations of their declared schemas."""
    warehouse = Inputs(spark, folder, settings).build(*schemas.CHECKED_TABLES)
    return schemas.find_schema_violations(warehouse.snapshot())


def verify_landing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of both landing tables."""
    return reconciliation.landing_counts(*_read_landing_tables(Inputs(spark, folder)))


def list_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """List all audit log entries, newest first."""
    return reconciliation.load_history(
        Inputs(spark, folder).read(tables.INGESTION_LOGS)
    )


def feed_freshness(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    allowed_days: int = 1,
) -> DataFrame:
    """Report each feed's last load time, overdue status and number of files that keep failing."""
    audit_log = Inputs(spark, folder).read(tables.INGESTION_LOGS)
    return freshness.feed_freshness(audit_log, settings.run_date, allowed_days)


def reconcile_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile audit log row counts with the landing tables."""
    inputs = Inputs(spark, folder)
    audit_log = inputs.read(tables.INGESTION_LOGS)
    return reconciliation.reconcile_log_counts(audit_log, *_read_landing_tables(inputs))


def reconcile_member_rows(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Count raw member rows by outcome for each load."""
    return reconciliation.member_row_outcomes(
        Inputs(spark, folder, settings).assessed_members
    )


def reconcile_redemption_rows(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Aggregate flattened redemption rows and miles by source file and outcome."""
    inputs = Inputs(spark, folder, settings)
    return reconciliation.redemption_row_outcomes(
        inputs.assessed_redemptions, inputs.member_ids
    )


def duplicate_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List the member and transaction ids that the raw tables hold more than once."""
    return profiling.find_duplicate_keys(*_read_raw_records(Inputs(spark, folder)))


def accepted_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List feed codes that are not among the accepted values."""
    return profiling.unknown_codes(*_read_raw_records(Inputs(spark, folder)))


def country_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which country spellings are mapped, unmapped or unused."""
    inputs = Inputs(spark, folder)
    mapping = inputs.read(tables.COUNTRY_MAPPING)
    return profiling.country_coverage(inputs.read(tables.RAW_MEMBER_FEED), mapping)


def approx_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every feed column of the raw tables."""
    return profiling.column_profile(*_read_raw_records(Inputs(spark, folder)))


def member_file_layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the record layouts in member files awaiting ingestion."""
    return drift.member_line_shapes(
        Inputs(spark, folder).read(tables.MEMBER_FEED_LINES)
    )


def document_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the keys and JSON types in the raw redemption documents."""
    return drift.document_keys(Inputs(spark, folder).read(tables.REDEMPTION_DOCUMENTS))


def reloaded_line_changes(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """List the member lines changed, added or removed by a file reload."""
    return drift.changed_reloaded_lines(
        Inputs(spark, folder, settings).assessed_members
    )


def rule_failure_trend(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Report validation failures per rule, feed and day."""
    inputs = Inputs(spark, folder, settings)
    return failures.daily_rule_failures(
        inputs.assessed_members, inputs.assessed_redemptions
    )


def rows_lost_to_null_codes(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Count the rows that would be silently dropped if null codes were not flagged."""
    inputs = Inputs(spark, folder, settings)
    return failures.lenient_mode_losses(
        inputs.assessed_members, inputs.assessed_redemptions
    )


def partner_feed_scorecard(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build a monthly data quality scorecard for each partner's feed."""
    inputs = Inputs(spark, folder, settings)
    return failures.partner_scorecard(inputs.assessed_redemptions, inputs.member_ids)


def quarantine_recovery(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Report whether and when each quarantined member was corrected."""
    return failures.member_recovery(Inputs(spark, folder, settings).assessed_members)


def orphan_backlog(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """List missing members for data stewards, ranked by orphan redemption miles, highest first."""
    inputs = Inputs(spark, folder, settings)
    orphans = inputs.read(tables.ORPHAN_REDEMPTIONS)
    return failures.missing_member_backlog(
        orphans, inputs.read(tables.QUARANTINE_MEMBERS)
    )


def _read_landing_tables(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.read(tables.RAW_MEMBER_FEED), inputs.read(tables.REDEMPTION_DOCUMENTS)


def _read_raw_records(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.read(tables.RAW_MEMBER_FEED), inputs.read(tables.RAW_REDEMPTION_FEED)
