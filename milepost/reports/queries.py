"""Reporting queries over a folder of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milepost.inputs import DEFAULT_RUN_SETTINGS, Inputs, read_declared_columns
from milepost.reports import estimates, history, members, redemptions
from milepost.reports.publishing import publish_reports
from milepost.settings import RunSettings
from milepost.storage import tables
from milepost.storage.declaration import Table


def member_profile_history(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the SCD Type 2 history of each member's country, tier and activity flag."""
    return _publish_and_read(Inputs(spark, folder, settings), tables.MEMBER_HISTORY)


def member_country_and_tier_moves(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Count country and tier transitions per month."""
    return history.profile_transitions(Inputs(spark, folder, settings).assessed_members)


def redemptions_with_profile_at_txn(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Join each clean redemption to the member's country and tier as of the transaction date."""
    inputs = Inputs(spark, folder, settings)
    fact = inputs.read(tables.REDEMPTION_FACT)
    return history.profiles_at_transaction(fact, inputs.assessed_members)


def backfill_month_end_members(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Backfill the member base for every past month end, with one partition per month."""
    inputs = Inputs(spark, folder, settings)
    warehouse = inputs.sandbox()
    with warehouse.transaction() as tx:
        history.backfill_month_ends(tx, inputs.assessed_members)
    return read_declared_columns(warehouse, tables.MONTH_END_MEMBERS)


def redemption_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transaction status transitions in late-arriving updates."""
    return history.status_transitions(Inputs(spark, folder).assessed_redemptions)


def month_end_restatements(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Report how late-arriving data has changed each month's completed miles since month end."""
    inputs = Inputs(spark, folder, settings)
    return history.restatements(inputs.assessed_redemptions, inputs.member_ids)


def member_base_profile(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Profile the current members by country and tier."""
    clean_members = Inputs(spark, folder, settings).read(tables.STG_MEMBERS)
    return members.base_profile(clean_members, settings.run_date)


def members_in_several_countries(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Find members with valid records in more than one country."""
    return members.multi_country_members(
        Inputs(spark, folder, settings).assessed_members
    )


def member_redemption_profile(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the member mart: miles by status, recency and top partner."""
    return _publish_and_read(
        Inputs(spark, folder, settings), tables.MEMBER_REDEMPTION_PROFILE
    )


def link_duplicate_accounts(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Group the member accounts that belong to the same person."""
    return members.linked_accounts(Inputs(spark, folder, settings).assessed_members)


def fact_date_country_slice(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    country: str = "IND",
    first: date = date(2024, 7, 1),
    last: date = date(2024, 9, 30),
) -> DataFrame:
    """Read one country and date range from the fact table, building it in full first if missing."""
    inputs = Inputs(spark, folder, settings)
    fact_table = tables.REDEMPTION_FACT
    source = (
        inputs.stored if inputs.stored.holds(fact_table) else inputs.build(fact_table)
    )
    return redemptions.country_slice(source.read(fact_table), country, first, last)


def pending_redemption_aging(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build an aging report of pending redemptions by partner."""
    clean_redemptions = Inputs(spark, folder, settings).read(tables.STG_REDEMPTIONS)
    return redemptions.pending_aging(clean_redemptions, settings.run_date)


def redemption_demographic_cube(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Report completed redemptions by member demographics, with every subtotal."""
    return redemptions.demographic_cube(_read_fact(spark, folder, settings))


def monthly_partner_trend(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Track partners' completed miles with market share, growth and year-to-date totals."""
    return redemptions.partner_trend(_read_fact(spark, folder, settings))


def top_members_by_country(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    places: int = 10,
) -> DataFrame:
    """Find the members with the most completed miles in each country and tier."""
    return redemptions.top_members(_read_fact(spark, folder, settings), places)


def dormant_cash_outs(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Find members who redeem miles without recent flight activity."""
    return redemptions.cash_outs(_read_fact(spark, folder, settings))


def enrollment_cohort_activity(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Report redemption activity by enrollment cohort and membership year."""
    inputs = Inputs(spark, folder, settings)
    return redemptions.cohort_activity(
        inputs.read(tables.REDEMPTION_FACT), inputs.profiles
    )


def approx_summary_members(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Write monthly HLL sketches and merge them to estimate distinct members per rollup level."""
    sketches = _publish_and_read(
        Inputs(spark, folder, settings), tables.MONTHLY_MEMBER_SKETCHES
    )
    return estimates.estimate_distinct_members(sketches)


def approx_miles_percentiles(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Estimate percentiles of miles per redemption."""
    return estimates.estimate_miles_percentiles(_read_fact(spark, folder, settings))


def approx_hot_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find the member ids that are hot keys in the redemption feed."""
    return estimates.find_hot_members(
        Inputs(spark, folder).read(tables.RAW_REDEMPTION_FEED)
    )


def _read_fact(spark: SparkSession, folder: str, settings: RunSettings) -> DataFrame:
    return Inputs(spark, folder, settings).read(tables.REDEMPTION_FACT)


def _publish_and_read(inputs: Inputs, table: Table) -> DataFrame:
    warehouse = inputs.sandbox()
    with warehouse.transaction() as tx:
        publish_reports(tx, inputs, [table])
    return read_declared_columns(warehouse, table)
