"""Query entry points that build each table from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from milepost.inputs import DEFAULT_RUN_SETTINGS, Inputs, read_declared_columns
from milepost.settings import RunSettings
from milepost.storage import tables


def parse_member_rows(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Parse and standardise every landed member record, valid or not, as of the run date."""
    return Inputs(spark, folder, settings).assessed_members.select(
        tables.STG_MEMBERS.columns
    )


def type_redemption_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and standardise every flattened redemption record, valid or not."""
    return Inputs(spark, folder).assessed_redemptions.select(
        tables.STG_REDEMPTIONS.columns
    )


def stage_members(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the member staging table: the latest valid record for each member."""
    return Inputs(spark, folder, settings).rebuilt(tables.STG_MEMBERS)


def stage_redemptions(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the redemption staging table: the latest valid version matching a staged member."""
    return Inputs(spark, folder, settings).rebuilt(tables.STG_REDEMPTIONS)


def quarantine_members(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the dead-letter table of member records that fail validation."""
    return Inputs(spark, folder, settings).rebuilt(tables.QUARANTINE_MEMBERS)


def quarantine_redemptions(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the dead-letter table of redemption records that fail validation."""
    return Inputs(spark, folder, settings).rebuilt(tables.QUARANTINE_REDEMPTIONS)


def orphan_redemptions(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the table of valid redemptions whose member is quarantined or unknown."""
    return Inputs(spark, folder, settings).rebuilt(tables.ORPHAN_REDEMPTIONS)


def route_members_by_country(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the five country tables and return their rows, tagged with the table name."""
    return Inputs(spark, folder, settings).rebuilt(tables.COUNTRY_MEMBERS)


def member_redemption_fact(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the fact table: staged redemptions joined to member profiles."""
    return Inputs(spark, folder, settings).rebuilt(tables.REDEMPTION_FACT)


def country_redemption_summary(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Build the summary of redemptions by country, partner, partner type and status."""
    return Inputs(spark, folder, settings).rebuilt(tables.COUNTRY_SUMMARY)
