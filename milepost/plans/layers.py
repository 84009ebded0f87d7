"""Derivation of warehouse tables from their upstream dependencies."""

from functools import cached_property

from pyspark.sql import Column, DataFrame

from milepost.plans import marts, members, redemptions
from milepost.settings import RunSettings
from milepost.storage import tables
from milepost.storage.declaration import Table
from milepost.storage.scratch import materialize_unless_small
from milepost.storage.warehouse import MissingTable, Snapshot


class Layers:
    """A snapshot's tables for a run date. Tables that are not stored are derived on demand.

    Builds and reports therefore share one definition of each table, and both can start from
    whichever tables are already stored.

    Args:
        loads: A predicate on `ingestion_timestamp` or `source_file_name` that filters both feeds.
            It is pushed down to the scan, unlike a filter applied after validation.
    """

    def __init__(
        self, snapshot: Snapshot, settings: RunSettings, loads: Column | str = "true"
    ):
        self.stored = snapshot
        self.settings = settings
        self._loads = loads

    def read(self, table: Table) -> DataFrame:
        """Read a table if it is stored, otherwise derive it from upstream tables."""
        return (
            self.stored.read(table) if self.stored.holds(table) else self.derive(table)
        )

    def derive(self, table: Table) -> DataFrame:
        """Compute a table from upstream tables, whether or not it is stored."""
        match table:
            case tables.STG_MEMBERS:
                return members.current_members(self.assessed_members)
            case tables.QUARANTINE_MEMBERS:
                return members.quarantined_members(self.assessed_members)
            case tables.QUARANTINE_REDEMPTIONS:
                return redemptions.quarantined_redemptions(self.assessed_redemptions)
            case tables.STG_REDEMPTIONS:
                return redemptions.current_redemptions(
                    self.assessed_redemptions, self.member_ids
                )
            case tables.ORPHAN_REDEMPTIONS:
                return self._orphans()
            case tables.COUNTRY_MEMBERS:
                return marts.route_members(self.read(tables.STG_MEMBERS))
            case tables.REDEMPTION_FACT:
                return self.fact()
            case tables.COUNTRY_SUMMARY:
                return marts.country_summary(self.read(tables.REDEMPTION_FACT))
            case tables.MONTHLY_TOTALS:
                return marts.monthly_totals(self.read(tables.REDEMPTION_FACT))
        raise MissingTable(
            f"{table.qualified_name} has not been loaded in {self.stored.root}"
        )

    def fact(self, gathered: bool = False) -> DataFrame:
        """Build the fact table. With `gathered`, it can be written without another shuffle."""
        home_partner = self.settings.home_partner
        if self.stored.holds(tables.STG_REDEMPTIONS):
            clean_df = self.stored.read(tables.STG_REDEMPTIONS)
            return marts.redemption_fact(
                clean_df, self.profiles, home_partner, gathered
            )
        validated_df = self.assessed_redemptions
        return marts.fact_from_feed(validated_df, self.profiles, home_partner, gathered)

    @cached_property
    def assessed_members(self) -> DataFrame:
        """The full member history, parsed and validated."""
        raw_df = self.read(tables.RAW_MEMBER_FEED)
        country_mapping = self.read(tables.COUNTRY_MAPPING)
        return members.validate_members(
            raw_df.where(self._loads), country_mapping, self.settings
        )

    @cached_property
    def assessed_redemptions(self) -> DataFrame:
        """The full flattened redemption table, parsed and validated."""
        raw_df = self.read(tables.RAW_REDEMPTION_FEED).where(self._loads)
        return redemptions.validate_redemptions(raw_df, self.settings.lenient)

    @cached_property
    def member_ids(self) -> DataFrame:
        """The IDs of the clean members."""
        return self._as_dimension(self._clean_ids())

    @cached_property
    def profiles(self) -> DataFrame:
        """The attributes of each clean member that appear in the fact table."""
        return self._as_dimension(marts.member_profiles(self.read(tables.STG_MEMBERS)))

    @cached_property
    def standing(self) -> DataFrame:
        """Each member ID in the feed, flagged as clean or only quarantined."""
        quarantined_df = self.read(tables.QUARANTINE_MEMBERS)
        return materialize_unless_small(
            redemptions.member_clean_status(self._clean_ids(), quarantined_df)
        )

    def _clean_ids(self) -> DataFrame:
        if self.stored.holds(tables.STG_MEMBERS):
            return self.stored.read(tables.STG_MEMBERS).select("member_id")
        # Any valid record makes a member clean, so there is no need to find the latest.
        return (
            members.valid_records(self.assessed_members).select("member_id").distinct()
        )

    def _as_dimension(self, members_df: DataFrame) -> DataFrame:
        return (
            members_df
            if self.stored.holds(tables.STG_MEMBERS)
            else materialize_unless_small(members_df)
        )

    def _orphans(self) -> DataFrame:
        held_table = tables.HELD_REDEMPTIONS
        if not (
            self.stored.holds(held_table)
            and self.stored.is_current(tables.STG_REDEMPTIONS)
        ):
            return redemptions.orphaned_redemptions(
                self.assessed_redemptions, self.standing
            )
        latest_df = redemptions.latest_versions(
            self.read(held_table), "source_file_name"
        )
        return redemptions.with_orphan_reason(latest_df, self.standing)
