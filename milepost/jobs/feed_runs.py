"""Run a single feed end to end, from its inbox to its marts."""

from milepost.jobs.build import DERIVED_TABLES, build_tables
from milepost.jobs.flatten import merge_documents
from milepost.jobs.landing import land_files
from milepost.quality.suite import MEMBER_IN_ONLY_ONE_COUNTRY, enforce
from milepost.settings import RunSettings
from milepost.sources.feeds import MEMBER_FEED, REDEMPTION_FEED
from milepost.sources.inbox import Inbox
from milepost.storage import tables
from milepost.storage.warehouse import Transaction

_MEMBER_TABLES = (tables.STG_MEMBERS, tables.QUARANTINE_MEMBERS, tables.COUNTRY_MEMBERS)
_REDEMPTION_TABLES = tuple(
    table for table in DERIVED_TABLES if table not in _MEMBER_TABLES
)


def run_member_feed(tx: Transaction, inbox: Inbox, settings: RunSettings) -> None:
    """Ingest new member files and rebuild the staging, quarantine and country tables."""
    land_files(tx, MEMBER_FEED, inbox)
    build_tables(tx, settings, _MEMBER_TABLES)
    enforce(tx, MEMBER_IN_ONLY_ONE_COUNTRY)


def run_redemption_feed(tx: Transaction, inbox: Inbox, settings: RunSettings) -> None:
    """Ingest new redemption files and rebuild all downstream tables using the stored members."""
    land_files(tx, REDEMPTION_FEED, inbox)
    merge_documents(tx)
    build_tables(tx, settings, _REDEMPTION_TABLES)
