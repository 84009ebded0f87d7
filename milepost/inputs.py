"""Shared inputs for the functions in each package's `queries` module.

A query takes a directory containing either a warehouse or an export with one `<table>.parquet`
per source table. It reads built tables from a warehouse, or derives them from an export. Queries
never modify the input: all writes go to a sandbox in the session's checkpoint directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.jobs.build import build_tables
from milepost.plans.layers import Layers
from milepost.settings import RunSettings
from milepost.storage import tables
from milepost.storage.declaration import Table
from milepost.storage.scratch import scratch_path
from milepost.storage.warehouse import Snapshot, Warehouse

# Queries default to a fixed run date so that their results are reproducible.
DEFAULT_RUN_SETTINGS = RunSettings(run_date=date(2025, 1, 15))
# Cutoff date for splitting history to simulate an incremental job or create a model holdout set.
LAST_QUARTER_START = date(2024, 10, 1)

_BUILD_INPUTS = (
    tables.RAW_MEMBER_FEED,
    tables.RAW_REDEMPTION_FEED,
    tables.COUNTRY_MAPPING,
)


def open_tables(spark: SparkSession, folder: str) -> Snapshot:
    """Open the latest published warehouse snapshot, falling back to reading an export."""
    snapshot = Warehouse(spark, folder).snapshot()
    if snapshot.release:
        return snapshot
    paths = {
        table: f"{snapshot.root}/{table.name}.parquet" for table in tables.SOURCE_TABLES
    }
    return Snapshot.of_files(spark, snapshot.root, paths)


class Inputs(Layers):
    """Provides the tables in a directory and sandbox warehouses for running jobs on them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: RunSettings = DEFAULT_RUN_SETTINGS,
    ):
        super().__init__(open_tables(spark, folder), settings)
        self.spark = spark

    def split(self, table: Table, cutoff: date) -> tuple[DataFrame, DataFrame]:
        """Split a table into rows ingested before the cutoff date and those on or after it."""
        df = self.read(table)
        is_before_cutoff = F.col("ingestion_timestamp") < F.lit(cutoff).cast(
            "timestamp_ntz"
        )
        return df.where(is_before_cutoff), df.where(~is_before_cutoff)

    def sandbox(self, *source_tables: Table) -> Warehouse:
        """Create a scratch warehouse seeded with the given source tables, without copying data."""
        warehouse = Warehouse(self.spark, scratch_path(self.spark))
        with warehouse.transaction() as tx:
            for table in filter(self.stored.holds, source_tables):
                tx.adopt(table, self.stored.paths(table))
        return warehouse

    def build(self, *wanted: Table) -> Warehouse:
        """Build the requested tables from the raw tables in a sandbox."""
        warehouse = self.sandbox(*_BUILD_INPUTS)
        with warehouse.transaction() as tx:
            build_tables(tx, self.settings, wanted)
        return warehouse

    def rebuilt(self, table: Table) -> DataFrame:
        """Build one table in a sandbox and read it back."""
        return read_declared_columns(self.build(table), table)


def read_declared_columns(source: Warehouse | Snapshot, table: Table) -> DataFrame:
    """Read a table's declared columns, excluding the audit timestamp that varies between runs."""
    return source.read(table).select(table.columns)
