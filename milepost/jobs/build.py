"""Build warehouse tables from their stored upstream tables."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.concurrency import run_concurrently
from milepost.jobs.flatten import merge_documents
from milepost.operators.frames import create_literal_df, union_all
from milepost.plans.layers import Layers
from milepost.plans.marts import summary_from_monthly_totals
from milepost.plans.redemptions import split_clean_and_held, valid_versions
from milepost.settings import RunSettings
from milepost.sources.mapping import read_mapping_file
from milepost.storage import tables
from milepost.storage.declaration import Layer, Table
from milepost.storage.warehouse import Snapshot, Transaction

BUILT_LAYERS = (Layer.RAW, Layer.STAGING, Layer.QUARANTINE, Layer.MARTS)

# Tables in a stage depend only on earlier stages, so they are written concurrently.
_BUILD_STAGES = (
    (tables.STG_MEMBERS, tables.QUARANTINE_MEMBERS, tables.QUARANTINE_REDEMPTIONS),
    (tables.STG_REDEMPTIONS, tables.COUNTRY_MEMBERS),
    (tables.REDEMPTION_FACT, tables.ORPHAN_REDEMPTIONS),
    (tables.COUNTRY_SUMMARY,),
)
DERIVED_TABLES = tuple(table for stage in _BUILD_STAGES for table in stage)

_MILES_COLUMNS = {
    tables.STG_REDEMPTIONS: "miles_redeemed",
    tables.ORPHAN_REDEMPTIONS: "miles_redeemed",
    tables.REDEMPTION_FACT: "miles_redeemed",
    tables.COUNTRY_SUMMARY: "total_miles_redeemed",
}


def load_mapping(tx: Transaction, csv_path: str) -> None:
    """Overwrite the country mapping table from a CSV file."""
    store_mapping(tx, read_mapping_file(tx.spark, csv_path))


def store_mapping(tx: Transaction, mapping_df: DataFrame) -> None:
    """Overwrite the country mapping, rejecting duplicate keys that would fan out joins."""
    stored_df = tx.replace(tables.COUNTRY_MAPPING, mapping_df)
    duplicate = stored_df.groupBy("raw_country_code").count().where("count > 1").first()
    if duplicate:
        raise ValueError(
            f"The country mapping lists {duplicate.raw_country_code!r} more than once."
        )


def build_tables(
    tx: Transaction, settings: RunSettings, targets: Collection[Table]
) -> None:
    """Rebuild the target tables in dependency order. Other tables are read from storage.

    Held redemptions and monthly totals are also written when their source tables exist, so that
    an incremental run can continue from this build without rescanning the full history.
    """
    layers = Layers(tx, settings)

    def write_tables(*outputs: tuple[Table, DataFrame]) -> None:
        writes = (partial(tx.replace, *output, gathered=True) for output in outputs)
        run_concurrently(tx.spark, *writes)

    def rebuild_table(table: Table) -> None:
        if table == tables.STG_REDEMPTIONS and tx.holds(tables.STG_MEMBERS):
            assessed_df = layers.assessed_redemptions
            clean_df, held_df = split_clean_and_held(
                valid_versions(assessed_df), layers.member_ids, assessed_df
            )
            write_tables(
                (table, table.gather(clean_df, spared=table.full_months(clean_df))),
                (tables.HELD_REDEMPTIONS, tables.HELD_REDEMPTIONS.gather(held_df)),
            )
        elif table == tables.COUNTRY_SUMMARY and tx.holds(tables.REDEMPTION_FACT):
            monthly_df = tx.replace(
                tables.MONTHLY_TOTALS, layers.derive(tables.MONTHLY_TOTALS)
            )
            tx.replace(
                table,
                summary_from_monthly_totals(
                    monthly_df, tx.read(tables.REDEMPTION_FACT)
                ),
            )
        elif table == tables.REDEMPTION_FACT:
            tx.replace(table, layers.fact(gathered=True), gathered=True)
        elif table == tables.COUNTRY_MEMBERS and tx.was_written_as(tables.STG_MEMBERS):
            # Clean members are already clustered by day; routing only splits them into partitions.
            tx.replace(table, layers.derive(table), gathered=True)
        else:
            tx.replace(table, layers.derive(table))
        if table in tables.TABLE_DEPENDENCIES:
            tx.note_current(table)

    for stage in _BUILD_STAGES:
        run_concurrently(
            tx.spark,
            *(partial(rebuild_table, table) for table in stage if table in targets),
        )


def build_layers(
    tx: Transaction, settings: RunSettings, layers: Collection[Layer] = BUILT_LAYERS
) -> None:
    """Build the given layers: merge new documents into the raw layer and rebuild the others."""
    if Layer.RAW in layers:
        merge_documents(tx)
    build_tables(
        tx, settings, [table for table in DERIVED_TABLES if table.layer in layers]
    )


def compute_table_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count and, where applicable, total miles for each table in a full build.

    The miles total is null if it overflows 64 bits or includes a subtotal that overflowed.
    """
    built_tables = (tables.RAW_REDEMPTION_FEED, tables.COUNTRY_MAPPING, *DERIVED_TABLES)
    tables_to_count = [
        table
        for table in (*built_tables, *tables.COUNTRY_TABLES.values())
        if table != tables.COUNTRY_MEMBERS and snapshot.holds(table)
    ]
    zero_totals_df = create_literal_df(
        snapshot.spark,
        [
            (t.layer.value, t.name, 0, 0 if t in _MILES_COLUMNS else None)
            for t in tables_to_count
        ],
        "layer string, table_name string, row_count long, total_miles long",
    )
    table_dfs = [
        snapshot.read(table)
        .selectExpr(
            f"'{table.layer}'",
            f"'{table.name}'",
            "1",
            _MILES_COLUMNS.get(table, "NULL"),
        )
        .toDF(*zero_totals_df.columns)
        for table in tables_to_count
    ]
    total_miles = F.when(
        F.count("total_miles") == F.count("*"), F.try_sum("total_miles")
    )
    return (
        union_all([zero_totals_df, *table_dfs])
        .groupBy("layer", "table_name")
        .agg(F.sum("row_count").alias("row_count"), total_miles.alias("total_miles"))
    )
