"""Register warehouse tables in the Spark SQL catalog, with one database per layer."""

import re
from collections.abc import Iterator
from functools import partial

from milepost.concurrency import run_concurrently
from milepost.storage import tables
from milepost.storage.declaration import Layer, Table
from milepost.storage.warehouse import Snapshot


def database_name(layer: Layer, prefix: str = "") -> str:
    """Return a layer's database name. A prefix like `dev_` lets environments share a metastore."""
    return f"{prefix.strip()}{layer}".lower()


def register_tables(snapshot: Snapshot, prefix: str = "") -> list[str]:
    """Create any missing layer databases and register a view for each table in the snapshot.

    Views are pinned to this snapshot, so call this again after a job publishes a new one.
    Returns the qualified view names.
    """
    for layer in Layer:
        location = f"{snapshot.root}/{layer.lower()}"
        snapshot.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database_name(layer, prefix))} "
            f"LOCATION {_quote_literal(location)}"
        )

    def register_view(table: Table) -> str:
        database = database_name(table.layer, prefix)
        query = " UNION ALL ".join(_select_statements(snapshot, table))
        snapshot.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{table.name} AS {query}"
        )
        return f"{database}.{table.name}"

    existing_tables = filter(snapshot.holds, tables.BY_NAME.values())
    return run_concurrently(
        snapshot.spark, *(partial(register_view, table) for table in existing_tables)
    )


def _select_statements(snapshot: Snapshot, table: Table) -> Iterator[str]:
    """Yield a SELECT for each external path, and one for the files under the table directory."""
    table_dir = f"{snapshot.root}/{table.folder}/"
    managed_paths = [
        path for path in snapshot.paths(table) if path.startswith(table_dir)
    ]
    for path in snapshot.paths(table):
        if not path.startswith(table_dir):
            source_cols = snapshot.spark.read.parquet(path).columns
            yield f"SELECT {_typed_columns(table, source_cols)} FROM parquet.{_quote_identifier(path)}"

    if not snapshot.scan(table.part_of or table, managed_paths).inputFiles():
        yield f"SELECT {_typed_columns(table, [])} WHERE false"
        return
    subpaths = ",".join(
        re.sub("([,}])", r"\\\1", path.removeprefix(table_dir))
        for path in managed_paths
    )
    path_glob = table_dir + "{" + subpaths + "}"
    condition = (
        f"{table.part_of.partition_by[0]} = '{table.name}'" if table.part_of else "true"
    )
    yield (
        f"SELECT {_typed_columns(table, table.schema.names)} "
        f"FROM parquet.{_quote_identifier(path_glob)} WITH (basePath {_quote_literal(table_dir)}) WHERE {condition}"
    )


def _typed_columns(table: Table, source_cols: list[str]) -> str:
    return ", ".join(
        f"CAST({field.name if field.name in source_cols else 'NULL'} "
        f"AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table.schema
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
