"""Helpers for comparing query results against their SQL definitions run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb


def connect_duckdb(folder):
    """Open an in-memory DuckDB connection with a view named after each exported table."""
    connection = duckdb.connect()
    for table_path in folder.glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def assert_same_rows(result, sql, folder):
    """Assert that an Arrow table has the same columns and rows as the SQL result, in any order."""
    with connect_duckdb(folder) as connection:
        connection.execute(f"CREATE TABLE expected AS {sql}")
        connection.register("result", result)
        assert sorted(result.column_names) == sorted(
            connection.table("expected").columns
        )
        columns = ", ".join(
            f"round({field.name}, 9)" if field.type == "double" else f'"{field.name}"'
            for field in result.schema
        )
        unexpected, missing = (
            connection.sql(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            ).fetchall()
            for left, right in (("result", "expected"), ("expected", "result"))
        )
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}\nmissing: {missing[:5]}"


@contextmanager
def started(spark, queries, folder):
    """Run queries concurrently and yield a dict of Arrow table futures keyed by query name."""

    def run_query(query):
        return query(spark, str(folder)).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run_query, query) for name, query in queries.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def selected_names(request):
    """Return the `name` parameter of each selected test in the requesting module."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    return [
        item.callspec.params["name"]
        for item in module_items
        if "name" in item.fixturenames
    ]
