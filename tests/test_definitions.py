"""Tests that each query with a SQL definition returns the same rows as that SQL run in DuckDB."""

import pytest

from milepost.definitions import get_definition_names, resolve_definition
from milepost.registry import QUERIES
from tests.support.awkward import EdgeCaseRecordGenerator
from tests.support.plans import LARGE_DATA_CONF, configured
from tests.support.sql import assert_same_rows, selected_names, started


@pytest.fixture(scope="module", params=["sample", "awkward"])
def export(request, spark, samples, tmp_path_factory):
    """The sample export with the usual plans, then an awkward one with the large-data plans."""
    if request.param == "sample":
        export_dir, options = samples / "sf0.01", {}
    else:
        export_dir = tmp_path_factory.mktemp("awkward")
        options = LARGE_DATA_CONF
        EdgeCaseRecordGenerator().write_export(export_dir)
    queries = {name: QUERIES[name] for name in selected_names(request)}
    with configured(spark, options), started(spark, queries, export_dir) as futures:
        yield export_dir, futures


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in get_definition_names()]
)
def test_query_matches_sql_definition(export, name):
    export_dir, futures = export
    assert_same_rows(futures[name].result(), resolve_definition(name), export_dir)


def test_only_approximate_and_ml_queries_lack_sql_definition():
    undefined = {
        name: query
        for name, query in QUERIES.items()
        if name not in get_definition_names()
    }
    for name, query in undefined.items():
        assert (
            name.startswith("approx_")
            or query.__module__ == "milepost.learning.queries"
        )
