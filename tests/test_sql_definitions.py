"""Every query whose result can be stated in SQL must agree with that statement."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import getmembers, isfunction

import pytest

from habitscope.plans.retention import log_queries, model_queries
from habitscope.plans.retention import feature_queries as viewer_queries
from habitscope.plans.travel import feature_queries as traveller_queries
from habitscope.plans.travel import queries as travel_queries
from habitscope.sources import queries as source_queries
from habitscope.sql_definitions import list_sql_definitions, load_sql_definition
from habitscope.streaming import queries as streaming_queries
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.compare import assert_same_table, run_sql
from tests.frames import as_if_large


def find_queries_with_sql(*modules) -> list:
    return [
        query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and name in list_sql_definitions()
    ]


FEATURE_QUERIES = find_queries_with_sql(viewer_queries, traveller_queries)
FEATURE_TABLE_QUERIES = [
    viewer_queries.retention_features,
    traveller_queries.propensity_features,
]
EXTRA_FEATURE_QUERIES = [
    traveller_queries.dwell_quartiles,
    traveller_queries.transition_counts,
]
OTHER_QUERIES = find_queries_with_sql(
    source_queries, log_queries, model_queries, travel_queries, streaming_queries
)
SAMPLE_QUERIES = [*FEATURE_QUERIES, *OTHER_QUERIES]
EDGE_CASE_QUERIES = [*FEATURE_TABLE_QUERIES, *EXTRA_FEATURE_QUERIES, *OTHER_QUERIES]


def run_queries_concurrently(spark, queries, data_dir: str) -> dict[Callable, Future]:
    """Each query's result and its statement's. Tiny jobs one at a time would leave cores idle."""

    def both_results(query):
        return query(spark, data_dir).toArrow(), run_sql(
            load_sql_definition(query.__name__), data_dir
        )

    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(both_results, query) for query in queries}


@pytest.fixture(scope="module")
def sample_results(spark, small_tables):
    return run_queries_concurrently(spark, SAMPLE_QUERIES, small_tables)


@pytest.fixture(scope="module")
def awkward_results(spark, tmp_path_factory):
    tables = write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )
    with as_if_large(spark):
        return run_queries_concurrently(spark, EDGE_CASE_QUERIES, tables)


def assert_results_match(results: Future) -> None:
    actual, expected = results.result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)


def test_an_unknown_definition_is_an_error():
    with pytest.raises(KeyError):
        load_sql_definition("no_such_query")
