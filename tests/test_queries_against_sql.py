"""Check each named query against its reference SQL, if any, on typical, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_dataset import generate_edge_case_tables
from tests.comparison import assert_matches_sql, rows_of, fetch_sql_rows
from tests.samples import write_dataset
from watchlake.cli import discover_queries
from watchlake.plans import streams
from watchlake.plans.sql_fragments import EVENT_VERSIONS

# A query over small tables uses about one core.
MAX_CONCURRENT_QUERIES = 5


def _get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in discover_queries().items()
    if _get_reference_sql(query)
]
QUERIES_WITHOUT_SQL = [
    pytest.param(query, id=name)
    for name, query in discover_queries().items()
    if not _get_reference_sql(query)
]


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def dataset(request, spark, data_dir, tmp_path_factory):
    if request.param == "ordinary":
        return data_dir
    tables = generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
    return write_dataset(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def comparisons(request, spark, dataset):
    """Map each selected query to a future that compares it with its reference SQL in a separate Spark session."""

    def compare(query):
        assert_matches_sql(
            query(spark.newSession(), dataset), dataset, _get_reference_sql(query)
        )

    selected_queries = (
        item.callspec.params["query"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        query: pool.submit(compare, query) for query in dict.fromkeys(selected_queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


def test_streaming_dedup_keeps_one_intact_version_of_each_event(spark, dataset):
    silver_df = streams.stream_silver_dedup(spark, dataset)
    rows = rows_of(silver_df)
    versions = set(
        fetch_sql_rows(
            dataset, f"SELECT {', '.join(silver_df.columns)} FROM {EVENT_VERSIONS}"
        )
    )
    assert set(rows) <= versions
    assert (
        len(rows)
        == len({row[:3] for row in rows})
        == len({version[:3] for version in versions})
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_empty_tables_give_an_empty_result(spark, tmp_path, query):
    assert query(spark, write_dataset(tmp_path)).collect() == []
