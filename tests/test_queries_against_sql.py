"""Every query that has a SQL statement gives the same rows as DuckDB does for it."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from shelfcast.queries import streams
from shelfcast.queries.catalog import get_all_queries
from shelfcast.queries.dataset import TABLES
from tests.comparison import assert_tables_equal, run_sql, sql_of

QUERIES_WITH_SQL = [query for query in get_all_queries().values() if sql_of(query)]

# One query for each way of reading the sample tables, which are wider and longer than the awkward chain's.
SAMPLE_QUERIES = [
    "stockout_risk_top_n",
    "rolling_origin_backtest",
    "lost_sales_by_store_week",
    "stream_actuals_merge",
]


@pytest.fixture(scope="module")
def result_of(request, spark, awkward):
    """Results on the awkward chain. A tiny query leaves most cores idle, so the selected ones run ahead, four at once.

    Streams are left to run in turn, because the first one starts PySpark's callback into Python.
    """

    def run(query):
        return query(spark, awkward).toArrow()

    tests = [
        item
        for item in request.session.items
        if item.originalname == "test_awkward_chain"
    ]
    selected = [item.callspec.params["query"] for item in tests]
    pool = ThreadPoolExecutor(4)
    started = {
        query: pool.submit(run, query)
        for query in selected
        if query.__module__ != streams.__name__
    }
    yield lambda query: started[query].result() if query in started else run(query)
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_awkward_chain(awkward, result_of, query):
    result = result_of(query)
    assert result.num_rows > 0
    assert_tables_equal(result, run_sql(awkward, sql_of(query)))


@pytest.mark.parametrize("name", SAMPLE_QUERIES)
def test_sample_tables(spark, samples, name):
    query = get_all_queries()[name]
    folder = str(samples / "sf0.001")
    assert_tables_equal(query(spark, folder).toArrow(), run_sql(folder, sql_of(query)))


@pytest.mark.parametrize(
    "name",
    ["operational_kpis", "safety_factor_search", "stream_stock_balance"],
)
def test_tables_without_rows(spark, awkward, tmp_path, name):
    for table in TABLES.values():
        pq.write_table(
            pq.read_table(f"{awkward}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    query = get_all_queries()[name]
    assert_tables_equal(
        query(spark, str(tmp_path)).toArrow(), run_sql(tmp_path, sql_of(query))
    )
