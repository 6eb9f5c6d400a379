"""Check that each query matches its equivalent SQL, if it has one, on regular, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lintel.catalog import queries
from lintel.operators.skew import HOT_GROUP_SETTING
from lintel.sources.csv_files import WHOLE_FILE_SETTING
from lintel.sql import has_equivalent_sql
from tests.helpers import assert_matches_sql

QUERIES = queries()
QUERIES_WITH_SQL = sorted(name for name in QUERIES if has_equivalent_sql(name))
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(QUERIES_WITH_SQL))

# Low thresholds make the edge-case tables trigger the skew and large-file code paths of the queries listed below.
LARGE_INPUT_CONF = {HOT_GROUP_SETTING: "20", WHOLE_FILE_SETTING: "5000"}
SIZE_DEPENDENT_QUERIES = [
    "asking_price_changes",
    "bronze_csv_load",
    "feature_price_premium",
    "impute_local_median",
    "local_price_outliers",
    "location_adjusted_price_index",
    "market_rollup",
    "monthly_price_trend",
    "relisting_clusters",
    "silver_listings",
    "star_join_export",
    "stream_csv_ingest",
    "stream_price_drop_alerts",
    "top_neighborhoods",
]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, awkward_dir, empty_dir):
    """Run the selected test cases concurrently, since a single query on small tables leaves most cores idle."""
    data_dirs = {
        "ordinary": data_dir,
        "awkward": awkward_dir,
        "as-if-huge": awkward_dir,
        "empty": empty_dir,
    }

    def run_case(name, tables):
        session = spark.newSession()
        for key, value in LARGE_INPUT_CONF.items() if tables == "as-if-huge" else ():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, data_dirs[tables])
        return (
            assert_matches_sql(result_df, name, data_dirs[tables])
            if name in QUERIES_WITH_SQL
            else result_df.collect()
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.parametrize("tables", ["as-if-huge"])
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_code_paths_match_equivalent_sql(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(outcomes, name, tables):
    rows = outcomes[name, tables].result()
    if name == "approx_imputation_medians":
        assert [(row.value_count, row.approx_median) for row in rows] == [(0, None)] * 6
    elif name == "warehouse_data_dictionary":
        assert {row.row_count for row in rows} == {0}
    else:
        assert rows == []
