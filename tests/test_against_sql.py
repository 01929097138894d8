"""Compare every query that can be expressed in SQL with its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import duckdb
import pytest

from moodline.cli import discover_queries
from moodline.crosscheck import build_reference_sql
from moodline.sources.dataset import TABLES, table_path
from tests.hostile import generate_edge_case_tables, write_tables
from tests.support import assert_same_rows, rows

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if build_reference_sql(query)
]
ML_QUERIES = [
    "distill_sentiment_model",
    "score_stream_with_distilled_model",
    "forecast_hourly_sentiment",
]


@pytest.fixture(scope="module")
def data_sets(data_dir, tmp_path_factory):
    return {
        "given": data_dir,
        "hostile": write_tables(
            tmp_path_factory.mktemp("hostile"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def runs_of(spark, data_sets):
    """Run a query on all datasets concurrently in separate sessions, since small jobs are mostly idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    @lru_cache(maxsize=1)
    def run_on_all_data_sets(name):
        with ThreadPoolExecutor() as pool:
            return {
                data_set: pool.submit(run_query, name, path)
                for data_set, path in data_sets.items()
            }

    return run_on_all_data_sets


@pytest.mark.parametrize("data_set", ["given", "hostile", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(runs_of, data_sets, name, data_set):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_sets[data_set], table)}'"
            )
        expected = conn.sql(build_reference_sql(QUERIES[name])).to_arrow_table()
    result = runs_of(name)[data_set].result()
    assert result.column_names == expected.column_names
    assert_same_rows(rows(result), rows(expected))
    assert expected.num_rows or data_set == "empty"


def test_new_sessions_inherit_non_utc_time_zone(spark):
    assert (
        spark.newSession().conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    )


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {*QUERIES_WITH_SQL, *ML_QUERIES})
)
def test_remaining_queries_return_no_rows_on_empty_input(spark, data_sets, name):
    assert rows(QUERIES[name](spark, data_sets["empty"])) == []


@pytest.mark.parametrize("name", ML_QUERIES)
def test_training_raises_on_empty_input(spark, data_sets, name):
    with pytest.raises(ValueError, match="learn from|Training needs"):
        QUERIES[name](spark, data_sets["empty"])
