"""Tests that each query with a SQL definition returns the same rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from backboard.plans.flow import NoRunError
from backboard.queries import all_queries, drills
from backboard.queries.definitions import list_statement_names, definition
from tests.helpers import assert_same_rows, connect_duckdb

QUERIES = {
    name: query
    for name, query in all_queries().items()
    if name in list_statement_names()
}


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Return a function that gets a query's result for a dataset.

    All selected queries run concurrently, since a single query leaves most cores idle on small data.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    selected_names = sorted({item.callspec.params["name"] for item in dependent_tests})
    futures = {}

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    def get_result(name, data_dir):
        if (name, data_dir) not in futures:
            with ThreadPoolExecutor(8) as pool:
                futures.update(
                    {
                        (query_name, data_dir): pool.submit(
                            run_query, query_name, data_dir
                        )
                        for query_name in selected_names
                    }
                )
        return futures.pop((name, data_dir)).result()

    return get_result


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(result_of, data_dir, empty_dir, name):
    if (name, data_dir) == ("latest_run_refresh", empty_dir):
        with pytest.raises(NoRunError):
            result_of(name, data_dir)
    else:
        assert_same_rows(
            result_of(name, data_dir),
            connect_duckdb(data_dir).sql(definition(name)).to_arrow_table(),
        )


def test_compaction_preserves_runs_and_reduces_file_count(spark, data_dir):
    result_df = drills.compact_gold_tables(spark, data_dir)
    totals = connect_duckdb(data_dir).sql(definition("silver_to_gold"))
    expected = totals.filter(
        "table_name IN ('shot_chart_data', 'player_stats', 'game_stats')"
    ).to_arrow_table()
    assert_same_rows(
        result_df.drop("files_before", "files_after"), expected.drop_columns("shots")
    )
    assert result_df.filter("files_after >= files_before").isEmpty()
