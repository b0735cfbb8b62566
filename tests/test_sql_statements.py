"""Tests that each query matches its SQL equivalent in DuckDB, if it has one, and handles empty tables."""

import pytest

from earmark.registry import all_queries
from earmark.sql_text import load_statement, statement_files
from tests.comparison import assert_same_rows, run_duckdb_sql
from tests.samples import write_folder

QUERIES_WITH_SQL = [name for name in all_queries() if name in statement_files()]
ORDERED_QUERIES = {
    "distribution_by_column",
    "distribution_by_genre",
    "content_type_report",
    "weekday_report",
    "geo_report",
}
EMPTY_INPUT_ROW_COUNTS = {
    "median_duration": 1,
    "recommender_backtest": 6,
    "write_marts": 41,
}


def assert_matches_statement(name, result, data_dir):
    assert_same_rows(
        result,
        run_duckdb_sql(load_statement(name), data_dir),
        ordered=name in ORDERED_QUERIES,
    )


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(run_ahead, small_dir):
        return run_ahead(small_dir)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, results, small_dir, name):
        assert_matches_statement(name, results[name].result(), small_dir)


class TestMessyTablesWithoutBroadcastsInAnOddTimeZone:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(run_ahead, messy_dir):
        spark_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
        return run_ahead(messy_dir, spark_conf)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, results, messy_dir, name):
        assert results[name].result().num_rows
        assert_matches_statement(name, results[name].result(), messy_dir)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def empty_dir(tmp_path_factory):
        return write_folder(tmp_path_factory.mktemp("empty"))

    @pytest.fixture(scope="class")
    @staticmethod
    def results(run_ahead, empty_dir):
        return run_ahead(empty_dir)

    @pytest.mark.parametrize("name", all_queries())
    def test_query(self, results, empty_dir, name):
        if name in QUERIES_WITH_SQL:
            assert_matches_statement(name, results[name].result(), empty_dir)
        else:
            assert results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
                name, 0
            )
