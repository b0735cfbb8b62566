import duckdb
import pytest

from earmark.llm import queries, statements
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["near_duplicate_groups", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create(name)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(query(spark, medium_dir), expected)
