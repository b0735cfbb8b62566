"""Tests for shuffle volume when initializing and reading versioned tables."""

from hashlib import sha512

import pytest
from pyspark.sql import functions as F

from earmark.registry import all_queries
from earmark.sources.versioned_table import VersionedTable
from earmark.sql_text import load_statement
from tests.comparison import assert_same_rows, rows_of, run_duckdb_sql
from tests.metering import metered
from tests.samples import change, message, session, title, write_folder


def test_initial_load_and_read_after_changes_shuffle_only_keys(
    spark, no_broadcast, tmp_path
):
    initial_df = spark.range(5_000).select(
        "id", F.sha2(F.col("id").cast("string"), 512).alias("text")
    )
    table = VersionedTable(
        spark, str(tmp_path), initial_df.schema, ["id"], cluster_by=["id"]
    )
    with metered(spark) as metrics:
        table.start_with(initial_df, shuffle=False)
        for version in (1, 2):
            table.write_changes(
                spark.range(version, 3).withColumn("text", F.lit(f"v{version}")),
                version,
            )
        actual = rows_of(table.read())
    assert len(actual) == 5_000 and actual[1:3] == [(1, "v1"), (2, "v2")]
    assert metrics.bytes_shuffled < 5_000 * 128 / 4


@pytest.mark.parametrize("name", ["upsert_sessions", "upsert_titles"])
def test_upsert_does_not_shuffle_exported_rows(spark, no_broadcast, tmp_path, name):
    payloads = [sha512(str(i).encode()).hexdigest() for i in range(5_000)]
    data_dir = write_folder(
        tmp_path,
        [session(i, payload) for i, payload in enumerate(payloads)],
        [title(str(i), author=payload) for i, payload in enumerate(payloads)],
        [message(1, 0, session(7, hours=2.0)), message(2, 0, session(5_000))],
        [change(1, 0, title("7", 3.0)), change(2, 0, title("5000"))],
    )
    with metered(spark) as metrics:
        actual = all_queries()[name](spark, data_dir).toArrow()
    assert_same_rows(actual, run_duckdb_sql(load_statement(name), data_dir))
    assert metrics.bytes_shuffled < 5_000 * 128 / 4
