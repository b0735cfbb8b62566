"""Tests for building marts from sessions bucketed by user in a single shuffle."""

from pyspark.sql import functions as F

from earmark.marts.builder import MartBuilder
from earmark.operators import buckets
from earmark.plans.publish import publish_folder
from earmark.preparation.usage import Usage
from earmark.schema import MART_NAMES
from earmark.sql_text import load_statement
from tests.comparison import assert_same_rows, run_duckdb_sql
from tests.metering import metered
from tests.samples import frame, session, title, write_folder


def test_all_marts_and_reports_share_one_session_shuffle(spark, no_broadcast, tmp_path):
    sessions = [session(n, f"u{n // 40}", f"t{n % 40}") for n in range(60_000)]
    data_dir = write_folder(tmp_path, sessions, [title(f"t{n}") for n in range(40)])
    with metered(spark) as metrics:
        publish_folder(spark, data_dir, distributions=["genre"], analytics=True)
    assert metrics.rows_shuffled < 2 * len(sessions)


def test_skewed_users_are_split_across_buckets_and_marts_match_reference_sql(
    spark, no_broadcast, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "_TRIFLING_BYTES", 0)
    users = [f"u{n % 400}" for n in range(1_200)] + ["shared", None] * 400
    sessions = [
        session(n, user, f"t{n % 7}", f"2025-03-0{1 + n % 9}", n % 4 / 4)
        for n, user in enumerate(users)
    ]
    titles = [title(f"t{n % 6}", 40.0 + n, f"'x', 'g{n % 3}'") for n in range(8)]
    data_dir = write_folder(tmp_path, sessions, titles)
    with Usage.read(spark, data_dir).gathered() as usage, MartBuilder(
        usage
    ).sharing_plays() as builder:
        assert (
            builder.usage.sessions.where("puid = 'shared'")
            .select(buckets.BUCKET)
            .distinct()
            .count()
            > 20
        )
        for mart in MART_NAMES:
            assert_same_rows(
                builder.build(mart), run_duckdb_sql(load_statement(mart), data_dir)
            )


def test_partitions_scale_with_session_count_and_are_balanced(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    replicated_sessions = spark.range(1_000_000).crossJoin(
        frame(spark, "sessions", [session()])
    )
    sessions = replicated_sessions.withColumn(
        "puid", (F.col("id") % 50_000).cast("string")
    )
    with Usage.of(sessions, frame(spark, "titles", [title()])).gathered() as usage:
        partition_sizes = [
            size
            for _, size in usage.sessions.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 210_000


def test_daily_mart_reuses_catalog_data_from_shared_plays_without_shuffle(
    spark, no_broadcast, messy_dir
):
    with Usage.read(spark, messy_dir).gathered() as usage, MartBuilder(
        usage
    ).sharing_plays(False) as builder:
        with metered(spark) as metrics:
            daily_mart = builder.daily_user_mart().toArrow()
    assert_same_rows(
        daily_mart, run_duckdb_sql(load_statement("daily_user_mart"), messy_dir)
    )
    assert metrics.rows_shuffled == 0
