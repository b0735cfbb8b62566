"""Physical plan checks that keep the jobs scalable on large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from earmark.marts.builder import MartBuilder
from earmark.operators.changes import SESSION_FEED_SPEC, TableRevision
from earmark.preparation.usage import Usage
from earmark.registry import all_queries
from earmark.schema import MART_NAMES
from earmark.sources.inputs import DataFolder
from tests.comparison import initial_plan
from tests.samples import session, title, write_folder

UNSCALABLE_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|Expand"
)


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


def session_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "sessions.parquet" in line
    ]


def test_user_mart_scans_each_input_once_and_shuffles_sessions_four_times(
    spark, small_dir
):
    usage = Usage.read(spark, small_dir)
    plan = initial_plan(MartBuilder(usage).user_mart())
    catalog_plan = initial_plan(usage.catalog.summaries())
    assert plan.count("FileScan") == 2 and plan.count("Join") == 1
    assert plan.count("- Exchange") - catalog_plan.count("- Exchange") == 4


@pytest.mark.parametrize("mart", MART_NAMES)
def test_marts_require_no_broadcast_or_unscalable_operators(
    spark, small_dir, no_broadcast, mart
):
    plan = initial_plan(MartBuilder(Usage.read(spark, small_dir)).build(mart))
    assert "Broadcast" not in plan and not UNSCALABLE_OPERATORS.search(plan)
    for scan in session_scans(plan):
        assert (
            "LessThanOrEqual(hours,24.0)" in scan
            and "app_version" not in scan
            and "usage_geo_id" not in scan
        )


@pytest.mark.parametrize("name", ["explode_genres", "enrich_sessions"])
def test_highly_compressed_catalog_is_not_broadcast(spark, tmp_path, name):
    genres = ", ".join(f"'genre {number}'" for number in range(72))
    data_dir = write_folder(tmp_path, [session()], [title(genres=genres)] * 20_000)
    assert (tmp_path / "titles.parquet").stat().st_size < 100_000
    assert "Broadcast" not in initial_plan(all_queries()[name](spark, data_dir))


def test_cached_plays_are_reused_without_shuffle_and_unpersisted(spark, small_dir):
    with MartBuilder(Usage.read(spark, small_dir)).sharing_plays() as builder:
        downstream_plan, _ = initial_plan(builder.user_content_mart()).split(
            "InMemoryTableScan"
        )
        assert "Exchange" not in downstream_plan
    assert not builder.plays().is_cached


def test_play_partitions_stay_balanced_with_skewed_user(spark, medium_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_user_id = F.when(F.col("audition_id") % 2 == 0, "shared").otherwise(
        F.col("puid")
    )
    plays_df = MartBuilder(
        Usage.read(spark, medium_dir).with_column("puid", skewed_user_id)
    ).plays()
    partition_sizes = [
        size for _, size in plays_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 8


def test_geo_filter_is_pushed_down(spark, small_dir):
    [scan] = session_scans(
        initial_plan(all_queries()["filter_sessions"](spark, small_dir))
    )
    assert "EqualTo(usage_geo_id," in scan


def test_replaced_session_lookup_pushes_down_id_range(spark, small_dir):
    folder = DataFolder(spark, small_dir)
    [scan] = session_scans(
        initial_plan(
            TableRevision.of(
                SESSION_FEED_SPEC, folder.sessions(), folder.session_feed()
            ).touched()
        )
    )
    assert "GreaterThanOrEqual(audition_id," in scan


@pytest.mark.parametrize(
    ("name", "scans"),
    [("null_profile", 1), ("quality_report", 2), ("distribution_multi", 2)],
)
def test_checks_and_reports_avoid_redundant_scans(spark, small_dir, name, scans):
    assert (
        len(session_scans(initial_plan(all_queries()[name](spark, small_dir)))) == scans
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_titles_by_genre",
        "trending_titles",
        "continue_listening",
        "top_value_by_hours",
    ],
)
def test_top_n_queries_apply_group_limit_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        initial_plan(all_queries()[name](spark, small_dir)),
    )
