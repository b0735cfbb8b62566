import json
import logging

import pytest
from pyspark.errors import PySparkException

from earmark.cli import main
from earmark.plans import queries
from earmark.plans.publish import JoinFanOutError, publish, publish_folder
from earmark.preparation.catalog import NoValidDurationError
from earmark.preparation.sessions import SessionFilter
from earmark.quality.queries import preview_rows
from earmark.quality.reconcile import reconcile
from earmark.schema import MART_NAMES, MARTS, SchemaError
from earmark.sources.mart_store import MartStore
from tests.comparison import data_files, rows_of
from tests.samples import (
    TINY_MARTS,
    TINY_SESSIONS,
    TINY_TITLES,
    session,
    title,
    write_folder,
)

FIRST_DAYS_FILTER = SessionFilter(end_date="2024-11-25")


def stored_rows(spark, root):
    return {
        mart: rows_of(df) for mart, df in MartStore(spark, str(root)).read_all().items()
    }


@pytest.fixture
def stale_root(spark, tiny_dir, tmp_path):
    """Output root containing marts published for an earlier, shorter date range."""
    publish_folder(
        spark, tiny_dir, str(tmp_path / "marts"), session_filter=FIRST_DAYS_FILTER
    )
    return tmp_path / "marts"


def test_publish_overwrites_marts_when_root_has_trailing_slashes(
    spark, tiny_dir, stale_root
):
    publish_folder(spark, tiny_dir, f"{stale_root}//")
    assert stored_rows(spark, stale_root) == TINY_MARTS
    assert {folder.name for folder in stale_root.iterdir()} == {
        f"{mart}.parquet" for mart in MART_NAMES
    }
    assert main(["reconcile", str(stale_root)]) == 0


def test_filter_with_no_matches_writes_empty_marts_with_schema(
    spark, tiny_dir, stale_root
):
    publish_folder(
        spark, tiny_dir, str(stale_root), session_filter=SessionFilter(geo_id="nowhere")
    )
    for mart, df in MartStore(spark, str(stale_root)).read_all().items():
        assert df.schema == MARTS[mart] and df.isEmpty()


def test_partial_publish_skips_other_marts_and_reconcile_detects_mismatch(
    spark, tiny_dir, stale_root
):
    user_files = data_files(stale_root / "user_mart.parquet")
    publish_folder(
        spark, tiny_dir, str(stale_root), marts=["content_mart", "daily_user_mart"]
    )
    assert data_files(stale_root / "user_mart.parquet") == user_files
    updated_marts = [
        mart
        for mart, rows in stored_rows(spark, stale_root).items()
        if rows == TINY_MARTS[mart]
    ]
    assert updated_marts == ["content_mart", "daily_user_mart"]

    files_before = data_files(stale_root)
    results = rows_of(reconcile(MartStore(spark, str(stale_root))))
    assert results == [
        ("content_mart", 4, 3, 1),
        ("daily_user_mart", 4, 3, 1),
        ("user_mart", 1, 0, 0),
    ]
    assert main(["reconcile", str(stale_root)]) == 1
    assert data_files(stale_root) == files_before


def test_stored_mart_with_wrong_schema_is_rejected(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "user_content_mart.parquet"))
    with pytest.raises(SchemaError, match="puid is missing"):
        reconcile(MartStore(spark, str(tmp_path)))


def test_nothing_is_written_without_output_root_or_selected_marts(
    spark, tiny_dir, tmp_path
):
    paths = f"{tiny_dir}/sessions.parquet", f"{tiny_dir}/titles.parquet"
    assert (
        publish(spark, *paths, "").marts
        == publish(spark, *paths, str(tmp_path), marts=[]).marts
        == {}
    )
    assert publish_folder(spark, tiny_dir, "", marts=["content_mart"]).marts == {}
    with pytest.raises(ValueError, match="must not be empty"):
        queries.write_marts(spark, tiny_dir, "")
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "options", [{"marts": ["user_mart", "typo"]}, {"distributions": ["genre", "typo"]}]
)
def test_unknown_names_are_rejected_before_any_write(
    spark, tiny_dir, tmp_path, options
):
    with pytest.raises(ValueError, match="unknown (mart|column) typo"):
        publish_folder(spark, tiny_dir, str(tmp_path), **options)
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("run_id", [None, "nightly/2024-12-02T03:00=1"])
def test_rerun_recovers_from_failure_between_stages(
    spark, tiny_dir, stale_root, run_id
):
    def simulate_failure(_marts):
        raise ConnectionError

    with pytest.raises(ConnectionError):
        publish_folder(
            spark,
            tiny_dir,
            str(stale_root),
            run_id=run_id,
            after_stage=simulate_failure,
        )
    updated_marts = [
        mart
        for mart, rows in stored_rows(spark, stale_root).items()
        if rows == TINY_MARTS[mart]
    ]
    assert updated_marts == ["user_content_mart", "user_genre_mart", "user_mart"]
    committed_files = data_files(stale_root / "user_mart.parquet")
    publish_folder(spark, tiny_dir, str(stale_root), run_id=run_id)
    assert stored_rows(spark, stale_root) == TINY_MARTS
    assert not list(stale_root.rglob("_temporary"))
    assert (data_files(stale_root / "user_mart.parquet") == committed_files) == bool(
        run_id
    )


def test_rerun_rebuilds_mart_overwritten_by_another_run(spark, tiny_dir, tmp_path):
    def run_publish(**options):
        return publish_folder(
            spark, tiny_dir, str(tmp_path), marts=["daily_user_mart"], **options
        ).marts

    run_publish(run_id="first")
    run_publish(run_id="second", session_filter=FIRST_DAYS_FILTER)
    assert (
        rows_of(run_publish(run_id="first")["daily_user_mart"])
        == TINY_MARTS["daily_user_mart"]
    )


def test_reusing_run_id_with_different_options_rebuilds_marts(
    spark, tiny_dir, tmp_path
):
    options = {"marts": ["daily_user_mart"], "run_id": "nightly"}
    publish_folder(
        spark, tiny_dir, str(tmp_path), session_filter=FIRST_DAYS_FILTER, **options
    )
    marts = publish_folder(spark, tiny_dir, str(tmp_path), **options).marts
    assert rows_of(marts["daily_user_mart"]) == TINY_MARTS["daily_user_mart"]


def test_invalid_catalog_fails_before_any_mart_is_written(spark, stale_root, tmp_path):
    files_before = data_files(stale_root)
    duplicate_title_dir = write_folder(
        tmp_path / "doubled", TINY_SESSIONS, [*TINY_TITLES, title("A")]
    )
    with pytest.raises(JoinFanOutError, match="added 2 rows") as exc_info:
        publish_folder(spark, duplicate_title_dir, str(stale_root), diagnostics=True)
    assert rows_of(exc_info.value.reports["join_audit"]) == [(8, 10, 1, 3, -25.0)]
    null_duration_dir = write_folder(
        tmp_path / "lengthless", TINY_SESSIONS, [title("A", None)]
    )
    with pytest.raises(NoValidDurationError):
        publish_folder(spark, null_duration_dir, str(stale_root))
    assert data_files(stale_root) == files_before


def test_strict_dates_accepts_null_but_rejects_malformed_date(spark, tmp_path):
    null_dir = write_folder(tmp_path / "missing", [session(day=None)], [title()])
    assert (
        publish_folder(spark, null_dir, strict_dates=True, marts=["daily_user_mart"])
        .marts["daily_user_mart"]
        .count()
    )
    malformed_dir = write_folder(
        tmp_path / "unreadable", [session(day="oops")], [title()]
    )
    with pytest.raises(PySparkException, match="unreadable business date: oops"):
        publish_folder(spark, malformed_dir, str(tmp_path / "marts"), strict_dates=True)
    assert not (tmp_path / "marts").exists()


def test_unmatched_sessions_can_offset_join_fan_out(spark, tmp_path):
    data_dir = write_folder(tmp_path, TINY_SESSIONS, [*TINY_TITLES, title("C")])
    reports = publish_folder(spark, data_dir, diagnostics=True, marts=[]).reports
    assert rows_of(reports["join_audit"]) == [(8, 8, 1, 1, 0.0)]


def test_diagnostics_use_filtered_sessions(spark, tiny_dir):
    reports = publish_folder(
        spark, tiny_dir, diagnostics=True, marts=[], session_filter=FIRST_DAYS_FILTER
    ).reports
    row_counts = rows_of(
        reports["table_profile"].select("table_name", "row_count").distinct()
    )
    assert row_counts == [("sessions", 11), ("sessions_filtered", 1), ("titles", 6)]
    assert rows_of(reports["cleaning_audit"]) == [(1, 1, 0, 1, 3, 4.0)]


def test_diagnostics_and_reports_are_logged_and_stored_without_affecting_marts(
    spark, tiny_dir, tmp_path, caplog
):
    inputs = [
        "--sessions",
        f"{tiny_dir}/sessions.parquet",
        "--titles",
        f"{tiny_dir}/titles.parquet",
    ]
    outputs = [
        "--output-root",
        str(tmp_path / "marts"),
        "--report-root",
        str(tmp_path / "reports"),
    ]
    with caplog.at_level(logging.INFO, "earmark"):
        assert (
            main(
                [
                    "publish",
                    *inputs,
                    *outputs,
                    "--diagnostics",
                    "--analytics",
                    "--distributions",
                    "genre",
                ]
            )
            == 0
        )
    assert stored_rows(spark, tmp_path / "marts") == TINY_MARTS

    def read_report(name):
        return spark.read.parquet(str(tmp_path / "reports" / f"{name}.parquet"))

    assert rows_of(read_report("weekday")) == [
        ("воскресенье", 24.0, 24.0, 1, 1),
        ("вторник", 0.6667, 1.0, 3, 2),
        ("понедельник", 1.0, 1.0, 1, 3),
        ("среда", 1.0, 0.5, 2, 4),
    ]
    assert rows_of(read_report("geo")) == [("g1", 8.8333, 3, 1), ("g2", 0.5, 3, 2)]
    assert rows_of(read_report("genre")) == [
        ("x", 2, 3, 1),
        ("y", 2, 5, 2),
        ("z", 1, 4, 3),
    ]
    row_counts = [
        read_report(f"{name}_preview").count()
        for name in ("sessions", "titles", "joined_rows", *MART_NAMES)
    ]
    assert row_counts == [5, 5, 5, 5, 5, 4, 4, 5]
    assert any(
        record.levelname == "WARNING" and "invalid_hours" in record.message
        for record in caplog.records
    )
    assert (
        '"median_hours":4.0' in caplog.text and '"net_lost_percent":12.5' in caplog.text
    )


def test_write_marts_returns_stored_schemas_and_row_counts(spark, tiny_dir):
    expected = [
        (
            mart,
            field.name,
            position,
            field.dataType.simpleString(),
            len(schema),
            len(TINY_MARTS[mart]),
        )
        for mart, schema in MARTS.items()
        for position, field in enumerate(schema, start=1)
    ]
    assert rows_of(queries.write_marts(spark, tiny_dir)) == sorted(expected)


def test_previews_return_first_rows_in_sorted_order(spark, tiny_dir):
    previews = {
        (table, line): json.loads(row)
        for table, line, row in rows_of(preview_rows(spark, tiny_dir, count=2))
    }
    assert len(previews) == 16
    assert [previews["sessions", line]["audition_id"] for line in (1, 2)] == [1, 2]
    assert previews["joined_rows", 1]["published_topic_title_list"] == ["x", "y"]
    for mart, rows in TINY_MARTS.items():
        assert [list(previews[mart, line].values()) for line in (1, 2)] == json.loads(
            json.dumps(rows[:2], default=str)
        )
