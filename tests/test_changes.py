"""Tests for merging change feeds into stored tables and refreshing the downstream marts."""

import logging
import random

import pytest
from pyspark.sql import functions as F

from earmark.marts.builder import MartBuilder
from earmark.operators.changes import SESSION_FEED_SPEC, TITLE_FEED_SPEC, TableRevision
from earmark.plans.merge import MergeTable
from earmark.plans.publish import publish_folder
from earmark.plans.refresh import refresh_all, refresh_dates
from earmark.plans.session_archive import archive_sessions, reload_dates
from earmark.preparation.catalog import Catalog
from earmark.preparation.sessions import SessionFilter, clean
from earmark.preparation.usage import Usage
from earmark.sources.dated_table import DatePartitionedTable
from earmark.sources.inputs import DataFolder, read_sessions
from earmark.sources.mart_store import MartStore
from earmark.sql_text import expand_subqueries, load_statement
from tests.comparison import (
    assert_same_rows,
    data_files,
    final_plan,
    rows_of,
    run_duckdb_sql,
)
from tests.samples import (
    TINY_SESSIONS,
    change,
    frame,
    message,
    messy_tables,
    session,
    title,
    write_folder,
)


@pytest.mark.parametrize(
    ("rules", "table", "feed"),
    [
        (SESSION_FEED_SPEC, "sessions", "session_feed"),
        (TITLE_FEED_SPEC, "titles", "title_feed"),
    ],
)
def test_batched_merge_is_order_independent_and_idempotent(
    spark, tmp_path, rules, table, feed
):
    inputs = messy_tables(seed=1, sessions=300)
    expected = run_duckdb_sql(
        load_statement(f"upsert_{table}"), write_folder(tmp_path / "data", **inputs)
    )
    target = MergeTable(spark, str(tmp_path / "table"), rules)
    target.start_with(frame(spark, table, inputs[table]))
    initial_files = data_files(tmp_path / "table")
    random.Random(1).shuffle(inputs[feed])
    for batch_index in range(5):
        revision = target.merge(frame(spark, feed, inputs[feed][batch_index::5]))
    assert_same_rows(target.read(), expected)
    assert_same_rows(revision.after(), expected)
    expected_rejected_ids = sorted(
        {(row[rules.order[-1]],) for row in inputs[feed] if row[rules.key] is None}
    )
    assert rows_of(target.rejected(), rules.order[-1]) == expected_rejected_ids != []
    target.merge(frame(spark, feed, inputs[feed]))
    assert_same_rows(target.read(), expected)
    assert rows_of(target.rejected(), rules.order[-1]) == expected_rejected_ids
    assert initial_files.items() <= data_files(tmp_path / "table").items()


def test_stale_update_does_not_restore_deleted_title(spark, tmp_path):
    target = MergeTable(spark, str(tmp_path), TITLE_FEED_SPEC)
    target.start_with(frame(spark, "titles", [title("A"), title("A")]))
    target.merge(
        frame(
            spark, "title_feed", [change(2, 10, {"main_content_id": "A"}, removed=True)]
        )
    )
    target.merge(
        frame(
            spark,
            "title_feed",
            [change(1, 10, title("A", 5.0)), change(9, 5, title("A", 6.0))],
        )
    )
    assert target.read().isEmpty()
    target.merge(frame(spark, "title_feed", [change(3, 10, title("A", 7.0))]))
    assert rows_of(target.read(), "main_content_duration_hours") == [(7.0,)]


def test_daily_mart_refresh_overwrites_only_affected_partitions(spark, tmp_path):
    days = ["2025-03-01", "2025-03-02", "2025-03-03", "oops"]
    sessions = frame(
        spark, "sessions", [session(id, day=day) for id, day in enumerate(days)]
    )
    catalog = Catalog(frame(spark, "titles", [title()]))
    mart = DatePartitionedTable.store(
        MartBuilder(Usage.of(sessions, catalog)).daily_user_mart(),
        str(tmp_path),
        "session_date",
    )
    unaffected_files = data_files(tmp_path / "session_date=2025-03-01")
    feed = [
        message(1, 0, session(1, day="2025-03-01")),
        message(2, 0, session(1, day="2025-03-09", hours=2.0)),
        message(3, 0, session(2, day="2025-03-03", hours=-1.0)),
        message(4, 0, session(3, day="2025-03-09")),
        message(5, 0, session(None, day="2025-03-01")),
    ]
    for _ in range(2):
        refresh_dates(
            mart,
            TableRevision.of(
                SESSION_FEED_SPEC, sessions, frame(spark, "session_feed", feed)
            ),
            catalog,
        )
        daily_hours = mart.read().select(
            F.col("session_date").cast("string"), "hours_spent"
        )
        assert rows_of(daily_hours) == [("2025-03-01", 1.0), ("2025-03-09", 3.0)]
    assert data_files(tmp_path / "session_date=2025-03-01") == unaffected_files


class TestRefreshAll:
    @pytest.fixture
    def folder(self, spark, tmp_path):
        """Write inputs whose feeds affect only some users but add enough long titles to shift the median duration."""
        inputs = messy_tables(seed=3, sessions=150)
        long_titles = [change(100 + n, 0, title(f"new{n}", 50.0)) for n in range(30)]
        inputs |= {
            "session_feed": inputs["session_feed"][:12],
            "title_feed": inputs["title_feed"][:6] + long_titles,
        }
        return DataFolder(spark, write_folder(tmp_path / "data", **inputs))

    @pytest.fixture
    def store(self, spark, folder, tmp_path):
        publish_folder(spark, folder.root, str(tmp_path / "marts"))
        return MartStore(spark, str(tmp_path / "marts"))

    @staticmethod
    def refresh(store, folder):
        session_revision = TableRevision.of(
            SESSION_FEED_SPEC, folder.sessions(), folder.session_feed()
        )
        refresh_all(
            store,
            session_revision,
            TableRevision.of(TITLE_FEED_SPEC, folder.titles(), folder.title_feed()),
            rebuild_above=0.8,
        )

    @staticmethod
    def check(store, folder):
        for mart, df in store.read_all().items():
            rebuild_sql = expand_subqueries(
                f"WITH sessions AS $upsert_sessions, titles AS $upsert_titles SELECT * FROM ${mart}"
            )
            assert_same_rows(df, run_duckdb_sql(rebuild_sql, folder.root))

    def test_retry_after_interrupted_patch_matches_full_rebuild(
        self, store, folder, monkeypatch, caplog
    ):
        original_patch = MartStore.patch

        def fail_on_user_mart(self, mart, keys, df):
            if mart == "user_mart":
                raise ConnectionError
            return original_patch(self, mart, keys, df)

        with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
            patcher.setattr(MartStore, "patch", fail_on_user_mart)
            self.refresh(store, folder)
        caplog.clear()
        with caplog.at_level(logging.INFO, "earmark"):
            self.refresh(store, folder)
        assert "patching" in caplog.text
        self.check(store, folder)

    def test_incremental_refresh_after_daily_merges_matches_full_rebuild(
        self, spark, store, folder, tmp_path, no_broadcast
    ):
        sessions = MergeTable(spark, str(tmp_path / "sessions"), SESSION_FEED_SPEC)
        titles = MergeTable(spark, str(tmp_path / "titles"), TITLE_FEED_SPEC)
        sessions.start_with(folder.sessions())
        titles.start_with(folder.titles())
        for day in (1, 2):
            session_batch = folder.session_feed().where(
                F.col("delivery_id") % 2 == day - 1
            )
            title_batch = folder.title_feed().where(F.col("change_id") % 2 == day - 1)
            refresh_all(
                store,
                sessions.merge(session_batch, day),
                titles.merge(title_batch, day),
                rebuild_above=1.0,
            )
        self.check(store, folder)

    def test_mart_without_success_marker_is_rebuilt(self, store, folder):
        writer_without_marker = store.spark.range(0).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer_without_marker.parquet(store.path("user_genre_mart"), mode="overwrite")
        self.refresh(store, folder)
        self.check(store, folder)


def test_archive_reloads_single_partition_and_supports_partition_pruning(
    spark, tmp_path
):
    sessions = frame(spark, "sessions", [*TINY_SESSIONS, session(day="oops")])
    archive = archive_sessions(sessions, str(tmp_path))
    initial_files = data_files(tmp_path)
    reload_dates(archive, sessions, ["2024-11-27"])
    assert {
        path.parent.name for path in initial_files.keys() ^ data_files(tmp_path)
    } == {"msk_business_dt_str=2024-11-27"}
    assert_same_rows(archive.read(), clean(sessions))

    filtered_sessions = SessionFilter("2024-11-26", "2024-11-26").apply(
        read_sessions(spark, str(tmp_path))
    )
    assert rows_of(filtered_sessions, "audition_id") == [(4,), (6,), (7,)]
    assert "PartitionFilters: [isnotnull(msk_business_dt_str" in final_plan(
        filtered_sessions
    )
