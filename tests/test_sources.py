from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earmark.schema import SchemaError
from earmark.sources.batch_log import BatchLog
from earmark.sources.dated_table import DatePartitionedTable, distinct_dates
from earmark.sources.inputs import read_sessions
from earmark.sources.scratch import checkpoint_folder, materialize, staged
from earmark.sources.versioned_table import VersionedTable
from tests.comparison import data_files, rows_of
from tests.samples import frame, plain_frame, session

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
WEDNESDAY = date(2025, 3, 5)
ROW_SCHEMA = "key string, value int"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, is_removed boolean"


def test_all_schema_errors_are_reported_at_once(spark, tmp_path):
    invalid_df = (
        frame(spark, "sessions", [session()])
        .drop("puid")
        .withColumn("hours", F.lit("1"))
    )
    invalid_df.write.parquet(str(tmp_path / "broken"))
    with pytest.raises(
        SchemaError, match="puid is missing; hours is string, not double"
    ):
        read_sessions(spark, str(tmp_path / "broken"))


def test_read_sessions_accepts_extra_columns_and_parsed_date(spark, tmp_path):
    columns = {"extra": F.lit(1), "msk_business_dt_str": F.lit(MONDAY)}
    frame(spark, "sessions", [session()]).drop("__index_level_0__").withColumns(
        columns
    ).write.parquet(f"{tmp_path}/s")
    assert rows_of(
        read_sessions(spark, f"{tmp_path}/s"), "extra", "msk_business_dt_str"
    ) == [(1, MONDAY)]


def test_staged_table_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3), "lasting")
    with pytest.raises(ZeroDivisionError), staged(
        spark.range(3), "passing"
    ) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        raise ZeroDivisionError
    assert not staging_dir.exists()
    assert materialized_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert checkpoint_folder(configured_spark) == "hdfs:///shared"


def test_replace_dates_overwrites_only_specified_partitions(spark, tmp_path):
    ddl = "day date, value int"
    table = DatePartitionedTable.store(
        plain_frame(spark, ddl, [(MONDAY, 1), (TUESDAY, 2), (None, 3)]),
        str(tmp_path),
        "day",
    )
    monday_files = data_files(tmp_path / "day=2025-03-03")
    updates_df = plain_frame(spark, ddl, [(MONDAY, 10), (TUESDAY, 20), (WEDNESDAY, 30)])
    table.replace_dates(updates_df, [TUESDAY, "2025-03-05", None, date(2030, 1, 1)])
    assert rows_of(table.read()) == [(MONDAY, 1), (TUESDAY, 20), (WEDNESDAY, 30)]
    table.replace_dates(updates_df.limit(0), [TUESDAY])
    assert rows_of(table.read()) == [(MONDAY, 1), (WEDNESDAY, 30)]
    assert data_files(tmp_path / "day=2025-03-03") == monday_files


def test_replace_dates_supports_dates_outside_python_date_range(spark, tmp_path):
    raw_df = plain_frame(
        spark, "text string", [("45663",), ("0000-01-01",), ("0001-01-01",)]
    )
    table = DatePartitionedTable.store(
        raw_df.withColumn("day", F.to_date("text")), str(tmp_path), "day"
    )
    assert table.read().where(F.col("day") == F.to_date("text")).count() == 3
    table.replace_dates(
        table.read().limit(0), distinct_dates(raw_df, F.to_date("text"))
    )
    assert table.read().isEmpty()


def test_versioned_table_preserves_history_across_snapshots(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), StructType.fromDDL(ROW_SCHEMA), ["key"]
    )
    assert table.read().isEmpty()
    states = [[("a", 0), ("a", 0), ("b", 0), ("z", 0), ("z", 0), (None, 0)]]
    table.start_with(plain_frame(spark, ROW_SCHEMA, states[0]))
    table.start_with(plain_frame(spark, ROW_SCHEMA, [("ignored", 0)]))
    changes = [
        ("a", False),
        ("b", True),
        (None, False),
        ("b", False),
        (None, True),
        ("c", False),
    ]
    for version, (key, is_removed) in enumerate(changes, start=1):
        table.write_changes(
            plain_frame(spark, CHANGE_SCHEMA, [(key, version, is_removed)]), version
        )
        states.append(
            [row for row in states[-1] if row[0] != key]
            + ([] if is_removed else [(key, version)])
        )
    assert table.version() == len(changes) and (tmp_path / "snapshot-4").exists()
    for version, state in enumerate(states):
        assert rows_of(table.read(version)) == rows_of(
            plain_frame(spark, ROW_SCHEMA, state)
        )


def test_directories_without_success_marker_are_ignored(spark, tmp_path):
    df = plain_frame(spark, ROW_SCHEMA, [("a", 1)])
    table = VersionedTable(spark, str(tmp_path / "table"), df.schema, ["key"])
    log = BatchLog(spark, str(tmp_path / "log"), df.schema)
    for folder in ("table/changes-1", "log/batch=1"):
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(str(tmp_path / folder))
    assert table.version() == 0 and table.read().isEmpty() and log.read().isEmpty()
    table.write_changes(df, 1)
    log.write(df, 1)
    assert rows_of(table.read()) == rows_of(log.read()) == [("a", 1)]
