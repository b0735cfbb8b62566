"""Folder and marker file utilities built on the same Hadoop FileSystem that Spark uses."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``, ignoring trailing slashes on ``folder``."""
    return f"{folder.rstrip('/')}/{name}"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` if it does not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_folder(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    """Overwrite a Parquet folder with ``rows``, add a ``_SUCCESS`` marker on commit, and read the result back."""
    writer = rows.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(folder, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def replace_files(rows: DataFrame, folder: str, file_names: Collection[str]) -> None:
    """Replace ``file_names`` in a completed Parquet folder with ``rows``, which may be derived from those files.

    The new data is staged first, so a failed write leaves the existing data unchanged. The ``_SUCCESS`` marker is
    absent during the renames that follow, marking the folder as incomplete. Replaced files and markers remain in a
    subfolder that readers ignore until the next full overwrite.
    """
    spark = rows.sparkSession
    work_dir = join_path(folder, f"_replaced-{uuid.uuid4().hex}")
    staging_dir = join_path(work_dir, "incoming")
    write_folder(rows, staging_dir)
    markers = [name for name in _list_file_names(spark, folder) if name.startswith("_")]
    _move_files(spark, [*markers, *file_names], folder, work_dir)
    _move_files(
        spark,
        sorted(
            _list_file_names(spark, staging_dir),
            key=lambda name: name == _SUCCESS_MARKER,
        ),
        staging_dir,
        folder,
    )


def _list_file_names(spark: SparkSession, folder: str) -> list[str]:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return [
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path)
        if status.isFile()
    ]


def _move_files(
    spark: SparkSession, file_names: Collection[str], source: str, target: str
) -> None:
    file_system, _ = resolve_hadoop_path(spark, source)
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    for name in file_names:
        if not file_system.rename(
            as_path(join_path(source, name)), as_path(join_path(target, name))
        ):
            raise OSError(f"could not move {name} from {source} to {target}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the last :func:`write_folder` to ``folder`` completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, join_path(folder, _SUCCESS_MARKER))


def list_completed_folder_numbers(
    spark: SparkSession, root: str, prefix: str
) -> list[int]:
    """Return every ``N`` for which ``root/<prefix>N`` has a ``_SUCCESS`` marker, in ascending order."""
    file_system, pattern = resolve_hadoop_path(
        spark, join_path(root, f"{prefix}*/{_SUCCESS_MARKER}")
    )
    folder_names = (
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern) or ()
    )
    matches = (
        re.fullmatch(rf"{re.escape(prefix)}(\d+)", name) for name in folder_names
    )
    return sorted(int(match[1]) for match in matches if match)
