"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage, lets later steps read only the columns they need, and
tells the planner its true size. Only folders that this module created, under fresh random names, are ever removed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from earmark.sources.folders import join_path, resolve_hadoop_path


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="earmark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory, for output with no configured location."""
    return join_path(checkpoint_folder(spark), f"earmark-{label}-{uuid.uuid4().hex}")


def resolve_output_folder(spark: SparkSession, root: str | None, label: str) -> str:
    """Return a job's output ``root``, or a :func:`new_scratch_path` if it is ``None``. An empty root is rejected."""
    if root == "":
        raise ValueError(
            "this job stores its result, so its output root must not be empty"
        )
    return new_scratch_path(spark, label) if root is None else root


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. The table is deleted when the application exits."""
    spark = rows.sparkSession
    return _write_and_read(rows, _new_scratch_folder(spark, label), spark)


@contextmanager
def staged(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the ``with`` block exits.

    ``spark`` is the session used to read the table back. Streaming jobs pass their own session because the
    micro-batch session has adaptive query execution disabled.
    """
    spark = spark or rows.sparkSession
    folder = _new_scratch_folder(spark, label)
    try:
        yield _write_and_read(rows, folder, spark)
    finally:
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def _new_scratch_folder(spark: SparkSession, label: str) -> str:
    folder = new_scratch_path(spark, label)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _write_and_read(rows: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(folder, mode="append")
    return spark.read.schema(rows.schema).parquet(folder)
