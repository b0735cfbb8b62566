"""An append-only table with exactly-once batch writes."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earmark.sources.folders import (
    join_path,
    list_completed_folder_numbers,
    write_folder,
)

_PREFIX = "batch="


@dataclass(frozen=True)
class BatchLog:
    """Batches stored at ``<root>/batch=<batch_id>``. Writes are idempotent: a retry overwrites the earlier attempt."""

    spark: SparkSession
    root: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_folder(df.select(*self.schema.names), self._folder(batch_id))

    def read(self, before: float = math.inf) -> DataFrame:
        """Read all completed batches, optionally limited to batch IDs less than ``before``."""
        batch_ids = [
            batch_id
            for batch_id in list_completed_folder_numbers(
                self.spark, self.root, _PREFIX
            )
            if batch_id < before
        ]
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, batch_ids)
        )

    def _folder(self, batch_id: int) -> str:
        return join_path(self.root, f"{_PREFIX}{batch_id}")
