"""A date-partitioned Parquet table whose partitions can be read or overwritten independently."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from earmark.sources.folders import join_path, exists, write_folder
from earmark.sources.scratch import staged

# Spark's placeholder for null values in partition paths.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Date objects or yyyy-MM-dd strings; None represents a null date.
Dates = Collection[date | str | None]


def is_in_dates(date_col: Column, dates: Dates) -> Column:
    """Return a predicate for whether ``date_col`` is in ``dates``, where ``None`` matches null."""
    matches_date = date_col.isin(
        [F.lit(str(value)).cast(DateType()) for value in dates if value is not None]
    )
    return matches_date | date_col.isNull() if None in dates else matches_date


def distinct_dates(df: DataFrame, date_col: Column) -> set[str | None]:
    """Collect the distinct dates (a low-cardinality set) as strings, since Python dates cannot exceed year 9999."""
    return {
        row[0]
        for row in df.select(date_col.alias("day"))
        .distinct()
        .select(F.col("day").cast("string"))
        .collect()
    }


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table at ``path`` with the given ``schema``, partitioned by ``date_column``."""

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str

    @classmethod
    def store(
        cls, df: DataFrame, path: str, date_column: str, dates: Dates | None = None
    ) -> DatePartitionedTable:
        """Overwrite the whole table with ``df``, or only the partitions for ``dates`` if given."""
        table = cls(df.sparkSession, path, df.schema, date_column)
        if dates is None:
            table._write(df, "static")
        else:
            table.replace_dates(df, dates)
        return table

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def replace_dates(self, df: DataFrame, dates: Dates) -> None:
        """Overwrite the partitions for ``dates`` with the matching rows of ``df``, leaving all others untouched."""
        date_col = F.col(self.date_column)
        with staged(
            df.where(is_in_dates(date_col, dates)).select(*self.schema.names), "dates"
        ) as staged_df:
            self._write(staged_df, "dynamic")
            # Dynamic partition overwrite skips dates with no incoming rows, so clear those partitions explicitly.
            for empty_date in {
                value and str(value) for value in dates
            } - distinct_dates(staged_df, date_col):
                partition_path = join_path(
                    self.path, f"{self.date_column}={empty_date or _NULL_PARTITION}"
                )
                if exists(self.spark, partition_path):
                    write_folder(
                        staged_df.drop(self.date_column).limit(0), partition_path
                    )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalancing coalesces a small date partition into one file and splits a skewed one across several tasks.
        writer = df.hint("rebalance", self.date_column).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=self.date_column)
