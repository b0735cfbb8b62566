"""Storage for published marts, with one Parquet folder per mart under an output root."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.measures import total
from earmark.operators.frames import union_all
from earmark.operators.joins import null_safe_semi_join, null_safe_anti_join
from earmark.schema import MART_NAMES, MARTS, require_columns
from earmark.sources.folders import (
    join_path,
    exists,
    is_complete,
    replace_files,
    touch,
    write_folder,
)

_MAX_PUSHDOWN_KEYS = 1_000


def hours_column(mart: str) -> str:
    """Return the name of the mart's total hours column."""
    return "hours_spent" if mart == "daily_user_mart" else "total_hours"


def mart_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per mart with its row count and total hours."""
    return union_all(
        df.select(
            F.lit(mart).alias("mart"),
            F.count("*").alias("row_count"),
            total(hours_column(mart)).alias("total_hours"),
        )
        for mart, df in marts.items()
    )


@dataclass(frozen=True)
class MartStore:
    """Reads and writes marts stored at ``<root>/<mart>.parquet``."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("the marts need an output root")

    def path(self, mart: str) -> str:
        return join_path(self.root, f"{mart}.parquet")

    def write(self, mart: str, df: DataFrame, run_id: str | None = None) -> DataFrame:
        """Overwrite a single mart and return the stored data. If given, ``run_id`` is recorded in a marker file."""
        stored_df = write_folder(
            require_columns(df, MARTS[mart], mart), self.path(mart), compression="zstd"
        )
        if run_id:
            touch(self.spark, self._run_marker(mart, run_id))
        return stored_df

    def patch(
        self,
        mart: str,
        keys_df: DataFrame,
        updates_df: DataFrame,
        **recomputed_columns: Column,
    ) -> None:
        """Replace rows matching the single-column ``keys_df`` with ``updates_df``, rewriting only the affected files.

        ``recomputed_columns`` apply to every row, so passing any rewrites all files.
        """
        stored_df = self.read(mart)
        folder = self.path(mart)
        file_names = (
            [file.rpartition("/")[2] for file in stored_df.inputFiles()]
            if recomputed_columns
            else _find_files_with_keys(stored_df, keys_df)
        )
        affected_df = self.spark.read.schema(stored_df.schema).parquet(
            *(join_path(folder, name) for name in file_names)
        )
        patched_df = union_all(
            [null_safe_anti_join(affected_df, keys_df), updates_df], fill_missing=True
        ).withColumns(recomputed_columns)
        replace_files(
            require_columns(patched_df, MARTS[mart], mart), folder, file_names
        )

    def is_from_run(self, mart: str, run_id: str) -> bool:
        """Return whether the mart was last written by ``run_id`` and that write completed."""
        return exists(self.spark, self._run_marker(mart, run_id))

    def read(self, mart: str) -> DataFrame:
        """Read a mart and validate its schema."""
        return require_columns(
            self.spark.read.parquet(self.path(mart)), MARTS[mart], self.path(mart)
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Read all five marts, keyed by name."""
        return {mart: self.read(mart) for mart in MART_NAMES}

    def is_complete(self) -> bool:
        """Return whether all five marts exist and were fully written."""
        return all(is_complete(self.spark, self.path(mart)) for mart in MART_NAMES)

    def _run_marker(self, mart: str, run_id: str) -> str:
        return join_path(self.path(mart), f"_RUN_{quote(run_id, safe='')}")


def _find_files_with_keys(stored_df: DataFrame, keys_df: DataFrame) -> list[str]:
    """Return the names of files with any key in ``keys_df``. Small key sets use predicate pushdown to skip files."""
    [key] = keys_df.columns
    file_keys_df = stored_df.select(key, "_metadata.file_name")
    key_values = [value for (value,) in keys_df.take(_MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) > _MAX_PUSHDOWN_KEYS:
        matched_df = null_safe_semi_join(file_keys_df, keys_df)
    else:
        matches_key = F.col(key).isin(
            [value for value in key_values if value is not None]
        )
        matched_df = file_keys_df.where(
            matches_key | F.col(key).isNull() if None in key_values else matches_key
        )
    return [name for (name,) in matched_df.select("file_name").distinct().collect()]
