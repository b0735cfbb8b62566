"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "score count size row slot shard kept text_hash node words line value before label copies position _cell id key"
).split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame via Arrow so that Spark can read it without a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' own, to check that name collisions do not affect results."""
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def words(
    seed: object, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def prose(seed: object, count: int, alphabet: str = string.ascii_lowercase) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(seed, count, alphabet))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls last, matching the order of ``rows_of``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
