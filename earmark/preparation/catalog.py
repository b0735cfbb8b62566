"""Clean the catalog and build the narrow lookup tables that sessions are joined to."""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.genres import split_genres
from earmark.functions.measures import has_valid_duration
from earmark.operators.frames import repartition_for_fan_out
from earmark.operators.quantiles import exact_quantiles
from earmark.schema import CONTENT_TYPE, DURATION, GENRE, GENRE_LIST, TITLE

# Weight column: the number of catalog rows, or genre occurrences in them, that a lookup row represents.
COPIES = "copies"

# Array column holding a title's content types and genres, and the facet codes that distinguish them.
LABELS = "labels"
TYPE_FACET, GENRE_FACET = 0, 1


class NoValidDurationError(ValueError):
    """Raised when durations need imputing but the catalog has no valid duration to compute a median from."""


class Catalog:
    """The title catalog, which may contain duplicate keys.

    A session counts once per matching catalog row. Lookups therefore deduplicate rows and record their count in
    ``copies``. Sums are multiplied by this weight, which avoids join fan-out from duplicates.
    """

    def __init__(self, titles: DataFrame) -> None:
        self.titles = titles

    @property
    def attributes(self) -> list[str]:
        """The available title attributes: all non-key columns, plus ``genre``."""
        return [name for name in self.titles.columns if name not in (TITLE, GENRE)] + [
            GENRE
        ]

    @cached_property
    def median_duration(self) -> float | None:
        """The exact lower median of all valid durations, including unplayed titles; ``None`` if there are none."""
        return exact_quantiles(
            self.titles.where(has_valid_duration()), DURATION, [Fraction(1, 2)]
        )[0]

    def estimate_median(self, rank_error: float = 0.01) -> DataFrame:
        """Return one row with the count and approximate median of valid durations, computed in a single pass."""
        return self.titles.where(has_valid_duration()).select(
            F.count("*").alias("usable_rows"),
            F.percentile_approx(DURATION, 0.5, round(2 / rank_error)).alias(
                "median_hours"
            ),
        )

    def require_median(self) -> float | None:
        """Return the median duration, or ``None`` for an empty catalog. Raise if a non-empty catalog has no median."""
        if self.median_duration is None and not self.titles.isEmpty():
            raise NoValidDurationError(
                f"no title has a positive {DURATION}, so there is no median to fill in"
            )
        return self.median_duration

    def duration(self) -> Column:
        """Return the duration column with null, NaN, zero and negative values replaced by the median."""
        return F.when(has_valid_duration(), F.col(DURATION)).otherwise(
            self.require_median()
        )

    def imputed(self) -> DataFrame:
        """Return all rows with invalid durations imputed."""
        return self.titles.withColumn(DURATION, self.duration())

    def cleaned(self) -> DataFrame:
        """Return all rows with invalid durations imputed and genres parsed into an array."""
        return self.imputed().withColumn(GENRE_LIST, split_genres(GENRE_LIST))

    def spread_by(self, *attributes: str) -> DataFrame:
        """Select non-null keys and cleaned ``attributes``. Requesting ``genre`` yields one row per non-empty genre."""
        df = self.imputed() if DURATION in attributes else self.titles
        if {GENRE, GENRE_LIST}.intersection(attributes):
            df = df.withColumn(GENRE_LIST, split_genres(GENRE_LIST))
        if GENRE in attributes:
            # explode_outer keeps Spark from parsing the string a second time just to check for an empty array.
            df = df.withColumn(GENRE, F.explode_outer(GENRE_LIST)).where(
                F.col(GENRE) != ""
            )
        return df.where(F.col(TITLE).isNotNull()).select(TITLE, *attributes)

    def copies_by(self, *attributes: str) -> DataFrame:
        """Return one row per title and combination of ``attributes``, with its row count in ``copies``."""
        return (
            self.spread_by(*attributes)
            .groupBy(TITLE, *attributes)
            .agg(F.count("*").alias(COPIES))
        )

    def lengths(self) -> DataFrame:
        """Return one row per title with its ``copies`` and maximum duration after imputation."""
        keyed_titles = self.titles.where(F.col(TITLE).isNotNull())
        return keyed_titles.groupBy(TITLE).agg(
            F.count("*").alias(COPIES), F.max(self.duration()).alias(DURATION)
        )

    def summaries(self) -> DataFrame:
        """Return :meth:`lengths` plus a ``labels`` array of each title's distinct content types and genres.

        Each label has a ``facet``, a ``value`` and ``mentions``, its occurrence count in the title's rows. Duplicates
        are aggregated before collection, so the array stays small even for heavily duplicated keys. Genres are
        shuffled as their original string and split afterwards.
        """
        values = F.concat(
            F.array(CONTENT_TYPE),
            F.array_remove(F.coalesce(split_genres(GENRE_LIST), F.array()), ""),
        )
        facet = F.when(F.col("index") == 0, TYPE_FACET).otherwise(GENRE_FACET)
        grouped = self.imputed().groupBy(TITLE, CONTENT_TYPE, GENRE_LIST)
        return (
            repartition_for_fan_out(
                grouped.agg(
                    F.count("*").alias(COPIES), F.max(DURATION).alias(DURATION)
                ),
                TITLE,
            )
            .select(
                TITLE,
                COPIES,
                DURATION,
                F.posexplode_outer(values).alias("index", "value"),
            )
            .groupBy(TITLE, facet.alias("facet"), "value")
            .agg(F.sum(COPIES).alias("mentions"), F.max(DURATION).alias(DURATION))
            .groupBy(TITLE)
            .agg(
                F.sum(F.when(F.col("facet") == TYPE_FACET, F.col("mentions"))).alias(
                    COPIES
                ),
                F.max(DURATION).alias(DURATION),
                F.collect_list(F.struct("facet", "value", "mentions")).alias(LABELS),
            )
        )

    def genres(self) -> DataFrame:
        """Return the distinct title-genre pairs across all catalog rows."""
        return self.copies_by(GENRE).drop(COPIES)
