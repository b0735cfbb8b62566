"""Cleaned sessions paired with their catalog: the input to every mart, report and model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.dates import date_literal
from earmark.functions.measures import MAX_SESSION_HOURS
from earmark.operators.buckets import BUCKET, BucketLayout
from earmark.operators.frames import unpivot_values, union_all
from earmark.operators.joins import DimensionJoin
from earmark.preparation.catalog import COPIES, Catalog
from earmark.preparation.sessions import clean
from earmark.schema import (
    ADULT,
    BUSINESS_DATE,
    GENRE,
    HOURS,
    KIDS,
    PLATFORM,
    SESSION_DATE,
    TITLE,
    TITLES,
    USER,
)
from earmark.sources.inputs import DataFolder

# Session columns required to build the marts.
MART_COLUMNS = (USER, TITLE, BUSINESS_DATE, PLATFORM, HOURS, ADULT, KIDS)

_MEASURE_COLUMNS = ("sessions", "total_hours")

# Number of sessions that one task can aggregate in memory for any mart.
_SESSIONS_PER_TASK = 200_000


@dataclass(frozen=True)
class Usage:
    """Valid sessions and the catalog. *Joined rows* are the result of their inner join on title.

    The join drops sessions with no catalog match and fans out on duplicate catalog keys. Few jobs need the joined
    rows themselves; most use :meth:`tallies`, which produces the same totals at lower cost.
    """

    sessions: DataFrame
    catalog: Catalog
    join_titles: DimensionJoin
    buckets: BucketLayout | None = None

    @classmethod
    def of(
        cls,
        sessions: DataFrame,
        titles: DataFrame | Catalog,
        max_hours: float = MAX_SESSION_HOURS,
    ) -> Usage:
        """Clean ``sessions`` and pair them with a catalog."""
        catalog = titles if isinstance(titles, Catalog) else Catalog(titles)
        cleaned_sessions = clean(sessions, max_hours).drop(
            GENRE, *set(TITLES.names) - {TITLE}
        )
        return cls(
            cleaned_sessions,
            catalog,
            DimensionJoin(cleaned_sessions, catalog.titles, TITLE),
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Usage:
        """Load usage from the session and catalog exports in a data folder."""
        folder = DataFolder(spark, data_dir)
        return cls.of(folder.sessions(), folder.titles())

    def where(self, condition: Column) -> Usage:
        """Filter sessions by ``condition``. The catalog and its median duration are unaffected."""
        return replace(self, sessions=self.sessions.where(condition))

    def with_sessions(self, sessions: DataFrame) -> Usage:
        """Return a copy that uses the given cleaned ``sessions``, such as a materialized subset."""
        return replace(
            self, sessions=sessions, join_titles=self.join_titles.for_facts(sessions)
        )

    @contextmanager
    def gathered(self, *columns: str) -> Iterator[Usage]:
        """Yield this usage with sessions bucketed by user and cached, keeping the mart columns and ``columns``.

        After this one shuffle, the marts and :meth:`tallies` reuse the partitioning. Each user maps to one bucket,
        except hot keys, which are salted by title and date; ``has_spread_users`` reports whether there are any.
        """
        if self.is_gathered:
            yield self
            return
        projected = self.sessions.select(
            *(
                name
                for name in self.sessions.columns
                if name in {*MART_COLUMNS, *columns}
            )
        )
        buckets = BucketLayout.of(
            projected, USER, [TITLE, BUSINESS_DATE], _SESSIONS_PER_TASK
        )
        bucketed_sessions = buckets.gather(projected)
        try:
            bucketed_sessions.persist().count()
            yield replace(self.with_sessions(bucketed_sessions), buckets=buckets)
        finally:
            bucketed_sessions.unpersist()

    @property
    def is_gathered(self) -> bool:
        """Whether the sessions have been bucketed by :meth:`gathered`."""
        return BUCKET in self.sessions.columns

    @property
    def has_spread_users(self) -> bool:
        """Whether :meth:`gathered` salted any hot user key across multiple buckets."""
        return bool(self.buckets and self.buckets.hot)

    def join_sums(
        self, aggregated: DataFrame, lookup: DataFrame, salt_by: Sequence[str]
    ) -> DataFrame:
        """Join session aggregates to a catalog lookup, preserving the partitioning of bucketed aggregates."""
        if BUCKET in aggregated.columns and not self.join_titles.broadcasts(lookup):
            return self.buckets.join(aggregated, lookup, TITLE, asking=self.sessions)
        return self.join_titles(aggregated, lookup, salt_by=salt_by)

    def with_column(self, name: str, value: Column) -> Usage:
        """Return a copy with an additional session column to group by."""
        return replace(self, sessions=self.sessions.withColumn(name, value))

    def identified(self) -> Usage:
        """Keep sessions with a non-null user."""
        return self.where(F.col(USER).isNotNull())

    def dated(self) -> Usage:
        """Keep sessions with a non-null business date, and also expose that date as ``session_date``."""
        return self.where(F.col(BUSINESS_DATE).isNotNull()).with_column(
            SESSION_DATE, F.col(BUSINESS_DATE)
        )

    def until(self, end_date: date | str) -> Usage:
        """Keep sessions with a non-null business date on or before ``end_date``."""
        return self.where(F.col(BUSINESS_DATE) <= date_literal(end_date))

    def joined_rows(self) -> DataFrame:
        """Return all joined rows: the join key, other session columns, then catalog columns with genres as an array."""
        return self.sessions_with(
            self.catalog.cleaned().drop(*set(self.sessions.columns) - {TITLE})
        )

    def sessions_with(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join individual sessions to a catalog lookup, for jobs that cannot pre-aggregate them."""
        return self.join_titles(self.sessions, lookup, how, salt_by=[USER, HOURS])

    def require_columns(self, columns: Sequence[str]) -> None:
        """Raise ``ValueError`` if any name is neither a column of the joined rows nor ``genre``."""
        available_columns = [*self.sessions.columns, *self.catalog.attributes]
        unknown_columns = [name for name in columns if name not in available_columns]
        if unknown_columns:
            raise ValueError(
                f"unknown column {', '.join(unknown_columns)}; choose from {', '.join(available_columns)}"
            )

    def tallies(self, *columns: str) -> DataFrame:
        """Return partial aggregates over the joined rows: ``columns``, ``sessions`` and ``total_hours``.

        Group by any of ``columns`` and sum the two measures to get the joined row count and total hours.
        If ``genre`` is requested, a joined row counts once per occurrence of that genre.

        Sessions are pre-aggregated if the join would shuffle or fan them out, or if results are requested per
        title. Otherwise they pass through a broadcast join directly into the caller's aggregation.
        """
        self.require_columns(columns)
        columns = list(dict.fromkeys(columns))
        catalog_cols = [name for name in columns if name not in self.sessions.columns]
        session_cols = list(
            dict.fromkeys(
                [TITLE, *(name for name in columns if name not in catalog_cols)]
            )
        )
        lookup = self.catalog.copies_by(*catalog_cols)
        if not {TITLE, GENRE}.intersection(columns) and self.join_titles.broadcasts(
            lookup
        ):
            facts = self.sessions.select(
                *session_cols,
                F.lit(1).alias("sessions"),
                F.col(HOURS).alias("total_hours"),
            )
        else:
            grouped = self.sessions.groupBy(
                *dict.fromkeys([*session_cols, *[BUCKET] * self.is_gathered])
            )
            facts = grouped.agg(
                F.count("*").alias("sessions"), F.sum(HOURS).alias("total_hours")
            )
        joined = self.join_sums(facts, lookup, salt_by=session_cols)
        return joined.select(
            *columns,
            *((F.col(name) * F.col(COPIES)).alias(name) for name in _MEASURE_COLUMNS),
        )

    def totals(self, *columns: str) -> DataFrame:
        """Aggregate :meth:`tallies` to one row per combination of ``columns``."""
        partial_totals = self.tallies(*columns)
        if TITLE in columns and (BUCKET in columns or not self.is_gathered):
            return partial_totals
        return partial_totals.groupBy(*columns).agg(
            *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS)
        )

    def per_pair(self, *aggregates: Column) -> DataFrame:
        """Aggregate sessions per user and catalog title, for measures that are unaffected by duplicates."""
        pairs = self.sessions.groupBy(USER, TITLE).agg(*aggregates)
        return self.join_titles(pairs, self.catalog.copies_by(), salt_by=[USER]).select(
            *pairs.columns
        )

    def user_tallies_by(self, dimensions: Sequence[str]) -> DataFrame:
        """Return per-user partial aggregates with ``dimensions`` unpivoted into ``dimension`` and string ``value``.

        All scalar dimensions share one pass over the sessions; ``genre`` needs its own because it fans out rows.
        """
        if not dimensions:
            raise ValueError("name at least one column")
        scalar_dims = [name for name in dimensions if name != GENRE]
        return union_all(
            map(
                self._unpivoted_tallies,
                filter(None, (scalar_dims, [GENRE] if GENRE in dimensions else [])),
            )
        )

    def distinct(self, *columns: str) -> DataFrame:
        """Return the distinct combinations of ``columns`` in the joined rows."""
        return self.totals(*columns).select(*columns)

    def _unpivoted_tallies(self, dimensions: Sequence[str]) -> DataFrame:
        # Unpivoting multiple dimensions also fans out rows. Including the title forces pre-aggregation first.
        partial_totals = self.tallies(
            USER, *dimensions, *([TITLE] if len(dimensions) > 1 else [])
        )
        values = unpivot_values(
            {name: F.col(name).cast("string") for name in dimensions},
            "dimension",
            "value",
        )
        return partial_totals.select(USER, values, *_MEASURE_COLUMNS)
