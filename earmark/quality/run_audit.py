"""Run audits: input size and schema, data quality violations, cleaning impact and catalog join impact."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.measures import (
    classify_duration,
    has_valid_duration,
    has_valid_hours,
    percent,
    total,
)
from earmark.operators.frames import union_all
from earmark.preparation.catalog import COPIES, Catalog
from earmark.preparation.sessions import ALL_SESSIONS, SessionFilter, with_parsed_dates
from earmark.quality.profiles import (
    describe_table,
    list_violations,
    build_null_checks,
    repeated_keys,
)
from earmark.schema import APP_VERSION, DURATION, HOURS, SESSION_ID, TITLE
from earmark.sources.scratch import materialize

_GROUP_KEYS = (TITLE, "selected", "valid")


@dataclass(frozen=True)
class RunAudit:
    """Audits of raw ``sessions`` and a ``catalog``. Session metrics come from ``counters``, except duplicate IDs."""

    sessions: DataFrame
    catalog: Catalog
    session_filter: SessionFilter
    counters: DataFrame

    @classmethod
    def of(
        cls,
        sessions_df: DataFrame,
        catalog: Catalog,
        session_filter: SessionFilter = ALL_SESSIONS,
    ) -> RunAudit:
        """Create an instance with lazy counters, so each audit scans only the session columns it needs."""
        parsed_df = with_parsed_dates(sessions_df)
        counters_df = parsed_df.select(
            TITLE,
            session_filter.condition.alias("selected"),
            has_valid_hours().alias("valid"),
            F.lit(1).alias("sessions"),
            *(
                check.cast("int").alias(f"nulls_{i}")
                for i, check in enumerate(build_null_checks(parsed_df).values())
            ),
        )
        return cls(sessions_df, catalog, session_filter, counters_df)

    def counted_once(self) -> RunAudit:
        """Return a copy with the counters pre-aggregated per title and materialized in a single pass."""
        sum_exprs = (
            F.sum(name).alias(name)
            for name in self.counters.columns
            if name not in _GROUP_KEYS
        )
        return replace(
            self,
            counters=materialize(
                self.counters.groupBy(*_GROUP_KEYS).agg(*sum_exprs), "counters"
            ),
        )

    def input_shapes(self) -> DataFrame:
        """Return the size and schema of both inputs and, if a filter is active, of the filtered sessions."""
        profile_dfs = [
            describe_table(
                self.sessions, "sessions", self.counters.select(total("sessions"))
            ),
            describe_table(self.catalog.titles, "titles"),
        ]
        if self.session_filter.is_active:
            filtered_df = self.session_filter.apply(self.sessions)
            profile_dfs.append(
                describe_table(
                    filtered_df,
                    "sessions_filtered",
                    self._selected.select(total("sessions")),
                )
            )
        return union_all(profile_dfs)

    def input_findings(self) -> DataFrame:
        """Return the violation count for each failed check on either input. Unparseable dates count as null."""
        titles_df = self.catalog.titles
        session_checks = {
            ("null_values", column): total(self._nulls(column))
            for column in self.sessions.columns
        }
        session_checks["invalid_hours", HOURS] = _count_sessions_where(~F.col("valid"))
        title_checks = {
            ("null_values", column): F.count_if(check)
            for column, check in build_null_checks(titles_df).items()
        }
        for category in ("nan", "zero", "negative"):
            title_checks[f"{category}_duration", DURATION] = F.count_if(
                classify_duration() == category
            )
        violation_dfs = [
            list_violations(self._selected, "sessions", session_checks),
            list_violations(titles_df, "titles", title_checks),
        ]
        sessions_df = self.session_filter.apply(self.sessions)
        for name, df, key in (
            ("sessions", sessions_df, SESSION_ID),
            ("titles", titles_df, TITLE),
        ):
            violation_dfs.append(
                list_violations(
                    repeated_keys(df, key),
                    name,
                    {("duplicate_keys", key): F.count("*")},
                )
            )
        return union_all(violation_dfs)

    def cleaning_effect(self) -> DataFrame:
        """Return one row of cleaning metrics: sessions dropped, app versions filled and durations imputed."""
        is_valid = F.col("valid")
        imputed_count = self.catalog.titles.select(
            F.count_if(~has_valid_duration())
        ).scalar()
        median = F.lit(self.catalog.median_duration).cast("double")
        return self._selected.select(
            total("sessions").alias("sessions_before"),
            _count_sessions_where(is_valid).alias("sessions_after"),
            _count_sessions_where(~is_valid).alias("sessions_dropped"),
            total(F.when(is_valid, self._nulls(APP_VERSION))).alias("versions_filled"),
        ).withColumns({"durations_replaced": imputed_count, "median_hours": median})

    def join_effect(self) -> DataFrame:
        """Return one row counting the catalog join's orphan sessions and fan-out rows, which can offset each other.

        Both sides are pre-aggregated per title, so the row-level join is never executed.
        """
        title_counts_df = (
            self._selected.where("valid")
            .groupBy(TITLE)
            .agg(F.sum("sessions").alias("sessions"))
        )
        sessions = F.col("sessions")
        copies = F.col(COPIES)
        metrics_df = title_counts_df.join(
            self.catalog.copies_by(), TITLE, "left"
        ).select(
            total(sessions).alias("rows_before"),
            total(sessions * copies).alias("rows_after"),
            _count_sessions_where(copies.isNull()).alias("orphan_rows"),
            total(sessions * (copies - 1)).alias("added_rows"),
        )
        net_rows_lost = F.col("rows_before") - F.col("rows_after")
        return metrics_df.withColumn(
            "net_lost_percent", percent(net_rows_lost, F.col("rows_before"))
        )

    def joined_titles(self, limit: int) -> list[str]:
        """Return up to ``limit`` arbitrary title IDs that have at least one joined row."""
        played_df = self._selected.where("valid").select(TITLE).distinct()
        return [
            title
            for (title,) in played_df.join(
                self.catalog.copies_by(), TITLE, "left_semi"
            ).take(limit)
        ]

    @property
    def _selected(self) -> DataFrame:
        return self.counters.where("selected")

    def _nulls(self, column: str) -> Column:
        return F.col(f"nulls_{self.sessions.columns.index(column)}")


def _count_sessions_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("sessions")))
