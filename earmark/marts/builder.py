"""Transformations that build the five data marts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.functions.dates import weekday_label
from earmark.functions.measures import round_hours, completion_fraction
from earmark.marts.plays import PLAY_GRAIN, roll_up, sessions_to_plays
from earmark.marts.profiles import build_user_profiles
from earmark.operators.buckets import BUCKET, colocated_join
from earmark.operators.joins import adaptive_skew_join
from earmark.preparation.catalog import COPIES, GENRE_FACET, LABELS
from earmark.preparation.usage import Usage
from earmark.schema import (
    ADULT,
    BUSINESS_DATE,
    DURATION,
    GENRE,
    HOURS,
    KIDS,
    MARTS,
    PLATFORM,
    SESSION_DATE,
    TITLE,
    USER,
)
from earmark.sources.scratch import materialize


@dataclass(frozen=True)
class MartBuilder:
    """Builds the mart DataFrames from a :class:`Usage`.

    Sessions are pre-aggregated before the catalog join, and the sessions of a hot key (a shared account or popular
    title) are never shuffled to a single task. ``by`` lists non-null session columns to use as extra grouping keys;
    the marts are computed independently for each group.
    """

    usage: Usage
    by: Sequence[str] = ()
    shared_plays: DataFrame | None = None

    @contextmanager
    def sharing_plays(self, with_labels: bool = True) -> Iterator[MartBuilder]:
        """Yield a builder with cached plays, so all marts except the daily mart share one scan of the sessions.

        The plays are cached rather than written out because caching preserves partitioning: plays from bucketed usage
        stay in their buckets. It also preserves lineage, so partitions are recomputed after an executor is lost. Only
        the user mart and the user-genre mart require ``with_labels``.
        """
        if self.usage.is_gathered:
            catalog = self.usage.catalog
            plays = self._summed(
                (BUCKET, *PLAY_GRAIN),
                catalog.summaries() if with_labels else catalog.lengths(),
            )
        else:
            plays = self.plays()
        try:
            plays.persist().count()
            yield replace(self, shared_plays=plays)
        finally:
            plays.unpersist()

    def plays(self) -> DataFrame:
        """Return the plays of catalog titles at ``PLAY_GRAIN``, joined with their title summaries.

        The result is range-partitioned by user and title. This keeps a typical user in one partition, where most
        downstream aggregation can happen map-side, while splitting a skewed user across as many partitions as needed.
        """
        if self.shared_plays is not None:
            return self.shared_plays
        return self._summed(
            PLAY_GRAIN, self.usage.catalog.summaries()
        ).repartitionByRange(USER, TITLE)

    def build(self, mart_name: str) -> DataFrame:
        """Build the mart with the given name."""
        builders = {
            "user_content_mart": self.user_content_mart,
            "user_genre_mart": self.user_genre_mart,
            "user_mart": self.user_mart,
            "content_mart": self.content_mart,
            "daily_user_mart": self.daily_user_mart,
        }
        return builders[mart_name]()

    def user_content_mart(self) -> DataFrame:
        """Return progress metrics per user and title. ``finished_percent`` is a fraction between 0 and 1."""
        return self._per_user(MartBuilder._progress)

    def _progress(self) -> DataFrame:
        hours = F.col(HOURS) * F.col(COPIES)
        sessions = F.col("sessions") * F.col(COPIES)
        completion = completion_fraction(hours, F.col(DURATION))
        return self._pairs().select(
            *self.by,
            USER,
            TITLE,
            hours.alias("total_hours"),
            sessions.alias("sessions_count"),
            completion.alias("finished_percent"),
            (completion >= 1).cast("int").alias("is_completed"),
            F.col("last_date").alias("last_listening_date"),
            (F.datediff("last_date", "first_date") + 1).alias("days_spent"),
            (hours / sessions).alias("avg_session_hours"),
        )

    def user_genre_mart(self) -> DataFrame:
        """Return hours, completions and rank per non-null user and genre. Sessions count in full for every genre."""
        return self._per_user(MartBuilder._genres)

    def _genres(self) -> DataFrame:
        is_completed = (
            completion_fraction(F.col(HOURS) * F.col(COPIES), F.col(DURATION)) >= 1
        )
        # The window runs on one row per user and genre, so its partition size is bounded by the number of genres.
        rank_window = Window.partitionBy(USER, *self.by).orderBy(
            round_hours("total_hours").desc(), GENRE
        )
        ranked = (
            self._pairs(with_labels=True)
            .select("*", F.inline_outer(LABELS))
            .where(F.col(USER).isNotNull() & (F.col("facet") == GENRE_FACET))
            .groupBy(*self.by, USER, F.col("value").alias(GENRE))
            .agg(
                F.sum(F.col(HOURS) * F.col("mentions")).alias("total_hours"),
                F.sum(F.col("sessions") * F.col("mentions")).alias("sessions_count"),
                F.count_if(is_completed).alias("completed_count"),
                F.count_if(ADULT).alias("adult_count"),
                F.count_if(KIDS).alias("kids_count"),
            )
            .withColumn("genre_rank", F.row_number().over(rank_window))
        )
        return self._in_order(ranked, "user_genre_mart")

    def user_mart(self) -> DataFrame:
        """Return each user's activity, content diversity, completion rate and favourites."""
        return self._per_user(MartBuilder._profiles)

    def _profiles(self) -> DataFrame:
        return self._in_order(build_user_profiles(self.plays(), self.by), "user_mart")

    def user_activity(self) -> DataFrame:
        """Return the user mart columns whose only catalog dependency is the row count per title."""
        plays = self._summed(PLAY_GRAIN, self.usage.catalog.copies_by())
        profiles = build_user_profiles(
            plays.withColumn(DURATION, F.lit(None).cast("double")), self.by
        )
        activity_cols = (
            "total_hours",
            "active_days",
            "unique_content_count",
            "last_date",
        )
        return profiles.select(
            *self.by, USER, *activity_cols, "adult_content_count", "kids_content_count"
        )

    def content_mart(self) -> DataFrame:
        """Return each played title's reach, completion percentage and audience share."""
        builder = self._with_title_plays()
        title_metrics = builder.title_measures()
        if self.by:
            title_metrics = adaptive_skew_join(
                title_metrics, builder.audience_size(), self.by
            )
        else:
            title_metrics = title_metrics.withColumn(
                "audience_size", builder.audience_size().scalar()
            )
        popularity = F.col("unique_users") / F.col("audience_size")
        return self._in_order(
            title_metrics.withColumn("popularity", popularity), "content_mart"
        )

    def daily_user_mart(self) -> DataFrame:
        """Return title count, hours and sessions per user and day. Null users and dates form their own groups."""
        return self._per_user(MartBuilder._days)

    def _days(self) -> DataFrame:
        daily_df = (
            self._daily_totals()
            .groupBy(*self.by, USER, F.col(BUSINESS_DATE).alias(SESSION_DATE))
            .agg(
                F.count("*").alias("content_count"),
                F.sum("total_hours").alias("hours_spent"),
                F.sum("sessions").alias("sessions_count"),
            )
        )
        return self._in_order(
            daily_df.withColumn("day_of_week", weekday_label(SESSION_DATE)),
            "daily_user_mart",
        )

    def _daily_totals(self) -> DataFrame:
        """Return totals per user, date and title. Cached bucketed plays can serve as a co-located catalog lookup."""
        grain = (USER, *self.by, BUSINESS_DATE, TITLE)
        is_bucketed = (
            self.shared_plays is not None and BUCKET in self.shared_plays.columns
        )
        if not is_bucketed or self.usage.join_titles.broadcasts(
            self.usage.catalog.copies_by()
        ):
            return self.usage.totals(*grain)
        grouped = self.usage.sessions.groupBy(*dict.fromkeys([*grain, BUCKET]))
        totals = grouped.agg(
            F.count("*").alias("sessions"), F.sum(HOURS).alias("total_hours")
        )
        joined = colocated_join(
            totals, self.shared_plays.select(BUCKET, TITLE, COPIES).distinct(), TITLE
        )
        return joined.withColumns(
            {name: F.col(name) * F.col(COPIES) for name in ("sessions", "total_hours")}
        )

    def title_reach(self) -> DataFrame:
        """Return each played title's ``unique_users``, ``total_hours`` and ``avg_finished_percent``."""
        return (
            self.user_content_mart()
            .groupBy(*self.by, TITLE)
            .agg(
                F.count(USER).alias("unique_users"),
                F.sum("total_hours").alias("total_hours"),
                (100 * F.avg("finished_percent")).alias("avg_finished_percent"),
            )
        )

    def title_measures(self) -> DataFrame:
        """Return the content mart columns that depend only on a title's own sessions (all except ``popularity``)."""
        builder = self._with_title_plays()
        platforms = (
            builder.plays()
            .groupBy(*self.by, TITLE)
            .agg(F.count_distinct(PLATFORM).alias("platforms_count"))
        )
        return builder.title_reach().join(platforms, [*self.by, TITLE])

    def audience_size(self) -> DataFrame:
        """Count distinct users with a session that matches the catalog. All null users count as one."""
        df = (
            self.usage.tallies(*self.by, USER)
            if self.shared_plays is None
            else self.shared_plays
        )
        return (
            df.select(*self.by, USER)
            .distinct()
            .groupBy(*self.by)
            .agg(F.count("*").alias("audience_size"))
        )

    def _per_user(self, build_fn: Callable[[MartBuilder], DataFrame]) -> DataFrame:
        """Build a mart that is independent per user. With bucketed usage, only skewed users are shuffled."""
        if not self.usage.is_gathered:
            return build_fn(self)
        bucketed = replace(self, by=(*self.by, BUCKET))
        if not self.usage.has_spread_users:
            return build_fn(bucketed).drop(BUCKET)
        is_skewed = F.col(BUCKET) < 0
        return (
            build_fn(bucketed._where(~is_skewed))
            .drop(BUCKET)
            .unionByName(build_fn(self._where(is_skewed)))
        )

    def _where(self, condition: Column) -> MartBuilder:
        plays = (
            None if self.shared_plays is None else self.shared_plays.where(condition)
        )
        return replace(self, usage=self.usage.where(condition), shared_plays=plays)

    def _with_title_plays(self) -> MartBuilder:
        """Return a builder that computes reach, platform counts and audience size from one scan of the sessions."""
        if self.shared_plays is not None:
            return self
        plays = self._summed((USER, TITLE, PLATFORM), self.usage.catalog.lengths())
        return replace(self, shared_plays=materialize(plays, "title-plays"))

    def _pairs(self, with_labels: bool = False) -> DataFrame:
        """Aggregate plays per user and catalog title, with the title's row count, duration and optional labels."""
        catalog = self.usage.catalog
        if self.shared_plays is None:
            return self._summed(
                (USER, TITLE), catalog.summaries() if with_labels else catalog.lengths()
            )
        title_cols = [COPIES, DURATION, LABELS] if with_labels else [COPIES, DURATION]
        return roll_up(self.shared_plays, *self.by, USER, TITLE, *title_cols)

    def _summed(self, grain: Sequence[str], lookup: DataFrame) -> DataFrame:
        extra_cols = [*self.by, *[BUCKET] * (BUCKET in grain)]
        plays = roll_up(sessions_to_plays(self.usage, extra_cols), *self.by, *grain)
        return self.usage.join_sums(plays, lookup, salt_by=[USER])

    def _in_order(self, df: DataFrame, mart_name: str) -> DataFrame:
        return df.select(*self.by, *MARTS[mart_name].names)
