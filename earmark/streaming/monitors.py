"""Streaming monitors for the session feed: top titles and hourly data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earmark.functions.dates import to_business_date, parse_date, truncate_to_utc_hour
from earmark.functions.measures import has_valid_hours
from earmark.operators.frames import union_all
from earmark.operators.joins import fits_broadcast
from earmark.operators.ranking import top_per_group
from earmark.preparation.catalog import Catalog
from earmark.schema import BUSINESS_DATE, DELIVERY_ID, SENT_AT, TITLE, USER
from earmark.sources.folders import join_path
from earmark.sources.scratch import staged
from earmark.sources.versioned_table import VersionedTable
from earmark.streaming.job import StreamJob

_WINDOW_TITLE_KEYS = ["window_start", TITLE]


class TopTitles(StreamJob):
    """Ranks the top catalog titles by distinct non-null users in sliding windows over the send time.

    The state store tracks the users of each title per window. It uses an aggregation because partial aggregation
    collapses a hot key's duplicates within each task, whereas ``dropDuplicates`` would shuffle them all to one task.

    Messages are treated as independent events, so a title's count never decreases. A micro-batch therefore only
    needs to rank a window's previous top titles and the titles whose counts increased, rather than all titles.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: Catalog,
        length: str = "24 hours",
        slide: str = "6 hours",
        limit: int = 10,
    ) -> None:
        super().__init__(spark, root)
        self._catalog = catalog
        self._length = length
        self._slide = slide
        self._limit = limit
        schema = StructType.fromDDL(
            f"window_start timestamp, title_rank int, {TITLE} string, users long"
        )
        self._chart = VersionedTable(
            spark, join_path(root, "chart"), schema, ["window_start", "title_rank"]
        )
        counts_schema = StructType(
            [field for field in schema if field.name != "title_rank"]
        )
        self._counts = VersionedTable(
            spark,
            join_path(root, "counts"),
            counts_schema,
            _WINDOW_TITLE_KEYS,
            cluster_by=["window_start"],
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        plays = feed.where(
            F.col(USER).isNotNull() & F.col(TITLE).isNotNull() & has_valid_hours()
        )
        catalog_titles = self._catalog.copies_by()
        if fits_broadcast(catalog_titles):
            # This filter only reduces the state size, so it is not worth a shuffle.
            plays = plays.join(F.broadcast(catalog_titles), TITLE, "left_semi")
        window_start = F.window(SENT_AT, self._length, self._slide)["start"].alias(
            "window_start"
        )
        # current_timestamp() is constant within a micro-batch, so a user is new if all their timestamps are equal.
        return (
            plays.select(
                window_start, TITLE, USER, F.current_timestamp().alias("seen_at")
            )
            .groupBy(*_WINDOW_TITLE_KEYS, USER)
            .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        )

    def store(self, batch: DataFrame, version: int) -> None:
        new_user_counts = (
            batch.where("is_new")
            .groupBy(*_WINDOW_TITLE_KEYS)
            .agg(F.count("*").alias("users"))
        )
        with staged(new_user_counts, "newcomers", self.spark) as deltas:
            valid_deltas = deltas.join(self._catalog.copies_by(), TITLE, "left_semi")
            previous_counts = self._counts.read(
                version - 1, self._counts.near(deltas)
            ).join(deltas, _WINDOW_TITLE_KEYS, "left_semi")
            totals = (
                valid_deltas.unionByName(previous_counts)
                .groupBy(*_WINDOW_TITLE_KEYS)
                .agg(F.sum("users").alias("users"))
            )
            self._counts.write_changes(totals, version)
        updated_counts = self._counts.changes(version).select(
            *_WINDOW_TITLE_KEYS, "users"
        )
        previous_top = self._chart.read(version - 1).join(
            updated_counts.select("window_start").distinct(), "window_start"
        )
        candidates = updated_counts.unionByName(
            previous_top.drop("title_rank")
        ).groupBy(*_WINDOW_TITLE_KEYS)
        current_counts = candidates.agg(F.max("users").alias("users"))
        top_titles = top_per_group(
            current_counts,
            ["window_start"],
            [F.desc("users"), TITLE],
            self._limit,
            "title_rank",
        )
        self._chart.write_changes(top_titles, version)

    def read(self) -> DataFrame:
        return self._chart.read()


class QualityMonitor(StreamJob):
    """Counts deliveries, distinct messages and failures of each data quality check, per UTC hour of send time."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = StructType.fromDDL(
            "hour_start timestamp, received long, messages long, "
            "invalid_hours long, null_users long, bad_dates long, late_messages long"
        )
        self._hours = VersionedTable(
            spark, join_path(root, "hours"), schema, ["hour_start"]
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        business_date = parse_date(BUSINESS_DATE)
        checks = {
            "messages": F.lit(True),
            "invalid_hours": ~has_valid_hours(),
            "null_users": F.col(USER).isNull(),
            "bad_dates": business_date.isNull(),
            "late_messages": F.datediff(to_business_date(SENT_AT), business_date) > 1,
        }
        deliveries = feed.select(SENT_AT, F.lit(True).alias("received"))
        messages = (
            feed.withColumns(checks)
            .select(DELIVERY_ID, SENT_AT, *checks)
            .dropDuplicates([DELIVERY_ID])
        )
        return (
            union_all([deliveries, messages], fill_missing=True)
            .groupBy(truncate_to_utc_hour(SENT_AT).alias("hour_start"))
            .agg(*(F.count_if(name).alias(name) for name in ("received", *checks)))
        )

    def store(self, batch: DataFrame, version: int) -> None:
        self._hours.write_changes(batch, version)

    def read(self) -> DataFrame:
        return self._hours.read()
