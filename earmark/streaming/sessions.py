"""Session ingestion: accept or quarantine each message, and track the latest version of each session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earmark.functions.dates import parse_date
from earmark.functions.measures import has_valid_hours
from earmark.operators.changes import SESSION_FEED_SPEC
from earmark.operators.joins import DimensionJoin
from earmark.preparation.catalog import COPIES, Catalog
from earmark.preparation.sessions import fill_versions
from earmark.schema import (
    BUSINESS_DATE,
    DELIVERY_ID,
    SESSION_DATE,
    SESSION_FEED,
    SESSION_ID,
    TITLE,
    concat_schemas,
)
from earmark.sources.batch_log import BatchLog
from earmark.sources.folders import join_path
from earmark.sources.scratch import staged
from earmark.sources.versioned_table import VersionedTable
from earmark.streaming.job import StreamJob

ACCEPTED = "accepted"


class SessionIngest(StreamJob):
    """Deduplicates messages by delivery ID and writes each to ``accepted``, or to ``quarantine`` with a reason."""

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog) -> None:
        super().__init__(spark, root)
        self._catalog = catalog
        schema = concat_schemas(
            SESSION_FEED,
            StructType().add(SESSION_DATE, "date").add("outcome", "string"),
        )
        self.accepted = BatchLog(spark, join_path(root, "accepted"), schema)
        self.quarantine = BatchLog(spark, join_path(root, "quarantine"), schema)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return fill_versions(feed.dropDuplicates([DELIVERY_ID])).withColumn(
            SESSION_DATE, parse_date(BUSINESS_DATE)
        )

    def store(self, batch: DataFrame, version: int) -> None:
        outcome = (
            F.when(~has_valid_hours(), "invalid_hours")
            .when(F.col(COPIES).isNull(), "unknown_title")
            .otherwise(ACCEPTED)
        )
        with staged(batch, "messages", self.spark) as messages:
            join_titles = DimensionJoin(messages, self._catalog.titles, TITLE)
            enriched = join_titles(
                messages, self._catalog.copies_by(), "left", salt_by=[DELIVERY_ID]
            )
            validated = enriched.withColumn("outcome", outcome)
            self.accepted.write(validated.where(F.col("outcome") == ACCEPTED), version)
            self.quarantine.write(
                validated.where(F.col("outcome") != ACCEPTED), version
            )

    def read(self) -> DataFrame:
        return self.accepted.read().unionByName(self.quarantine.read())


class LatestSessions(StreamJob):
    """Maintains the latest version and the version count of every session.

    The state store tracks the latest version, so a micro-batch reads and writes only the sessions it contains.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._details = [name for name in SESSION_FEED.names if name != SESSION_ID]
        schema = StructType(
            [SESSION_FEED[name] for name in (SESSION_ID, *self._details)]
        ).add("versions", "long")
        self._table = VersionedTable(
            spark, join_path(root, "sessions"), schema, [SESSION_ID]
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        latest_record = F.max_by(
            F.struct(*self._details), F.struct(*SESSION_FEED_SPEC.order)
        )
        return (
            feed.where(F.col(SESSION_ID).isNotNull())
            .dropDuplicates([DELIVERY_ID])
            .groupBy(SESSION_ID)
            .agg(latest_record.alias("current"), F.count("*").alias("versions"))
            .select(SESSION_ID, "current.*", "versions")
        )

    def store(self, batch: DataFrame, version: int) -> None:
        self._table.write_changes(batch, version)

    def read(self) -> DataFrame:
        return self._table.read()
