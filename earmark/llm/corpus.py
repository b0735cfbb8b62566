"""Helpers for document DataFrames, which have ``doc_id`` and ``text`` columns.

Ids should be unique and non-null, but no operator relies on that. Results are joined back to their documents on a
composite key of the id and a hash of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm.relational import broadcast_if_small, store
from earmark.sources.folders import join_path

DOC_ID = "doc_id"
TEXT = "text"
TEXT_HASH = "text_hash"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and Spark's default suits rows much smaller than documents.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``text_hash`` and ``text``, to avoid name collisions with an operator's own columns."""
    return documents.select(
        F.col(DOC_ID).cast("long"), F.xxhash64(TEXT).alias(TEXT_HASH), TEXT
    )


def document_join_condition(documents_alias: str, results_alias: str) -> Column:
    """Build the condition that joins results to their documents on ``doc_id`` (null-safe) and text hash."""
    same_id = F.col(f"{documents_alias}.{DOC_ID}").eqNullSafe(
        F.col(f"{results_alias}.{DOC_ID}")
    )
    return same_id & (
        F.xxhash64(f"{documents_alias}.{TEXT}") == F.col(f"{results_alias}.{TEXT_HASH}")
    )


def semi_join_documents(documents: DataFrame, document_keys: DataFrame) -> DataFrame:
    """Return the ``documents`` that match ``document_keys`` on ``doc_id`` and ``text_hash``, keeping all columns."""
    return _filter_by_document_keys(documents, document_keys, "left_semi")


def anti_join_documents(documents: DataFrame, document_keys: DataFrame) -> DataFrame:
    """Return the ``documents`` with no match in ``document_keys``; the complement of :func:`semi_join_documents`."""
    return _filter_by_document_keys(documents, document_keys, "left_anti")


def _filter_by_document_keys(
    documents: DataFrame, document_keys: DataFrame, how: str
) -> DataFrame:
    keys = broadcast_if_small(store(document_keys.select(DOC_ID, TEXT_HASH), "listed"))
    return documents.alias("documents").join(
        keys.alias("listed"), document_join_condition("documents", "listed"), how
    )
