"""Tests that selective joins preserve the unmatched rows of a large table without shuffling them."""

import pytest
from pyspark.sql import functions as F

from earmark.operators import sieve
from earmark.operators.changes import SESSION_FEED_SPEC, TableRevision
from tests.comparison import rows_of
from tests.metering import metered
from tests.samples import frame, message, plain_frame, session

ROWS, TEXT_BYTES = 5_000, 128


@pytest.fixture
def wide_rows(spark):
    return spark.range(ROWS).select(
        "id", F.sha2(F.col("id").cast("string"), 512).alias("text")
    )


@pytest.mark.parametrize(("words", "columns"), [(1, ["a"]), (2**20, ["a", "b"])])
def test_candidate_split_preserves_rows_and_has_no_false_negatives(
    spark, no_broadcast, monkeypatch, words, columns
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    matches = [(None, None), (None, 1), (1, None), (7, 7), (7, 7)]
    df = plain_frame(spark, "a int, b int", matches + [(i, 0) for i in range(10, 300)])
    candidates_df, unmatched_df = sieve.split_join_candidates(
        df, plain_frame(spark, "a int, b int", [*matches, (-1, 0)]).select(columns)
    )
    assert rows_of(candidates_df.union(unmatched_df)) == rows_of(df)
    unmatched_rows = rows_of(unmatched_df)
    assert len(unmatched_rows) > 200 and not set(unmatched_rows) & set(matches)


def test_revision_shuffles_only_keys_of_unchanged_rows(spark, no_broadcast, wide_rows):
    base_df = frame(
        spark, "sessions", [session(id, text) for id, text in wide_rows.collect()]
    )
    feed_df = frame(spark, "session_feed", [message(1, 0, session(3, "new"))])
    with metered(spark) as metrics:
        merged_rows = rows_of(
            TableRevision.of(SESSION_FEED_SPEC, base_df, feed_df).after(),
            "audition_id",
            "puid",
        )
    assert len(merged_rows) == ROWS and merged_rows[3] == (3, "new")
    assert metrics.bytes_shuffled < ROWS * TEXT_BYTES / 4
