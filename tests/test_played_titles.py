"""Tests that played user-title pairs are computed with a single shuffle of the sessions."""

import pytest

from earmark.discovery.similarity import played_titles
from earmark.operators import buckets
from earmark.preparation.usage import Usage
from tests.comparison import rows_of
from tests.metering import metered
from tests.samples import session, title, write_folder


@pytest.mark.parametrize(
    "trifling_bytes", [0, 2**70], ids=["huge account apart", "all users alike"]
)
def test_catalog_join_does_not_reshuffle_plays(
    spark, no_broadcast, tmp_path, monkeypatch, trifling_bytes
):
    monkeypatch.setattr(buckets, "_TRIFLING_BYTES", trifling_bytes)
    plays = [(f"u{i // 40}", f"t{i % 40}") for i in range(20_000)]
    dropped_plays = plays[:40] * 10 + [
        (None, "t1"),
        ("u1", None),
        ("u1", "unlisted"),
        ("idle", None),
    ]
    sessions = [session(i, *play) for i, play in enumerate(plays + dropped_plays)]
    data_dir = write_folder(
        tmp_path, sessions, [title(f"t{i % 41}") for i in range(45)] + [title(None)]
    )
    with metered(spark) as metrics:
        played_df = played_titles(Usage.read(spark, data_dir))
    assert rows_of(played_df) == sorted(plays)
    assert metrics.rows_shuffled < 1.2 * len(sessions)
