"""Tests for the shuffle volume of catalog aggregation."""

from earmark.preparation.catalog import GENRE_FACET, TYPE_FACET, Catalog
from tests.metering import metered
from tests.samples import frame, title


def test_summaries_do_not_shuffle_one_row_per_genre(spark):
    genres = [f"g{n:02}" for n in range(20)]
    genres_text = ", ".join(f"'{genre}'" for genre in genres)
    titles = [title(f"t{n}", 2.0, genres_text) for n in range(500)]
    titles += [
        title("t0", 3.0, genres_text),
        title("t0", 1.0, "'g00', 'g00'", "Audiobook"),
    ]
    catalog = Catalog(frame(spark, "titles", titles))
    assert catalog.median_duration == 2.0
    with metered(spark) as metrics:
        summaries = {
            title_id: summary for title_id, *summary in catalog.summaries().collect()
        }
    row_count, duration, labels = summaries["t0"]
    assert (len(summaries), row_count, duration) == (500, 3, 3.0)
    expected_genre_labels = [
        (GENRE_FACET, genre, 4 if genre == "g00" else 2) for genre in genres
    ]
    assert sorted(labels) == [
        (TYPE_FACET, "Audiobook", 1),
        (TYPE_FACET, "Book", 2),
        *expected_genre_labels,
    ]
    assert metrics.rows_shuffled <= 2 * len(titles)
