import json

from earmark.quality.queries import preview_rows
from tests.comparison import rows_of
from tests.metering import metered
from tests.samples import session, title, write_folder


def test_preview_avoids_joining_all_rows(spark, no_broadcast, tmp_path):
    sessions = [session(i, f"u{i // 10}", f"t{i % 10}") for i in range(20_000)]
    sessions += [
        session(-3, title="A"),
        session(-2, title="C"),
        session(-1, title="B", hours=25.0),
    ]
    titles = [title(name) for name in ("B", "C", "C", *(f"t{i}" for i in range(10)))]
    with metered(spark) as metrics:
        previews = rows_of(
            preview_rows(spark, write_folder(tmp_path, sessions, titles))
        )
    assert [
        json.loads(row)["audition_id"]
        for name, _, row in previews
        if name == "joined_rows"
    ] == [-2, -2, 0, 10, 20]
    assert metrics.rows_shuffled < 2 * len(sessions)
