from hashlib import sha512

from earmark.plans.publish import publish_folder
from tests.comparison import rows_of
from tests.metering import metered
from tests.samples import session, title, write_folder


def test_preview_returns_five_joined_rows_without_shuffling_all_sessions(
    spark, no_broadcast, tmp_path
):
    users = (sha512(str(i).encode()).hexdigest() for i in range(5_000))
    sessions = [
        session(i, user, "unlisted" if i < 100 else "A") for i, user in enumerate(users)
    ]
    with metered(spark) as metrics:
        reports = publish_folder(
            spark, write_folder(tmp_path, sessions, [title()]), "", diagnostics=True
        ).reports
    assert rows_of(reports["joined_rows_preview"], "main_content_id") == [("A",)] * 5
    assert metrics.bytes_shuffled < 5_000 * 128 / 4
