"""Tests for the on-disk size of marts."""

from hashlib import sha256

from earmark.plans.publish import publish_folder
from tests.comparison import data_files, rows_of
from tests.samples import session, title, write_folder


def test_user_ids_are_compressed_on_disk(spark, tmp_path):
    users = sorted(sha256(str(i).encode()).hexdigest() for i in range(10_000))
    data_dir = write_folder(
        tmp_path / "data", [session(i, user) for i, user in enumerate(users)], [title()]
    )
    marts = publish_folder(
        spark, data_dir, str(tmp_path / "marts"), marts=["daily_user_mart"]
    ).marts
    assert rows_of(marts["daily_user_mart"], "puid") == [(user,) for user in users]
    assert sum(
        file.stat().st_size for file in data_files(tmp_path / "marts")
    ) < 0.7 * sum(map(len, users))
