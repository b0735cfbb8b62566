"""Tests for the scan cost of reconciling stored marts."""

from earmark.plans.publish import publish_folder
from earmark.quality.reconcile import reconcile
from earmark.sources.mart_store import MartStore
from tests.comparison import rows_of
from tests.metering import metered
from tests.samples import TINY_MARTS


def test_user_and_daily_user_marts_are_reconciled_in_one_pass(
    spark, tiny_dir, tmp_path
):
    publish_folder(spark, tiny_dir, str(tmp_path))
    with metered(spark) as metrics:
        results = rows_of(reconcile(MartStore(spark, str(tmp_path))))
    assert results == [
        ("content_mart", 4, 0, 0),
        ("daily_user_mart", 4, 0, 0),
        ("user_mart", 4, 0, 0),
    ]
    expected_scans = {
        "user_content_mart": 2,
        "user_mart": 1,
        "content_mart": 1,
        "daily_user_mart": 1,
    }
    assert metrics.rows_read == sum(
        scan_count * len(TINY_MARTS[mart])
        for mart, scan_count in expected_scans.items()
    )
