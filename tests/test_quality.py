import math

from earmark.quality import queries
from tests.comparison import rows_of
from tests.samples import session, title, write_folder


def test_audits_detect_nan_not_reflected_in_parquet_statistics(spark, tmp_path):
    data_dir = write_folder(
        tmp_path,
        [session(), session(hours=math.nan)],
        [title(), title(duration=math.nan)],
    )
    assert rows_of(queries.invalid_hours_audit(spark, data_dir)) == [("nan", "ok", 1)]
    assert rows_of(queries.duration_audit(spark, data_dir)) == [(2, 0, 1, 0, 0, 1)]


def test_quality_report_on_tiny_tables(spark, tiny_dir):
    findings = rows_of(queries.quality_report(spark, tiny_dir))
    assert [finding for finding in findings if finding[1] != "null_values"] == [
        ("sessions", "duplicate_keys", "audition_id", 1),
        ("sessions", "invalid_hours", "hours", 3),
        ("titles", "negative_duration", "main_content_duration_hours", 1),
        ("titles", "zero_duration", "main_content_duration_hours", 1),
    ]
    assert ("sessions", "null_values", "app_version", 11) in findings


def test_exact_duplicates_are_distinguished_from_conflicts_treating_nans_as_equal(
    spark, tmp_path
):
    sessions = [session(2**40, hours=math.nan)] * 3 + [
        session(None, user="a"),
        session(None, user="A"),
        session(7),
    ]
    data_dir = write_folder(tmp_path, sessions, [title("A"), title("a"), title("A ")])
    duplicates = rows_of(queries.duplicate_keys(spark, data_dir))
    assert duplicates == [("sessions", str(2**40), 3, 1), ("sessions", None, 2, 2)]


def test_audits_run_when_no_duration_is_valid(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, [session(), session(title="unlisted")], [title(duration=None)] * 2
    )
    assert rows_of(queries.cleaning_audit(spark, data_dir)) == [(2, 2, 0, 2, 2, None)]
    assert rows_of(queries.join_audit(spark, data_dir)) == [(2, 2, 1, 1, 0.0)]
