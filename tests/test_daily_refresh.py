from earmark.plans.queries import refresh_daily_user_mart
from earmark.sql_text import load_statement
from tests.comparison import assert_same_rows, run_duckdb_sql
from tests.metering import metered
from tests.samples import message, session, title, write_folder


def test_write_build_and_refresh_each_shuffle_sessions_once(
    spark, no_broadcast, tmp_path
):
    sessions = [session(i, f"u{i // 20}", f"t{i % 20}") for i in range(30_000)]
    titles = [title(f"t{i}") for i in range(20)]
    data_dir = write_folder(
        tmp_path, sessions, titles, [message(1, 0, session(3, "new", "t1"))]
    )
    with metered(spark) as metrics:
        refreshed_df = refresh_daily_user_mart(spark, data_dir)
    assert_same_rows(
        refreshed_df,
        run_duckdb_sql(load_statement("refresh_daily_user_mart"), data_dir),
    )
    assert metrics.rows_shuffled < 5 * len(sessions)
