from earmark.marts.features import build_user_title_features
from earmark.marts.writer import write_marts
from earmark.preparation.usage import Usage
from earmark.sources.mart_store import MartStore
from earmark.sql_text import load_statement
from tests.comparison import assert_same_rows, run_duckdb_sql
from tests.metering import metered
from tests.samples import session, title, write_folder


def test_user_title_pairs_are_not_shuffled_once_per_genre(
    spark, no_broadcast, tmp_path
):
    sessions = [session(i, f"u{i // 100}", f"t{i % 100}") for i in range(10_000)]
    titles = [
        title(f"t{i}", genres=f"'a', 'b', 'c', 'd', 'e{i % 2}'") for i in range(100)
    ]
    data_dir = write_folder(tmp_path, sessions, titles)
    usage = Usage.read(spark, data_dir)
    marts = write_marts(usage, MartStore(spark, str(tmp_path / "marts")))
    with metered(spark) as metrics:
        assert_same_rows(
            build_user_title_features(marts, usage.catalog),
            run_duckdb_sql(load_statement("user_title_features"), data_dir),
        )
    assert metrics.rows_shuffled < 3 * len(sessions)
