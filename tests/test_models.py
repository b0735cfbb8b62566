"""Check model output rows and labels against reference SQL, and evaluate model quality on the holdout period."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from earmark.defaults import CUTOFF
from earmark.discovery.holdout import Holdout
from earmark.discovery.similarity import played_titles
from earmark.models import queries
from earmark.models.churn import churn_risk
from earmark.models.completion import completion_chance
from earmark.models.forecast import forecast_hours
from earmark.models.recommender import recommend
from earmark.models.vectors import DIMENSIONS, train_title_embeddings
from earmark.preparation.usage import Usage
from earmark.sql_text import expand_subqueries, load_statement
from tests.brute_force import area_under_roc
from tests.comparison import assert_same_rows, rows_of, run_duckdb_sql
from tests.samples import session, title, write_folder

CHURN_OUTCOMES_SQL = expand_subqueries("""
SELECT puid, CAST(NOT bool_or(session_date BETWEEN DATE '2025-04-14' AND DATE '2025-04-27') AS INTEGER) AS churned
FROM $active_days
GROUP BY puid
HAVING bool_or(session_date BETWEEN DATE '2025-03-17' AND DATE '2025-04-13')
""")
COMPLETION_OUTCOMES_SQL = expand_subqueries("""
SELECT puid, main_content_id, later.is_completed AS completed
FROM (WITH sessions AS (FROM $parsed_sessions WHERE msk_business_dt_str <= DATE '2025-04-13') FROM $user_content_mart)
    AS earlier
JOIN (WITH sessions AS (FROM $parsed_sessions WHERE msk_business_dt_str <= DATE '2025-04-27') FROM $user_content_mart)
    AS later USING (puid, main_content_id)
WHERE earlier.is_completed = 0 AND earlier.last_listening_date >= DATE '2025-03-31'
""")
HISTORY_SQL = expand_subqueries("""
SELECT DISTINCT puid, main_content_id FROM $joined_rows WHERE puid IS NOT NULL AND session_date <= DATE '2025-04-13'
""")


def forecast_grid(series_col, horizon, active_since):
    """Build SQL for each series' forecast dates, with actual hours and a seasonal naive baseline (last observed week)."""
    return expand_subqueries(f"""
    WITH daily AS (SELECT {series_col}, session_date - DATE '2025-04-13' AS step, sum("hours") AS amount
                   FROM $joined_rows WHERE {series_col} IS NOT NULL GROUP BY ALL)
    SELECT grid.{series_col}, DATE '2025-04-13' + CAST(grid.step AS INTEGER) AS forecast_date,
           coalesce(actual.amount, 0) AS actual_hours, coalesce(earlier.amount, 0) AS last_week
    FROM (SELECT DISTINCT {series_col}, unnest(range(1, {horizon} + 1)) AS step
          FROM daily WHERE daily.step BETWEEN {active_since} AND 0) AS grid
    LEFT JOIN daily AS actual ON actual.{series_col} = grid.{series_col} AND actual.step = grid.step
    LEFT JOIN daily AS earlier ON earlier.{series_col} = grid.{series_col} AND earlier.step = (grid.step - 1) % 7 - 6
    """)


USER_GRID = forecast_grid("puid", 7, -27)
PLATFORM_GRID = forecast_grid("usage_platform_ru", 14, -(10**6))


@pytest.mark.parametrize(
    ("query", "sql", "estimate"),
    [
        (queries.predict_churn, CHURN_OUTCOMES_SQL, "churn_probability"),
        (queries.predict_completion, COMPLETION_OUTCOMES_SQL, "completion_probability"),
        (
            queries.forecast_user_hours,
            f"SELECT * EXCLUDE (last_week) FROM ({USER_GRID})",
            "forecast_hours",
        ),
        (
            queries.forecast_platform_hours,
            f"SELECT * EXCLUDE (last_week) FROM ({PLATFORM_GRID})",
            "forecast_hours",
        ),
    ],
    ids=["churn", "completion", "user hours", "platform hours"],
)
def test_rows_and_labels_match_reference_sql_on_messy_data(
    spark, messy_dir, no_broadcast, query, sql, estimate
):
    result = query(spark, messy_dir).toArrow()
    assert (
        result.num_rows
        and np.isfinite(result[estimate]).all()
        and (result[estimate].to_numpy() >= 0).all()
    )
    assert_same_rows(result.drop_columns(estimate), run_duckdb_sql(sql, messy_dir))


@pytest.mark.parametrize(
    "model",
    [
        lambda usage: churn_risk(usage, CUTOFF).drop("churned"),
        lambda usage: completion_chance(usage, CUTOFF).drop("completed"),
        lambda usage: forecast_hours(usage, "puid", CUTOFF, 7).drop("actual_hours"),
        lambda usage: recommend(usage, CUTOFF),
    ],
    ids=["churn", "completion", "forecast", "recommender"],
)
def test_sessions_after_cutoff_do_not_leak_into_predictions(spark, messy_dir, model):
    usage = Usage.read(spark, messy_dir)
    assert_same_rows(model(usage), model(usage.until(CUTOFF)))


@pytest.mark.parametrize("query", [queries.predict_churn, queries.predict_completion])
def test_classifiers_meet_auc_threshold_and_beat_constant_baseline(
    spark, medium_dir, query
):
    result = query(spark, medium_dir).toPandas()
    probabilities = result.iloc[:, -2]
    labels = result.iloc[:, -1]
    assert probabilities.between(0, 1).all()
    assert area_under_roc(labels, probabilities) >= 0.8
    assert ((probabilities - labels) ** 2).mean() < 0.9 * labels.var(ddof=0)


def test_churn_probability_defaults_to_half_without_training_data(spark, tiny_dir):
    assert rows_of(queries.predict_churn(spark, tiny_dir, date(2024, 11, 26))) == [
        ("u1", 0.5, 0),
        ("u2", 0.5, 0),
        ("u3", 0.5, 1),
    ]


@pytest.mark.parametrize(
    ("query", "grid", "power"),
    [
        (queries.forecast_user_hours, USER_GRID, 2),
        (queries.forecast_platform_hours, PLATFORM_GRID, 1),
    ],
    ids=["users", "platforms"],
)
def test_forecasts_beat_zero_and_seasonal_naive_baselines(
    spark, large_dir, query, grid, power
):
    forecasts = query(spark, large_dir).drop("actual_hours").toArrow().to_pandas()
    evaluation = forecasts.merge(run_duckdb_sql(grid, large_dir).to_pandas())
    model_error, zero_error, last_week_error = (
        ((prediction - evaluation.actual_hours).abs() ** power).sum()
        for prediction in (evaluation.forecast_hours, 0, evaluation.last_week)
    )
    assert model_error < 0.9 * min(zero_error, last_week_error)


def test_recommends_top_k_unplayed_titles_to_every_user_with_history(
    spark, messy_dir, no_broadcast
):
    history = run_duckdb_sql(HISTORY_SQL, messy_dir).to_pandas()
    recs = (
        queries.recommend_titles(spark, messy_dir).toPandas().sort_values("title_rank")
    )
    assert set(recs.puid) <= set(history.puid) and np.isfinite(recs.score).all()
    for user, played in history.groupby("puid").main_content_id:
        user_recs = recs[recs.puid == user]
        candidates = set(history.main_content_id) - set(played)
        assert list(user_recs.title_rank) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert (
            user_recs.main_content_id.is_unique
            and set(user_recs.main_content_id) <= candidates
        )
        assert user_recs.score.is_monotonic_decreasing


def test_recommender_beats_popularity_baseline(spark, medium_dir):
    backtest = queries.recommender_backtest(spark, medium_dir).toArrow()
    learned, popularity = (
        backtest.filter(np.array(backtest["recommender"]) == name)
        .drop_columns("recommender")
        .sort_by("k")
        for name in ("learned", "popularity")
    )
    assert_same_rows(
        popularity, run_duckdb_sql(load_statement("popularity_backtest"), medium_dir)
    )
    assert (
        learned["hit_rate"].to_numpy() > 1.5 * popularity["hit_rate"].to_numpy()
    ).all()


def test_clusters_are_compact(spark, medium_dir):
    profiles = (
        run_duckdb_sql(load_statement("user_mart"), medium_dir)
        .to_pandas()
        .dropna(subset="puid")
    )
    users = profiles.merge(
        queries.user_clusters(spark, medium_dir).toPandas(), how="outer", validate="1:1"
    )
    assert len(users) == len(profiles) and set(users.cluster_id) == set(range(6))
    log_activity = np.log1p(
        users[["total_hours", "active_days", "unique_content_count"]]
    )
    features = np.c_[
        log_activity,
        users.completion_rate,
        users.kids_content_count / users.unique_content_count,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users.cluster_id == cluster].mean(axis=0) for cluster in range(6)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == users.cluster_id
    ).mean() >= 0.98
    assert ((features - centroids[users.cluster_id]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()


def test_users_with_identical_features_share_a_cluster(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, [session(user=user) for user in ("a", "b", None)], [title()]
    )
    assert rows_of(queries.user_clusters(spark, data_dir)) == [("a", 0), ("b", 0)]


def test_writes_unit_norm_embedding_for_every_played_title(spark, messy_dir, tmp_path):
    queries.title_vectors(spark, messy_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "title_vectors.parquet"))
    audience_sql = expand_subqueries(
        "SELECT main_content_id, count(*) AS unique_users FROM $played_titles GROUP BY ALL"
    )
    assert_same_rows(stored_df.drop("vector"), run_duckdb_sql(audience_sql, messy_dir))
    vectors = np.array([row.vector for row in stored_df.collect()])
    assert vectors.shape[1] == DIMENSIONS and np.allclose(
        np.linalg.norm(vectors, axis=1), 1
    )


def test_splitting_hot_title_and_user_keys_preserves_similarities(
    spark, messy_dir, configure
):
    def compute_similarities():
        vectors = np.array(
            [vector for *_, vector in rows_of(train_title_embeddings(plays_df))]
        )
        return vectors @ vectors.T

    plays_df = played_titles(Usage.read(spark, messy_dir))
    expected = compute_similarities()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    np.testing.assert_allclose(compute_similarities(), expected, atol=1e-8)


def test_holdout_title_embeddings_are_similar_to_user_history(spark, medium_dir):
    holdout = Holdout.at(Usage.read(spark, medium_dir), CUTOFF)
    embedding_rows = train_title_embeddings(holdout.history).collect()
    title_vectors = {
        row.main_content_id: np.array(row.vector) for row in embedding_rows
    }
    embedding_matrix = np.array(list(title_vectors.values()))
    histories = (
        holdout.history.groupBy("puid").agg(F.collect_list("main_content_id")).collect()
    )
    user_vectors = {
        user: sum(title_vectors[title_id] for title_id in title_ids)
        for user, title_ids in histories
    }
    percentile_ranks = [
        (
            embedding_matrix @ user_vectors[user]
            < title_vectors[target] @ user_vectors[user]
        ).mean()
        for user, target in rows_of(holdout.targets)
        if target in title_vectors
    ]
    assert np.mean(percentile_ranks) > 0.75
