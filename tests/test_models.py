"""Model tests: holdout accuracy, data leakage, and output completeness on dirty input."""

from collections import defaultdict
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from reelstar.functions.clock import is_before
from reelstar.models import (
    bias,
    classifier,
    forecast,
    genre_tagger,
    prediction,
    segments,
    sql,
    topics,
)
from reelstar.plans.dimensions import resolve_genre_links
from reelstar.plans.sql import MOVIE_GENRES
from reelstar.sources.scratch import materialize
from reelstar.sources.tables import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_table_df,
    rows_of,
    run_sql,
    write_tables,
)

HELD_OUT_RATINGS = """
SELECT user_id, movie_id, rating FROM (
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
        AND rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC
    ) = 1
)
QUALIFY count(*) OVER (PARTITION BY user_id) >= 5
    AND rank() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) = 1
"""

LIKES_WITH_HOLDOUT_FLAG = """
SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) >= 5
    AND rank() OVER (PARTITION BY user_id ORDER BY min(rated_at) DESC, movie_id DESC) = 1
FROM ratings
WHERE rating >= 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
GROUP BY 1, 2
"""

HELD_OUT_LABELS = """
SELECT user_id, movie_id,
    if(last(rating ORDER BY rated_at, rating) >= 4, 'Yes', 'No') AS user_recommends
FROM ratings
WHERE rated_at >= '2024-01-01' AND user_id IS NOT NULL AND movie_id IS NOT NULL
    AND rating IS NOT NULL
GROUP BY 1, 2
"""

TAGGED_MOVIES = f"""
SELECT id AS movie_id, id IN (SELECT movie_id FROM ({MOVIE_GENRES})) AS has_genre,
    count(*) FILTER (release_year SIMILAR TO '[0-9]{{4}}' AND release_year >= '2015') > 0 AS is_new
FROM movies WHERE id IN (SELECT movie_id FROM tags t WHERE t.tags IS NOT NULL) GROUP BY id
"""


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def minimal(tmp_path_factory):
    """Write a dataset with one user who likes five movies of one genre, and a single tag."""
    return write_tables(
        tmp_path_factory.mktemp("minimal"),
        ratings=[(movie, 1, movie, 5, at(f"202{movie}-01-01")) for movie in range(5)],
        tags=[(1, 1, 1, "only", None)],
        movies=[(1, "Only", "2020")],
        genres=[(1, "Caper")],
        genres_movies=[(movie, movie, 1) for movie in range(5)],
    )


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def test_rating_predictions_beat_mean_baseline(spark, data_dir, sample):
    result = prediction.rating_prediction(spark, data_dir)
    assert_matches_sql(result.drop("predicted_rating"), data_dir, HELD_OUT_RATINGS)
    pdf = result.toPandas()
    assert pdf.predicted_rating.between(1, 5).all()
    if data_dir == sample:
        assert (
            root_mean_square(pdf.predicted_rating - pdf.rating)
            <= 0.85 * pdf.rating.std()
        )


def test_held_out_ratings_do_not_leak_into_predictions(spark, awkward):
    ratings = read_table(spark, awkward, "ratings")
    original = prediction.predict_latest_ratings(ratings)
    held_out = original.select("user_id", "movie_id", lit(True).alias("held_out"))
    flipped_ratings = ratings.join(
        held_out, ["user_id", "movie_id"], "left"
    ).withColumn(
        "rating", when(col("held_out"), 6 - col("rating")).otherwise(col("rating"))
    )
    retrained = prediction.predict_latest_ratings(flipped_ratings)
    assert_same_rows(
        rows_of(retrained.drop("rating")), rows_of(original.drop("rating"))
    )


def test_bias_fitting_iterates_until_convergence(spark):
    """Each user rates two adjacent movies, forming a chain on which the fit converges slowly."""
    rows = [
        (user, user + step, 1 + 4 * (user < 3)) for user in range(6) for step in (0, 1)
    ] * 6
    ratings = materialize(
        spark.createDataFrame(rows, "user_id long, movie_id long, rating long")
    )
    design = np.array(
        [np.eye(13)[user] + np.eye(13)[6 + movie] for user, movie, _ in rows]
    )
    centered_ratings = [rating - 3 for *_, rating in rows]
    exact_biases = np.linalg.solve(
        design.T @ design + 3 * np.eye(13), design.T @ centered_ratings
    )

    def compute_rmse(tolerance):
        fitted = bias.fit_biases(ratings, 2, 3, tolerance)[1]["movie"].select(
            "movie_id", "offset"
        )
        return root_mean_square(
            [offset for _, offset in rows_of(fitted)] - exact_biases[6:]
        )

    assert compute_rmse(tolerance=0.02) < 0.05 < 0.2 < compute_rmse(tolerance=None)


def test_latent_factors_capture_interactions_that_biases_cannot(spark):
    rows = [(u, m, 5 if (u + m) % 2 else 1) for u in range(80) for m in range(30)]
    ratings = materialize(
        spark.createDataFrame(rows, "user_id long, movie_id long, rating long")
    )
    is_test = xxhash64("user_id", "movie_id") % 10 == 0
    test_df = ratings.where(is_test).union(
        spark.createDataFrame([(0, 99, 3)], ratings.schema)
    )

    def compute_rmse(rank):
        train_df = ratings.where(~is_test)
        predicted = prediction.predict_ratings(train_df, test_df, rank, hot_key_rows=40)
        return root_mean_square(
            [row.predicted_rating - row.rating for row in predicted.collect()]
        )

    assert compute_rmse(rank=4) < 0.5 < 1.9 < compute_rmse(rank=0)


def test_classifier_meets_auc_threshold_on_held_out_labels(spark, data_dir, sample):
    result = classifier.recommend_flag_classifier(spark, data_dir)
    assert_matches_sql(result.drop("probability"), data_dir, HELD_OUT_LABELS)
    pdf = result.toPandas()
    assert pdf.probability.between(0, 1).all()
    if data_dir == sample:
        is_positive = pdf.user_recommends == "Yes"
        mean_rank = pdf.probability.rank()[is_positive].mean()
        auc = (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()
        assert auc >= 0.74


def test_post_cutoff_ratings_do_not_leak_into_probabilities(spark, awkward):
    ratings, *feature_tables = read_tables(
        spark, awkward, "ratings", "users", "genres_movies"
    )
    is_train = is_before("rated_at", classifier.TRAINING_CUTOFF)
    flipped_rating = when(is_train, col("rating")).otherwise(6 - col("rating"))
    original, retrained = (
        rows_of(
            classifier.classify_later_ratings(df, *feature_tables).drop(
                "user_recommends"
            )
        )
        for df in (ratings, ratings.withColumn("rating", flipped_rating))
    )
    assert_same_rows(retrained, original)


def test_segments_have_low_inertia_and_exact_centroid_distances(
    spark, data_dir, sample
):
    query = f"""
    SELECT user_id, genre_name, count(DISTINCT movie_id) OVER (PARTITION BY user_id) AS liked
    FROM ({sql.LIKES}) JOIN ({MOVIE_GENRES}) USING (movie_id) QUALIFY liked >= 5
    """
    genre_likes = pd.DataFrame(
        run_sql(data_dir, query), columns=["user_id", "genre", "liked"]
    )
    profiles = pd.crosstab(genre_likes.user_id, genre_likes.genre, normalize="index")
    assignments = segments.user_taste_segments(spark, data_dir).toPandas()
    assignments = assignments.set_index("user_id").sort_index()
    assert (
        assignments.liked_movies.to_dict()
        == genre_likes.groupby("user_id").liked.max().to_dict()
    )
    assert set(assignments.segment) == set(range(1, 9))

    centroids = profiles.groupby(assignments.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.segment - 1],
    )
    assert np.mean(assignments.distance <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (assignments.distance**2).sum() <= 0.72 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_no_segment_is_empty_with_few_distinct_profiles(spark):
    likes = spark.range(600).selectExpr("id DIV 5 AS user_id", "id % 15 AS movie_id")
    movie_genres = spark.range(15).selectExpr(
        "id AS movie_id", "string(id DIV 5) AS genre_name"
    )
    assignments = segments.assign_taste_segments(likes, movie_genres).toPandas()
    assert (len(assignments), set(assignments.segment), assignments.distance.max()) == (
        120,
        set(range(1, 9)),
        0,
    )


def test_genre_predictions_meet_accuracy_threshold(spark, data_dir, sample):
    result = genre_tagger.genre_from_tags(spark, data_dir)
    expected_sql = f"SELECT movie_id, has_genre FROM ({TAGGED_MOVIES}) WHERE is_new OR NOT has_genre"
    assert_matches_sql(result.drop("predicted_genre"), data_dir, expected_sql)
    genres = group_by_key(run_sql(data_dir, MOVIE_GENRES))
    rows = result.collect()
    train_labels = [
        genres[movie]
        for movie, _, is_new in run_sql(data_dir, TAGGED_MOVIES)
        if not is_new
    ]
    assert {row.predicted_genre for row in rows} <= set().union(*train_labels)
    if data_dir == sample:
        assert (
            np.mean(
                [
                    genre in genres[movie]
                    for movie, has_genre, genre in rows
                    if has_genre
                ]
            )
            >= 0.6
        )


def test_new_movie_genres_do_not_leak_into_predictions(spark, sample):
    inputs = read_tables(spark, sample, "tags", "movies")
    links = resolve_genre_links(*read_tables(spark, sample, "genres_movies", "genres"))
    new_movie_ids = [
        movie for movie, _, is_new in run_sql(sample, TAGGED_MOVIES) if is_new
    ]
    relabelled = when(col("movie_id").isin(new_movie_ids), "other").otherwise(
        col("genre_name")
    )
    retrained = genre_tagger.suggest_genres(
        *inputs, links.withColumn("genre_name", relabelled)
    )
    assert rows_of(retrained) == rows_of(genre_tagger.suggest_genres(*inputs, links))


@pytest.mark.parametrize("year", [2023, 2024])
def test_forecasts_beat_naive_prior_year_baseline(spark, sample, year):
    ratings = read_table(spark, sample, "ratings")
    result = forecast.forecast_demand(ratings.where(F.year("rated_at") < year))
    backtest = forecast.forecast_demand(ratings, start=date(year, 1, 1))
    assert_same_rows(rows_of(backtest), rows_of(result))

    query = f"SELECT movie_id, count(*) FROM ratings WHERE year(rated_at) = {year} GROUP BY 1"
    pdf = result.toPandas()
    actual = pdf.movie_id.map(dict(run_sql(sample, query))).fillna(0)
    errors = pdf.forecast_ratings - actual
    naive_errors = pdf.ratings_last_year - actual
    assert errors.abs().mean() <= 0.9 * naive_errors.abs().mean()
    assert root_mean_square(errors) <= root_mean_square(naive_errors)


def test_every_rated_movie_gets_a_forecast(spark, awkward):
    rated_movies_sql = """
    SELECT DISTINCT movie_id FROM ratings WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL
    """
    forecasts = forecast.movie_demand_forecast(spark, awkward).where(
        "forecast_ratings >= 0"
    )
    assert_matches_sql(forecasts.select("movie_id"), awkward, rated_movies_sql)


def test_movie_first_rated_in_latest_month_gets_a_forecast(spark):
    rows = [(n, n, n % 9, 3, at(f"2024-{n % 12 + 1:02}-05")) for n in range(5000)]
    rows += [(None, 1, 99, 3, at("2025-01-09"))] * 4
    forecasts = forecast.forecast_demand(create_table_df(spark, "ratings", rows))
    (new_movie,) = forecasts.where("movie_id = 99").collect()
    assert (new_movie.forecast_from, new_movie.ratings_last_year) == (
        date(2025, 2, 1),
        4,
    )


def test_finds_topic_consisting_only_of_rare_tags(spark):
    rng = Random(6)
    common = [
        (m, f"common {(m * 50 + n) % 1600}") for m in range(64) for n in range(400)
    ]
    rare = [
        (m, f"rare {n}") for m in range(100, 400) for n in rng.sample(range(900), 15)
    ]
    tags = create_table_df(
        spark, "tags", [(None, None, *movie_tag, None) for movie_tag in common + rare]
    )
    topic_weights = (
        topics.fit_movie_topics(tags, topics=4, passes=8)
        .where("movie_id >= 100")
        .toPandas()
    )
    dominant_topics = topic_weights.loc[
        topic_weights.groupby("movie_id").weight.idxmax()
    ]
    assert dominant_topics.topic_tags.str.contains("rare").mean() > 0.9


def test_recovers_synthetic_topics(spark):
    rng = Random(5)
    vocabularies = [["ship", "wave", "gull"], ["moon", "rocket", "orbit"]]
    rows = [
        (None, None, movie, rng.choice([str.upper, str.lower])(tag), None)
        for movie in range(60)
        for tag in rng.choices(vocabularies[movie % 2], k=5)
    ]
    topic_weights = topics.fit_movie_topics(
        create_table_df(spark, "tags", rows), topics=2, label_tags=3
    ).toPandas()
    assert np.allclose(topic_weights.groupby("movie_id").weight.sum(), 1)
    dominant_topics = topic_weights[topic_weights.weight > 0.7]
    assert sorted(dominant_topics.movie_id) == list(range(60))
    for movie, label in zip(dominant_topics.movie_id, dominant_topics.topic_tags):
        assert set(label.split(", ")) == set(vocabularies[movie % 2])


def test_unsupervised_topics_align_with_genres(spark, sample):
    topic_weights = topics.tag_topics(spark, sample).toPandas()
    genres = pd.DataFrame(run_sql(sample, MOVIE_GENRES), columns=["movie_id", "genre"])
    dominant_topics = topic_weights.loc[
        topic_weights.groupby("movie_id").weight.idxmax()
    ].merge(genres)
    contingency_table = pd.crosstab(dominant_topics.topic, dominant_topics.genre)
    assert contingency_table.max(axis=1).sum() >= 2 * contingency_table.sum().max()
