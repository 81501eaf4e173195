"""Logistic regression classifier that predicts whether a user will recommend a movie.

Users and movies each contribute three features. ``level`` is their bias (the damped mean residual
from the global mean), ``volume`` is their log rating count, and ``peer_level`` target-encodes their
categorical features: age, gender and occupation for a user, genres for a movie. Only ``peer_level``
is available for cold-start users and movies.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    explode,
    get,
    lit,
    log1p,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelstar.concurrency import map_concurrently
from reelstar.functions.clock import is_before
from reelstar.functions.measures import is_recommended, clamp_rating, recommends_flag
from reelstar.operators.frames import filter_not_null
from reelstar.operators.joins import USES, lookup_join, popular_join
from reelstar.plans.fact import SUBJECTS, Subject
from reelstar.sizing import tasks_sized_for
from reelstar.sources.scratch import materialize, scratch_scope
from reelstar.sources.tables import read_tables

TRAINING_CUTOFF = datetime(2024, 1, 1)

_FOLDS = 5
_DAMPING = 5
_FEATURES = [
    f"{s}_{feature}" for s in SUBJECTS for feature in ("level", "volume", "peer_level")
]


def predict_recommend_probabilities(
    training: DataFrame, pairs: DataFrame, users: DataFrame, genres_movies: DataFrame
) -> DataFrame:
    """Add the ``probability`` that the user recommends the movie to each row of ``pairs``.

    ``training`` is a materialized ratings table. Its level and volume features are computed out of
    fold to avoid target leakage.
    """
    rating = clamp_rating("rating")
    label = is_recommended().cast("double")
    global_mean, base_rate = training.agg(avg(rating), avg(label)).first()
    if base_rate in (None, 0.0, 1.0):
        return pairs.withColumn(
            "probability", lit(0.5 if base_rate is None else base_rate)
        )

    fold = pmod(xxhash64("user_id", "movie_id"), _FOLDS).cast("int")
    examples = training.withColumns(
        {"fold": fold, "excess": rating - global_mean, "label": label}
    )
    user_attributes = users.withColumnRenamed("id", "user_id")
    categories = {
        "movie": _explode_categorical_features(genres_movies, "movie_id", ["genre_id"]),
        "user": _explode_categorical_features(
            user_attributes, "user_id", ["age", "gender", "occupation_id"]
        ),
    }

    def build_subject_profiles(subject: Subject) -> DataFrame:
        return _build_profiles(examples, categories[subject], f"{subject}_id")

    profiles = map_concurrently(training.sparkSession, build_subject_profiles, SUBJECTS)
    # Materialize the features: fitting makes several passes and would otherwise repeat the joins.
    with scratch_scope(), tasks_sized_for(training):
        features = materialize(
            _with_features(examples, profiles).select("label", *_FEATURES)
        )
        probability = _fit(features)
    pair_features = _with_features(pairs.withColumn("fold", lit(-1)), profiles)
    return pair_features.select(*pairs.columns, probability.alias("probability"))


def classify_later_ratings(
    ratings: DataFrame,
    users: DataFrame,
    genres_movies: DataFrame,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on ratings before ``cutoff`` and score each user-movie pair rated at or after it.

    ``user_recommends`` is the true label from the pair's latest rating, included for evaluation.
    """
    valid_ratings = filter_not_null(
        ratings, "user_id", "movie_id", "rating", "rated_at"
    )
    is_training = is_before("rated_at", cutoff)
    test_pairs = (
        valid_ratings.filter(~is_training)
        .groupBy("user_id", "movie_id")
        .agg(F.max(struct("rated_at", "rating"))["rating"].alias("rating"))
        .select("user_id", "movie_id", recommends_flag().alias("user_recommends"))
    )
    with tasks_sized_for(ratings):
        training = materialize(
            valid_ratings.filter(is_training).distinct().drop("id", "rated_at")
        )
    return predict_recommend_probabilities(training, test_pairs, users, genres_movies)


def recommend_flag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict recommendations from demographics, genres and earlier ratings."""
    inputs = read_tables(spark, data_dir, "ratings", "users", "genres_movies")
    return classify_later_ratings(*inputs)


def _explode_categorical_features(
    df: DataFrame, key: str, columns: list[str]
) -> DataFrame:
    category_hashes = array([xxhash64(lit(column), column) for column in columns])
    return (
        filter_not_null(df, key)
        .select(key, explode(category_hashes).alias("trait"))
        .distinct()
    )


def _build_profiles(examples: DataFrame, categories: DataFrame, key: str) -> DataFrame:
    """Compute per-fold rating counts and residual sums, and ``peer_level``, per user or movie."""

    def sum_per_fold(value: Column) -> Column:
        fold_values = [
            when(col("fold") == fold, value).otherwise(0) for fold in range(_FOLDS)
        ]
        return array(*map(F.sum, fold_values))

    aggregations = [
        sum_per_fold(lit(1)).alias("counts"),
        sum_per_fold(col("excess")).alias("excesses"),
    ]
    fold_stats = materialize(examples.groupBy(key).agg(*aggregations))
    bias = _sum_all_folds("excesses") / (_sum_all_folds("counts") + _DAMPING)
    category_biases = (
        lookup_join(categories, fold_stats, key)
        .groupBy("trait")
        .agg((F.sum(bias) / (count("*") + _DAMPING)).alias("trait_level"))
    )
    peer_biases = (
        lookup_join(categories, category_biases, "trait")
        .groupBy(key)
        .agg(avg("trait_level").alias("peer_level"))
    )
    return materialize(fold_stats.join(peer_biases, key, "full"))


def _sum_all_folds(array_col: str) -> Column:
    return zeroifnull(sum(get(array_col, fold) for fold in range(_FOLDS)))


def _sum_out_of_fold(array_col: str) -> Column:
    return _sum_all_folds(array_col) - zeroifnull(get(array_col, "fold"))


def _with_features(df: DataFrame, profiles: list[DataFrame]) -> DataFrame:
    """Join the user and movie profiles and add the feature columns.

    The user join comes first so that rows are shuffled while still narrow. Only rows for rarely
    rated movies are shuffled again.
    """
    movies, users = profiles
    movies = movies.withColumn(USES, _sum_all_folds("counts"))
    for subject, profile, join_fn in (
        ("user", users, lookup_join),
        ("movie", movies, popular_join),
    ):
        features = {
            f"{subject}_level": _sum_out_of_fold("excesses")
            / (_sum_out_of_fold("counts") + _DAMPING),
            f"{subject}_volume": log1p(_sum_out_of_fold("counts")),
            f"{subject}_peer_level": zeroifnull("peer_level"),
        }
        joined = join_fn(df, profile, f"{subject}_id", "left")
        df = joined.withColumns(features).drop("counts", "excesses", "peer_level")
    return df


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return it as a column expression to avoid building vectors when scoring."""
    vectors = examples.select(
        "label", array_to_vector(array(_FEATURES)).alias("features")
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(vectors)
    terms = [
        col(name) * float(weight) for name, weight in zip(_FEATURES, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, model.intercept)))
