"""Rating prediction from user and movie biases, with optional ALS latent factors."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    nanvl,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from reelstar.functions.measures import clamp_rating
from reelstar.models.bias import MIN_ITERATIONS, fit_biases, filter_valid_ratings
from reelstar.models.holdout import mark_latest
from reelstar.operators.frames import filter_not_null
from reelstar.operators.hot_keys import HOT_KEY_ROWS
from reelstar.operators.joins import lookup_join
from reelstar.operators.keys import dense_keys
from reelstar.session import get_shuffle_partitions
from reelstar.sources.scratch import materialize_all
from reelstar.sources.tables import read_table

# Fitting has converged when an iteration changes the biases by less than this many stars.
TOLERANCE = 0.005

_BIAS_DAMPING = 3
_FACTOR_PENALTY = 0.2


def predict_ratings(
    training: DataFrame,
    pairs: DataFrame,
    rank: int = 0,
    hot_key_rows: int = HOT_KEY_ROWS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add a ``predicted_rating``, clamped to the star range, to all ``pairs``, even unseen ones.

    The baseline is the global mean plus the user and movie biases. A nonzero ``rank`` adds that
    many latent factors to model user-movie interactions. They cost several times as much and only
    help when users' preferences differ systematically.
    """
    global_mean, biases = fit_biases(training, MIN_ITERATIONS, _BIAS_DAMPING, tolerance)
    biases = dict(zip(biases, materialize_all(list(biases.values()))))

    def with_baseline(df: DataFrame) -> DataFrame:
        df = df.withColumn("estimate", lit(global_mean))
        for subject, bias_df in biases.items():
            key = f"{subject}_id"
            df = lookup_join(df, bias_df.select(key, "offset"), key, "left")
            estimate = col("estimate") + zeroifnull("offset")
            df = df.withColumn("estimate", estimate).drop("offset")
        return df

    predictions = with_baseline(pairs)
    if rank and not training.isEmpty():
        residual = col("rating") - col("estimate")
        residuals = with_baseline(training).withColumn("residual", residual)
        predictions = _add_als_predictions(
            residuals, predictions, biases, rank, hot_key_rows
        )
    return predictions.select(
        *pairs.columns, clamp_rating("estimate").alias("predicted_rating")
    )


def predict_latest_ratings(ratings: DataFrame, rank: int = 0) -> DataFrame:
    """Hold out the latest rating of each user with at least five, and predict it from the rest.

    Ratings are deduplicated to the latest per user and movie, with ties going to the higher rating.
    """
    latest = F.max(struct("rated_at", "rating")).alias("latest")
    valid_ratings = filter_not_null(filter_valid_ratings(ratings), "rated_at")
    deduplicated = valid_ratings.groupBy("user_id", "movie_id").agg(latest)
    flagged = mark_latest(
        deduplicated.select("user_id", "movie_id", "latest.*"), "rated_at"
    )
    held_out = flagged.filter("held_out").drop("held_out")
    return predict_ratings(flagged.filter(~col("held_out")), held_out, rank)


def rating_prediction(spark: SparkSession, data_dir: str, rank: int = 0) -> DataFrame:
    """Predict each active user's latest rating, which is held out from training."""
    return predict_latest_ratings(read_table(spark, data_dir, "ratings"), rank)


def _add_als_predictions(
    residuals: DataFrame,
    predictions: DataFrame,
    biases: dict[str, DataFrame],
    rank: int,
    hot_key_rows: int,
) -> DataFrame:
    """Fit ALS on the residuals and add its predictions to the baseline estimates.

    ALS requires 32-bit ids and solves each id in a single task. Hot movie and user keys are
    therefore salted across several ids, each with enough ratings to learn the same factors.
    """
    for subject, other_key in (("user", "movie_id"), ("movie", "user_id")):
        key, num_salts = f"{subject}_id", ceil(col("rating_count") / hot_key_rows)
        salted_keys = biases[subject].select(key, num_salts.alias("shares"))
        salted_keys = salted_keys.withColumn(
            "share", explode(sequence(lit(0), col("shares") - 1))
        )
        salted_keys = salted_keys.withColumn("member", struct(key, "share"))
        first_ids = dense_keys(salted_keys, "member", "first_id").filter(
            col("share") == 0
        )
        als_id = coalesce(col("first_id") + pmod(xxhash64(other_key), "shares"), lit(0))
        residuals, predictions = (
            lookup_join(df, first_ids.select(key, "first_id", "shares"), key, "left")
            .withColumn(f"{subject}_no", als_id.cast("int"))
            .drop("first_id", "shares")
            for df in (residuals, predictions)
        )
    num_blocks = get_shuffle_partitions(residuals.sparkSession)
    als = ALS(userCol="user_no", itemCol="movie_no", ratingCol="residual", seed=0)
    model = (
        als.setRank(rank)
        .setRegParam(_FACTOR_PENALTY)
        .setNumBlocks(num_blocks)
        .fit(residuals)
    )
    predicted_residual = nanvl("prediction", lit(0.0))
    return model.transform(predictions).withColumn(
        "estimate", col("estimate") + predicted_residual
    )
