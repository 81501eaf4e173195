"""Movie and user biases: offsets from the global mean rating, each controlling for the other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt

from reelstar.functions.measures import MAX_STARS, MIN_STARS, mean_rating
from reelstar.operators.frames import union_all, filter_not_null
from reelstar.operators.graph import BipartiteGraph
from reelstar.plans.fact import Subject
from reelstar.sources.scratch import materialize
from reelstar.sources.tables import read_table

MIN_ITERATIONS = 2


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null user and movie ids and a rating within the star range."""
    in_range = col("rating").between(MIN_STARS, MAX_STARS)
    return filter_not_null(ratings, "user_id", "movie_id").filter(in_range)


def fit_biases(
    ratings: DataFrame,
    iterations: int = 10,
    damping: int = 5,
    tolerance: float | None = None,
) -> tuple[float, dict[Subject, DataFrame]]:
    """Return the global mean and each subject's ``rating_count``, ``rating_sum`` and ``offset``.

    The biases (``offset``) start at zero. Each iteration updates the movie and then the user biases
    to the sum of residuals, after subtracting the mean and the other side's bias, divided by the
    count plus ``damping``. If ``tolerance`` is set, iteration continues until the RMS change in
    movie bias, weighted by rating count, is at most that. Positive damping guarantees convergence.
    """
    if iterations < MIN_ITERATIONS:
        raise ValueError("fitting takes at least two iterations")
    global_mean = ratings.agg(avg("rating")).first()[0]
    global_mean = (MIN_STARS + MAX_STARS) / 2 if global_mean is None else global_mean
    rating_sum = F.sum("rating").alias("rating_sum")
    graph = BipartiteGraph(ratings, ("movie_id", "user_id"), [rating_sum])

    residual_sum = col("rating_sum") - global_mean * col("degree")
    bias = (residual_sum - col("received")) / (col("degree") + damping)
    user_messages = graph.send("movie_id", residual_sum / (col("degree") + damping))
    movie_messages = materialize(
        graph.relay("user_id", bias, user_messages, 2 * iterations - 3)
    )
    while tolerance is not None:
        previous = movie_messages.select("node", col("received").alias("before"))
        movie_messages = materialize(graph.relay("movie_id", bias, movie_messages, 2))
        delta = (col("received") - col("before")) / (col("degree") + damping)
        rms_delta = sqrt(F.sum(col("degree") * delta * delta) / F.sum("degree"))
        if (
            movie_messages.join(previous, "node").agg(rms_delta).first()[0] or 0
        ) <= tolerance:
            break
    messages = {
        "movie": movie_messages,
        "user": graph.send("movie_id", bias, movie_messages),
    }

    def build_bias_table(subject: Subject) -> DataFrame:
        key = f"{subject}_id"
        nodes = messages[subject].withColumnRenamed("node", key)
        return nodes.join(ratings.groupBy(key).agg(rating_sum), key).select(
            key, col("degree").alias("rating_count"), "rating_sum", bias.alias("offset")
        )

    return global_mean, {subject: build_bias_table(subject) for subject in messages}


def adjusted_means(ratings: DataFrame) -> DataFrame:
    """Return the raw and adjusted (global mean plus bias) mean rating of each movie and user."""
    global_mean, biases = fit_biases(filter_valid_ratings(ratings))
    return union_all(
        bias_df.select(
            lit(subject).alias("subject"),
            col(f"{subject}_id").alias("subject_id"),
            "rating_count",
            mean_rating().alias("avg_rating"),
            (global_mean + col("offset")).alias("adjusted_rating"),
        )
        for subject, bias_df in biases.items()
    )


def rating_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust movie mean ratings for user bias, and user mean ratings for movie bias."""
    return adjusted_means(read_table(spark, data_dir, "ratings"))
