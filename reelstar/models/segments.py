"""Marketing segments: k-means clustering on the genre distribution of each user's liked movies."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, sqrt, when

from reelstar.functions.measures import sum_columns
from reelstar.models.likes import likes_of
from reelstar.operators.frames import collect_code_list
from reelstar.operators.joins import lookup_join
from reelstar.plans.dimensions import get_movie_genres
from reelstar.sources.scratch import materialize
from reelstar.sources.tables import read_table, read_tables

_SEGMENT_SCHEMA = "user_id bigint, liked_movies bigint, segment bigint, distance double"


def build_taste_profiles(
    likes: DataFrame, movie_genres: DataFrame, genre_names: list[str], min_likes: int
) -> DataFrame:
    """Compute the genre distribution of each user's liked movies.

    Only movies with a genre are counted, and users with fewer than ``min_likes`` are dropped.
    """
    flag_cols = [f"genre_{i}" for i in range(len(genre_names))]
    genre_flags = [
        F.max((col("genre_name") == name).cast("int")) for name in genre_names
    ]
    encoded_movies = (
        movie_genres.groupBy("movie_id").agg(*genre_flags).toDF("movie_id", *flag_cols)
    )
    return (
        lookup_join(likes, encoded_movies, "movie_id")
        .groupBy("user_id")
        .agg(count("*").alias("liked_movies"), *sum_columns(*flag_cols))
        .filter(col("liked_movies") >= min_likes)
        .withColumn("all", sum(map(col, flag_cols)))
        .withColumn(
            "profile", array(*[col(flag_col) / col("all") for flag_col in flag_cols])
        )
        .select("user_id", "liked_movies", "profile")
    )


def assign_taste_segments(
    likes: DataFrame, movie_genres: DataFrame, num_segments: int = 8, min_likes: int = 5
) -> DataFrame:
    """Return each user's 1-based ``segment`` and Euclidean ``distance`` to its centroid."""
    spark = likes.sparkSession
    genre_names = sorted(
        name
        for (name,) in collect_code_list(movie_genres.select("genre_name").distinct())
    )
    if not genre_names:
        return spark.createDataFrame([], _SEGMENT_SCHEMA)
    profiles = materialize(
        build_taste_profiles(likes, movie_genres, genre_names, min_likes)
    )
    if profiles.isEmpty():
        return spark.createDataFrame([], _SEGMENT_SCHEMA)

    vectors = profiles.withColumn("features", array_to_vector("profile"))
    assignments = (
        KMeans(k=num_segments, maxIter=40, tol=1e-3, seed=0)
        .fit(vectors)
        .transform(vectors)
    )
    assignments = _fill_empty_segments(
        materialize(assignments.drop("features")), num_segments
    )
    means = [avg(col("profile")[i]) for i in range(len(genre_names))]
    centroids = assignments.groupBy("prediction").agg(array(*means).alias("centre"))
    squared_diffs = [
        F.pow(col("profile")[i] - col("centre")[i], 2) for i in range(len(genre_names))
    ]
    # Safe to broadcast: there is only one centroid per segment.
    return assignments.join(broadcast(centroids), "prediction").select(
        "user_id",
        "liked_movies",
        (col("prediction").cast("long") + 1).alias("segment"),
        sqrt(sum(squared_diffs)).alias("distance"),
    )


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight marketing segments by the genres of the movies they like."""
    movie_genres = get_movie_genres(
        *read_tables(spark, data_dir, "genres_movies", "genres")
    )
    return assign_taste_segments(
        likes_of(read_table(spark, data_dir, "ratings")), movie_genres
    )


def _fill_empty_segments(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Reassign one user from the largest segment to each empty segment.

    K-means can leave clusters empty when profiles are identical.
    """
    sizes = dict(assignments.groupBy("prediction").count().collect())
    largest_segment = max(sorted(sizes), key=sizes.get)
    empty_segments = sorted(set(range(num_segments)) - sizes.keys())[
        : sizes[largest_segment] - 1
    ]
    members = (
        assignments.filter(col("prediction") == largest_segment)
        .select("user_id")
        .orderBy("user_id")
    )
    segment = col("prediction")
    for segment_id, (user_id,) in zip(
        empty_segments, members.take(len(empty_segments))
    ):
        segment = when(col("user_id") == user_id, segment_id).otherwise(segment)
    return assignments.withColumn("prediction", segment)
