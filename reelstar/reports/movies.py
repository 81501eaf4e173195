"""Movie reports: scorecards, rankings, audiences and trends.

Ratings are pre-aggregated per movie before joins to limit skew, so a heavily rated movie produces
only a few partial sums per task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    percentile,
    sqrt,
    trunc,
    try_divide,
    unix_date,
    when,
)

from reelstar.functions.dates import date_of, year_of
from reelstar.functions.measures import (
    TOTAL_COLUMNS,
    is_recommended,
    mean_rating,
    rating_totals,
    sum_columns,
)
from reelstar.functions.text import parse_release_year
from reelstar.operators.frames import filter_not_null
from reelstar.operators.joins import lookup_join
from reelstar.operators.ranking import top_n_per_group
from reelstar.plans.dimensions import build_dim_users, get_movie_genres
from reelstar.reports.facts import build_user_profiles
from reelstar.sources.tables import read_table, read_tables


def build_movie_catalogue(movies: DataFrame) -> DataFrame:
    """Deduplicate movies by non-null id, taking the minimum title and minimum valid release year."""
    return (
        filter_not_null(movies, "id")
        .groupBy(col("id").alias("movie_id"))
        .agg(
            F.min("title").alias("title"),
            F.min(parse_release_year("release_year")).alias("released"),
        )
    )


def build_movie_scorecards(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute rater count, recommendation rate and rating statistics for every catalogue movie.

    The exact median and standard deviation come from each movie's rating histogram, not raw rows.
    """
    histogram = ratings.groupBy("movie_id", "rating").agg(
        *rating_totals(),
        F.min("rated_at").alias("first"),
        F.max("rated_at").alias("last"),
    )
    exact_type = "decimal(38, 0)"
    rating_stats = histogram.groupBy("movie_id").agg(
        *sum_columns(*TOTAL_COLUMNS),
        F.sum(col("rating_sum").cast(exact_type) * col("rating")).alias("square_sum"),
        F.sum(when(is_recommended(), col("rating_count")).otherwise(0)).alias(
            "recommended"
        ),
        percentile("rating", 0.5, col("rating_count")).alias("median_rating"),
        F.min("first").alias("first_rated_at"),
        F.max("last").alias("last_rated_at"),
    )
    rater_counts = ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("rater_count")
    )

    count = col("rating_count")
    total = col("rating_sum")
    variance_numerator = (
        count * col("square_sum") - total.cast(exact_type) * total
    ).cast("double")
    return (
        build_movie_catalogue(movies)
        .join(rating_stats, "movie_id", "left")
        .join(rater_counts, "movie_id", "left")
        .fillna({"rating_rows": 0, "rater_count": 0})
        .select(
            "movie_id",
            "rating_rows",
            "rater_count",
            mean_rating().alias("avg_rating"),
            "median_rating",
            try_divide("recommended", count).alias("recommend_share"),
            when(count > 1, sqrt(variance_numerator / count / (count - 1))).alias(
                "stddev_rating"
            ),
            "first_rated_at",
            "last_rated_at",
        )
    )


def rank_movies_by_genre(
    ratings: DataFrame,
    movies: DataFrame,
    movie_genres: DataFrame,
    top_n: int = 10,
    prior_ratings: int = 10,
    prior_mean: int = 3,
) -> DataFrame:
    """Return each genre's top movies by Bayesian average rating.

    The average includes ``prior_ratings`` pseudo-ratings of ``prior_mean``, which keeps a movie
    with a single high rating from ranking first.
    """
    totals = (
        filter_not_null(ratings, "rating").groupBy("movie_id").agg(*rating_totals())
    )
    smoothed_sum = col("rating_sum") + prior_ratings * prior_mean
    scored = totals.withColumn(
        "score", smoothed_sum / (col("rating_count") + prior_ratings)
    )
    candidates = scored.join(build_movie_catalogue(movies), "movie_id").join(
        movie_genres, "movie_id"
    )
    top_movies = top_n_per_group(
        candidates, "genre_name", [desc("score"), "movie_id"], top_n
    )
    return top_movies.select(
        "genre_name", "position", "movie_id", "title", "rating_count", "score"
    )


def rank_movies_by_segment(
    ratings: DataFrame, dim_users: DataFrame, movies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the catalogue movies with the most recommenders in each age group and occupation.

    Ties are broken by fewest raters, then by lowest movie id.
    """
    segment_cols = ("age_group", "occupation")
    user_recommendations = (
        filter_not_null(ratings, "user_id", "movie_id", "rating")
        .groupBy("user_id", "movie_id")
        .agg(bool_or(is_recommended()).alias("recommends"))
    )
    segment_counts = (
        lookup_join(
            user_recommendations,
            build_user_profiles(dim_users, segment_cols),
            "user_id",
        )
        .groupBy(*segment_cols, "movie_id")
        .agg(count_if("recommends").alias("recommenders"), F.count("*").alias("raters"))
        .filter(col("recommenders") > 0)
    )
    candidates = lookup_join(
        segment_counts, build_movie_catalogue(movies), "movie_id", "semi"
    )
    top_movies = top_n_per_group(
        candidates, segment_cols, [desc("recommenders"), "raters", "movie_id"], top_n
    )
    return top_movies.select(
        *segment_cols, "position", "movie_id", "recommenders", "raters"
    )


def compute_gender_gaps(
    ratings: DataFrame, users: DataFrame, min_ratings: int = 5
) -> DataFrame:
    """Compute women's mean rating minus men's for movies with at least ``min_ratings`` from each.

    A user with rows for both genders is counted in both groups.
    """
    gender_codes = {"f": "F", "m": "M"}
    gender_flags = (
        users.filter(col("gender").isin(*gender_codes.values()))
        .groupBy(col("id").alias("user_id"))
        .agg(
            *[
                bool_or(col("gender") == code).alias(gender)
                for gender, code in gender_codes.items()
            ]
        )
    )
    rating_by_gender = {
        gender: when(col(gender), col("rating")) for gender in gender_codes
    }
    return (
        lookup_join(
            filter_not_null(ratings, "movie_id", "rating"), gender_flags, "user_id"
        )
        .groupBy("movie_id")
        .agg(
            *[
                F.count(rating).alias(f"count_{gender}")
                for gender, rating in rating_by_gender.items()
            ],
            *[
                avg(rating).alias(f"avg_{gender}")
                for gender, rating in rating_by_gender.items()
            ],
        )
        .filter(least("count_f", "count_m") >= min_ratings)
        .withColumn("gap", col("avg_f") - col("avg_m"))
    )


def aggregate_by_movie_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating count and mean by years since release (null if no valid release year)."""
    yearly_totals = (
        filter_not_null(ratings, "rated_at")
        .groupBy("movie_id", year_of("rated_at").alias("year"))
        .agg(*rating_totals())
    )
    return (
        yearly_totals.join(build_movie_catalogue(movies), "movie_id")
        .groupBy((col("year") - col("released")).alias("movie_age"))
        .agg(
            *sum_columns(*TOTAL_COLUMNS),
            count_distinct("movie_id").alias("movie_count"),
        )
        .select(
            "movie_age",
            col("rating_rows").alias("total_ratings"),
            "movie_count",
            mean_rating().alias("avg_rating"),
        )
    )


def rank_weekly_trending_movies(
    ratings: DataFrame, top_n: int = 10, prior_weeks: int = 4
) -> DataFrame:
    """Return each week's top movies by growth in distinct raters over their trailing average."""
    weekly_raters = (
        filter_not_null(ratings, "user_id", "movie_id", "rated_at")
        .groupBy("movie_id", trunc(date_of("rated_at"), "week").alias("week_start"))
        .agg(count_distinct("user_id").alias("raters"))
    )
    movie_window = Window.partitionBy("movie_id").orderBy(unix_date("week_start"))
    prior_raters = F.sum("raters").over(movie_window.rangeBetween(-7 * prior_weeks, -1))
    trending = (
        weekly_raters.withColumn("prior_raters", coalesce(prior_raters, lit(0)))
        .withColumn("growth", col("raters") - col("prior_raters") / prior_weeks)
        .filter(col("growth") > 0)
    )
    top_movies = top_n_per_group(
        trending, "week_start", [desc("growth"), "movie_id"], top_n
    )
    return top_movies.select(
        "week_start", "position", "movie_id", "raters", "prior_raters", "growth"
    )


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one scorecard per catalogue movie, including unrated movies."""
    return build_movie_scorecards(*read_tables(spark, data_dir, "movies", "ratings"))


def top_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten movies in each genre by Bayesian average rating."""
    movie_genres = get_movie_genres(
        *read_tables(spark, data_dir, "genres_movies", "genres")
    )
    return rank_movies_by_genre(
        *read_tables(spark, data_dir, "ratings", "movies"), movie_genres
    )


def top_movies_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most recommended movies per age group and occupation, as default suggestions."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    dim_users = build_dim_users(
        *read_tables(spark, data_dir, "users", "age_group", "occupations")
    )
    return rank_movies_by_segment(ratings, dim_users, movies)


def movie_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the difference between women's and men's mean ratings for each movie."""
    return compute_gender_gaps(*read_tables(spark, data_dir, "ratings", "users"))


def ratings_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rating count and mean by the number of years between release and rating."""
    return aggregate_by_movie_age(*read_tables(spark, data_dir, "ratings", "movies"))


def trending_movies_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's top ten movies by audience growth over the prior four-week average."""
    return rank_weekly_trending_movies(read_table(spark, data_dir, "ratings"))
