"""The six dimension tables of the star schema.

Each ``build_*`` function transforms source DataFrames into a dimension. The job named after the
table builds it from a data directory, stores it in the ``target`` namespace and returns the
stored rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    lit,
    struct,
    when,
)

from reelstar.functions.clock import (
    MICROS_PER_MINUTE,
    time_attributes,
    micros_of_day,
    parse_time_of_day,
)
from reelstar.functions.dates import WeekStart, calendar_attributes, date_of
from reelstar.functions.text import concat_distinct_sorted
from reelstar.operators.frames import collect_code_list, union_all, filter_not_null
from reelstar.operators.joins import decode, lookup_join
from reelstar.operators.keys import dense_keys, assign_surrogate_keys
from reelstar.sources.namespace import Namespace
from reelstar.sources.tables import read_table, read_tables


def resolve_genre_links(genres_movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Return ``movie_id`` and ``genre_name`` for links with a non-null movie and a known genre."""
    genre_lookup = filter_not_null(genres, "name").select(
        col("id").alias("genre_id"), col("name").alias("genre_name")
    )
    links = filter_not_null(genres_movies, "movie_id")
    return decode(links, genre_lookup, "genre_id").select("movie_id", "genre_name")


def get_movie_genres(genres_movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Return distinct (``movie_id``, ``genre_name``) pairs."""
    return resolve_genre_links(genres_movies, genres).distinct()


def get_movie_tags(tags: DataFrame) -> DataFrame:
    """Return distinct non-null (``movie_id``, ``tag_name``) pairs."""
    valid_tags = filter_not_null(tags, "movie_id", "tags")
    return valid_tags.select("movie_id", col("tags").alias("tag_name")).distinct()


def build_dim_genres(genres: DataFrame) -> DataFrame:
    """Build the genre dimension with one row per source genre, without deduplicating names."""
    return genres.select(
        col("id").alias("dim_genreID"), col("name").alias("genre_name")
    )


def build_dim_movies(
    movies: DataFrame, genres_movies: DataFrame, genres: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return every ``movies`` row with its sorted genre and tag lists and the first value of each.

    Tags are deduplicated across the cluster first, so the task aggregating a heavily tagged
    movie receives only the values it needs to write.
    """
    labels = (
        union_all([resolve_genre_links(genres_movies, genres), get_movie_tags(tags)])
        .groupBy(col("movie_id").alias("dim_movieID"))
        .agg(
            concat_distinct_sorted("genre_name").alias("associated_genres"),
            F.min("genre_name").alias("main_genre"),
            concat_distinct_sorted("tag_name").alias("associated_tags"),
            F.min("tag_name").alias("first_tag"),
        )
    )
    movie_attributes = movies.select(
        col("id").alias("dim_movieID"), "title", "release_year"
    )
    return lookup_join(movie_attributes, labels, "dim_movieID", "left")


def tag_members(tags: DataFrame) -> DataFrame:
    """Return each distinct tag, including null, with its earliest use and distinct movie count."""
    return tags.groupBy(col("tags").alias("tag_name")).agg(
        F.min("created_at").alias("created_at"),
        count_distinct("movie_id").alias("tag_usage_count"),
    )


def build_dim_tags(tags: DataFrame) -> DataFrame:
    """Build the tag dimension, assigning surrogate keys from 1 in ``tag_name`` order."""
    return dense_keys(tag_members(tags), "tag_name", "dim_tagID")


def with_code_labels(
    users: DataFrame, age_group: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Add ``age_group`` and ``occupation`` labels, dropping rows with unknown codes."""
    age_lookup = age_group.select(
        col("id").alias("age"), col("name").alias("age_group")
    )
    occupation_lookup = occupations.select(
        col("id").alias("occupation_id"), col("name").alias("occupation")
    )
    return decode(decode(users, age_lookup, "age"), occupation_lookup, "occupation_id")


def build_dim_users(
    users: DataFrame, age_group: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Build the user dimension with age and occupation labels, dropping rows with unknown codes."""
    return with_code_labels(users, age_group, occupations).select(
        col("id").alias("dim_userID"), "age_group", "gender", "zip_code", "occupation"
    )


def build_dim_dates(
    ratings: DataFrame,
    week_start: WeekStart = "monday",
    stored: DataFrame | None = None,
) -> DataFrame:
    """Build the date dimension from distinct rating dates, keyed in date order with nulls last.

    If the ``stored`` dimension is given, return only new dates, continuing its key sequence.
    """
    dates = ratings.select(date_of("rated_at").alias("rated_at")).distinct()
    year = F.year("rated_at")
    if stored is None:
        keyed = dense_keys(dates, "rated_at", "dim_dateID", bucket=year)
    else:
        keyed = assign_surrogate_keys(
            stored, dates, "rated_at", "dim_dateID", bucket=year
        )
    return keyed.withColumns(calendar_attributes("rated_at", week_start))


def build_time_key_lookup(dim_time: DataFrame) -> DataFrame:
    """Build a lookup from ``micros`` since midnight to the time dimension key."""
    return dim_time.select("dim_timeID", parse_time_of_day("time").alias("micros"))


def build_dim_time(ratings: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Build the time-of-day dimension from rating times, keyed in time order with nulls last.

    If the ``stored`` dimension is given, return only new times, continuing its key sequence.
    """
    times = ratings.select(micros_of_day(col("rated_at")).alias("micros")).distinct()
    minute = floor(col("micros") / MICROS_PER_MINUTE)
    if stored is None:
        keyed = dense_keys(times, "micros", "dim_timeID", bucket=minute)
    else:
        keyed = assign_surrogate_keys(
            build_time_key_lookup(stored), times, "micros", "dim_timeID", bucket=minute
        )
    return keyed.withColumns(time_attributes(col("micros"))).drop("micros")


def assign_age_bands(users: DataFrame, age_group: DataFrame) -> DataFrame:
    """Add the ``band_code`` and ``age_group`` of the highest band that starts at or below ``age``.

    The bands are inlined into a single expression to avoid joining or shuffling ``users``.
    """
    band_type = "struct<band_code: bigint, age_group: string>"
    band_cases = [
        when(col("age") >= code, struct(lit(code), lit(name)).cast(band_type))
        for code, name in sorted(
            collect_code_list(age_group.select("id", "name")), reverse=True
        )
    ]
    band = coalesce(*band_cases, lit(None).cast(band_type))
    return users.withColumn("_band", band).select(*users.columns, "_band.*")


def dim_genres(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store the genre dimension."""
    genres = read_table(spark, data_dir, "genres")
    return Namespace(spark, target).store("dim_genres", build_dim_genres(genres))


def dim_movies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store the movie dimension."""
    inputs = read_tables(spark, data_dir, "movies", "genres_movies", "genres", "tags")
    return Namespace(spark, target).store("dim_movies", build_dim_movies(*inputs))


def dim_tags(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store the tag dimension."""
    tags = read_table(spark, data_dir, "tags")
    return Namespace(spark, target).store("dim_tags", build_dim_tags(tags))


def dim_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store the user dimension."""
    inputs = read_tables(spark, data_dir, "users", "age_group", "occupations")
    return Namespace(spark, target).store("dim_users", build_dim_users(*inputs))


def dim_dates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store the date dimension."""
    ratings = read_table(spark, data_dir, "ratings")
    return Namespace(spark, target).store("dim_dates", build_dim_dates(ratings))


def dim_time(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store the time-of-day dimension."""
    ratings = read_table(spark, data_dir, "ratings")
    return Namespace(spark, target).store("dim_time", build_dim_time(ratings))


def dim_dates_sunday_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension's weekday columns with weeks starting on Sunday."""
    dates = build_dim_dates(read_table(spark, data_dir, "ratings"), week_start="sunday")
    return dates.select("dim_dateID", "rated_at", "day_of_week", "day_of_week_string")


def age_banding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user an age band, so ages given in years rather than as codes are not dropped."""
    users, age_group = read_tables(spark, data_dir, "users", "age_group")
    return assign_age_bands(users.select("id", "age"), age_group)
