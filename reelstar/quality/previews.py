"""Previews of individual build and report steps, each runnable directly against the sources.

Use these to debug a value in the star schema: each shows the output of one transformation without
touching the warehouse. They use the same expressions and operators as the build.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    min_by,
    struct,
)

from reelstar.functions.clock import time_attributes, am_pm, micros_of_day
from reelstar.functions.dates import calendar_attributes, date_of
from reelstar.functions.measures import recommends_flag
from reelstar.functions.text import concat_distinct_sorted
from reelstar.operators.frames import union_all, filter_not_null
from reelstar.operators.joins import lookup_join
from reelstar.operators.keys import dense_keys
from reelstar.plans import dimensions, fact
from reelstar.plans.build import FACT, publish_star
from reelstar.reports.facts import DEMOGRAPHICS
from reelstar.reports.tags import with_movie_rating_totals
from reelstar.schemas import RECORD_COLUMNS
from reelstar.sources.scratch import materialize_all
from reelstar.sources.tables import (
    conform_to_schema,
    read_sources,
    read_table,
    read_tables,
)


def typed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source rows in their staging types; text over its length limit fails the read."""
    conformed = union_all(
        conform_to_schema(df, table).withColumn("table_name", lit(table))
        for table, df in read_sources(spark, data_dir).items()
    )
    return conformed.select("table_name", *RECORD_COLUMNS)


def ratings_with_fact_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings with columns renamed to match the fact table."""
    return read_table(spark, data_dir, "ratings").withColumnsRenamed(fact.FACT_NAMES)


def ratings_of_movie(
    spark: SparkSession, data_dir: str, movie_id: int | None = None
) -> DataFrame:
    """Return the ratings for one movie, defaulting to the most rated movie."""
    ratings = read_table(spark, data_dir, "ratings")
    counts = filter_not_null(ratings, "movie_id").groupBy("movie_id").count()
    most_rated = counts.agg(
        min_by("movie_id", struct(-col("count"), "movie_id"))
    ).scalar()
    return ratings.filter(
        col("movie_id") == (most_rated if movie_id is None else movie_id)
    )


def recommendation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each rating counts as a recommendation."""
    ratings = read_table(spark, data_dir, "ratings")
    return ratings.select("id", "rating", recommends_flag().alias("user_recommends"))


def rating_am_pm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating as AM or PM."""
    return _derive_rating_columns(spark, data_dir, ampm=am_pm("rated_at"))


def rating_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each rating."""
    return _derive_rating_columns(spark, data_dir, rated_on=date_of("rated_at"))


def rating_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time of day of each rating."""
    return _derive_rating_columns(spark, data_dir, **_get_time_attributes("time"))


def rating_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour, minute and whole second of each rating."""
    return _derive_rating_columns(
        spark, data_dir, **_get_time_attributes("hour", "minute", "second")
    )


def rating_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day, month, year and quarter of each rating."""
    return _derive_rating_columns(
        spark, data_dir, **_get_date_attributes("day", "month", "year", "quarter")
    )


def rating_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO week of each rating."""
    return _derive_rating_columns(spark, data_dir, **_get_date_attributes("week"))


def rating_weekday_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO weekday number of each rating (Monday is 1)."""
    return _derive_rating_columns(
        spark, data_dir, **_get_date_attributes("day_of_week")
    )


def rating_weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English name of each rating's weekday."""
    return _derive_rating_columns(
        spark, data_dir, **_get_date_attributes("day_of_week_string")
    )


def rating_month_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English name of each rating's month."""
    return _derive_rating_columns(
        spark, data_dir, **_get_date_attributes("month_string")
    )


def distinct_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct times of day in the ratings, which make up the time dimension."""
    return time_members(spark, data_dir).select("time")


def time_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension rows before surrogate keys are assigned."""
    ratings = read_table(spark, data_dir, "ratings")
    times = ratings.select(micros_of_day(col("rated_at")).alias("micros")).distinct()
    return times.withColumns(time_attributes(col("micros"))).drop("micros")


def date_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension rows before surrogate keys are assigned."""
    ratings = read_table(spark, data_dir, "ratings")
    dates = ratings.select(date_of("rated_at").alias("rated_at")).distinct()
    return dates.withColumns(calendar_attributes("rated_at"))


def tag_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key that a build would assign to each distinct tag."""
    tags = (
        read_table(spark, data_dir, "tags")
        .select(col("tags").alias("tag_name"))
        .distinct()
    )
    return dense_keys(tags, "tag_name", "dim_tagID")


def tags_in_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's usage count, in surrogate key order."""
    return _aggregate_by_tag(spark, data_dir, uses=count("*")).orderBy(
        asc_nulls_last("tag_name")
    )


def tags_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags sorted by descending usage count, to check for skew."""
    usage_counts = _aggregate_by_tag(spark, data_dir, uses=count("*"))
    return usage_counts.orderBy(desc("uses"), asc_nulls_last("tag_name"))


def first_tag_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each tag's first use."""
    return _aggregate_by_tag(spark, data_dir, created_at=F.min("created_at"))


def movies_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct movies for each tag."""
    return _aggregate_by_tag(
        spark, data_dir, tag_usage_count=count_distinct("movie_id")
    )


def named_genre_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie-genre links that resolve to a genre name."""
    return dimensions.resolve_genre_links(
        *read_tables(spark, data_dir, "genres_movies", "genres")
    )


def genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted genre list of each movie that has a genre."""
    links = named_genre_links(spark, data_dir)
    return links.groupBy("movie_id").agg(
        concat_distinct_sorted("genre_name").alias("associated_genres")
    )


def main_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked movie's main genre for the fact table: the first when sorted by name."""
    links = named_genre_links(spark, data_dir)
    return links.groupBy("movie_id").agg(F.min("genre_name").alias("main_genre"))


def movie_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie row with its genre and tag lists, and the first of each in sort order."""
    inputs = read_tables(spark, data_dir, "movies", "genres_movies", "genres", "tags")
    return dimensions.build_dim_movies(*inputs).drop("title", "release_year")


def movie_label_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre and tag foreign keys for each movie's fact rows."""
    genres, tags = read_tables(spark, data_dir, "genres", "tags")
    dim_genres = dimensions.build_dim_genres(genres)
    dim_tags = dimensions.build_dim_tags(tags)
    return fact.build_movie_key_lookup(
        movie_labels(spark, data_dir), dim_genres, dim_tags
    )


def decoded_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose age and occupation codes are in the lookup tables, with their labels."""
    inputs = read_tables(spark, data_dir, "users", "age_group", "occupations")
    labeled_users = dimensions.with_code_labels(*inputs)
    return labeled_users.select("id", "age", "age_group", "occupation_id", "occupation")


def ratings_per_tag_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag row's fan-out if it were left-joined to the ratings of its movie."""
    tags_with_totals = with_movie_rating_totals(
        *read_tables(spark, data_dir, "tags", "ratings")
    )
    return tags_with_totals.select("id", "movie_id", "tags", "pairs")


def rating_calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and time keys that a build would assign to each rating with a timestamp."""
    ratings = read_table(spark, data_dir, "ratings")
    calendar_dims = [
        dimensions.build_dim_dates(ratings),
        dimensions.build_dim_time(ratings),
    ]
    keyed_ratings = fact.with_calendar_keys(ratings, *materialize_all(calendar_dims))
    return keyed_ratings.select("id", "rated_at", "dim_dateID", "dim_timeID")


def ratings_with_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join ratings to users and movies, repeating a rating for each matching pair of rows."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    users = decoded_users(spark, data_dir).select(col("id").alias("user_id"))
    with_users = lookup_join(ratings, users, "user_id")
    return lookup_join(
        with_users, movies.select(col("id").alias("movie_id")), "movie_id"
    )


def ratings_with_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its movie's and user's count and mean (0 and null for a null id)."""
    ratings = read_table(spark, data_dir, "ratings")
    df = ratings.select("id", "user_id", "movie_id").withColumnsRenamed(fact.FACT_NAMES)
    for subject in fact.SUBJECTS:
        statistics = fact.compute_subject_statistics(
            fact.subject_totals(ratings, subject), subject
        )
        df = lookup_join(df, statistics, statistics.columns[0], "left")
        df = df.fillna({f"num_of_{subject}_ratings": 0})
    return df


def movie_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's rating count and mean, rounded as in the fact table."""
    totals = fact.subject_totals(read_table(spark, data_dir, "ratings"), "movie")
    return fact.compute_subject_statistics(totals, "movie")


def rating_row_count_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all rating rows per user, as the fact table's statistics do."""
    return _aggregate_by_user(spark, data_dir, rating_rows=count("*"))


def rating_id_count_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings with a non-null id per user, as the dashboard does."""
    return _aggregate_by_user(spark, data_dir, total_ratings=count("id"))


def mean_rating_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's unrounded mean rating."""
    return _aggregate_by_user(spark, data_dir, avg_rating=avg("rating"))


def users_per_code_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user rows by age and occupation code, including codes not in the lookup tables."""
    users = read_table(spark, data_dir, "users")
    return users.groupBy("age", "occupation_id").agg(count("*").alias("user_rows"))


def facts_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a temporary star schema's facts to its user, date and time dimensions, as reports do."""
    star = publish_star(spark, data_dir)
    joined = star.table(FACT)
    for dimension in map(star.table, ("dim_users", "dim_dates", "dim_time")):
        joined = lookup_join(joined, dimension, dimension.columns[0])
    return joined.select("fact_ratingID", "rating", *DEMOGRAPHICS, "year", "ampm")


def _get_date_attributes(*names: str) -> dict[str, Column]:
    attributes = calendar_attributes(date_of("rated_at"))
    return {name: attributes[name] for name in names}


def _get_time_attributes(*names: str) -> dict[str, Column]:
    attributes = time_attributes(micros_of_day(col("rated_at")))
    return {name: attributes[name] for name in names}


def _derive_rating_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "ratings")
        .select("id", "rated_at")
        .withColumns(columns)
    )


def _aggregate_by_tag(
    spark: SparkSession, data_dir: str, **aggregates: Column
) -> DataFrame:
    grouped = read_table(spark, data_dir, "tags").groupBy(col("tags").alias("tag_name"))
    return grouped.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def _aggregate_by_user(
    spark: SparkSession, data_dir: str, **aggregates: Column
) -> DataFrame:
    grouped = read_table(spark, data_dir, "ratings").groupBy("user_id")
    return grouped.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
