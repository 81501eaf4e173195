"""Fact rows for reporting, built from a stored star schema or directly from the source tables.

Both paths provide the ``REPORT_ATTRIBUTES`` and the additive ``FACT_MEASURES``. A row may represent
several facts, so duplicate user or movie rows scale the measures instead of causing join fan-out.

Demographic reports join facts back to the user dimension, so they count *pairs* of a fact and a
matching user row. Divide a pair's measures by ``user_rows`` to count each fact once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    min_by,
    when,
    zeroifnull,
)

from reelstar.functions.clock import am_pm
from reelstar.functions.dates import year_of
from reelstar.functions.measures import is_recommended, row_totals, sum_columns
from reelstar.operators.frames import union_all, filter_not_null
from reelstar.operators.joins import (
    decode,
    lookup_join,
    popular_join,
    materialize_referenced_lookup,
)
from reelstar.plans.build import FACT
from reelstar.plans.dimensions import build_dim_users
from reelstar.plans.fact import has_versions
from reelstar.sizing import tasks_sized_for
from reelstar.sources.namespace import Snapshot
from reelstar.sources.tables import Tables

DEMOGRAPHICS = ("age_group", "gender", "occupation")
REPORT_ATTRIBUTES = (*DEMOGRAPHICS, "year", "time_period", "rating")

# The rating totals, plus counts of facts with a non-null rating id and of recommendations.
FACT_MEASURES = (
    "rating_rows",
    "rating_count",
    "rating_sum",
    "total_ratings",
    "recommendations",
)


def movie_copies(
    movies: DataFrame, genres_movies: DataFrame, genres: DataFrame
) -> DataFrame:
    """Compute the fact join fan-out factor for each catalogue movie.

    The factor is its row count in ``movies`` times the number of genres with its main genre's name.
    """
    same_name_count = count("*").over(Window.partitionBy("name"))
    named_genres = filter_not_null(genres, "name").select(
        col("id").alias("genre_id"), "name", same_name_count.alias("namesakes")
    )
    genre_links = decode(genres_movies, named_genres, "genre_id").select(
        "movie_id", "name", "namesakes"
    )
    movie_rows = movies.select(col("id").alias("movie_id"), lit(1).alias("entry"))
    fanout = count("entry") * coalesce(min_by("namesakes", "name"), lit(1))
    per_movie = (
        union_all([movie_rows, genre_links])
        .groupBy("movie_id")
        .agg(fanout.alias("movie_copies"))
    )
    return per_movie.filter(col("movie_copies") > 0)


def build_user_profiles(
    dim_users: DataFrame, attributes: tuple[str, ...] = DEMOGRAPHICS
) -> DataFrame:
    """Return each user's distinct combinations of ``attributes`` with their row counts."""
    profiles = dim_users.groupBy(col("dim_userID").alias("user_id"), *attributes)
    return profiles.agg(count("*").alias("user_copies"))


def build_fact_lookups(
    sources: Tables, demographics: tuple[str, ...] = DEMOGRAPHICS
) -> tuple[DataFrame, DataFrame]:
    """Build the movie and user profile lookups that a rating must match to become a fact."""
    movies = movie_copies(
        sources["movies"], sources["genres_movies"], sources["genres"]
    )
    dim_users = build_dim_users(
        sources["users"], sources["age_group"], sources["occupations"]
    )
    return movies, build_user_profiles(dim_users, demographics)


def join_fact_lookups(
    ratings: DataFrame, movies: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build facts by joining ``ratings`` to the ``build_fact_lookups`` output, keeping its columns."""
    facts = lookup_join(_join_known_movies(ratings, movies), profiles, "user_id")
    return _with_measures(facts, "id", col("movie_copies") * col("user_copies"))


def build_facts_from_sources(sources: Tables) -> DataFrame:
    """Build facts from the source tables, skipping keys and statistics that no report reads."""
    movies, profiles = build_fact_lookups(sources)
    return join_fact_lookups(sources["ratings"], movies, _prevent_broadcast(profiles))


def build_pairs_from_sources(sources: Tables, attributes: Sequence[str]) -> DataFrame:
    """Build the star schema's fact-user pairs from the sources, for grouping by ``attributes``.

    Ratings are pre-aggregated by user after the movie join to reduce the input to the user join.
    """
    movies, profiles = build_fact_lookups(
        sources, _get_demographic_attributes(attributes)
    )
    matched_ratings = _join_known_movies(sources["ratings"], movies)
    matched_ratings = _with_measures(matched_ratings, "id", col("movie_copies"))
    pairs = _aggregate_and_join_profiles(
        matched_ratings, profiles, ["user_id"], attributes
    )
    return _multiply_measures(pairs, col("user_copies") * col("user_rows"))


def build_pairs_from_star(
    star: Snapshot, attributes: Sequence[str] = REPORT_ATTRIBUTES
) -> DataFrame:
    """Aggregate a stored star schema's fact-user pairs by ``attributes`` in one fact table scan.

    If users are versioned, a fact joins only to user rows of the same version. AM/PM is derived
    from the fact's timestamp because sub-second precision lets the time dimension grow with the
    data, so joining it would require a shuffle.
    """
    facts = star.table(FACT).withColumn("time_period", am_pm("rating_datetime"))
    if "year" in attributes:
        facts = facts.join(
            star.table("dim_dates").select("dim_dateID", "year"), "dim_dateID"
        )
    facts = _with_measures(facts, "fact_ratingID", lit(1))
    if needs_user_dimension(attributes):
        version_cols = ("version",) if has_versions(facts) else ()
        profiles = build_user_profiles(
            star.table("dim_users"),
            (*version_cols, *_get_demographic_attributes(attributes)),
        )
        facts = facts.withColumnRenamed("dim_userID", "user_id")
        pairs = _aggregate_and_join_profiles(
            facts, profiles, ["user_id", *version_cols], attributes
        )
        pairs = _multiply_measures(pairs, col("user_copies"))
    else:
        pairs = facts.withColumn("user_rows", lit(1))
    return aggregate_measures(pairs, *attributes, "user_rows")


def needs_user_dimension(attributes: Sequence[str]) -> bool:
    """Return whether any of the attributes comes from the user dimension."""
    return not set(attributes).isdisjoint(DEMOGRAPHICS)


def divide_measures(totals: DataFrame, divisor: Column) -> DataFrame:
    """Divide the ``FACT_MEASURES`` by ``divisor``, which must divide each of them exactly."""
    quotients = {
        name: call_function("div", col(name), divisor) for name in FACT_MEASURES
    }
    return totals.withColumns(quotients | {"rating_sum": col("rating_sum") / divisor})


def aggregate_measures(facts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum the ``FACT_MEASURES`` per group. The result can be rolled up to a coarser grain."""
    return facts.groupBy(*group_cols).agg(*sum_columns(*FACT_MEASURES))


def _get_demographic_attributes(attributes: Sequence[str]) -> tuple[str, ...]:
    return tuple(attribute for attribute in attributes if attribute in DEMOGRAPHICS)


def _join_known_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Join timestamped ratings to ``movies`` and add ``year`` and ``time_period``.

    For large inputs, only ratings of rarely rated movies in a very large catalogue are shuffled.
    """
    dated_ratings = filter_not_null(ratings, "rated_at")
    with tasks_sized_for(ratings) as is_large:
        if is_large:
            dated_ratings = popular_join(
                dated_ratings,
                materialize_referenced_lookup(movies, ratings, "movie_id"),
                "movie_id",
            )
        else:
            dated_ratings = lookup_join(dated_ratings, movies, "movie_id")
    return dated_ratings.withColumns(
        {"year": year_of("rated_at"), "time_period": am_pm("rated_at")}
    )


def _aggregate_and_join_profiles(
    facts: DataFrame,
    profiles: DataFrame,
    join_keys: list[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Pre-aggregate facts by ``join_keys`` and non-demographic attributes, then join the profiles."""
    fact_attributes = [
        attribute for attribute in attributes if attribute not in DEMOGRAPHICS
    ]
    user_rows = (
        _count_user_rows(join_keys) if needs_user_dimension(attributes) else lit(1)
    )
    profiles = _prevent_broadcast(profiles.withColumn("user_rows", user_rows))
    return lookup_join(
        aggregate_measures(facts, *join_keys, *fact_attributes), profiles, join_keys
    )


def _multiply_measures(totals: DataFrame, multiplier: Column) -> DataFrame:
    return totals.withColumns({name: col(name) * multiplier for name in FACT_MEASURES})


def _prevent_broadcast(profiles: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``profiles``.

    Spark estimates size from the compressed files and would otherwise broadcast millions of rows.
    """
    return profiles.hint("merge")


def _count_user_rows(key_cols: list[str]) -> Column:
    return F.sum("user_copies").over(Window.partitionBy(key_cols))


def _with_measures(
    facts: DataFrame, rating_id_col: str, multiplier: Column
) -> DataFrame:
    row_measures = row_totals() | {
        "rating_sum": zeroifnull("rating").cast("double"),
        "total_ratings": col(rating_id_col).isNotNull().cast("long"),
        "recommendations": when(is_recommended(), 1).otherwise(0),
    }
    return facts.withColumns(
        {name: value * multiplier for name, value in row_measures.items()}
    )
