"""Naive Bayes classifier that predicts a movie's genre from its tags.

The model is a table of tag-genre counts, trained with aggregations and applied with joins, so the
vocabulary can scale with the data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc_nulls_last,
    explode,
    lit,
    log,
    log1p,
    log2,
)

from reelstar.functions.text import parse_release_year
from reelstar.operators.frames import collect_code_list, filter_not_null
from reelstar.operators.joins import lookup_join
from reelstar.operators.ranking import top_n_per_group
from reelstar.plans.dimensions import resolve_genre_links
from reelstar.sources.scratch import materialize
from reelstar.sources.tables import read_tables

NEW_FROM_YEAR = 2015


def suggest_genres(
    tags: DataFrame,
    movies: DataFrame,
    genre_links: DataFrame,
    new_from_year: int = NEW_FROM_YEAR,
) -> DataFrame:
    """Return a ``predicted_genre`` for each tagged catalogue movie that is new or has no genre.

    The model is trained on the remaining movies. P(tag | genre) is smoothed by interpolating it
    equally with P(tag), so an unseen tag-genre pair contributes zero to the score and needs no row.
    Movies with only out-of-vocabulary tags fall back to the most frequent genre.
    """
    tag_weights = materialize(
        _build_labelled_tag_weights(tags, movies, genre_links, new_from_year)
    )
    examples = tag_weights.filter("is_training").withColumn(
        "genre_name", explode("genre_names")
    )
    genre_stats = materialize(
        examples.groupBy("genre_name").agg(
            count_distinct("movie_id").alias("genre_movies"),
            F.sum("weight").alias("genre_weight"),
        )
    )
    ranked_genres = sorted(
        collect_code_list(genre_stats),
        key=lambda row: (-row.genre_movies, row.genre_name),
    )
    fallback_genre = ranked_genres[0].genre_name if ranked_genres else None
    total_weight = sum(row.genre_weight for row in ranked_genres)

    pair_weights = examples.groupBy("tag_name", "genre_name").agg(
        F.sum("weight").alias("pair_weight")
    )
    tag_totals = pair_weights.groupBy("tag_name").agg(
        F.sum("pair_weight").alias("tag_weight")
    )
    lift = (col("pair_weight") / col("genre_weight")) / (
        col("tag_weight") / total_weight
    )
    model = (
        lookup_join(pair_weights, tag_totals, "tag_name")
        .join(genre_stats, "genre_name")
        .select("tag_name", "genre_name", "genre_movies", log1p(lift).alias("evidence"))
    )

    unlabelled = tag_weights.filter(~col("is_training"))
    scores = (
        lookup_join(unlabelled, model, "tag_name", "left")
        .groupBy("movie_id", "has_genre", "genre_name", "genre_movies")
        .agg(
            (F.sum(col("weight") * col("evidence")) + log("genre_movies")).alias(
                "score"
            )
        )
    )
    top_genres = top_n_per_group(
        scores, "movie_id", [desc_nulls_last("score"), "genre_name"], 1
    )
    prediction = coalesce("genre_name", lit(fallback_genre))
    return top_genres.select(
        "movie_id", "has_genre", prediction.alias("predicted_genre")
    )


def genre_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on user tags and predict a genre for new movies and movies without one."""
    genre_links = resolve_genre_links(
        *read_tables(spark, data_dir, "genres_movies", "genres")
    )
    return suggest_genres(*read_tables(spark, data_dir, "tags", "movies"), genre_links)


def _build_labelled_tag_weights(
    tags: DataFrame, movies: DataFrame, genre_links: DataFrame, new_from_year: int
) -> DataFrame:
    """Return each catalogue movie's log-scaled tag counts, joined with its genre labels."""
    max_release_year = F.max(parse_release_year("release_year"))
    has_genre = col("genre_names").isNotNull()
    movie_labels = (
        movies.groupBy(col("id").alias("movie_id"))
        .agg(coalesce(max_release_year >= new_from_year, lit(False)).alias("is_new"))
        .join(
            genre_links.groupBy("movie_id").agg(
                collect_set("genre_name").alias("genre_names")
            ),
            "movie_id",
            "left",
        )
        .withColumns(
            {"has_genre": has_genre, "is_training": has_genre & ~col("is_new")}
        )
    )
    tag_weights = (
        filter_not_null(tags, "movie_id", "tags")
        .groupBy("movie_id", col("tags").alias("tag_name"))
        .agg(log2(count("*") + 1).alias("weight"))
    )
    return lookup_join(tag_weights, movie_labels, "movie_id")
