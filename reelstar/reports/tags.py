"""Free-text tag reports. Each tag is an opaque string, compared exactly and never tokenized."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, log, min_by, struct

from reelstar.functions.measures import mean_rating, rating_totals
from reelstar.functions.text import normal_form
from reelstar.operators.cooccurrence import pair_counts, with_item_counts
from reelstar.operators.frames import filter_not_null
from reelstar.operators.joins import lookup_join
from reelstar.operators.ranking import top_n_per_group
from reelstar.sources.scratch import materialize
from reelstar.sources.tables import read_table, read_tables


def get_distinct_tag_uses(tags: DataFrame) -> DataFrame:
    """Return the distinct non-null combinations of ``user_id``, ``movie_id`` and ``tag_name``."""
    valid_tags = filter_not_null(tags, "user_id", "movie_id", "tags")
    return valid_tags.select(
        "user_id", "movie_id", col("tags").alias("tag_name")
    ).distinct()


def with_movie_rating_totals(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left join each tag row to its movie's rating totals on ``movie_id``.

    Ratings are pre-aggregated to avoid tag-by-rating fan-out on popular movies. ``pairs`` is the
    row count that a left join to the raw ratings would produce, so it is 1 for unrated movies.
    """
    totals = ratings.groupBy("movie_id").agg(*rating_totals())
    joined = lookup_join(
        tags, totals.withColumnRenamed("rating_rows", "pairs"), "movie_id", "left"
    )
    return joined.fillna({"pairs": 1, "rating_count": 0, "rating_sum": 0})


def compute_tag_reach(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate the ratings of each tag's movies, counting them once per use of the tag."""
    tag_counts = tags.groupBy(col("tags").alias("tag_name"), "movie_id").count()
    use_count = col("count")
    return (
        with_movie_rating_totals(tag_counts, ratings)
        .groupBy("tag_name")
        .agg(
            F.sum(use_count).alias("tag_rows"),
            F.sum(use_count * col("pairs")).alias("pair_count"),
            F.sum(use_count * col("rating_count")).alias("rated_pairs"),
            F.sum(use_count.cast("double") * col("rating_sum")).alias("rating_sum"),
        )
        .withColumn("avg_rating", mean_rating(count="rated_pairs"))
        .drop("rating_sum")
    )


def map_canonical_spellings(tags: DataFrame) -> DataFrame:
    """Map each non-blank tag to the most frequent spelling with the same normalized form.

    Ties are broken by the lexicographically smallest spelling.
    """
    spellings = (
        filter_not_null(tags, "tags")
        .groupBy(col("tags").alias("tag_name"))
        .agg(count("*").alias("uses"))
        .filter(col("tag_name").rlike(r"[^ \t\r\n]"))
        .withColumn("normal_form", normal_form("tag_name"))
    )
    canonical_spellings = spellings.groupBy("normal_form").agg(
        min_by("tag_name", struct(-col("uses"), "tag_name")).alias("preferred_name"),
        F.sum("uses").alias("group_uses"),
    )
    return lookup_join(spellings, canonical_spellings, "normal_form").select(
        "tag_name", "normal_form", "preferred_name", "uses", "group_uses"
    )


def rank_tags_by_tfidf(tags: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each movie's top tags by TF-IDF.

    The score is distinct taggers * ln(1 + movies with any tag / movies with this tag).
    """
    tag_uses = get_distinct_tag_uses(tags)
    term_freq = tag_uses.groupBy("movie_id", "tag_name").agg(
        count("*").alias("taggers")
    )
    doc_freq = term_freq.groupBy("tag_name").agg(count("*").alias("tagged_movies"))
    total_movies = tag_uses.agg(count_distinct("movie_id")).scalar()
    idf = doc_freq.withColumn("rarity", log(1 + total_movies / col("tagged_movies")))
    scored = lookup_join(term_freq, idf, "tag_name").withColumn(
        "score", col("taggers") * col("rarity")
    )
    top_tags = top_n_per_group(scored, "movie_id", [desc("score"), "tag_name"], top_n)
    return top_tags.select("movie_id", "position", "tag_name", "taggers", "score")


def find_cooccurring_tags(tags: DataFrame, min_posts: int = 2) -> DataFrame:
    """Find tag pairs that co-occur in at least ``min_posts`` posts (one user's tags on one movie)."""
    tag_uses = materialize(get_distinct_tag_uses(tags))
    post_keys = ["user_id", "movie_id"]
    total_posts = tag_uses.agg(count_distinct(*post_keys)).scalar()
    count_product = col("count_a").cast("double") * col("count_b")
    pairs = pair_counts(tag_uses, post_keys, "tag_name", min_posts)
    return with_item_counts(pairs, tag_uses, "tag_name").select(
        col("item_a").alias("tag_a"),
        col("item_b").alias("tag_b"),
        "together",
        col("count_a").alias("posts_a"),
        col("count_b").alias("posts_b"),
        (col("together").cast("double") * total_posts / count_product).alias("lift"),
    )


def tag_rating_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tag's reach and the mean rating of the movies it is applied to."""
    return compute_tag_reach(*read_tables(spark, data_dir, "tags", "ratings"))


def tag_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map tags that differ only in case or whitespace to one canonical spelling."""
    return map_canonical_spellings(read_table(spark, data_dir, "tags"))


def movie_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five tags for each movie by TF-IDF."""
    return rank_tags_by_tfidf(read_table(spark, data_dir, "tags"))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tags that users apply together to the same movie, for tag suggestions."""
    return find_cooccurring_tags(read_table(spark, data_dir, "tags"))
