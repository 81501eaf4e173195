"""Append-only streaming jobs: CSV ingestion, fact loading, deduplication and tag-rating joins."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    inline_outer,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reelstar.functions.clock import time_bucket
from reelstar.functions.measures import recommends_flag
from reelstar.operators.frames import union_all, filter_not_null
from reelstar.operators.joins import lookup_join
from reelstar.plans.build import write_lookups
from reelstar.plans.fact import (
    FACT_COLUMNS,
    FACT_NAMES,
    has_versions,
    build_movie_key_lookup,
)
from reelstar.plans.landing import append_lines
from reelstar.plans.staging import STREAM_STAGING
from reelstar.sizing import tasks_sized_for
from reelstar.sources.namespace import Namespace, Transaction
from reelstar.sources.scratch import materialize
from reelstar.sources.tables import read_sources, stream_table
from reelstar.streaming.arrivals import track_arrivals
from reelstar.streaming.runner import start_stream

STREAM_QUARANTINE = "stream_quarantine"
STREAMED_FACTS = "streamed_facts"
UNRESOLVED_RATINGS = "unresolved_ratings"
UNIQUE_RATINGS = "unique_ratings"
TAG_RATING_MATCHES = "tag_rating_matches"
MATCHABLE_TAGS = "matchable_tags"
MATCHABLE_RATINGS = "matchable_ratings"

MATCH_WINDOW = timedelta(hours=1)

FACT_DIMENSIONS = ("dim_users", "dim_movies", "dim_genres", "dim_tags")
_FACT_LOOKUPS = ("stream_user_lookup", "stream_movie_lookup")


def start_csv_ingest(
    landing_lines: DataFrame, namespace: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Route each incoming CSV line to its typed staging table or to the quarantine table."""
    write_batch = partial(
        append_lines, staging=STREAM_STAGING, quarantine=STREAM_QUARANTINE
    )
    return start_stream(landing_lines, namespace, "csv_ingest", write_batch, interval)


def start_fact_append(
    ratings: DataFrame, namespace: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Join incoming ratings to the ``FACT_DIMENSIONS`` in ``namespace`` and append the fact rows.

    Each micro-batch uses the latest committed dimensions. Date keys, time keys and statistics
    change with every rating, so they are left to the batch loads. A rating that produces no fact
    row is written once to ``unresolved_ratings``, using the fact table's column names.
    """
    return start_stream(ratings, namespace, "fact_append", _append_facts, interval)


def start_dedup(
    ratings: DataFrame, namespace: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each ratings row and drop duplicates, however late."""
    arrivals = track_arrivals(ratings, ratings.columns)

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(UNIQUE_RATINGS, batch_df.filter("is_new").drop("is_new"))

    return start_stream(
        arrivals, namespace, "dedup", write_batch, interval, output_mode="update"
    )


def match_tags_to_ratings(
    tags: DataFrame,
    ratings: DataFrame,
    tolerance: timedelta = MATCH_WINDOW,
    n_salts: int = 8,
) -> DataFrame:
    """Join tags to ratings on user and movie where the timestamps differ by at most ``tolerance``.

    Supports streaming and batch inputs. The join key includes a time bucket, which spreads a hot
    user-movie pair over many keys and compares only rows that are close in time. Ratings in a
    bucket are also salted ``n_salts`` ways, and the much smaller tags side is replicated: in batch
    only to salts that have a rating, in streaming to all salts, which requires a lot of state.
    """
    margin = lit(tolerance)
    bucket_width = 2 * tolerance
    earliest = col("created_at") - margin
    latest = col("created_at") + margin
    buckets = sequence(
        time_bucket(earliest, bucket_width), time_bucket(latest, bucket_width)
    )
    tags = (
        filter_not_null(tags, "user_id", "movie_id", "created_at")
        .withColumnsRenamed({"id": "tag_id", "tags": "tag_name"})
        .withColumn("slot", explode(buckets))
    )
    ratings = (
        filter_not_null(ratings, "user_id", "movie_id", "rated_at")
        .withColumnRenamed("id", "rating_id")
        .withColumn("slot", time_bucket(col("rated_at"), bucket_width))
        .withColumn(
            "salt", pmod(F.hash("rating_id", "rated_at", spark_partition_id()), n_salts)
        )
    )
    join_keys = ["user_id", "movie_id", "slot"]
    if tags.isStreaming or ratings.isStreaming:
        tags = tags.withColumn("salt", explode(lit(list(range(n_salts)))))
    else:
        ratings = materialize(
            lookup_join(ratings, tags.select(join_keys), join_keys, "semi")
        )
        tags = lookup_join(
            tags, ratings.select(*join_keys, "salt").distinct(), join_keys
        )
    id_cols = ["tag_id", "rating_id", "user_id", "movie_id"]
    return (
        tags.join(ratings, [*join_keys, "salt"])
        .filter(col("rated_at").between(earliest, latest))
        .select(*id_cols, "tag_name", "rating", "created_at", "rated_at")
    )


def start_tag_matching(
    tags: DataFrame,
    ratings: DataFrame,
    namespace: Namespace,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each tag-rating match as soon as both sides have arrived.

    Lateness is unbounded, so all rows must be retained. They are stored in two tables committed
    atomically with the matches, whereas a stream-stream join would keep a state entry per row.
    """
    events = union_all(
        filter_not_null(df, "user_id", "movie_id", time_col).select(
            struct("*").alias(side)
        )
        for df, time_col, side in (
            (tags, "created_at", "tag"),
            (ratings, "rated_at", "rating"),
        )
    )
    return start_stream(events, namespace, "matching", _append_matches, interval)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest all available landing lines and return each line's outcome from the stored tables."""
    namespace = Namespace(spark, target)
    start_csv_ingest(
        stream_table(spark, data_dir, "landing_lines"), namespace
    ).awaitTermination()
    snapshot = namespace.snapshot()
    loaded_df = STREAM_STAGING.rows(snapshot, "line_id").select(
        "line_id",
        "table_name",
        lit("loaded").alias("outcome"),
        col("id").alias("record_id"),
    )
    rejected_df = snapshot.table(STREAM_QUARANTINE).select(
        "line_id", "table_name", col("reason").alias("outcome")
    )
    return union_all([loaded_df, rejected_df])


def stream_fact_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create any dimensions missing from the target, then stream ratings into the fact table."""
    namespace = Namespace(spark, target)
    if missing := [
        name for name in FACT_DIMENSIONS if name not in namespace.snapshot()
    ]:
        with namespace.transaction() as txn:
            write_lookups(txn, read_sources(spark, data_dir), missing)
    start_fact_append(
        stream_table(spark, data_dir, "ratings"), namespace
    ).awaitTermination()
    return namespace.table(STREAMED_FACTS)


def stream_ratings_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the ratings feed, which may redeliver rows, and return the unique ratings."""
    namespace = Namespace(spark, target)
    start_dedup(stream_table(spark, data_dir, "ratings"), namespace).awaitTermination()
    return namespace.table(UNIQUE_RATINGS)


def stream_tag_rating_match(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join each tag to ratings for the same user and movie within one hour of the tag."""
    namespace = Namespace(spark, target)
    tags, ratings = (
        stream_table(spark, data_dir, table) for table in ("tags", "ratings")
    )
    start_tag_matching(tags, ratings, namespace).awaitTermination()
    return namespace.table(TAG_RATING_MATCHES)


def _append_matches(txn: Transaction, batch_df: DataFrame) -> None:
    """Join new tags to all ratings and prior tags to new ratings, then append the matches."""
    prior_tags = txn.table(MATCHABLE_TAGS) if TAG_RATING_MATCHES in txn else None
    tags, ratings = (
        txn.append(table, filter_not_null(batch_df, side).select(f"{side}.*"))
        for table, side in ((MATCHABLE_TAGS, "tag"), (MATCHABLE_RATINGS, "rating"))
    )
    all_ratings = txn.table(MATCHABLE_RATINGS)
    inputs = [
        (tags, _filter_to_match_window(all_ratings, "rated_at", tags, "created_at"))
    ]
    if prior_tags is not None:
        inputs.append(
            (
                _filter_to_match_window(prior_tags, "created_at", ratings, "rated_at"),
                ratings,
            )
        )
    with tasks_sized_for(all_ratings):
        txn.append(
            TAG_RATING_MATCHES,
            union_all(match_tags_to_ratings(*pair) for pair in inputs),
        )


def _filter_to_match_window(
    df: DataFrame, time_col: str, batch_df: DataFrame, batch_time_col: str
) -> DataFrame:
    """Filter ``df`` to the batch's time range padded by ``MATCH_WINDOW``, allowing file skipping."""
    margin = lit(MATCH_WINDOW)
    bound_exprs = (F.min(batch_time_col) - margin, F.max(batch_time_col) + margin)
    bounds = batch_df.agg(*[expr.cast("string") for expr in bound_exprs]).first()
    return df.filter(
        col(time_col).between(*[lit(ts).cast("timestamp_ntz") for ts in bounds])
    )


def _refresh_lookups(txn: Transaction) -> None:
    """Rebuild the lookup tables unless they are newer than all dimensions.

    Both have one row per id, so a rating that matches only one of them is not duplicated.
    """
    latest_dim_version = max(map(txn.last_changed, FACT_DIMENSIONS))
    if all(
        name in txn and txn.last_changed(name) > latest_dim_version
        for name in _FACT_LOOKUPS
    ):
        return
    dim_users, *movie_dimensions = (txn.table(name) for name in FACT_DIMENSIONS)
    if has_versions(dim_users):
        dim_users = dim_users.filter(isnull("valid_to"))
    user_lookup = dim_users.groupBy("dim_userID").agg(count("*").alias("user_rows"))
    movie_lookup = (
        build_movie_key_lookup(*movie_dimensions)
        .groupBy("dim_movieID", "dim_genreID", "dim_tagID")
        .agg(count("*").alias("movie_rows"))
        .groupBy("dim_movieID")
        .agg(
            collect_list(struct("dim_genreID", "dim_tagID", "movie_rows")).alias("keys")
        )
    )
    for name, lookup in zip(_FACT_LOOKUPS, (user_lookup, movie_lookup)):
        txn.replace(name, lookup)


def _append_facts(txn: Transaction, ratings: DataFrame) -> None:
    _refresh_lookups(txn)
    user_lookup, movie_lookup = map(txn.table, _FACT_LOOKUPS)
    renamed_df = ratings.withColumnsRenamed(FACT_NAMES)
    joined_df = lookup_join(renamed_df, user_lookup, "dim_userID", "left")
    joined_df = lookup_join(joined_df, movie_lookup, "dim_movieID", "left")

    has_time_and_user = (
        col("rating_datetime").isNotNull() & col("user_rows").isNotNull()
    )
    copy_indices = sequence(lit(1), col("user_rows") * col("movie_rows"))
    facts = (
        joined_df.select("*", inline_outer(when(has_time_and_user, col("keys"))))
        .withColumn("copy", explode_outer(copy_indices))
        .withColumn("user_recommends", recommends_flag())
    )
    fact_cols = [column for column in FACT_COLUMNS if column in facts.columns]
    with tasks_sized_for(ratings):
        txn.append_routed(
            facts.select(*fact_cols, "copy"),
            when(col("copy").isNull(), UNRESOLVED_RATINGS).otherwise(STREAMED_FACTS),
            {
                STREAMED_FACTS: facts.select(fact_cols).schema,
                UNRESOLVED_RATINGS: renamed_df.schema,
            },
        )
