"""Test that streaming output matches batch output regardless of batching, order or restarts."""

from pathlib import Path
from random import Random

import pytest

from reelstar.plans import sql as star_sql
from reelstar.sources.tables import stream_table
from reelstar.streaming import feeds, sql
from tests.awkward import generate_edge_case_tables
from tests.support import add_file, assert_matches_sql, rows_of, write_tables


def write_incremental_batches(output_dir, streamed_tables, num_batches=3):
    """Yield the data directory after appending each random batch of the streamed tables."""
    tables = generate_edge_case_tables()
    data_dir = write_tables(
        output_dir,
        **{t: rows for t, rows in tables.items() if t not in streamed_tables},
    )
    for table in streamed_tables:
        Random(3).shuffle(tables[table])
    for batch_index in range(num_batches):
        for table in streamed_tables:
            add_file(data_dir, table, tables[table][batch_index::num_batches])
        yield data_dir


def uncommit_last_batch(namespace):
    """Delete the last checkpoint commit to simulate a crash just after the batch was published."""
    commits = Path(namespace.root.uri).glob("streams/*/commits/[0-9]*")
    last_commit = max(commits, key=lambda commit: int(commit.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_unresolved_ratings_are_stored_exactly_once(spark, awkward, namespace):
    feeds.stream_fact_append(spark, awkward, namespace.root.uri)
    reference_query = f"""
    FROM ratings AS r(fact_ratingID, dim_userID, dim_movieID, rating, rating_datetime)
    WHERE rating_datetime IS NULL
        OR NOT EXISTS (FROM ({star_sql.DIM_USERS}) u WHERE u.dim_userID = r.dim_userID)
        OR NOT EXISTS (FROM movies WHERE id = dim_movieID)
    """
    assert_matches_sql(
        namespace.table(feeds.UNRESOLVED_RATINGS), awkward, reference_query
    )


def test_fact_lookups_are_refreshed_only_on_dimension_change(
    spark, namespace, tmp_path
):
    lookup_versions = []
    for data_dir in write_incremental_batches(tmp_path / "tables", ["ratings"]):
        if len(lookup_versions) == 2:
            namespace.store("dim_users", namespace.table("dim_users"))
        feeds.stream_fact_append(spark, data_dir, namespace.root.uri)
        lookup_versions.append(namespace.snapshot().last_changed("stream_user_lookup"))
    assert lookup_versions[0] == lookup_versions[1] < lookup_versions[2]


def test_running_stream_picks_up_new_files(spark, namespace, tmp_path):
    batches = write_incremental_batches(tmp_path / "tables", ["ratings"])
    data_dir = next(batches)
    ratings_df = stream_table(spark, data_dir, "ratings", bytes_per_batch=1)
    query = feeds.start_dedup(ratings_df, namespace, interval="100 milliseconds")
    try:
        for _ in batches:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        namespace.table(feeds.UNIQUE_RATINGS), data_dir, sql.UNIQUE_RATINGS
    )
