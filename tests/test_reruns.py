"""Test that jobs write the same tables when rerun, resumed or run incrementally."""

import pytest

from reelstar.plans import extracts, incremental, sql
from reelstar.sources.tables import read_table, read_tables
from tests.support import assert_matches_sql, rows_of


def collect_stored_rows(namespace):
    """Collect each table's rows, dropping ``action`` since it only describes the latest merge."""
    snapshot = namespace.snapshot()
    return {
        name: rows_of(snapshot.table(name).drop("action")) for name in snapshot.names()
    }


def test_pending_ratings_are_released_by_late_arriving_dimensions(
    spark, awkward, namespace
):
    pending_df = incremental.park_ratings(
        *read_tables(spark, awkward, "ratings", "users", "movies")
    )
    users_df, movies_df = read_tables(
        spark, awkward, "user_snapshots", "movie_snapshots"
    )
    released_counts = []
    for extract_dfs in [
        (users_df.limit(0), movies_df.limit(0)),
        (users_df, movies_df.limit(0)),
    ]:
        incremental.release_parked(namespace, pending_df, *extract_dfs, load_id="first")
        released_counts.append(namespace.table(incremental.RELEASED_RATINGS).count())
    incremental.release_parked(
        namespace, pending_df, users_df, movies_df, load_id="first"
    )
    combined_df = namespace.table(incremental.RELEASED_RATINGS).union(
        namespace.table(incremental.WAITING_RATINGS)
    )
    assert (
        0
        == released_counts[0]
        < released_counts[1]
        < namespace.table(incremental.RELEASED_RATINGS).count()
    )
    assert_matches_sql(combined_df, awkward, sql.PARKED_RATINGS)
