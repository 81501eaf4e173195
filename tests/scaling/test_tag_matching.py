"""Streaming tag-to-rating matching stores each input row only once."""

from pathlib import Path

from reelstar.streaming import feeds, sql
from tests.scaling.conftest import NUM_RATINGS
from tests.support import assert_matches_sql


def test_input_rows_are_stored_once_in_tables_not_in_state_store(
    spark, busy, namespace
):
    matches = feeds.stream_tag_rating_match(spark, busy, namespace.root.uri)
    assert_matches_sql(matches, busy, sql.TAG_RATING_MATCHES)
    assert not list(Path(namespace.root.uri).glob("streams/matching/state/*"))
    assert namespace.table(feeds.MATCHABLE_TAGS).count() == 100
    assert namespace.table(feeds.MATCHABLE_RATINGS).count() == NUM_RATINGS
