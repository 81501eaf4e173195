"""Python processes tag occurrences in small batches; batch size does not affect the topics."""

from random import Random

from reelstar.models import topics
from tests.support import assert_same_rows, create_table_df, rows_of


def test_topic_weights_are_independent_of_batch_size(spark, monkeypatch):
    rng = Random(2)
    rows = [
        (None, None, n % 400, f"tag {rng.randrange(90)}", None) for n in range(2400)
    ]
    tags = create_table_df(spark, "tags", rows)

    def fit_topic_weights():
        return rows_of(
            topics.fit_movie_topics(tags, topics=3, passes=2).drop("topic_tags")
        )

    expected = fit_topic_weights()
    monkeypatch.setattr(topics, "_USES_PER_BATCH", 40)
    batch_sizes = rows_of(topics._batch_tag_weights(tags).groupBy("batch").count())
    assert max(size for _, size in batch_sizes) < 120
    assert_same_rows(fit_topic_weights(), expected)
