"""Tests checking the Pitman-Yor sampler against exact posteriors and scores against theory."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstar.llm.packing import pack, unpack_groups
from reelstar.llm.perplexity import score_documents, score_texts
from reelstar.llm.pitman_yor import PitmanYorSettings, fit_language_model
from reelstar.llm.seating import MAX_EXACT_CUSTOMERS, sample_rates, sample_table_counts
from reelstar.llm.word_pairs import assign_shards
from tests.llm.corpus import create_documents_df, read_rows
from tests.support import assert_same_rows, in_order, rows_of

SHORT_CHAIN = PitmanYorSettings(
    strength=1.0, parent_strength=1.0, burn_in=0, samples=2, ranked_words=3
)
WORDS = list("abcdef")


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    return [
        " ".join(rng.choices(WORDS, [30, 9, 5, 3, 2, 1], k=n % 40)) for n in range(80)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    return fit_language_model(
        create_documents_df(spark, [*texts, "a once"]), SHORT_CHAIN
    )


def collect_scores(spark, texts, model):
    return [
        row.score
        for row in sorted(
            score_texts(create_documents_df(spark, texts), model).collect()
        )
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(0, 2**63 - 1)] * 2)).map(sorted), min_size=1
    )
)
def test_pack_unpack_round_trip(groups):
    rows = np.array([row for group in groups for row in group], np.int64).reshape(-1, 2)
    offsets = np.cumsum([0, *map(len, groups)])[:-1]
    group_ids, columns = unpack_groups(pack(list(rows.T), offsets), 2)
    assert columns.T.tolist() == rows.tolist()
    assert group_ids.tolist() == [
        group_id for group_id, group in enumerate(groups) for _ in group
    ]


def test_sampler_matches_chinese_restaurant_process_posterior():
    discount = 0.6
    strength = 1.5
    base_probs = np.array([0.5, 0.1])
    customers = np.array([4, 3])
    exact_weights = {(0, 0): 1.0}
    for dish, num_seated in [
        (dish, n) for dish in (0, 1) for n in range(customers[dish])
    ]:
        prev_weights = exact_weights
        exact_weights = defaultdict(float)
        for tables, weight in prev_weights.items():
            with_new_table = tuple(
                count + (i == dish) for i, count in enumerate(tables)
            )
            exact_weights[tables] += weight * (num_seated - discount * tables[dish])
            exact_weights[with_new_table] += (
                weight * (strength + discount * sum(tables)) * base_probs[dish]
            )

    rng, tables = np.random.default_rng(1), np.ones((40_000, 2), int)
    for _ in range(15):
        rates = np.outer(
            sample_rates(tables.sum(axis=1), discount, strength, rng), base_probs
        )
        samples = sample_table_counts(
            np.tile(customers, len(tables)), rates.ravel(), discount, rng
        )
        tables = samples.reshape(-1, 2)
    state_counts = Counter(map(tuple, tables.tolist()))
    for state, weight in exact_weights.items():
        expected_prob = weight / sum(exact_weights.values())
        assert state_counts[state] / len(tables) == pytest.approx(
            expected_prob, abs=0.01
        )


@pytest.mark.parametrize("appeal", [0.01, 3.0, 60.0, 300.0, 1e5])
def test_approximate_table_counts_match_exact_sampling_at_threshold(appeal):
    rng = np.random.default_rng(2)
    exact, approximate = (
        sample_table_counts(
            np.full(10_000, customers), np.full(10_000, appeal), 0.8, rng
        )
        for customers in (MAX_EXACT_CUSTOMERS, MAX_EXACT_CUSTOMERS + 1)
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.05)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.02)


def test_counts_and_base_scores_are_exact(spark, corpus, sample):
    docs = [
        (
            n,
            n is None or crc32(b"%d" % n) % 7 == 2,
            [*(text or "").encode().lower().split(), None],
        )
        for n, text, *_ in read_rows(corpus)
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()

    def compute_stats(tokens):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), total, base_score

    results = score_documents(spark, corpus).collect()
    expected = [(n, held_out, *compute_stats(tokens)) for n, held_out, tokens in docs]
    assert_same_rows(in_order(row[:6] for row in results), in_order(expected))
    assert all(-math.inf < row.score < 0 for row in results)
    if corpus == sample:
        assert (
            np.mean([row.score > row.base_score for row in results if row.held_out])
            > 0.95
        )


def test_scores_match_closed_form_when_table_counts_are_deterministic(spark):
    """Bigrams are unique. The end token occurs twice, but near-zero strength gives it one table."""
    priors = replace(
        SHORT_CHAIN, samples=1, parent_discount=1e-12, parent_strength=1e-12
    )
    model = fit_language_model(create_documents_df(spark, ["a b", "c"]), priors)
    start_backoff = (1 + 2 * 0.8) / 3
    word_backoff = (1 + 0.8) / 2
    probs = [
        0.2 / 3 + start_backoff / 5,
        word_backoff / 5,
        0.2 / 2 + word_backoff * 2 / 5,
    ]
    assert collect_scores(spark, ["A c"], model) == pytest.approx(
        [np.log10(probs).sum()]
    )


def test_text_probabilities_sum_to_one(spark, model):
    """Texts of up to two words determine all transitions, and hence the sum over all lengths."""
    words = [*WORDS, "once", "unknown"]
    test_texts = [
        "",
        *words,
        *[f"{first} {second}" for first in words for second in words],
    ]
    probs = 10 ** np.array(collect_scores(spark, test_texts, model))
    empty_prob, one_word_probs, two_word_probs = np.split(probs, [1, 1 + len(words)])
    transitions = two_word_probs.reshape(len(words), -1) / one_word_probs[:, None]
    nonempty_probs = one_word_probs @ np.linalg.inv(np.eye(len(words)) - transitions)
    assert empty_prob[0] + nonempty_probs.sum() == pytest.approx(1)


def test_model_is_independent_of_partitioning(spark, texts, model):
    refit_model = fit_language_model(
        create_documents_df(spark, ["a once", *texts]).coalesce(1), SHORT_CHAIN
    )
    assert rows_of(refit_model.entries) == rows_of(model.entries)


def test_replicating_hot_shards_preserves_scores(spark, texts, model):
    replicated = replace(model, settings=replace(SHORT_CHAIN, shard_tokens=1))
    assert collect_scores(spark, texts, replicated) == pytest.approx(
        collect_scores(spark, texts, model)
    )


def test_bigrams_with_hot_key_are_balanced_across_shards():
    word_ids = np.arange(1, 100_000)
    assert (
        np.bincount(assign_shards(word_ids, word_ids % 2, 50)).max()
        < 1.2 * len(word_ids) / 50
    )


def test_model_fit_on_empty_corpus_returns_zero_scores(spark):
    model = fit_language_model(
        create_documents_df(spark, []), replace(SHORT_CHAIN, samples=1)
    )
    assert collect_scores(spark, [None, "any words"], model) == [0, 0]
