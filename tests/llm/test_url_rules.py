"""Tests for static and mined URL rules. All URLs are synthetic."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, when

from reelstar.llm import sql
from reelstar.llm.url_rules import filter_pages, classify_urls, mine_block_rules
from tests.llm.corpus import run_corpus_sql, write_corpus
from tests.support import assert_same_rows, in_order, rows_of

WORDS = ["free", "spins", "news", "win", "cash", "now", "blog", "scam"]


def is_bad(words):
    return any(
        rule <= set(words)
        for rule in ({"free", "spins"}, {"win", "cash", "now"}, {"scam"})
    )


def build_url(site_id, words):
    return f"://site{site_id}/{'-'.join(words)}"


@pytest.fixture(scope="module")
def examples():
    rng = Random(1)
    samples = [rng.sample(WORDS, rng.randint(1, 5)) for _ in range(600)]
    return [(words, is_bad(words) != (rng.random() < 0.02)) for words in samples]


@pytest.fixture(scope="module")
def mined(spark, examples):
    rows = [
        (build_url(n, w), "block" if blocked else "allow")
        for n, (w, blocked) in enumerate(examples)
    ]
    rows += [rows[0]] * 300 + [(None, "block"), ("://a/free", None)]
    labelled_df = spark.createDataFrame(rows, "url string, verdict string")
    return mine_block_rules(labelled_df, min_support=0.04, min_confidence=0.93)


def test_static_rule_verdicts_match_sql(spark, corpus):
    result_df = filter_pages(spark, corpus).drop("mined_rule")
    static_df = result_df.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    )
    assert rows_of(static_df) == run_corpus_sql(corpus, sql.STATIC_RULE_VERDICTS)
    assert {row.verdict for row in result_df.collect()} <= {"allow", "block"}


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(
    examples, mined
):
    rules = []
    for size in range(1, 6):
        for itemset in map(set, combinations(WORDS, size)):
            labels = [
                blocked for url_words, blocked in examples if itemset <= set(url_words)
            ]
            meets_thresholds = sum(labels) >= max(
                0.04 * len(examples), 0.93 * len(labels)
            )
            if meets_thresholds and not any(
                antecedent < itemset for antecedent, *_ in rules
            ):
                rules.append((itemset, sum(labels) / 600, sum(labels) / len(labels)))
    expected = [
        (sorted(f"path:{word}" for word in itemset), *stats)
        for itemset, *stats in rules
    ]
    assert_same_rows(rows_of(mined), in_order(expected))


def test_blocks_unseen_urls_containing_all_rule_tokens(spark, mined):
    word_combos = [words for size in range(5) for words in combinations(WORDS, size)]
    rows = [
        (page_id, build_url(-1, words)) for page_id, words in enumerate(word_combos)
    ]
    rows.append((len(rows), "http://listed.com/free-spins"))
    result_df = classify_urls(
        spark.createDataFrame(rows, "page_id long, url string"), mined
    )
    blocked = [row.verdict == "block" for row in sorted(result_df.collect())]
    assert blocked == [*map(is_bad, word_combos), False]


def test_mines_rules_from_long_urls_without_combinatorial_explosion(spark):
    """All URLs share 30 tokens; only the leading and trailing tokens together predict a block."""
    shared_tokens = [f"step{i}" for i in range(30)]
    affixes = [(["a"], ["z"]), (["a"], []), ([], ["z"])] * 6
    rows = [
        (
            build_url(i, prefix + shared_tokens + suffix),
            "block" if prefix and suffix else "allow",
        )
        for i, (prefix, suffix) in enumerate(affixes)
    ]
    rules_df = mine_block_rules(
        spark.createDataFrame(rows, "url string, verdict string")
    )
    assert rows_of(rules_df) == [(["path:a", "path:z"], 1 / 3, 1.0)]


def test_rules_mined_from_weak_labels_block_unlisted_host(spark, tmp_path):
    hosts = (
        ["casino-jackpot.example.org"] * 40
        + ["jackpot.example.io"]
        + ["example.org"] * 200
    )
    pages = [
        (page_id, f"http://{host}/en/{page_id}") for page_id, host in enumerate(hosts)
    ]
    result_df = filter_pages(spark, write_corpus(tmp_path, pages=pages))
    assert rows_of(result_df.filter("verdict = 'block'").select("page_id")) == [
        (n,) for n in range(41)
    ]


def test_mines_all_rules_when_urls_share_thousands_of_tokens(spark):
    words = [f"w{i}" for i in range(3000)]
    long_path = "/".join(words)
    # Neither the host nor the path predicts a block on its own.
    cases = [
        ("one", long_path, "block"),
        ("one", "home", "allow"),
        ("two", long_path, "allow"),
    ]
    rows = [
        (f"x://{host}/{path}?{n}", verdict)
        for host, path, verdict in cases
        for n in range(6)
    ]
    rules_df = mine_block_rules(
        spark.createDataFrame(rows, "url string, verdict string")
    )
    expected = [(["host:one", f"path:{word}"], 6 / 18, 1.0) for word in words]
    assert sorted(map(tuple, rules_df.collect())) == sorted(expected)
