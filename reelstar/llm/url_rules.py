"""URL classification with static host and path rules, falling back to mined association rules.

FP-growth finds frequent token itemsets among URLs labelled as blocked. Itemsets with enough support
and confidence become rules, which are matched through an inverted index from tokens to rules.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    getbit,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from reelstar.llm.tables import read_corpus_table
from reelstar.operators.joins import lookup_join
from reelstar.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"


class StaticRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str


STATIC_RULES = (
    StaticRule(ALLOW, "com", "/"),
    StaticRule(BLOCK, "example.com", "/en/"),
    StaticRule(ALLOW, "www.example.com", "/en/"),
    StaticRule(BLOCK, "net", "/es/"),
    StaticRule(BLOCK, "net", "/fr/"),
)

# Keywords of gambling, adult, pharmacy and link-spam sites, used to weakly label unreviewed URLs.
SEED_WORDS = (
    "bets",
    "betting",
    "casino",
    "poker",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
)

# FP-growth holds all frequent items in every task, so mining raises an error above this limit.
MAX_FREQUENT_TOKENS = 20_000

_MAX_TRANSACTION_LENGTH = 12
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULES_SCHEMA = "tokens array<string>, support double, confidence double"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct tokens prefixed with their URL component, e.g. ``path:news``."""

    def tokenize_component(component: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_url_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


def apply_static_rules(
    pages: DataFrame, rules: Sequence[StaticRule] = STATIC_RULES
) -> DataFrame:
    """Find the longest matching static rule for each page. Block rules win ties.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``. The last two are
    null if no rule matches.
    """
    url = col("url").cast("string")
    host = col("host")
    path = col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r), reverse=True)
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    parsed = pages.select(
        "page_id", url, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def assign_weak_labels(
    pages: DataFrame,
    rules: Sequence[StaticRule] = STATIC_RULES,
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Assign each ``url`` a weak ``verdict`` label for training.

    A URL is blocked if a static rule blocks it or its host contains a seed word. All other URLs are
    allowed. If only allowlisted URLs were, a token such as ``en`` that happens to appear only in a
    block rule would end up blocking the whole web.
    """
    seed_tokens = lit([f"host:{word}" for word in seed_words]).cast("array<string>")
    is_blocked = (col("verdict") == BLOCK) | arrays_overlap(
        tokenize_url(col("url")), seed_tokens
    )
    verdict = when(is_blocked, BLOCK).otherwise(ALLOW)
    return apply_static_rules(pages, rules).select("url", verdict.alias("verdict"))


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.95,
    min_urls: int = 5,
    max_length: int = 3,
) -> DataFrame:
    """Mine all minimal itemsets of up to ``max_length`` ``tokens`` that predict a block.

    ``labelled_urls`` has ``url`` and ``verdict``; rows with a null in either are dropped and the
    rest are deduplicated. A rule's ``support`` is the fraction of URLs that match it and are
    blocked, and at least ``min_urls`` such URLs are required. Its ``confidence`` is the fraction of
    matching URLs that are blocked.
    """
    examples = materialize(
        labelled_urls.select("url", "verdict")
        .dropna()
        .distinct()
        .select(
            monotonically_increasing_id().alias("example"),
            (col("verdict") == BLOCK).alias("blocked"),
            tokenize_url(col("url")).alias("tokens"),
        )
    )
    num_examples = examples.count()
    min_count = max(math.ceil(min_support * num_examples), min_urls)
    occurrences = examples.select(
        "example", "blocked", explode("tokens").alias("token")
    )
    frequent_tokens = _frequent_tokens(occurrences, min_count)
    canonical_tokens = frequent_tokens.filter(col("token") == col("stand_in")).select(
        "token"
    )
    num_items = canonical_tokens.count()
    if num_items > MAX_FREQUENT_TOKENS:
        raise ValueError(
            f"over {MAX_FREQUENT_TOKENS} tokens are frequent; raise min_support"
        )
    if not num_items:
        return labelled_urls.sparkSession.createDataFrame([], _RULES_SCHEMA)

    examples = materialize(
        lookup_join(occurrences, canonical_tokens, "token", "semi")
        .groupBy("example", "blocked")
        .agg(sort_array(collect_list("token")).alias("tokens"))
    )
    candidates = _mine_frequent_itemsets(
        examples.filter("blocked"), min_count, max_length
    )
    token_set_counts = examples.groupBy("tokens").agg(
        count_if("blocked").alias("blocks"), count("*").alias("urls")
    )
    blocked_count = col("blocks")
    rules = materialize(
        _match_rules(
            token_set_counts.select(struct("blocks", "urls").alias("key"), "tokens"),
            candidates,
        )
        .groupBy("tokens")
        .agg(F.sum("key.blocks").alias("blocks"), F.sum("key.urls").alias("urls"))
        .filter(blocked_count >= min_count)
        .withColumns(
            {
                "support": blocked_count / num_examples,
                "confidence": blocked_count / col("urls"),
            }
        )
        .filter(col("confidence") >= min_confidence)
        .drop("blocks", "urls")
    )
    return materialize(
        _expand_equivalent_tokens(
            _keep_minimal_rules(rules), frequent_tokens, max_length
        )
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    static_rules: Sequence[StaticRule] = STATIC_RULES,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Static rules take precedence. If none matches, the URL is blocked if it contains all tokens of a
    mined rule, and allowed otherwise. Null URLs are allowed.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``, which is the
    matching mined rule with the highest confidence.
    """
    static_verdicts = apply_static_rules(pages, static_rules)
    unmatched_urls = (
        static_verdicts.filter(col("rule").isNull())
        .select(col("url").alias("key"))
        .distinct()
    )
    rule_priority = struct("confidence", "support", "tokens")
    mined_matches = (
        _match_rules(
            unmatched_urls.withColumn("tokens", tokenize_url(col("key"))), mined_rules
        )
        .groupBy(col("key").alias("url"))
        .agg(array_join(F.max(rule_priority)["tokens"], " ").alias("mined_rule"))
    )
    mined_verdict = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    joined = lookup_join(static_verdicts, mined_matches, "url", "left")
    return joined.withColumn("verdict", coalesce("verdict", mined_verdict)).drop("url")


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine block rules from the weak labels of all pages, then classify every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, mine_block_rules(assign_weak_labels(pages)))


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _frequent_tokens(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Map each ``token`` in at least ``min_count`` blocked examples to a canonical ``stand_in``.

    Tokens that occur in exactly the same examples, compared by a 128-bit hash, are interchangeable
    in any rule, and no minimal rule contains two of them. Only the smallest is mined, so URLs that
    share a long suffix cost no more than if they shared a single token.
    """
    fingerprint_parts = [bit_xor(xxhash64(lit(seed), "example")) for seed in range(2)]
    frequent_tokens = materialize(
        occurrences.groupBy("token")
        .agg(
            count_if("blocked").alias("blocks"),
            array(*fingerprint_parts).alias("examples"),
        )
        .filter(col("blocks") >= min_count)
    )
    canonical_tokens = frequent_tokens.groupBy("examples").agg(
        F.min("token").alias("stand_in")
    )
    return materialize(
        lookup_join(frequent_tokens, canonical_tokens, "examples").select(
            "token", "stand_in"
        )
    )


def _expand_equivalent_tokens(
    rules: DataFrame, frequent_tokens: DataFrame, max_length: int
) -> DataFrame:
    """Expand each rule into all combinations of tokens equivalent to its canonical tokens."""
    token_cols = [f"token_{i}" for i in range(max_length)]
    for i, token_col in enumerate(token_cols):
        equivalents = frequent_tokens.withColumnRenamed("token", token_col)
        rules = rules.withColumn("stand_in", get("tokens", i))
        rules = lookup_join(rules, equivalents, "stand_in", "left")
    tokens = sort_array(array_compact(array(*token_cols)))
    return rules.select(tokens.alias("tokens"), "support", "confidence")


def _mine_frequent_itemsets(
    examples: DataFrame, min_count: int, max_length: int
) -> DataFrame:
    """Find all itemsets of up to ``max_length`` ``tokens`` in at least ``min_count`` examples.

    FP-growth has no length limit, and *n* co-occurring tokens form 2^n itemsets. A long URL is
    therefore split into token pairs and replaced by all combinations of ``max_length`` pairs, which
    together cover each of its short itemsets. The result may include false positives.
    """
    is_long = size("tokens") > _MAX_TRANSACTION_LENGTH
    initial_cols = {"items": F.slice("tokens", 1, 0), "at": lit(-1)}
    combinations = examples.filter(is_long).withColumns(initial_cols)
    for _ in range(max_length):
        past_end = size("tokens") + 2
        next_positions = sequence(least(col("at") + 2, past_end), past_end, lit(2))
        combinations = combinations.withColumn("at", explode(next_positions))
        combinations = combinations.withColumn(
            "items", concat("items", F.slice("tokens", col("at"), 2))
        )
    short_transactions = examples.filter(~is_long).select("tokens")
    transactions = materialize(combinations.select("items").union(short_transactions))
    model = FPGrowth(minSupport=(min_count - 0.5) / transactions.count()).fit(
        transactions
    )
    itemsets = model.freqItemsets.filter(size("items") <= max_length)
    return materialize(itemsets.select(sort_array("items").alias("tokens")))


def _keep_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop each rule for which a proper subset of its tokens is also a rule."""
    masks = sequence(lit(0), F.pow(2, size("tokens")).cast("int") - 2)
    subset = F.filter("tokens", lambda _, i: getbit("mask", i) == 1)
    rule_subsets = rules.select("tokens", explode(masks).alias("mask")).withColumn(
        "part", subset
    )
    redundant_rules = lookup_join(
        rule_subsets, rules.select(col("tokens").alias("part")), "part", "semi"
    )
    return rules.join(redundant_rules.select("tokens"), "tokens", "anti")


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each ``key`` to every rule whose tokens are a subset of the row's ``tokens``.

    The inverted index stores each rule under a single token, the one shared by the fewest rules.
    Each row probes the index with its own tokens, and only those candidates are checked in full.
    """
    postings = rules.select(struct("*").alias("rule"), explode("tokens").alias("token"))
    index = (
        lookup_join(postings, postings.groupBy("token").count(), "token")
        .groupBy("rule")
        .agg(F.min(struct("count", "token"))["token"].alias("token"))
    )
    has_all_tokens = size(array_except("rule.tokens", "tokens")) == 0
    probes = df.withColumn("token", explode("tokens"))
    return lookup_join(
        probes, materialize(index), "token", where=has_all_tokens
    ).select("key", "rule.*")
