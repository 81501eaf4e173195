"""Tests for exact and near deduplication, Bloom filters, Hamming pairs and connected components."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import col

from reelstar.llm import exact_dedup, simhash, sql
from reelstar.llm.bloom import build_bloom_filter
from reelstar.llm.components import connected_components
from reelstar.llm.hamming import find_hamming_pairs
from reelstar.llm.tables import read_corpus_table
from reelstar.sources.scratch import materialize
from tests.llm.corpus import run_corpus_sql, read_rows
from tests.support import in_order, rows_of


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_similar_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_exact_duplicates_match_sql(spark, corpus):
    expected = run_corpus_sql(corpus, sql.EXACT_DUPLICATES)
    assert rows_of(exact_dedup.report_exact_duplicates(spark, corpus)) == expected

    docs_df = read_corpus_table(spark, corpus)
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    actual = rows_of(deduped_df)
    assert deduped_df.dtypes == docs_df.dtypes and set(actual) <= set(rows_of(docs_df))
    assert [row[0] for row in actual] == [
        doc_id for doc_id, _, _, keep, _ in expected if keep
    ]


def test_undersized_bloom_filter_does_not_change_results(spark, sample):
    result_df = exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, sample), filter_bytes=1
    )
    assert rows_of(result_df) == run_corpus_sql(sample, sql.EXACT_DUPLICATES)


def test_bloom_filter_detects_cross_partition_duplicates_with_few_false_positives(
    spark,
):
    ids_df = spark.range(50_000, numPartitions=5)
    maybe_duplicate = build_bloom_filter(
        ids_df.union(spark.range(0, 50_000, 100)), repeated=True
    )
    flagged = {
        row_id for (row_id,) in ids_df.filter(maybe_duplicate(col("id"))).collect()
    }
    assert flagged >= set(range(0, 50_000, 100)) and len(flagged) < 650


def test_near_duplicates_match_brute_force(spark, corpus):
    doc_hashes = [
        (doc_id, reference_simhash(text)) for doc_id, text, *_ in read_rows(corpus)
    ]
    hashes = [h for _, h in doc_hashes]
    components = reference_connected_components(
        hashes, reference_similar_pairs(hashes, 2)
    )
    min_doc_ids = {
        component: min(
            (n for n, h in doc_hashes if h in component and n is not None), default=None
        )
        for component in set(components.values())
    }
    expected = in_order(
        (n, f"{h:016x}", min_doc_ids[components[h]]) for n, h in doc_hashes
    )
    assert (
        rows_of(simhash.report_near_duplicates(spark, corpus).drop("group_size"))
        == expected
    )

    docs_df = read_corpus_table(spark, corpus)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    actual = rows_of(deduped_df)
    assert deduped_df.dtypes == docs_df.dtypes and set(actual) <= set(rows_of(docs_df))
    assert [row[:1] for row in actual] == in_order(
        [doc_id] for doc_id in min_doc_ids.values()
    )


@pytest.mark.parametrize(
    "distance, segments, max_bucket", [(2, 2, 1000), (2, 2, 30), (4, 3, 1000)]
)
def test_finds_all_hamming_pairs_with_skewed_buckets(
    spark, distance, segments, max_bucket
):
    rng = Random(2)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_positions = [*range(0, 64, 5), 31, 32, 63]
    hashes = {
        (
            rng.choice(centres)
            ^ sum(1 << b for b in rng.sample(bit_positions, num_flips))
        )
        - 2**63
        for num_flips in rng.choices(range(6), k=1200)
    }
    hashes_df = materialize(
        spark.createDataFrame([(h,) for h in hashes], "fingerprint long")
    )
    pairs = find_hamming_pairs(hashes_df, distance, segments, max_bucket).collect()
    assert {tuple(sorted(pair)) for pair in pairs} == reference_similar_pairs(
        hashes, distance
    )


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 800)],
        (-1, -2),
        (-2, -1),
    ]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert rows_of(result_df) == in_order(
        (node, min(nodes)) for node, nodes in components.items()
    )
