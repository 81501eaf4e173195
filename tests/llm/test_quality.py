"""Tests for the subword classifier: held-out accuracy, data leakage and output completeness."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from reelstar.llm import quality
from tests.llm.corpus import create_documents_df, generate_text, read_rows, write_corpus
from tests.support import in_order, rows_of, get_sample_dir


def test_scores_all_rows_and_predicts_held_out_labels(spark, corpus, sample):
    results = quality.score_quality(spark, corpus).collect()
    assert in_order(row[:1] for row in results) == in_order(
        row[:1] for row in read_rows(corpus)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in results
    )
    if corpus == sample:
        labels = dict(read_rows(sample, "labels"))
        for label in (0, 1):
            preds = [
                r.predicted
                for r in results
                if r.held_out and labels.get(r.doc_id) == label
            ]
            assert np.mean(np.equal(preds, label)) > 0.94


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    baseline = rows_of(quality.score_quality(spark, data_dir))
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    labels = [
        (n, label ^ (n in held_out_ids)) for n, label in read_rows(data_dir, "labels")
    ]
    documents = [(n, text, None, None) for n, text, *_ in reversed(read_rows(data_dir))]
    modified_dir = write_corpus(tmp_path, documents=documents, labels=labels)
    assert rows_of(quality.score_quality(spark, modified_dir)) == baseline


def test_sharded_multiclass_training_generalizes_to_unseen_words_via_subwords(spark):
    rng, suffixes = Random(1), ["ung", "ción", "ly"]
    texts = [
        generate_text(rng.random(), 3).replace(" ", "") + suffixes[n % 3]
        for n in range(6300)
    ]
    docs_df = create_documents_df(spark, texts).withColumn("label", col("doc_id") % 3)
    labels_df = docs_df.filter("doc_id >= 300")
    model = quality.train_classifier(
        docs_df, labels_df, classes=3, max_examples=5500, epochs=2
    )
    probs_col = quality.class_probabilities(spark, "text", model)
    held_out_rows = docs_df.filter("doc_id < 300").select("label", probs_col).collect()
    assert np.allclose([sum(probs) for _, probs in held_out_rows], 1)
    assert np.mean([np.argmax(probs) == label for label, probs in held_out_rows]) > 0.98


@pytest.mark.parametrize("count", [1, 500, 9000])
def test_sample_examples_matches_full_sort(spark, count):
    labels_df = spark.range(8000, numPartitions=7).toDF("doc_id")
    expected_df = labels_df.orderBy(xxhash64("doc_id", lit(3))).limit(count)
    assert rows_of(quality.sample_examples(labels_df, count, seed=3)) == rows_of(
        expected_df
    )


def test_probabilities_are_uniform_without_training_examples(spark):
    docs_df = create_documents_df(spark, [None, "words"])
    model = quality.train_classifier(docs_df, docs_df.withColumn("label", lit(7)))
    probs_df = docs_df.select(quality.class_probabilities(spark, "text", model))
    assert rows_of(probs_df) == [([0.5, 0.5],)] * 2
