"""Tests for language identification: parity with a reference implementation, held-out accuracy."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import regex
from pyspark.sql.functions import lit

from reelstar.llm import language
from tests.llm.corpus import create_documents_df, generate_text, read_rows
from tests.support import assert_same_rows, in_order, rows_of


def reference_ngram_profile(text, size):
    counts = Counter(
        f" {word} "[start : start + length]
        for word in regex.findall(r"\p{L}+", text.lower())
        for length in (1, 2, 3)
        for start in range(len(word) + 3 - length)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_language_prediction(text, profiles, size):
    ngrams = reference_ngram_profile(text, size)
    distance, lang = min(
        (
            sum(
                abs(profile.index(g) - i) if g in profile else size
                for i, g in enumerate(ngrams)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, 1 - distance / (size * len(ngrams))


def test_profiles_and_distances_match_reference_implementation(spark):
    alphabets = {"aa": "abcdÉ", "bb": "cdefж", "twin": "abcdÉ"}
    texts = {
        lang: generate_text(1, 300, letters) + ", 42!"
        for lang, letters in alphabets.items()
    }
    texts["bb"] += " " + generate_text(2, 120_000, "defgж")
    docs_df = spark.createDataFrame(
        [*texts.items(), (None, "zzz")], "lang string, text string"
    )
    profiles = language.learn_profiles(docs_df, size=40)
    assert profiles == {
        lang: reference_ngram_profile(text, 40) for lang, text in texts.items()
    }

    test_texts = [
        generate_text(3, 20, "abcd"),
        generate_text(4, 3, "efж"),
        "ω",
        "a" + " 1" * 300_000 + " жe fж",
    ]
    prediction = language.detect_language(spark, "text", profiles).alias("verdict")
    result_df = (
        create_documents_df(spark, test_texts)
        .select("doc_id", prediction)
        .select("doc_id", "verdict.*")
    )
    expected = [
        (n, *reference_language_prediction(text, profiles, 40))
        for n, text in enumerate(test_texts)
    ]
    assert_same_rows(rows_of(result_df), expected)


def test_all_rows_are_classified_and_texts_without_letters_are_undetermined(
    spark, corpus
):
    results = language.identify_languages(spark, corpus).collect()
    assert all(0 <= row.score <= 1 for row in results)
    assert in_order(
        (r.doc_id, r.held_out, r.lang_pred != "und") for r in results
    ) == in_order(
        (n, n is None or crc32(b"%d" % n) % 4 == 2, any(map(str.isalpha, text or "")))
        for n, text, *_ in read_rows(corpus)
    )


def test_held_out_accuracy_exceeds_threshold(spark, sample):
    true_langs = {doc_id: lang for doc_id, _, lang, _ in read_rows(sample)}
    results = language.identify_languages(spark, sample).filter("held_out").collect()
    assert np.mean([row.lang_pred == true_langs[row.doc_id] for row in results]) > 0.98


def test_filter_drops_unknown_scripts_but_keeps_short_texts(spark):
    docs_df = create_documents_df(
        spark, [generate_text(1, 500), "he", "совсем другой язык", "1 2", None]
    )
    profiles = language.learn_profiles(
        docs_df.filter("doc_id = 0").withColumn("lang", lit("en"))
    )
    assert (
        rows_of(language.keep_known_languages(docs_df, profiles))
        == rows_of(docs_df)[:2]
    )
    assert rows_of(language.keep_known_languages(docs_df, {})) == rows_of(docs_df)[:3]


def test_learn_profiles_rejects_too_many_languages(spark):
    docs_df = spark.range(language.MAX_LANGUAGES + 1).selectExpr(
        "id AS lang", "'word' AS text"
    )
    with pytest.raises(ValueError, match="more than"):
        language.learn_profiles(docs_df)
