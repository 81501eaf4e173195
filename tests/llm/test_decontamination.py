"""Tests comparing the FM-index with naive search, and decontamination with reference SQL."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstar.llm import decontamination, sql
from reelstar.llm.fm_index import FMIndex, suffix_array
from reelstar.llm.tables import read_corpus_table
from tests.llm.corpus import run_corpus_sql, create_documents_df, generate_text
from tests.support import get_physical_plan, rows_of


def create_benchmark_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 4), max_size=200),
    st.lists(
        st.lists(st.sampled_from([-1, 1, 2, 3, 4]), min_size=1, max_size=5), min_size=1
    ),
)
def test_fm_index_locates_all_occurrences(body, phrases):
    text = [*body, 4, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    index = FMIndex(np.array(text))
    lengths = np.array([len(phrase) for phrase in phrases])
    results = index.search(np.concatenate(phrases), lengths.cumsum(), lengths)
    for phrase, start_row, num_matches in zip(phrases, *results):
        expected = [
            pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
        ]
        assert (
            sorted(index.locate(np.arange(start_row, start_row + num_matches)))
            == expected
        )


def test_contamination_report_matches_sql_without_shuffle(spark, corpus):
    report_df = decontamination.report_contamination(spark, corpus)
    assert rows_of(report_df) == run_corpus_sql(corpus, sql.CONTAMINATION)
    assert "Exchange" not in get_physical_plan(report_df)


def test_splitting_benchmark_into_blocks_preserves_results(spark, sample):
    inputs = [
        read_corpus_table(spark, sample, table) for table in ("documents", "benchmark")
    ]
    single_block_df = decontamination.find_contamination(*inputs, window=3)
    multi_block_df = decontamination.find_contamination(
        *inputs, window=3, block_bytes=4000
    )
    assert rows_of(multi_block_df) == rows_of(single_block_df)


def test_spans_are_merged_and_removed_by_code_point_offset(spark):
    benchmark_df = create_benchmark_df(spark, ["a b c d", "d é f", "x y"])
    cases = {
        "🎬 A, b c d é f! end": "🎬 ! end",
        "x y x y - z - x y": " - z - ",
        "ends in a b": "ends in a b",
        "c starts the next": "c starts the next",
        None: None,
    }
    docs_df = (
        create_documents_df(spark, cases).coalesce(1).sortWithinPartitions("doc_id")
    )
    cleaned_df = decontamination.remove_contaminated_spans(
        docs_df, benchmark_df, window=3
    )
    assert rows_of(cleaned_df) == list(enumerate(cases.values()))
    assert (
        rows_of(decontamination.drop_contaminated(docs_df, benchmark_df, 3))
        == rows_of(docs_df)[2:]
    )


def test_text_longer_than_shard_is_fully_searched(spark):
    question = generate_text(1, 10)
    docs_df = create_documents_df(
        spark, [f"{'filler ' * 400_000}{question}", generate_text(1, 9)]
    )
    result_df = decontamination.find_contamination(
        docs_df, create_benchmark_df(spark, [question])
    )
    assert rows_of(result_df.select("row.doc_id", "spans.first_word")) == [
        (0, [400_000]),
        (1, []),
    ]


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = create_documents_df(spark, ["some words", None])
    cleaned_df = decontamination.drop_contaminated(
        docs_df, create_benchmark_df(spark, [])
    )
    assert rows_of(cleaned_df) == rows_of(docs_df)
