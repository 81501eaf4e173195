"""End-to-end pipeline tests, with documents designed to be dropped by each filtering stage."""

from pathlib import Path

import pytest

import corpus_pipeline
from reelstar.llm.tables import read_corpus_table
from reelstar.sources.scratch import materialize, get_checkpoint_dir
from tests.llm.corpus import CONFLICTING_COLUMNS, QUESTION, generate_text, write_corpus
from tests.support import rows_of


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_texts = [generate_text(seed, 3000) for seed in range(10, 16)]
    drop_cases = [
        ("language_id", None),
        ("language_id", "1234 5678"),
        ("exact_dedup", clean_texts[0]),
        ("exact_dedup", clean_texts[1].replace(" ", "", 5)),
        ("simhash_near_dedup", clean_texts[2].upper()),
        ("simhash_near_dedup", clean_texts[3] + " tail"),
        (
            "decontamination",
            f"{generate_text(20, 100)} {QUESTION} {generate_text(21, 100)}",
        ),
    ]
    cases = dict(enumerate([(None, text) for text in clean_texts] + drop_cases))
    documents = [(doc_id, text, "en", "web") for doc_id, (_, text) in cases.items()]
    data_dir = write_corpus(
        tmp_path, CONFLICTING_COLUMNS, documents=documents, benchmark=[(1, QUESTION)]
    )

    docs_df = read_corpus_table(spark, data_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert rows_of(filtered_df) == [
            row for row in rows_of(docs_df) if cases[row[0]][0] != name
        ]
        docs_df = filtered_df
    encoded_df = corpus_pipeline.encode(spark, docs_df, data_dir)
    assert rows_of(encoded_df.filter("n_tokens > 3000").select("doc_id")) == [
        (n,) for n in range(6)
    ]


def test_edge_case_rows_are_output_at_most_once(spark, odd_corpus):
    actual = rows_of(corpus_pipeline.run(spark, odd_corpus).select("doc_id"))
    mixed_language_ids = (7, 8, 9, 12)
    assert [n for (n,) in actual if n not in mixed_language_ids] == [
        -7,
        -7,
        4,
        6,
        13,
        17,
        None,
    ]


def test_interrupted_run_resumes_and_cleans_up_intermediate_data(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(
        tmp_path, documents=[(n, "text", "en", "web") for n in range(5)]
    )
    output_dir, stage_calls = tmp_path / "target", []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            stage_calls.append(doc_id)
            filtered_df = materialize(docs_df.filter(docs_df.doc_id != doc_id))
            if stage_calls == [0, 1]:
                raise RuntimeError("stopped")
            return filtered_df

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(n) for n in range(3)]
    )
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, data_dir, str(output_dir), "monday")
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, data_dir, str(output_dir), "monday")
        assert rows_of(result_df.select("doc_id")) == [(3,), (4,)]
    assert stage_calls == [0, 1, 1, 2]
    assert list(
        corpus_pipeline.get_stage_row_counts(spark, str(output_dir)).values()
    ) == [4, 3, 2]
    assert len(list((output_dir / "data").iterdir())) == 1
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == checkpoints_before

    corpus_pipeline.run(spark, data_dir, str(output_dir), "tuesday")
    assert stage_calls[4:] == [0, 1, 2]


def test_empty_corpus_returns_empty_result(spark, empty_corpus):
    assert (
        corpus_pipeline.run(spark, empty_corpus).select("doc_id", "ids").collect() == []
    )
