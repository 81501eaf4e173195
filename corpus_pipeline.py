"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and encoding.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return a subset of their input rows
with the columns unchanged. Empty input produces empty output.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelstar.llm import bpe, decontamination, exact_dedup, language, simhash
from reelstar.llm.tables import held_out, read_corpus_table
from reelstar.sources.namespace import Namespace
from reelstar.sources.scratch import scratch_scope

_PROGRESS_MARK = "corpus_pipeline"


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    profiles = language.learn_profiles(docs.filter(~held_out(language.HELD_OUT_FOLDS)))
    return language.keep_known_languages(docs, profiles)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote the benchmark, since the surrounding text may leak the answer."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text) and hashes of the ids and decoded bytes."""
    return bpe.round_trip(docs, bpe.BytePairCodec(spark, bpe.read_ranks()))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's stored output.

    Each stage's output is published as Parquet in ``target`` (by default a temporary location in
    the shared directory) and replaces its input, so at most two copies of the corpus exist at once.
    Reusing a ``run_id`` resumes after the last completed stage; any other id restarts the pipeline.
    """
    namespace = Namespace(spark, target)
    run_id = run_id or uuid4().hex
    progress = namespace.snapshot().marks.get(_PROGRESS_MARK, {})
    row_counts = progress["kept"] if progress.get("id") == run_id else {}
    for name, stage in STAGES[len(row_counts) :]:
        prev_stage = next(reversed(row_counts), None)
        with namespace.transaction() as txn, scratch_scope():
            docs = (
                txn.table(prev_stage)
                if prev_stage
                else read_corpus_table(spark, sf_dir)
            )
            row_counts[name] = txn.replace(name, stage(spark, docs, sf_dir)).count()
            if prev_stage:
                txn.drop(prev_stage)
            txn.marks[_PROGRESS_MARK] = {"id": run_id, "kept": row_counts}
    return namespace.table(STAGES[-1][0])


def get_stage_row_counts(spark: SparkSession, target: str) -> dict[str, int]:
    """Return output row counts for the latest run's completed stages in ``target``, in order."""
    return (
        Namespace(spark, target)
        .snapshot()
        .marks.get(_PROGRESS_MARK, {})
        .get("kept", {})
    )
