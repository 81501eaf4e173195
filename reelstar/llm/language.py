"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams of a text or language in descending order of frequency.
Each text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from reelstar.llm.arrays import lookup_indices, sum_by_key
from reelstar.llm.blocks import block_slices, decoded, map_blocks, encode_utf8
from reelstar.llm.tables import held_out, read_corpus_table
from reelstar.operators.ranking import top_n_per_group

UNDETERMINED = "und"
PROFILE_SIZE = 500
MAX_LANGUAGES = 256
HELD_OUT_FOLDS = 4

# Text in an unseen script scores about 0, while even one word of a known language scores higher.
MIN_SCORE = 0.1

Profiles = dict[str, list[str]]
"""The n-grams of each language, most frequent first. A space marks the edge of a word."""

NgramCounts = tuple[np.ndarray, np.ndarray]

# Each n-gram of up to three code points is packed into a single integer.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHUNK_CHARS = 1 << 19
_RANKING_BUCKETS = 1024
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Build an n-gram profile for each ``lang`` from all its texts, ignoring null labels.

    Frequency ties are broken by length (shortest first), then by code point. To bound the model
    size, raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    char_map = docs.sparkSession.sparkContext.broadcast(_build_char_map())

    def count_ngrams_by_lang(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                joined = (
                    " ".join(decoded(texts[block])) for block in block_slices(texts)
                )
                ngrams, counts = _merge_counts(
                    [_count_ngrams(text, char_map.value) for text in joined]
                )
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "ngram": ngrams, "uses": counts})

    totals = (
        docs.filter(col("lang").isNotNull())
        .select(col("lang").cast("string"), encode_utf8("text").alias("text"))
        .mapInArrow(count_ngrams_by_lang, "lang string, ngram long, uses long")
        .groupBy("lang", "ngram")
        .agg((-F.sum("uses")).alias("rarity"))
        .withColumn("bucket", pmod(xxhash64("ngram"), lit(_RANKING_BUCKETS)))
    )
    ranked = sort_array(collect_list(struct("rarity", "ngram")))
    profiles = (
        top_n_per_group(totals, ["lang", "bucket"], ["rarity", "ngram"], size)
        .groupBy("lang")
        .agg(F.slice(ranked, 1, size)["ngram"])
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang cannot have more than {MAX_LANGUAGES} values")
    return {
        lang: [_decode_ngram(ngram) for ngram in ngrams] for lang, ngrams in profiles
    }


def detect_language(
    spark: SparkSession, text: Column | str, profiles: Profiles
) -> Column:
    """Return a struct of the predicted language ``lang_pred`` and a similarity ``score`` in [0, 1].

    An n-gram missing from a profile gets the maximum penalty, the length of the longest profile.
    The score is 0 if every n-gram gets that penalty. Ties go to the language that sorts first.
    The result is ``und`` with score 0 if the text has no letters or there are no profiles.
    """
    languages = sorted(profiles)
    size = max(map(len, profiles.values()), default=0)
    encoded = [
        np.array([_encode_ngram(ngram) for ngram in profiles[lang]], int)
        for lang in languages
    ]
    vocab = np.unique(np.concatenate([np.empty(0, int), *encoded]))
    ranks = np.full(
        (len(vocab) + 1, len(languages)), 2 * size, np.min_scalar_type(2 * size)
    )
    for lang_idx, ngrams in enumerate(encoded):
        ranks[np.searchsorted(vocab, ngrams), lang_idx] = np.arange(len(ngrams))
    model = spark.sparkContext.broadcast((_build_char_map(), vocab, ranks))

    def predict(text: str) -> tuple[str, float]:
        if not size or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        char_map, vocab, ranks = model.value
        ngrams, counts = _count_ngrams(text, char_map)
        top = np.argsort(-counts, kind="stable")[:size]
        rank_diffs = np.abs(
            ranks[lookup_indices(vocab, ngrams)[top]].T - np.arange(len(top))
        )
        distances = np.minimum(rank_diffs, size).sum(axis=1)
        best = distances.argmin()
        return languages[best], 1 - distances[best] / (size * len(top))

    def predict_blocks(blocks: Iterator[pa.BinaryArray]) -> Iterator[pa.Array]:
        for texts in blocks:
            yield pa.array(map(predict, decoded(texts)), _PREDICTION_TYPE)

    return map_blocks(predict_blocks, text, "lang_pred string, score double")


def keep_known_languages(
    docs: DataFrame, profiles: Profiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows whose text contains letters and scores at least ``min_score`` in any language.

    With no profiles, languages cannot be scored, so only texts without letters are dropped.
    """
    if not profiles:
        return docs.filter(col("text").cast("string").rlike(r"\p{L}"))
    prediction = detect_language(docs.sparkSession, "text", profiles)
    scored = docs.select(struct("*").alias("row"), prediction.alias("verdict"))
    is_known = (col("verdict.lang_pred") != UNDETERMINED) & (
        col("verdict.score") >= min_score
    )
    return scored.filter(is_known).select("row.*")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train profiles on three quarters of the corpus and predict every document's language."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = held_out(HELD_OUT_FOLDS)
    prediction = detect_language(
        spark, "text", learn_profiles(docs.filter(~is_held_out))
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return scored.select("doc_id", "held_out", "verdict.*")


@cache
def _build_char_map() -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to spaces."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.frombuffer("".join(normalized).encode("utf-32-le"), np.int32)


def _count_ngrams(text: str, char_map: np.ndarray) -> NgramCounts:
    """Return the sorted within-word character 1-, 2- and 3-grams of a text and their counts."""
    codes = char_map.take(np.frombuffer(f" {text} ".encode("utf-32-le"), np.int32))
    parts = []
    for start in range(0, len(text) or 1, _CHUNK_CHARS):
        chunk = codes[start : start + _CHUNK_CHARS + 2].astype(np.int64)
        pos = np.flatnonzero(chunk[1:-1] != _SPACE)
        prev_char = chunk[pos]
        char = chunk[pos + 1]
        next_char = chunk[pos + 2]
        bigrams = prev_char << _CODE_POINT_BITS | char
        word_ends = char.compress(next_char == _SPACE) << _CODE_POINT_BITS | _SPACE
        ngrams = np.concatenate(
            [char, bigrams, word_ends, bigrams << _CODE_POINT_BITS | next_char]
        )
        parts.append(np.unique(ngrams, return_counts=True))
    return _merge_counts(parts)


def _merge_counts(parts: list[NgramCounts]) -> NgramCounts:
    return (
        parts[0] if len(parts) == 1 else sum_by_key(*map(np.concatenate, zip(*parts)))
    )


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(char) << _CODE_POINT_BITS * pos for pos, char in enumerate(reversed(ngram))
    )


def _decode_ngram(ngram: int) -> str:
    prefix, code_point = divmod(ngram, 1 << _CODE_POINT_BITS)
    return _decode_ngram(prefix) + chr(code_point) if ngram else ""
