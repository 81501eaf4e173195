"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import sys
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tiktoken

from reelstar.llm import bpe
from reelstar.llm.word_split import split_by_pattern
from tests.llm.corpus import create_documents_df, read_rows
from tests.support import in_order, rows_of


def build_tiktoken_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    options = {"pat_str": pattern, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def assert_matches_tiktoken(spark, ranks, texts):
    codec = bpe.BytePairCodec(spark, ranks)
    encode = build_tiktoken_encoder(ranks)
    encoded_df = bpe.tokenize(create_documents_df(spark, texts), codec)
    actual = rows_of(encoded_df.select("doc_id", "ids", codec.decode("ids")))
    assert actual == [(n, encode(text), text.encode()) for n, text in enumerate(texts)]


def test_corpus_encoding_matches_tiktoken_and_round_trips(spark, corpus):
    encode = build_tiktoken_encoder(bpe.read_ranks())

    def get_expected_summary(text):
        ids = encode(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        return len(ids), *digests

    assert rows_of(bpe.report_round_trips(spark, corpus)) == in_order(
        (doc_id, *get_expected_summary(text or ""))
        for doc_id, text, *_ in read_rows(corpus)
    )


def test_random_fragments_and_boundary_length_words_match_tiktoken(spark):
    rng = Random(1)
    pieces = [
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\x1c",
        "\u00a0",
        "a",
        "the",
        "é",
        "e\u0301",
    ]
    pieces += ["映", "🎬", "7", "²", "=", "-", "\0", "<|endoftext|>", "\\x41"]
    pieces += ["\u0558", "\U000323b0", "\U00011de0"]
    texts = ["".join(rng.choices(pieces, k=40)) for _ in range(300)]
    for size in (bpe.MAX_QUERY_WORD_BYTES, bpe.MAX_QUERY_WORD_BYTES + 1):
        texts += ["a" * size, "=" * size, "".join(rng.choices("aeinst", k=size))]
    assert_matches_tiktoken(spark, bpe.read_ranks(), texts)


@pytest.mark.parametrize("kind", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore")
    encode_matches = build_tiktoken_encoder(
        {bytes([byte]): byte for byte in range(256)}, kind
    )
    (words,) = split_by_pattern(pa.array([all_chars]), kind).to_pylist()
    assert b"".join(words) == bytes(encode_matches(all_chars.decode()))


def test_split_treats_invalid_utf8_as_replacement_characters():
    # The invalid byte is synthetic test data.
    words = split_by_pattern(
        pa.array([b"a\xff" + "\u0558b".encode()]), bpe.SPLIT_PATTERN
    )
    assert words.to_pylist() == [[b"a", "\ufffd\u0558".encode(), b"b"]]


def test_out_of_order_merge_ranks_match_tiktoken(spark):
    rng = Random(2)
    multibyte = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 6))) for _ in range(150)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        multibyte, len(multibyte)
    )
    texts = [
        "".join(rng.choices("abc", k=size)) for size in [*range(1, 12)] * 30 + [2000]
    ]
    assert_matches_tiktoken(
        spark, {token: rank for rank, token in enumerate(tokens)}, texts
    )


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark):
    codec = bpe.BytePairCodec(spark, {bytes([byte]): byte for byte in range(256)})
    ids_df = spark.createDataFrame(
        [(1, None), (2, [255, 0]), (3, [256])], "n int, ids array<int>"
    )
    assert rows_of(ids_df.filter("n < 3").select(codec.decode("ids"))) == [
        (b"",),
        (b"\xff\0",),
    ]
    with pytest.raises(Exception, match="not in the vocabulary"):
        ids_df.select(codec.decode("ids")).collect()
