"""Byte-level BPE, computed per partition with an in-process DuckDB database.

A word starts as one row per byte. A recursive query joins adjacent token pairs to the merge table
and merges the word's leftmost lowest-ranked pair until no merges remain. Each distinct word in a
partition is encoded once. Decoding concatenates the tokens' bytes with an ordered aggregate.
"""

import heapq
import os
from array import array
from base64 import b64decode
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, sha2

from reelstar.llm.arrays import group_into_lists, concat_ranges, chunk_by_size
from reelstar.llm.blocks import map_blocks
from reelstar.llm.tables import read_corpus_table
from reelstar.llm.word_split import split_by_pattern

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex expected by the vocabulary in RANKS_FILE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The query rewrites the whole word on each merge, so longer words use a heap-based merge instead.
MAX_QUERY_WORD_BYTES = 512

_MAX_CACHED_WORDS = 1_000_000
_ENCODE_BATCH_BYTES = 1 << 20
_DECODE_BATCH_TOKENS = 1 << 17

Ranks = dict[bytes, int]

# Each row is a token spanning bytes [start, stop) of a word; ``merged`` is the result of merging it
# with the next token. A merge drops the pair's left row, extends the right row to span both, and
# updates ``next_token`` on the preceding row. A token's id is its rank.
_BPE_MERGE_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, start, start + 1 AS stop, token, next_token, merged, false AS settled
    FROM word_bytes LEFT JOIN merges USING (token, next_token)
    UNION ALL
    SELECT word, start, stop, token, next_token, merged, settled
    FROM (
        SELECT word, t.stop, best.token IS NULL AS settled,
               if(t.start = best.stop, best.start, t.start) AS start,
               if(t.start = best.stop, best.token, t.token) AS token,
               if(t.stop = best.start, best.token, t.next_token) AS next_token
        FROM tokens t
        JOIN (
            SELECT word, (pair >> 32)::INT AS token,
                   ((pair >> 16) & 65535)::INT AS start, (pair & 65535)::INT AS stop
            FROM (
                SELECT word, min(merged * 4294967296 + (start * 65536 + stop)) AS pair
                FROM tokens WHERE NOT settled GROUP BY word
            )
        ) best USING (word)
        WHERE t.start IS DISTINCT FROM best.start
    ) LEFT JOIN merges USING (token, next_token)
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, start
"""

_DECODE_SQL = """
SELECT text, list(bytes ORDER BY position) AS pieces
FROM text_tokens LEFT JOIN vocabulary USING (token)
GROUP BY text
"""


def read_ranks(path: str | None = None) -> Ranks:
    """Read token ranks from a ``.tiktoken`` file, by default ``$TOKENIZER_DIR/RANKS_FILE``."""
    ranks_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / RANKS_FILE
    fields = ranks_path.read_bytes().split()
    return dict(zip(map(b64decode, fields[0::2]), map(int, fields[1::2]), strict=True))


class BytePairCodec:
    """Column functions for BPE encoding and decoding. The vocabulary must contain all 256 bytes."""

    def __init__(self, spark: SparkSession, ranks: Ranks, pattern: str = SPLIT_PATTERN):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pattern = pattern
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._merges = spark.sparkContext.broadcast(
            np.array(merges, np.int32).reshape(-1, 3)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, with no special tokens. Null or empty text gives no ids."""

        def encode_partition(blocks: Iterator[pa.BinaryArray]) -> Iterator[pa.Array]:
            with _connect() as database:
                yield from self._encode_blocks(database, blocks)

        return map_blocks(encode_partition, text, "array<int>", _ENCODE_BATCH_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, treating null arrays as empty. An unknown id fails the job."""

        @arrow_udf("binary")
        def decode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with _connect() as database:
                _load_vocabulary(database, self._ranks.value)
                yield from (_decode(database, batch) for batch in batches)

        return decode_partition(ids)

    def encode_and_decode(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and ``decoded`` bytes, using one worker per task."""

        def round_trip_partition(
            blocks: Iterator[pa.BinaryArray],
        ) -> Iterator[pa.Array]:
            with _connect() as database:
                _load_vocabulary(database, self._ranks.value)
                for ids in self._encode_blocks(database, blocks):
                    fields = [ids, _decode(database, ids)]
                    yield pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        return map_blocks(
            round_trip_partition,
            text,
            "ids array<int>, decoded binary",
            _ENCODE_BATCH_BYTES,
        )

    def _encode_blocks(
        self, database: duckdb.DuckDBPyConnection, blocks: Iterator[pa.BinaryArray]
    ) -> Iterator[pa.ListArray]:
        encoder = _WordEncoder(database, self._ranks.value, self._merges.value)
        for texts in blocks:
            words = split_by_pattern(texts, self._pattern)
            dict_encoded = words.values.dictionary_encode()
            ids = encoder.encode(dict_encoded.dictionary).take(dict_encoded.indices)
            yield pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def tokenize(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id``, the token ``ids`` and the token count ``n_tokens`` for each document."""
    encoded_df = docs.select("doc_id", codec.encode("text").alias("ids"))
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return the ``tokenize`` columns plus SHA-256 hashes of the token ids and decoded bytes."""
    ids_str = array_join(col("coded.ids").cast("array<string>"), " ")
    return docs.select("doc_id", codec.encode_and_decode("text").alias("coded")).select(
        "doc_id",
        "coded.ids",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        sha2(ids_str, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def report_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return its token count and both hashes."""
    codec = BytePairCodec(spark, read_ranks())
    return round_trip(read_corpus_table(spark, data_dir), codec).drop("ids")


class _WordEncoder:
    """Per-partition word encoder with a bounded cache."""

    def __init__(
        self, database: duckdb.DuckDBPyConnection, ranks: Ranks, merges: np.ndarray
    ):
        column_names = ["token", "next_token", "merged"]
        database.from_arrow(pa.table(list(merges.T), column_names)).create("merges")
        self._database = database
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word. ``words`` must be distinct."""
        if not 0 < len(self._words) <= _MAX_CACHED_WORDS:
            # Seed the cache so vocabulary words map to their own ids, even if unreachable by merges.
            self._words = pa.array(self._ranks.keys(), pa.binary())
            self._ids = pa.array(
                [[rank] for rank in self._ranks.values()], self._ids.type
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_short = pc.binary_length(words).to_numpy() <= MAX_QUERY_WORD_BYTES
        for mask, merge in (
            (is_short, self._merge_by_query),
            (~is_short, self._merge_by_heap),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            if len(cache_misses):
                cache_indices[cache_misses] = len(self._words) + np.arange(
                    len(cache_misses)
                )
                self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
                self._ids = pa.concat_arrays(
                    [self._ids, merge(words.take(cache_misses))]
                )
        return self._ids.take(cache_indices)

    def _merge_by_query(self, words: pa.BinaryArray) -> pa.ListArray:
        sizes = pc.binary_length(words).to_numpy()
        data = b"".join(words.to_numpy(zero_copy_only=False))
        tokens = self._byte_ids[np.frombuffer(data, np.uint8)]
        starts = concat_ranges(0, sizes).astype(np.int32)
        columns = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
            "start": starts,
            "token": tokens,
            "next_token": np.roll(np.where(starts == 0, -1, tokens), -1),
        }
        self._database.register("word_bytes", pa.table(columns))
        merged = self._database.sql(_BPE_MERGE_SQL).fetchnumpy()
        return group_into_lists(merged["word"], pa.array(merged["token"]), len(words))

    def _merge_by_heap(self, words: pa.BinaryArray) -> pa.ListArray:
        ids = [_merge_long_word(word, self._ranks) for word in words.to_pylist()]
        return pa.array(ids, self._ids.type)


def _merge_long_word(word: bytes, ranks: Ranks) -> list[int]:
    """Apply BPE merges in the same order as ``_BPE_MERGE_SQL``, in O(n log n) time using a heap."""
    size = len(word)
    # Linked list keyed by token start: end offset (0 once merged away) and previous token's start.
    stops = array("i", range(1, size + 1))
    prev_starts = array("i", range(-1, size))
    heap = []

    def get_pair_rank(start: int) -> int | None:
        next_start = stops[start]
        return (
            ranks.get(word[start : stops[next_start]])
            if 0 < next_start < size
            else None
        )

    def push_candidate(start: int) -> None:
        if start >= 0 and (rank := get_pair_rank(start)) is not None:
            heapq.heappush(heap, rank * size + start)

    for start in range(size):
        push_candidate(start)
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        if get_pair_rank(start) == rank:
            next_start = stops[start]
            stops[start], stops[next_start] = stops[next_start], 0
            prev_starts[stops[start]] = start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]


def _load_vocabulary(database: duckdb.DuckDBPyConnection, ranks: Ranks) -> None:
    vocab_table = pa.table(
        {"token": np.int32(list(ranks.values())), "bytes": list(ranks)}
    )
    database.from_arrow(vocab_table).create("vocabulary")


def _decode(database: duckdb.DuckDBPyConnection, ids: pa.ListArray) -> pa.BinaryArray:
    sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
    blocks = chunk_by_size(sizes, _DECODE_BATCH_TOKENS)
    return pa.concat_arrays([_decode_block(database, ids[block]) for block in blocks])


def _decode_block(
    database: duckdb.DuckDBPyConnection, ids: pa.ListArray
) -> pa.BinaryArray:
    tokens = ids.flatten()
    text_indices = pc.list_parent_indices(ids)
    positions = np.arange(len(tokens), dtype=np.int32)
    token_table = pa.table(
        {"text": text_indices, "position": positions, "token": tokens}
    )
    database.register("text_tokens", token_table)
    joined = database.sql(_DECODE_SQL).to_arrow_table()
    decoded = pc.binary_join(joined["pieces"], b"")
    if decoded.null_count:
        raise ValueError("cannot decode ids that are not in the vocabulary")
    ordered = decoded.take(pc.index_in(np.arange(len(ids)), joined["text"]))
    return ordered.fill_null(b"").combine_chunks()


def _connect() -> duckdb.DuckDBPyConnection:
    """Open a single-threaded in-memory database for one task, with no spill or join reordering."""
    join_optimizers = "join_order,build_side_probe_side"
    return duckdb.connect(
        config={
            "threads": 1,
            "temp_directory": "",
            "disabled_optimizers": join_optimizers,
        }
    )
