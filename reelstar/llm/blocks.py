"""Pass text to Python UDFs in size-bounded blocks, so memory use is independent of batch size."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from reelstar.llm.arrays import binary_slices, sizes_to_offsets, chunk_by_size

BLOCK_BYTES = 2 << 20


class TokenizedBlock(NamedTuple):
    """A block split into words. Byte offsets index ``data``, which has a space after each text."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    vocabulary: pa.BinaryArray


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def decoded(texts: pa.BinaryArray) -> list[str]:
    """Decode UTF-8 texts to strings. Invalid bytes become replacement characters."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def block_slices(texts: pa.BinaryArray, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Chunk texts into blocks of at most ``block_bytes`` plus one text, never splitting a text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 1, block_bytes)


def map_blocks(
    func: Callable[[Iterator[pa.BinaryArray]], Iterator[pa.Array]],
    text: Column | str,
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to each partition's iterator of UTF-8 text blocks."""

    @arrow_udf(result_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts[s] for texts in batches for s in block_slices(texts, block_bytes)
        )
        # The worker is reused after this task and would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic, or the optimizer duplicates the UDF into every filter on its result.
    return process_blocks.asNondeterministic()(encode_utf8(text))


def split_words(texts: pa.BinaryArray, separators: bytes) -> TokenizedBlock:
    """Lowercase A-Z and split on the ASCII ``separators``, which must include the space.

    ``ids`` index the block-local ``vocabulary``, and ``counts`` holds the word count of each text.
    """
    joined = b" ".join([*texts.to_pylist(), b""]).lower()
    data = np.frombuffer(joined, np.uint8)
    in_word = np.frombuffer(
        joined.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    word_bytes = np.frombuffer(joined.translate(None, separators), np.uint8)
    words = binary_slices(
        word_bytes, sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, text_starts))
    ids = words.indices.to_numpy()
    return TokenizedBlock(
        data, text_starts[:-1], starts, ends, counts, ids, words.dictionary
    )
