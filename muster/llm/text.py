"""Vectorised tokenisation and hashing of text batches, and helpers to apply them to a column."""

import ctypes
import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from muster.llm.arrays import (
    from_binary,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    slice_by_budget,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are processed in chunks of this size to bound the memory used by a task's temporary arrays.
CHUNK_BYTES = 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, stored as ``[starts, ends)`` spans into ``units``.

    ``units`` holds the bytes or code points of all texts, each followed by a newline. Text ``i``
    begins at unit ``text_offsets[i]`` and at token ``offsets[i]``.
    """

    units: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_spans(self.units, self.starts, self.ends)


def split_words(texts: pa.Array | pa.ChunkedArray) -> Tokens:
    """Tokenise texts into matches of ``WORD_PATTERN``, as spans of UTF-8 bytes."""
    data, text_offsets = from_binary(_append_newline(texts))
    return _tokens_from_mask(
        data, text_offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def split_terms(texts: pa.Array | pa.ChunkedArray) -> Tokens:
    """Tokenise texts into runs of Unicode letters, marks and digits, as spans of code points."""
    texts = _append_newline(texts)
    joined = from_binary(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    token_mask = map_characters(
        code_points, lambda char: unicodedata.category(char)[0] in "LMN", bool
    )
    return _tokens_from_mask(
        code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy()), token_mask
    )


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through ``func``, calling it only once per distinct character."""
    alphabet = np.concatenate(
        [np.arange(128), np.flatnonzero(np.bincount(code_points[code_points > 127]))]
    )
    lookup = np.zeros(alphabet[-1] + 1, dtype)
    lookup[alphabet] = [func(chr(code_point)) for code_point in alphabet]
    return lookup.take(code_points)


def fold_case_and_accents(code_points: np.ndarray) -> np.ndarray:
    """Lowercase and strip accents, preserving length, and truncate to 16 bits for hashing."""

    def fold_char(char: str) -> int:
        base, *marks = unicodedata.normalize("NFD", char.lower())
        return ord(base if all(map(unicodedata.combining, marks)) else char) % 2**16

    return map_characters(code_points, fold_char, np.uint16)


def hash_spans(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's full content, reading eight bytes at a time."""
    padded = np.concatenate([units.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, lengths = starts * units.itemsize, (ends - starts) * units.itemsize
    hashes = mix_hash(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_parts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_parts)
    byte_offsets = 8 * concat_ranges(1, n_extra_parts)
    parts = (
        uint64_view[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        mix_hash(parts ^ mix_hash(byte_offsets)), lengths_to_offsets(n_extra_parts)
    )
    return hashes


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit polynomial rolling hash of each token run; ``seed`` selects the base."""
    base = int(mix_hash(np.array([seed]))[0]) // 8 * 8 + 5
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        mix_hash(hashes, seed) * np.full(len(hashes), base, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(len(hashes), pow(base, -1, 2**64), np.uint64).cumprod()
    return mix_hash(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def hash_shingles(words: Tokens, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``size``-word shingle hashes and offsets; a shorter non-empty text is one shingle."""
    counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    lengths = np.repeat(np.minimum(words.counts, size), counts)
    starts = concat_ranges(words.offsets[:-1], counts)
    return hash_sequences(words.hashes(), starts, lengths), lengths_to_offsets(counts)


def sanitize_text(column: str | Column) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes each, without splitting any text."""
    return slice_by_budget(pc.binary_length(texts).to_numpy() + 1, size)


@contextmanager
def limit_arrow_batch_bytes(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about ``size`` bytes for actions run in this context.

    Each task holds several copies of a batch outside the JVM heap. The setting is session-wide, so
    it also affects other threads.
    """
    previous = spark.conf.get(_BATCH_BYTES_CONF)
    spark.conf.set(_BATCH_BYTES_CONF, str(size))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, previous)


def with_text_columns(
    df: DataFrame,
    column: str,
    schema: str,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of whole texts.

    Only ``column`` is sent to the Python workers, and there is no shuffle. Existing columns are
    preserved unless a new column has the same name, in which case they are replaced.
    """
    output_schema = StructType.fromDDL(schema)

    @arrow_udf(output_schema)
    def compute_udf(texts: pa.Array) -> pa.Array:
        _release_freed_memory()
        chunks = (compute(texts[chunk]) for chunk in chunk_slices(texts))
        result = pa.concat_arrays(
            [
                pa.StructArray.from_arrays(arrays, output_schema.names)
                for arrays in chunks
            ]
        )
        _release_freed_memory()
        return result

    temp_col = f"_{uuid4().hex}"
    result_df = df.withColumn(temp_col, compute_udf(sanitize_text(column)))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)


def _release_freed_memory() -> None:
    """Return freed memory to the OS; reused workers would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def _append_newline(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    empty, newline = (pa.scalar(text, texts.type) for text in ("", "\n"))
    return pc.binary_join_element_wise(texts, empty, newline)


def _tokens_from_mask(
    units: np.ndarray, text_offsets: np.ndarray, token_mask: np.ndarray
) -> Tokens:
    boundaries = np.flatnonzero(np.diff(token_mask, prepend=False))
    starts, ends = boundaries.reshape(-1, 2).T.copy()
    return Tokens(
        units, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )
