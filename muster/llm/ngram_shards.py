"""Encoding, shard partitioning and shuffle serialization for the n-grams of one language.

Most n-grams are partitioned by the word preceding the predicted word, so one shard lookup covers
all their orders. Frequent preceding words would skew these shards. For those, orders 3 and up are
partitioned by an additional context word, and only the word's distinct bigrams stay co-located.
"""

from dataclasses import dataclass
from enum import IntEnum
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from muster.llm.arrays import (
    HashIndex,
    from_varints,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    to_varints,
)
from muster.llm.kneser_ney import hash_ngrams
from muster.llm.text import split_words

# The same id marks the start and end of a text. Short ids follow it in descending order of word
# frequency; all other words get a long id derived from their hash.
BOUNDARY_ID = 0
_LONG_ID_BITS = 55


class Band(IntEnum):
    """A shard type. Each band backs off to an earlier band that holds the next lower order."""

    WORDS = 0  # Order 1.
    PAIRS = 1  # Order 2 after a frequent word.
    LONGER = 2  # Orders 3 and up after a frequent word.
    WHOLE = 3  # Orders 2 and up after any other word.

    @property
    def lowest(self) -> int:
        """The lowest n-gram order stored in this band."""
        return {Band.WORDS: 1, Band.LONGER: 3}.get(self, 2)

    @property
    def below(self) -> "Band":
        """The band that this one backs off to."""
        return Band.PAIRS if self is Band.LONGER else Band.WORDS


@dataclass(frozen=True)
class ShardAssignment:
    """Assigns the n-grams at ``positions[offsets[i] : offsets[i + 1]]`` to shard ``shards[i]``."""

    shards: np.ndarray
    positions: np.ndarray
    offsets: np.ndarray

    def packed(self, matrix: np.ndarray) -> pa.Array:
        """Serialize the matrix columns assigned to each shard into one binary value per shard."""
        return pack_matrix(matrix.take(self.positions, axis=1), self.offsets)


@dataclass(frozen=True)
class Layout:
    """A model's n-gram ``order`` and its number of ``shards`` per band."""

    order: int
    shards: dict[Band, int]

    @classmethod
    def sized_for(
        cls, order: int, num_words: int, word_counts: np.ndarray, shard_words: int
    ) -> "Layout":
        """Size a layout for ``num_words`` training words, given the ``word_counts`` of short-id words."""
        frequent_counts = word_counts[(2 * word_counts > shard_words) & (order > 2)]
        shards = {
            Band.WORDS: ceil(num_words / shard_words / 2),
            Band.PAIRS: len(frequent_counts),
            Band.LONGER: ceil(frequent_counts.sum() / shard_words),
            Band.WHOLE: int(num_words - frequent_counts.sum()) // shard_words + 1,
        }
        return cls(order, shards)

    def highest(self, band: Band) -> int:
        """Return the highest n-gram order stored in ``band``."""
        return self.order if band >= Band.LONGER else band.lowest

    def deal(
        self, band: Band, ngrams: np.ndarray, pass_index: int = 0, num_passes: int = 1
    ) -> ShardAssignment:
        """Assign a band's n-grams to shards, keeping only the shards processed in the given pass."""
        positions, keys = self._keys(band, ngrams)
        shards = (keys % max(self.shards[band], 1)).astype(
            np.min_scalar_type(self.shards[band])
        )
        selected = np.flatnonzero(shards % np.uint32(num_passes) == pass_index)
        selected = selected[np.argsort(shards[selected], kind="stable")]
        offsets = find_run_offsets(shards[selected])
        return ShardAssignment(
            shards[selected[offsets[:-1]]].astype(np.int64),
            positions[selected],
            offsets,
        )

    def _keys(self, band: Band, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of a band's n-grams and their partition keys."""
        if band is Band.WORDS:
            return np.arange(ngrams.shape[1]), ngrams[-1]
        prev_ids = ngrams[-2]
        is_frequent = (prev_ids != BOUNDARY_ID) & (prev_ids <= self.shards[Band.PAIRS])
        positions = np.flatnonzero(~is_frequent if band is Band.WHOLE else is_frequent)
        if band is Band.LONGER:
            return positions, hash_ngrams(ngrams[-3:-1].take(positions, axis=1))
        return positions, prev_ids[positions]


def extract_ngrams(
    texts: pa.Array, short_ids: HashIndex, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each word and end-of-text marker, and the offsets per text."""
    words = split_words(texts)
    hashes = words.hashes()
    vocab_indices = short_ids.find(hashes)
    long_ids = hashes.view(np.int64) & (2**_LONG_ID_BITS - 1) | 2**_LONG_ID_BITS

    starts = lengths_to_offsets(words.counts + order)[:-1] + order - 1
    padded_ids = np.full(len(hashes) + len(texts) * order, BOUNDARY_ID, np.int64)
    padded_ids[concat_ranges(starts, words.counts)] = np.where(
        vocab_indices < 0, long_ids, vocab_indices + 1
    )
    target_positions = concat_ranges(starts, words.counts + 1)
    ngrams = np.stack(
        [padded_ids[target_positions - lag] for lag in reversed(range(order))]
    )
    return ngrams, lengths_to_offsets(words.counts + 1)


def pack_matrix(matrix: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each column range as a binary block, row by row to keep similar values adjacent."""
    return pc.binary_join_element_wise(
        *(to_varints(row, offsets) for row in matrix), b""
    )


def unpack_matrix(
    blocks: pa.Array | pa.ChunkedArray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_matrix`` into the original ``num_rows``-row matrix and offsets."""
    values, offsets = from_varints(blocks)
    widths = np.diff(offsets) // num_rows
    first_row_indices = concat_ranges(offsets[:-1], widths)
    strides = np.repeat(widths, widths)
    return (
        np.stack(
            [values[first_row_indices + row * strides] for row in range(num_rows)]
        ),
        offsets // num_rows,
    )
