"""Exact substring deduplication: remove passages that occur more than once in a corpus.

A window is a run of consecutive words in one document. Most windows are unique, and grouping them
all would shuffle several times the size of the corpus. A count-min sketch, costing a few bytes per
window, first filters out nearly all the unique ones. It never underestimates, so grouping the
remaining candidates by 128-bit fingerprint finds every duplicate. The texts are shuffled once, and
all three passes reuse that shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from muster.llm.arrays import (
    HashIndex,
    from_binary,
    lengths_to_offsets,
    owners,
    concat_ranges,
    row_sums,
    find_run_offsets,
    to_binary,
)
from muster.llm.count_min import CountMin, assign_blocks
from muster.llm.text import Tokens, hash_sequences, split_words

_CANDIDATES_SCHEMA = "block bigint, shard bigint, high binary, low binary, twice binary"
_REPEATS_SCHEMA = "block bigint, shard bigint, high binary"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, depth: int = 2
) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that occurs more than once.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns one row per input row, with
    ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``. Each word is removed together
    with its trailing whitespace; all other text is preserved. ``depth`` is the number of rows in
    the sketch; it affects performance but never the result.

    All occurrences are removed, including the first, both within and across documents. Duplicates
    are detected in the input only, not in the text left after removal. Repeated rows count as
    duplicates, null text is treated as empty, null ids are preserved, and empty input returns no
    rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    blocks, text_bytes = assign_blocks(docs)
    sketch = CountMin.sized_for(docs.sparkSession, text_bytes, depth, ceiling=2)

    def find_candidates(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _find_candidate_windows(block, window, sketch, totals)

    def deduplicate_block(block: pa.Table, repeats: pa.Table) -> pa.Table:
        return _remove_repeats(block, window, sketch.shards, repeats)

    by_block = blocks.groupBy("block")
    totals = sketch.totals(blocks, lambda block: _Windows(block, window).high)
    candidates = by_block.cogroup(totals.groupBy("block")).applyInArrow(
        find_candidates, _CANDIDATES_SCHEMA
    )
    repeats = candidates.groupBy("shard").applyInArrow(
        _verify_candidates, _REPEATS_SCHEMA
    )
    return by_block.cogroup(repeats.groupBy("block")).applyInArrow(
        deduplicate_block, _RESULT_SCHEMA
    )


class _Windows:
    """A block's sliding windows: start word indices and the high and low fingerprint halves."""

    def __init__(self, block: pa.Table, size: int):
        self.words = split_words(block["text"])
        self.starts = concat_ranges(
            self.words.offsets[:-1], np.maximum(self.words.counts - size + 1, 0)
        )
        self._size, self._word_hashes = size, self.words.hashes()
        self.high = hash_sequences(self._word_hashes, self.starts, size)

    def low(self, indices: np.ndarray) -> np.ndarray:
        return hash_sequences(
            self._word_hashes, self.starts[indices], self._size, seed=1
        )


def _find_candidate_windows(
    block: pa.Table, window: int, sketch: CountMin, totals: pa.Table
) -> pa.Table:
    """Return a block's distinct windows with an estimated count above 1, in one row per shard."""
    windows = _Windows(block, window)
    candidates = np.flatnonzero(sketch.estimate(windows.high, totals) > 1)
    high = windows.high[candidates]
    low = windows.low(candidates)
    order = np.lexsort((high, low))
    run_offsets = find_run_offsets(high[order], low[order])
    distinct = order[run_offsets[:-1]]
    shard_ids = _assign_shards(low[distinct], sketch.shards)
    offsets = find_run_offsets(shard_ids)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "shard": shard_ids[offsets[:-1]],
            "high": to_binary(high[distinct], offsets),
            "low": to_binary(low[distinct], offsets),
            "twice": to_binary(np.diff(run_offsets) > 1, offsets),
        }
    )


def _assign_shards(low: np.ndarray, n_shards: int) -> np.ndarray:
    return ((low >> 32) * n_shards >> 32).view(np.int64)


def _verify_candidates(shard: pa.Table) -> pa.Table:
    """Group a shard's candidates by full fingerprint and return each block's confirmed repeats."""
    high, low = (
        from_binary(shard[half])[0].view(np.uint64) for half in ("high", "low")
    )
    repeated_in_block, offsets = from_binary(shard["twice"])
    order = np.lexsort((high, low))
    block_counts = np.diff(find_run_offsets(high[order], low[order]))
    is_repeated = repeated_in_block.astype(bool)
    is_repeated[order] |= np.repeat(block_counts > 1, block_counts)
    repeated_hashes = to_binary(
        high[is_repeated], lengths_to_offsets(row_sums(is_repeated, offsets))
    )
    return shard.select(["block", "shard"]).append_column("high", repeated_hashes)


def _remove_repeats(
    block: pa.Table, window: int, n_shards: int, repeats: pa.Table
) -> pa.Table:
    windows = _Windows(block, window)
    words = windows.words

    # A (block, shard) pair has few enough windows for the high 64 bits alone to identify one.
    data, offsets = from_binary(repeats["high"])
    positions = HashIndex(data.view(np.uint64)).find(windows.high)
    matched = np.flatnonzero(positions >= 0)
    source_shards = repeats["shard"].to_numpy()[
        owners(offsets // 8)[positions[matched]]
    ]
    starts = windows.starts[
        matched[source_shards == _assign_shards(windows.low(matched), n_shards)]
    ]

    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window] -= 1
    is_removed = coverage_deltas.cumsum()[:-1] > 0
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_removed": row_sums(is_removed, words.offsets),
            "text": _drop_words(words, np.flatnonzero(is_removed)),
        }
    )


def _drop_words(words: Tokens, word_indices: np.ndarray) -> pa.Array:
    newlines = words.text_offsets[1:] - 1
    next_starts = np.append(words.starts, len(words.units))[word_indices + 1]
    text_indices = owners(words.offsets)[word_indices]
    lengths = (
        np.minimum(next_starts, newlines[text_indices]) - words.starts[word_indices]
    )
    keep_mask = np.ones(len(words.units), bool)
    keep_mask[newlines] = keep_mask[
        concat_ranges(words.starts[word_indices], lengths)
    ] = False
    removed_bytes = row_sums(lengths, np.searchsorted(word_indices, words.offsets)) + 1
    offsets = lengths_to_offsets(np.diff(words.text_offsets) - removed_bytes)
    return to_binary(words.units[keep_mask], offsets).cast(pa.string())
