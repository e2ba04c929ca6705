"""Byte-level byte pair encoding (BPE) and decoding using the ranks in a ``.tiktoken`` file.

A regex pre-tokenizes texts into pieces. The distinct pieces in a chunk are bucketed by length and
padded into matrices. Each iteration merges the leftmost lowest-rank pair in every row, shifts the
remaining ids left and drops finished rows. There is no shuffle; only the vocabulary is sent to tasks.
"""

import heapq
from base64 import b64decode
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from muster.llm.arrays import (
    HashIndex,
    from_binary,
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    slice_by_budget,
    to_binary,
    to_lists,
)
from muster.llm.text import CHUNK_BYTES, with_text_columns

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging a row is quadratic in its width, so the rare longer pieces fall back to a heap.
_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)

# Sentinel that marks padding in id arrays and unmergeable pairs in rank arrays.
_NO_MERGE = np.iinfo(np.int32).max


class Tokenizer:
    """BPE tokenizer that uses ranks as token ids. The vocabulary must include all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._pattern = regex.compile(pattern)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._pair_keys = _pack_pair_key(left, right)
        self._pairs = HashIndex(self._pair_keys)
        self._merged = np.append(merged, np.int32(_NO_MERGE))

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a tokenizer from a local file with one base64 token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Special tokens are not recognised."""
        text_pieces = [
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        pieces = pa.array(
            list(chain.from_iterable(text_pieces)), pa.string()
        ).dictionary_encode()
        ids, offsets = self._encode_pieces(pieces.dictionary.cast(pa.binary()))
        piece_indices = pieces.indices.to_numpy()
        lengths = np.diff(offsets)[piece_indices]
        text_offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(np.array([len(parts) for parts in text_pieces], int))
        ]
        return to_lists(
            ids[concat_ranges(offsets[piece_indices], lengths)], text_offsets
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        ids, offsets = from_lists(id_lists)
        in_range = (ids >= 0) & (ids < len(self._tokens))
        tokens = self._tokens.take(
            pa.array(np.where(in_range, ids, 0).astype(int), mask=~in_range)
        )
        data, token_offsets = from_binary(tokens.fill_null(b""))
        unknown_counts = row_sums(
            tokens.is_null().to_numpy(zero_copy_only=False), offsets
        )
        is_decodable = pc.and_(id_lists.is_valid(), unknown_counts == 0)
        return pc.if_else(is_decodable, to_binary(data, token_offsets[offsets]), None)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for distinct pieces, merging each one in place."""
        data, offsets = from_binary(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)

        # A piece found in the vocabulary maps directly to its id, even if no merges produce it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_token = vocab_ids >= 0
        ids[np.repeat(is_token, lengths)] = _NO_MERGE
        ids[starts[is_token]] = vocab_ids[is_token]

        buckets = np.where(is_token, -1, np.searchsorted(_BUCKET_WIDTHS, lengths))
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            positions = concat_ranges(starts[rows], lengths[rows])
            data_mask = np.arange(width + 1) < lengths[rows, None]
            matrix = np.full(data_mask.shape, _NO_MERGE, np.int32)
            matrix[data_mask] = ids[positions]
            ids[positions] = self._merge_rows(matrix)[data_mask]

        if len(oversized := np.flatnonzero(buckets == len(_BUCKET_WIDTHS))):
            merges = dict(zip(self._pair_keys.tolist(), self._merged.tolist()))
            for start, end in zip(starts[oversized], offsets[oversized + 1]):
                ids[start:end] = _merge_by_heap(ids[start:end].tolist(), merges)
        return ids[ids != _NO_MERGE], lengths_to_offsets(
            row_sums(ids != _NO_MERGE, offsets)
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply merges to every row until none remain. The last column must be padding."""
        result = np.full_like(ids, _NO_MERGE)
        ranks = self._rank(ids.ravel(), np.roll(ids, -1, axis=1).ravel()).reshape(
            ids.shape
        )
        source_rows = np.arange(len(ids))
        while len(source_rows):
            column = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(ids)), column]
            active = min_rank != _NO_MERGE
            result[source_rows[~active], : ids.shape[1]] = ids[~active]
            source_rows = source_rows[active]
            column = column[active]
            min_rank = min_rank[active]
            ids, ranks = ids[active], ranks[active]

            prefix_mask = np.arange(ids.shape[1] - 1) <= column[:, None]
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ranks = np.where(prefix_mask, ranks[:, :-1], ranks[:, 1:])
            row = np.arange(len(ids))
            ids[row, column] = min_rank
            ranks[row, column] = self._rank(min_rank, ids[row, column + 1])
            # At column 0 the index wraps to the last column, which is padding and never merges.
            ranks[row, column - 1] = self._rank(ids[row, column - 1], min_rank)
        return result

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.find(_pack_pair_key(left, right))]


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` of each row, adding ``token_ids`` and ``n_tokens``.

    With ``round_trip``, the same pass also adds ``decoded``, the ids decoded back to bytes. Null
    text is treated as empty and yields no tokens. Rows are processed independently, so duplicates
    are preserved and empty input gives empty output. Existing columns are kept unless an output
    column has the same name.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        columns = [ids, ids.value_lengths().cast(pa.int64())]
        return [*columns, tokenizer.decode(ids)] if round_trip else columns

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", decoded binary" if round_trip else ""
    )
    return with_text_columns(docs, "text", schema, encode)


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``decoded``: ``token_ids`` as bytes, or null if any id is null or unknown."""

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_budget(
            id_lists.value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES
        )
        return pa.concat_arrays([tokenizer.decode(id_lists[chunk]) for chunk in chunks])

    return df.withColumn("decoded", decode("token_ids"))


def _pack_pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << 32 | right.astype(np.uint64)


def _merge_by_heap(ids: list[int], merges: Mapping[int, int]) -> list[int]:
    """Merge one long piece using a min-heap, in the same order as ``Tokenizer._merge_rows``.

    Positions removed by a merge are set to padding.
    """
    size = len(ids)
    ids = [*ids, _NO_MERGE]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 2))

    def get_pair_rank(pos: int) -> int:
        return merges.get(ids[pos] << 32 | ids[next_pos[pos]], _NO_MERGE)

    heap = [(get_pair_rank(pos), pos) for pos in range(size)]
    heapq.heapify(heap)
    while heap[0][0] != _NO_MERGE:
        rank, pos = heapq.heappop(heap)
        if get_pair_rank(pos) == rank:
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = rank, _NO_MERGE
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in {max(prev_pos[pos], 0), pos}:
                heapq.heappush(heap, (get_pair_rank(changed_pos), changed_pos))
    return ids[:size]
