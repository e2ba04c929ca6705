"""Set similarity join within one tile of documents (Xiao, Wang, Lin and Yu, 2008).

Tokens are sorted rarest first, and two sets can only be similar if their prefixes share a token.
Candidate pairs that share a prefix token go through length, positional and suffix filters. A pair
is verified only at its first common token, so it is verified at most once in the whole job.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from muster.llm.arrays import (
    HashIndex,
    from_binary,
    from_lists,
    owners,
    concat_ranges,
    row_sums,
    find_run_offsets,
    slice_by_budget,
)

_SUFFIX_PARTS = 4

# Temporary memory budget for one batch of candidate pairs, in 64-bit words.
_WORD_BATCH_SIZE = 2**20


def join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Self-join a tile on Jaccard similarity and return one row per set that has a match.

    Each input row is a distinct set: ``node`` is its id, ``copies`` its count in the corpus,
    ``size`` its cardinality, ``tokens`` its sorted tokens that may occur in other sets, and
    ``joins`` the prefix tokens used as join keys in this tile. Pairs in the same ``ball`` are
    skipped, as are pairs in the same ``chunk`` when the tile's ``low`` and ``high`` chunks differ.
    The output has ``node``, the ``root`` of its connected component within this tile, and
    ``links``, the number of documents it matches.
    """
    token_sets = _SharedTokenSets(tile)
    copies = tile["copies"].to_numpy()
    group_columns = ["ball", "chunk"] if tile["low"][0] != tile["high"][0] else ["ball"]
    groupings = [tile[name].to_numpy()[token_sets.owners] for name in group_columns]
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for left, right in token_sets.meetings():
        for group_ids in groupings:
            is_cross_group = group_ids[left] != group_ids[right]
            left = left[is_cross_group]
            right = right[is_cross_group]
        a, b = token_sets.similar(left, right, threshold)
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = _union_roots(roots, a, b)
    nodes = tile["node"].to_numpy()
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def find_sets_near_centre(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Return sets at least ``threshold`` similar to the centre, with its node id as ``ball``."""
    data, byte_offsets = from_binary(members["tokens"])
    tokens = data.view(np.uint64)
    offsets = byte_offsets // 8
    sizes = members["size"].to_numpy()
    nodes = members["node"].to_numpy()
    centre = np.where(members["is_centre"].to_numpy(), nodes, -1).argmax()
    in_centre = (
        HashIndex(tokens[offsets[centre] : offsets[centre + 1]]).find(tokens) >= 0
    )
    overlaps = row_sums(in_centre, offsets)
    overlaps[centre] = sizes[centre]
    matches = members.filter(
        overlaps >= min_required_overlap(sizes, sizes[centre], threshold)
    )
    return matches.append_column("ball", pa.repeat(nodes[centre], len(matches)))


def min_required_overlap(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to reach the Jaccard ``threshold``."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return -(-numerator * (sizes + other_sizes) // (numerator + denominator))


class _SharedTokenSets:
    """Index of the tokens found in at least two sets of a tile, as (set, token rank) entries."""

    def __init__(self, tile: pa.Table):
        data, byte_offsets = from_binary(tile["tokens"])
        tokens, ranks, set_counts = np.unique(
            data.view(np.int64), return_inverse=True, return_counts=True
        )
        is_shared = set_counts[ranks] > 1
        self._tokens = tokens[set_counts > 1]
        self._ranks = (np.cumsum(set_counts > 1) - 1)[ranks[is_shared]]
        self.owners = owners(byte_offsets // 8)[is_shared]
        self._ends = np.searchsorted(self.owners, np.arange(len(tile)), "right")
        self._sizes = tile["size"].to_numpy()
        self._keys = self.owners * len(self._tokens) + self._ranks

        self._bits = np.zeros((len(tile), len(self._tokens) // 64 + 1), np.uint64)
        word_indices = self.owners * self._bits.shape[1] + self._ranks // 64
        np.add.at(
            self._bits.ravel(),
            word_indices,
            np.uint64(1) << (self._ranks % 64).view(np.uint64),
        )

        join_keys, offsets = from_lists(tile["joins"])
        is_shared_key = set_counts[np.searchsorted(tokens, join_keys)] > 1
        self._postings = self._find(
            owners(offsets)[is_shared_key],
            np.searchsorted(self._tokens, join_keys[is_shared_key]),
        )

    def meetings(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs: entries that have the same prefix token.

        Pairs that also share the preceding token are skipped, since an earlier token covers them.
        """
        entries = self._postings
        set_ids = self.owners[self._postings]
        is_first_in_set = (entries == 0) | (self.owners[entries - 1] != set_ids)
        prev_ranks = np.where(is_first_in_set, -1 - set_ids, self._ranks[entries - 1])
        order = np.lexsort((prev_ranks, self._ranks[entries]))
        entries = entries[order]
        posting_offsets = find_run_offsets(self._ranks[entries])
        run_offsets = find_run_offsets(self._ranks[entries], prev_ranks[order])
        starts = np.repeat(run_offsets[1:], np.diff(run_offsets))
        counts = np.repeat(posting_offsets[1:], np.diff(posting_offsets)) - starts
        for batch in slice_by_budget(
            counts, _WORD_BATCH_SIZE // (self._bits.shape[1] + 16)
        ):
            right_entries = entries[concat_ranges(starts[batch], counts[batch])]
            yield np.repeat(entries[batch], counts[batch]), right_entries

    def similar(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return set pairs that reach ``threshold`` and first share a token at these entries."""
        a, b = self.owners[left], self.owners[right]
        min_overlaps = min_required_overlap(self._sizes[a], self._sizes[b], threshold)
        passes_length = np.minimum(self._sizes[a], self._sizes[b]) >= min_overlaps
        passes_position = (
            np.minimum(self._ends[a] - left, self._ends[b] - right) >= min_overlaps
        )
        candidates = np.flatnonzero(passes_length & passes_position)
        candidates = candidates[self._meet_first(left[candidates], right[candidates])]
        candidates = candidates[
            self._suffix_bound(left[candidates], right[candidates])
            >= min_overlaps[candidates]
        ]
        overlaps = np.bitwise_count(
            self._bits[a[candidates]] & self._bits[b[candidates]]
        ).sum(axis=1)
        candidates = candidates[overlaps >= min_overlaps[candidates]]
        return a[candidates], b[candidates]

    def _meet_first(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._ranks[left]
        prefix_bits = self._bits[:, : ranks.max(initial=0) // 64 + 1]
        common_bits = prefix_bits[self.owners[left]] & prefix_bits[self.owners[right]]
        word_indices = (common_bits != 0).argmax(axis=1)
        words = common_bits[np.arange(len(left)), word_indices]
        return word_indices * 64 + np.bitwise_count(~words & (words - 1)) == ranks

    def _suffix_bound(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Bound the overlap: split both suffixes at the same tokens and sum the shorter lengths."""
        a, b = self.owners[left], self.owners[right]
        start = left
        suffix_lengths = self._ends[a] - left
        bound = 0
        for part in range(1, _SUFFIX_PARTS):
            left_split = start + suffix_lengths * part // _SUFFIX_PARTS
            right_split = self._find(b, self._ranks[left_split])
            bound = bound + np.minimum(left_split - left, right_split - right)
            left, right = left_split, right_split
        return bound + np.minimum(self._ends[a] - left, self._ends[b] - right)

    def _find(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the index of each (set, token rank) entry, or its insertion point if absent."""
        return np.searchsorted(self._keys, set_ids * len(self._tokens) + ranks)


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (is_unmerged := roots[a] != roots[b]).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
