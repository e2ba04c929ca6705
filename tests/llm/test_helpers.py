"""Test the array and text helpers against plain Python equivalents."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from muster.llm.arrays import (
    HashIndex,
    from_varints,
    lengths_to_offsets,
    slice_by_budget,
    to_varints,
)
from muster.llm.count_min import CountMin, assign_blocks
from muster.llm.text import hash_shingles, split_terms, split_words, with_text_columns
from tests.llm.corpora import to_document_rows, documents, random_words, words_of
from tests.support import rows

no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varints_round_trip(lists):
    values = np.array([value for row in lists for value in row], np.int64)
    offsets = lengths_to_offsets(np.array([len(row) for row in lists], int))
    decoded, decoded_offsets = from_varints(to_varints(values, offsets))
    assert (
        decoded.tolist() == values.tolist()
        and decoded_offsets.tolist() == offsets.tolist()
    )


@no_deadline
@given(
    st.lists(st.integers(0, 2**64 - 1), unique=True),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_hash_index_finds_only_indexed_keys(keys, probe_keys):
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@no_deadline
@given(st.lists(st.text("ab\x00é \t\n\x0b\x1c ", max_size=40)), st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, size):
    hashes, offsets = hash_shingles(split_words(pa.array(texts, pa.string())), size)
    expected = [
        [
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
            if words
        ]
        for words in map(words_of, texts)
    ]
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_shingles, hashes)))
        == len(set(all_shingles))
        == len(set(hashes))
    )


def test_term_offsets_are_in_code_points():
    terms = split_terms(pa.array(["\U0001f600 “Zoë”, 12b", "", "x"]))
    assert list(zip(terms.starts, terms.ends)) == [(3, 6), (9, 12), (14, 15)]
    assert terms.counts.tolist() == [2, 0, 1]


def test_item_over_budget_gets_its_own_slice():
    slices = list(slice_by_budget(np.array([2, 2, 9, 1, 3, 1]), 4))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]


def test_invalid_utf8_is_decoded_with_replacement_characters(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    result = with_text_columns(invalid_df, "text", "copy string", lambda texts: [texts])
    assert rows(result.select("copy")) == [("a�b",)]


def test_merged_sketch_never_underestimates_and_rarely_overestimates(
    spark, tiny_blocks
):
    rng = Random(0)
    texts = [" ".join(random_words(rng, 200, vocabulary=10**6)) for _ in range(100)]
    blocks, text_bytes = assign_blocks(documents(spark, to_document_rows(texts)))
    sketch = CountMin.sized_for(spark, text_bytes, depth=2, ceiling=300)

    def hash_words(block):
        return split_words(block["text"]).hashes()

    def estimate_counts(block, totals):
        words = " ".join(block["text"].to_pylist()).split()
        return pa.table(
            {"word": words, "count": sketch.estimate(hash_words(block), totals)}
        )

    cogrouped = blocks.groupBy("block").cogroup(
        sketch.totals(blocks, hash_words).groupBy("block")
    )
    estimates = rows(
        cogrouped.applyInArrow(estimate_counts, "word string, count bigint").distinct()
    )
    exact_counts = Counter(" ".join(texts).split())
    errors = [count - min(exact_counts[word], 300) for word, count in estimates]
    assert sketch.shards > 1 and len(estimates) == len(exact_counts)
    assert min(errors) == 0 and np.count_nonzero(errors) < 0.05 * len(errors)
