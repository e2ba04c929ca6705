"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from muster.llm import jaccard, jobs
from muster.llm.jaccard import drop_near_duplicates, find_similar_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_document_rows,
    documents,
    random_words,
    run_reference_sql,
)
from tests.support import assert_same_rows, rows


def brute_force(doc_rows, ngram, threshold):
    tokenized = [(row[1] or "").encode().lower().split() for row in doc_rows]
    shingles = [
        {
            tuple(words[start : start + ngram])
            for start in range(max(len(words) - ngram + 1, 1))
            if words
        }
        for words in tokenized
    ]
    groups = [{n} for n in range(len(shingles))]
    degrees = [0] * len(shingles)
    for a, b in combinations(range(len(shingles)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and Fraction(overlap, len(shingles[a] | shingles[b])) >= Fraction(
            str(threshold)
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    ids = [row[0] for row in doc_rows]
    component_ids = [
        min({ids[n] for n in group} - {None}, default=None) for group in groups
    ]
    return list(zip(ids, map(len, shingles), component_ids, degrees))


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randint(0, 2)] = random_words(
            rng, rng.randint(0, 2), vocabulary=50
        )
    return words


@pytest.fixture(scope="module")
def corpus():
    """Build a skewed corpus in which a third of the rows are near-duplicates of one text.

    The rest include smaller duplicate groups, a chain of successive edits and short texts.
    """
    rng = Random(0)
    hot_text = random_words(rng, 150)
    chain = [random_words(rng, 120)]
    header = random_words(rng, 30)
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    base_texts = [random_words(rng, rng.randint(5, 200)) for _ in range(25)]
    texts = [
        *(apply_random_edits(rng, hot_text, rng.randint(0, 4)) for _ in range(130)),
        *chain,
        *(
            apply_random_edits(rng, words, rng.randint(0, 2))
            for words in base_texts
            for _ in range(3)
        ),
        *(header + random_words(rng, rng.randint(0, 8)) for _ in range(50)),
        *(random_words(rng, rng.randint(1, 7), vocabulary=4) for _ in range(80)),
    ]
    rng.shuffle(texts)
    return (
        to_document_rows(
            rng.choice([str.upper, str, str])(" ".join(words)) for words in texts
        )
        + EDGE_CASE_ROWS
    )


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize(("ngram", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_tiling_does_not_drop_or_duplicate_edges(spark, corpus, ngram, threshold):
    docs = documents(spark, corpus, clashing=["size", "node", "block", "component_id"])
    assert_same_rows(
        rows(find_similar_groups(docs, ngram, threshold)),
        brute_force(corpus, ngram, threshold),
    )


@pytest.mark.parametrize("kind", ["close copies", "pages of one template"])
def test_skewed_group_avoids_pairwise_comparison(spark, monkeypatch, kind):
    tile_row_counts = []
    original_tiles = jaccard._tiles

    def tiles_spy(*dfs):
        tile_row_counts.append(original_tiles(*dfs).count())
        return original_tiles(*dfs)

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    words = random_words(Random(1), 400)
    if kind == "close copies":
        texts = [
            [*words[: n % 400], f"edit{n}", *words[n % 400 + 1 :]] for n in range(3000)
        ]
        expected = [(0, 2999)]
    else:
        texts = [
            words,
            *(words + [f"own{n}.{k}" for k in range(35)] for n in range(2999)),
        ]
        expected = [(0, 1), (0, 2999)]
    groups = find_similar_groups(
        documents(spark, to_document_rows(map(" ".join, texts))), 3, 0.9
    )
    assert sorted(rows(groups.select("component_id", "n_links").distinct())) == expected
    assert tile_row_counts[0] < 3100


def test_threshold_is_inclusive_for_very_long_texts(spark):
    words = [f"w{n}" for n in range(100_002)]
    doc_rows = to_document_rows(
        " ".join(span) for span in (words, words[:90_002], words[10_001:])
    )
    expected = [(0, 100_000, 0, 1), (1, 90_000, 0, 1), (2, 89_999, 2, 0)]
    assert_same_rows(
        rows(find_similar_groups(documents(spark, doc_rows), 3, 0.9)), expected
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_deduplication_keeps_one_unchanged_row_per_group(
    spark, corpus, max_broadcast_rows
):
    docs = documents(spark, corpus, clashing=["key", "stays", "row"])
    groups = zip(corpus, brute_force(corpus, 5, 0.8))
    expected = {(*row, *["extra"] * 3) for row, group in groups if row[0] == group[2]}
    assert_same_rows(
        rows(drop_near_duplicates(docs, max_broadcast_rows=max_broadcast_rows)),
        expected,
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        find_similar_groups(documents(spark, []), threshold=0)


def test_job_matches_reference_sql(spark, sample_source):
    actual = rows(jobs.near_duplicate_groups(spark, sample_source))
    assert_same_rows(actual, run_reference_sql(sample_source, "near_duplicate_groups"))
