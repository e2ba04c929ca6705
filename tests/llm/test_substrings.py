"""Test repeated-passage removal against a brute-force count of all sliding windows."""

from collections import Counter
from random import Random

import pytest

from muster.llm import jobs
from muster.llm.count_min import CountMin
from muster.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_document_rows,
    documents,
    random_words,
    run_reference_sql,
    words_of,
)
from tests.support import assert_same_rows, executed_plan, rows


def brute_force(doc_rows, window):
    tokenized = [words_of(row[1]) for row in doc_rows]
    ngrams_by_doc = [
        list(zip(*(words[i:] for i in range(window)))) for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for row, words, ngrams in zip(doc_rows, tokenized, ngrams_by_doc):
        covered = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        yield row[0], len(words), len(covered), [
            w for i, w in enumerate(words) if i not in covered
        ]


@pytest.fixture(scope="module")
def corpus():
    rng = Random(0)
    passages = [random_words(rng, length) for length in (5, 6, 7, 30, 60)]
    texts = [
        random_words(rng, rng.randint(0, 40))
        + rng.choice(passages) * rng.randint(0, 1)
        + random_words(rng, 9)
        for _ in range(400)
    ]
    texts += [
        ["echo"] * 7,
        ["solo"] * 6,
        random_words(rng, 20) * 2,
        random_words(rng, 50_000),
    ]
    return (
        to_document_rows(rng.choice([" ", "\n", " \t"]).join(words) for words in texts)
        + EDGE_CASE_ROWS
    )


def run_passage_removal(spark, doc_rows, window):
    docs = documents(spark, doc_rows, clashing=["block", "n_words"])
    return [
        (*row[:3], words_of(row[3]))
        for row in rows(remove_repeated_passages(docs, window))
    ]


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize("window", [1, 6, 35])
def test_removes_exactly_the_words_in_repeated_windows(spark, corpus, window):
    assert_same_rows(
        run_passage_removal(spark, corpus, window), brute_force(corpus, window)
    )


def test_undersized_sketch_does_not_affect_result(spark, corpus, monkeypatch):
    monkeypatch.setattr(
        CountMin, "sized_for", lambda *_, ceiling: CountMin(2, 10, ceiling, 7)
    )
    assert_same_rows(run_passage_removal(spark, corpus, 6), brute_force(corpus, 6))


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(
        spark, to_document_rows([" One\n\na b  c\ttwo ", "a\nb c", " A b c\n"])
    )
    remaining = rows(remove_repeated_passages(docs, window=3).select("doc_id", "text"))
    assert sorted(remaining) == [(0, " One\n\ntwo "), (1, ""), (2, " A b c\n")]
    assert run_passage_removal(spark, [], 3) == []


def test_job_matches_reference_sql_and_shuffles_texts_once(spark, sample_source):
    result = jobs.repeated_passages(spark, sample_source)
    assert executed_plan(result).count("FileScan") == 1
    assert_same_rows(
        result.collect(), run_reference_sql(sample_source, "repeated_passages")
    )
