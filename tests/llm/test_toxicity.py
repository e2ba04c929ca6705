"""Test the block-max index against brute force and toxicity scores against held-out labels.

All insults in these texts are synthetic.
"""

import pickle
import tracemalloc
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from muster.llm import jobs
from muster.llm.arrays import (
    HashIndex,
    from_varints,
    lengths_to_offsets,
    owners,
    to_varints,
)
from muster.llm.block_max import BlockMaxIndex, SparseVectors
from muster.llm.toxicity import (
    ToxicityModel,
    Vectorizer,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_document_rows, documents, random_words
from tests.support import assert_same_rows, make_dataframe, rows

INSULTS = ["blorp", "Gnarf", "snütz", "twerb"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def to_sparse(matrix):
    return SparseVectors(
        matrix.nonzero()[1], matrix[matrix > 0], lengths_to_offsets((matrix > 0).sum(1))
    )


def to_dense(vectors, n_terms):
    matrix = np.zeros((len(vectors), n_terms))
    matrix[owners(vectors.offsets), vectors.terms] = vectors.weights
    return matrix


def text(rng, toxic):
    words = random_words(rng, 80) + rng.choices(INSULTS, k=3 * toxic)
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    rng = Random(0)
    return to_document_rows(text(rng, doc_id % 5 == 0) for doc_id in range(400))


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 1),
        (None, 1),
        (301, None),
        (9001, 0),
    ]
    docs = documents(spark, corpus + EDGE_CASE_ROWS, clashing=["toxic", "terms"])
    return fit_toxicity(docs, make_dataframe(spark, LABEL_SCHEMA, labels))


@pytest.mark.parametrize("k", [1, 5, 400])
def test_index_matches_brute_force_including_ties(k):
    rng = np.random.default_rng(0)
    vectors, queries = (
        rng.integers(1, 4, (n, 40)) * (rng.random((n, 40)) < 0.08) for n in (300, 200)
    )
    neighbours, products = BlockMaxIndex(to_sparse(vectors), 40, block_size=8).nearest(
        to_sparse(queries), k
    )
    for scores, query_neighbours, query_products in zip(
        queries @ vectors.T, neighbours, products
    ):
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row]
        ]
        assert query_neighbours[query_neighbours >= 0].tolist() == expected
        assert (
            query_products[query_neighbours >= 0].tolist() == scores[expected].tolist()
        )


def test_index_does_not_store_zeros_for_terms_of_other_languages():
    rng = np.random.default_rng(0)
    n_languages = 4
    n_terms = 800
    same_language = (
        rng.integers(n_languages, size=(4000, 1)) == np.arange(n_terms) % n_languages
    )
    vectors = to_sparse(
        np.float32(same_language & (rng.random(same_language.shape) < 0.8))
    )
    tracemalloc.start()
    try:
        index = BlockMaxIndex(vectors, n_terms)
        numpy_filter = tracemalloc.DomainFilter(True, np.lib.tracemalloc_domain)
        traces = tracemalloc.take_snapshot().filter_traces([numpy_filter]).traces
    finally:
        tracemalloc.stop()
    assert sum(trace.size for trace in traces) < 2 * vectors.weights.nbytes
    assert index.nearest(vectors.take(slice(50)), 1)[0].ravel().tolist() == list(
        range(50)
    )


def test_ties_break_by_row_order_across_languages():
    rng, n_shared = np.random.default_rng(0), 30
    vectors = np.float32(np.arange(2000)[:, None] % 2 == np.arange(200) % 2)
    vectors[:, :n_shared] = 0
    # The shared terms are common in one language and rare in the other.
    tied_rows = sorted([1, 101, 201, *range(0, 200, 2)])
    vectors[tied_rows, :n_shared] = rng.random(n_shared) ** 4
    queries = np.float32(rng.random((50, n_shared)) ** 4)
    neighbours, products = BlockMaxIndex(to_sparse(vectors), 200).nearest(
        to_sparse(queries), len(tied_rows)
    )
    assert neighbours.tolist() == [tied_rows] * len(queries)
    expected_products = queries.astype(float) @ vectors[tied_rows, :n_shared].T
    assert products == pytest.approx(expected_products, rel=1e-12)


def test_classifies_unlabelled_documents_with_exact_cosine_evidence(
    spark, corpus, model
):
    scored = score_toxicity(documents(spark, corpus[300:]), model)
    texts = pa.array([row[1] for row in corpus])
    vectors = to_dense(model.vectorizer.vectors(texts), len(model.vectorizer.idf))
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    for doc_id, predicted, evidence in rows(
        scored.select("doc_id", "predicted", "evidence")
    ):
        cosines = vectors[:300] @ vectors[doc_id]
        assert predicted == (doc_id % 5 == 0)
        assert [neighbour["cosine"] for neighbour in evidence] == pytest.approx(
            np.sort(cosines)[:-11:-1]
        )
        assert all(
            neighbour["cosine"] == pytest.approx(cosines[neighbour["doc_id"]])
            for neighbour in evidence
        )


def test_detects_insults_at_end_of_very_long_text(model):
    long_text = " ".join(random_words(Random(1), 300_000) + INSULTS * 1000)
    assert model.score(pa.array([long_text]))[1].tolist() == [1]


def test_detects_unseen_insult_inflections_by_stem(model):
    clean = text(Random(2), toxic=False)
    texts = pa.array([clean, f"{clean} blorping Gnarfs snutzed"])
    assert model.score(texts)[1].tolist() == [0, 1]


def test_drop_toxic_preserves_edge_case_rows_and_conflicting_columns(
    spark, corpus, model
):
    docs = documents(
        spark, corpus[300:305] + EDGE_CASE_ROWS, clashing=["score", "predicted", "row"]
    )
    expected = [
        (*row, "extra", "extra", "extra") for row in corpus[301:305] + EDGE_CASE_ROWS
    ]
    assert_same_rows(rows(drop_toxic(docs, model)), expected)
    assert rows(drop_toxic(docs.limit(0), model)) == []


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark, corpus):
    rare_words = " ".join(
        f"rare{first}{second}" for first in "abcdefgh" for second in "abcdefgh"
    )
    near_duplicates = to_document_rows(
        (f"{rare_words} blorp twerb {n}" for n in range(40)), first_id=400
    )
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(440)]
    model = fit_toxicity(
        documents(spark, corpus + near_duplicates),
        make_dataframe(spark, LABEL_SCHEMA, labels),
    )
    assert model.score(pa.array([rare_words, f"{rare_words} blorp twerb"]))[
        1
    ].tolist() == [0, 1]


def test_drops_duplicate_of_toxic_example_in_low_resource_language(spark):
    # Both languages are synthetic. Each low-resource insult appears in only one example.
    rng = Random(3)
    common_insults = [f"{letter}lurg" for letter in "abcdefghijklmnopqrst"]
    high_resource = [
        random_words(rng, 80) + rng.sample(common_insults, 5 * (n % 5 == 0))
        for n in range(300)
    ]
    low_resource = [
        [f"z{word[1:]}" for word in random_words(rng, 60)]
        + [f"q{n}x", f"q{n}y"] * (n % 5 == 0)
        for n in range(15)
    ]
    train_rows = to_document_rows(
        " ".join(words) for words in high_resource + low_resource[:10]
    )
    labels = make_dataframe(
        spark, LABEL_SCHEMA, [(n, int(n % 5 == 0)) for n in range(310)]
    )
    model = fit_toxicity(documents(spark, train_rows), labels)

    toxic = [low_resource[0], low_resource[5], low_resource[5][2:]]
    clean = low_resource[1:5] + low_resource[11:]
    test_rows = to_document_rows(
        (" ".join(words) for words in toxic + clean), first_id=1000
    )
    assert_same_rows(
        rows(drop_toxic(documents(spark, test_rows), model)), test_rows[3:]
    )
    nearest, second_nearest, *_ = model.score(pa.array([test_rows[0][1]]))[2][0].as_py()
    assert nearest == {"doc_id": 300, "toxic": 1, "cosine": pytest.approx(1)}
    assert second_nearest["cosine"] < 0.9


def test_each_example_is_its_own_nearest_neighbour_regardless_of_batching(
    corpus, model
):
    texts = pa.array([row[1] for row in corpus[:300]])
    evidence = model.score(texts)[2].to_pylist()
    assert [neighbours[0]["doc_id"] for neighbours in evidence] == list(range(300))
    assert [model.score(texts[n : n + 1])[2][0].as_py() for n in range(300)] == evidence


def test_index_build_does_not_materialize_all_example_vectors():
    n_examples = 4000
    terms_per_example = 1000
    vocabulary_size = 50_000
    gaps = np.random.default_rng(0).integers(
        1, vocabulary_size // terms_per_example, n_examples * terms_per_example
    )
    offsets = np.arange(n_examples + 1) * terms_per_example
    columns = {
        "doc_id": np.arange(n_examples),
        "toxic": np.zeros(n_examples, np.int32),
        "gaps": to_varints(gaps, offsets),
        "counts": to_varints(np.ones_like(gaps), offsets),
    }
    vocabulary = HashIndex(np.arange(vocabulary_size - 1, dtype=np.uint64))
    vectorizer = Vectorizer(
        vocabulary,
        np.ones(vocabulary_size, np.float32),
        np.zeros(vocabulary_size, np.float32),
    )
    model = ToxicityModel(vectorizer, pa.table(columns), neighbours=10)
    tracemalloc.start()
    try:
        model.score(pa.array(["some words"]))
        index_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    all_vectors_bytes = 8 * n_examples * terms_per_example
    assert peak_bytes - index_bytes < all_vectors_bytes


def test_task_decodes_gaps_and_counts_once_per_example(model):
    deserialized_model = pickle.loads(pickle.dumps(model))
    n_examples = 300
    with patch("muster.llm.toxicity.from_varints", wraps=from_varints) as decode_spy:
        deserialized_model.score(pa.array(["some words"]))
    assert (
        sum(len(call.args[0]) for call in decode_spy.call_args_list) == 2 * n_examples
    )


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark, []), make_dataframe(spark, LABEL_SCHEMA, []))
    scored = score_toxicity(documents(spark, EDGE_CASE_ROWS), model)
    assert_same_rows(
        rows(scored.select("score", "predicted", "evidence").distinct()),
        [(1 / 3, 0, [])],
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    source = str(data_dir / "sf0.1")
    scored = jobs.toxicity_scores(spark, source).join(
        jobs.read_table(spark, source, "labels"), "doc_id"
    )
    score, predicted, toxic = np.array(
        rows(scored.filter("held_out").select("score", "predicted", "toxic"))
    ).T
    assert 2 * (predicted @ toxic) / (predicted.sum() + toxic.sum()) > 0.88
    assert (
        abs(score.mean() - toxic.mean()) < 0.02
        and ((score - toxic) ** 2).mean() < 0.025
    )
