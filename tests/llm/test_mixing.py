"""Test per-source targets against a reference implementation and check sampling invariants."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import col

from muster.llm import jobs
from muster.llm.mixing import cycling_weights, fixed_weights, plan_mix, prose_ratio
from muster.operators.ordering import MAX_GROUP_ROWS_CONF
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words, words_of
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_dataframe,
    read_table,
    rows,
)


def expected_source_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([1, 2, 3]))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_words = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: Fraction(remaining_words * weight, sum(uncapped.values()))
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in uncapped if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_mixing_invariants(allocations, doc_rows):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, _, source, _ in doc_rows:
        sizes[source] += len(words_of(text))
    for row in allocations:
        by_source[row.source].append(row)
    expected = [(row[0], len(words_of(row[1])), sizes[row[3]]) for row in doc_rows]
    assert_same_rows([row[:3] for row in allocations], expected)
    for source, target in expected_source_targets(sizes).items():
        source_rows = by_source[source]
        epochs = target // sizes[source] if sizes[source] else 0
        assert {row.target for row in source_rows} == {float(target)}
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


@pytest.fixture(scope="module")
def corpus():
    rng = Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "\U0001f600", "\uffff", None], [60, 20, 4, 6, 1, 9], k=600
    )
    texts = (" ".join(random_words(rng, rng.randint(0, 60))) for _ in sources)
    return [
        (n, text, "en", sources[n], len(text)) for n, text in enumerate(texts)
    ] + EDGE_CASE_ROWS


def test_caps_cascade_and_mix_is_independent_of_partitioning(spark, settings, corpus):
    docs = documents(spark, corpus, clashing=["size", "key", "copies", "row", "weight"])
    mix = plan_mix(docs, cycling_weights([1, 2, 3]))
    allocations = mix.account().collect()
    assert_mixing_invariants(allocations, corpus)

    with settings(
        {MAX_GROUP_ROWS_CONF: "8", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        repartitioned_mix = plan_mix(docs.repartition(5), cycling_weights([1, 2, 3]))
        assert_same_rows(rows(repartitioned_mix.account()), allocations)

    copies = {(row.doc_id, row.source): row.copies for row in allocations}
    expected = [
        (*row, *["extra"] * 5) for row in corpus for _ in range(copies[row[0], row[3]])
    ]
    assert_same_rows(rows(mix.documents()), expected)
    assert "Python" not in executed_plan(mix.documents())


def test_sampling_is_weighted_by_quality(spark):
    qualities = [1.0, 3.0, 1.0, 3.0, None, float("nan"), -1.0, 0.0]
    doc_rows = [(n, "word", "only", qualities[n % 8]) for n in range(16_000)]
    docs = make_dataframe(
        spark, "doc_id bigint, text string, source string, quality double", doc_rows
    )
    mix = plan_mix(docs, fixed_weights({"only": 1}), col("quality"), total_share=0.05)
    sample_counts = Counter(row[3] for row in rows(mix.documents()))
    assert sample_counts.keys() == {1.0, 3.0} and sample_counts.total() == 800
    assert 2.4 < sample_counts[3.0] / sample_counts[1.0] < 3.4


def test_excludes_unweighted_sources_and_handles_empty_input(spark, corpus):
    mixed = plan_mix(documents(spark, corpus), fixed_weights({None: 1})).documents()
    assert_same_rows(rows(mixed), [row for row in corpus if row[3] is None] * 3)
    assert rows(jobs.build_standard_mix(documents(spark, [])).account()) == []


def test_prose_ratio_penalizes_uppercase_and_symbols(spark):
    texts = make_dataframe(
        spark, "text string", zip(["all prose é", "AB$$", "ab!!", "", None])
    )
    assert rows(texts.select(prose_ratio(col("text")))) == list(
        zip([1.0, 0.0, 0.5, None, None])
    )


def test_job_satisfies_mixing_invariants(spark, sample_source):
    allocations = jobs.source_mix(spark, sample_source).collect()
    assert_mixing_invariants(allocations, read_table(sample_source, "documents"))
