"""Test fingerprint subtraction and decoding against Python set differences."""

import re
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import coalesce, col, lit

from muster.llm.fingerprints import (
    compare_versions,
    build_fingerprint,
    fingerprint_documents,
    hash_paragraphs,
    subtract_fingerprints,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_document_rows, documents
from tests.support import make_dataframe, rows


def expected_changes(old, new):
    def paragraph_hashes(text):
        digests = (
            xxhash.xxh64_digest(line.encode(), seed=42)
            for line in (text or "").splitlines()
            if line
        )
        return {int.from_bytes(digest, signed=True) for digest in digests}

    old = paragraph_hashes(old)
    new = paragraph_hashes(new)
    return (
        sorted(old - new),
        sorted(new - old),
        len(old & new) / len(old | new) if old | new else 1,
    )


def summary(changes):
    return changes["removed"], changes["added"], changes["likeness"]


def make_document_versions(rng, n_shared, n_removed, n_added):
    lines = [f"paragraph {rng.random()}" for _ in range(n_shared + n_removed + n_added)]
    return "\n".join(lines[: n_removed + n_shared]), "\r\n\r\n".join(lines[n_removed:])


@pytest.fixture(scope="module")
def pairs(spark):
    rng = Random(0)
    versions = [
        make_document_versions(rng, *(rng.randint(0, 30) for _ in range(3)))
        for _ in range(150)
    ]
    versions += [
        make_document_versions(rng, 5000, 2, 1),
        make_document_versions(rng, 10, 3000, 3000),
    ]
    versions += [
        (None, None),
        ("", "\n"),
        (None, "a"),
        ("a\na\nb", "b\na"),
        ("a", "A"),
        ("a", "A"),
    ]
    return make_dataframe(spark, "old string, new string", versions)


def test_compare_versions_recovers_changed_paragraphs_with_adaptive_width(
    pairs, capsys
):
    compared = compare_versions(pairs.withColumn("changes", lit(0)), "old", "new")
    actual = rows(compared)
    assert all(
        summary(changes) == expected_changes(old, new) for old, new, changes in actual
    )
    assert {changes["width"] for *_, changes in actual} >= {16, 64, 4096}
    compared.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)


def test_subtraction_recovers_small_diffs_and_never_returns_incorrect_ones(pairs):
    old, new, wider = (
        build_fingerprint(hash_paragraphs(col(name)), width)
        for name, width in [("old", 16), ("new", 16), ("new", 17)]
    )
    stored = pairs.select("*", old.alias("a"), new.alias("b"), wider.alias("c"))
    differences = [
        subtract_fingerprints(col("a"), col(other)).alias(other) for other in "bc"
    ]
    for old_text, new_text, changes, mismatched in rows(
        stored.select("old", "new", *differences)
    ):
        removed, added, _ = expected = expected_changes(old_text, new_text)
        assert summary(changes) == expected if changes else len(removed + added) > 8
        assert mismatched is None


def test_fingerprints_are_compact_and_equal_iff_paragraphs_are_equal(spark):
    long_text = "\n".join(map(str, range(20_000)))
    docs = documents(
        spark, to_document_rows([long_text]) + EDGE_CASE_ROWS, clashing=["fingerprint"]
    )
    actual = rows(
        fingerprint_documents(docs).select(coalesce("text", lit("")), "fingerprint")
    )
    texts, fingerprints = zip(*actual)
    assert len(actual) == len(EDGE_CASE_ROWS) + 1 and max(map(len, fingerprints)) < 2500
    assert len(set(actual)) == len(set(texts)) == len(set(fingerprints))
    assert rows(fingerprint_documents(docs.limit(0))) == []
