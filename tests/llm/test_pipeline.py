"""Test the corpus pipeline stages. All insults and email addresses are synthetic."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

import corpus_pipeline
from muster.llm import jobs
from muster.store.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, to_document_rows, documents, random_words
from tests.support import assert_same_rows, make_dataframe, rows


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(doc_rows, labels, conflicting_columns=()):
        documents(spark, doc_rows, conflicting_columns).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        make_dataframe(spark, "doc_id bigint, toxic int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_transforms_previous_stage_output(spark, write_corpus):
    rng = Random(0)
    texts = [
        " ".join(random_words(rng, 100) + ["blorp", "gnarf"] * 2 * (n % 5 == 0))
        for n in range(200)
    ]
    injected = [
        texts[1],
        texts[2] + " more",
        " ".join(random_words(rng, 50)) + " a.b@mail.example",
    ]
    doc_rows = to_document_rows(texts + injected) + EDGE_CASE_ROWS
    conflicting_columns = ["score", "key", "row", "spans", "size", "token_ids"]
    source = write_corpus(
        doc_rows, [(n, int(n % 5 == 0)) for n in range(150)], conflicting_columns
    )

    dfs = [jobs.read_table(spark, source, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], source)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    non_toxic, deduplicated, redacted, mixed = (
        rows(df.drop(*conflicting_columns)) for df in dfs[1:-1]
    )

    assert_same_rows(
        non_toxic, [row for row in doc_rows if "blorp" not in (row[1] or "")]
    )
    assert_same_rows(
        deduplicated, {row for row in non_toxic if row[0] not in (200, 201, 9005)}
    )
    expected_redacted = to_document_rows(
        [injected[2].replace("a.b@mail.example", "[EMAIL]")], first_id=202
    )
    assert_same_rows(
        redacted, [row for row in deduplicated if row[0] != 202] + expected_redacted
    )
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) == 3

    doc_ids, token_ids = zip(*rows(dfs[-1].select("doc_id", "token_ids")))
    decoded = jobs.load_standard_tokenizer().decode(pa.array(token_ids)).to_pylist()
    assert_same_rows(
        zip(doc_ids, decoded), [(row[0], (row[1] or "").encode()) for row in mixed]
    )


def test_empty_corpus_produces_no_tokens(spark, write_corpus):
    tokens = corpus_pipeline.run(spark, write_corpus([], []))
    assert tokens.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
    assert tokens.isEmpty()
