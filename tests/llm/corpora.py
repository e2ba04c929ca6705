"""Small test corpora. All texts are synthetic."""

from random import Random

import duckdb

from muster.statements import load_sql
from tests.support import make_dataframe, to_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Null, empty, blank, one-word, non-Latin and very long texts, null ids and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None, "en", "a", None),
    (9002, "", None, None, 0),
    (9003, " \t\r\n\x0b\x0c", "en", None, 6),
    (9004, "Word", "en", "b", 4),
    (9005, "word", None, "b", 4),
    (9006, "É é é \U0001f600 \x00 漢字", "zh", "é", 12),
    (9007, "x" * 30_000, "en", "a", 30_000),
    (None, "no id on this row", "en", "a", 17),
    (None, "nor on this other one", None, "c", 21),
    (9008, "the same row comes twice", "en", "c", 24),
    (9008, "the same row comes twice", "en", "c", 24),
]


def random_words(rng: Random, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate words with a Zipf-like distribution: a few are common and most are rare."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(length))
    return [
        "w" + "".join(chr(97 + int(digit)) for digit in str(word_id))
        for word_id in word_ids
    ]


def to_document_rows(texts, first_id: int = 0) -> list[tuple]:
    return [
        (n, text, "en", f"s{n % 3}", len(text))
        for n, text in enumerate(texts, first_id)
    ]


def documents(spark, rows, clashing=()):
    """Build a documents DataFrame in a few partitions, with extra columns named in ``clashing``."""
    df = make_dataframe(spark, DOCUMENTS_SCHEMA, rows).coalesce(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in clashing))


def words_of(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def run_reference_sql(source: str, name: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{source}/{table}.parquet").create_view(table)
        return to_tuples(conn.sql(load_sql(name)).to_arrow_table())
