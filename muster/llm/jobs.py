"""Jobs that run the corpus operators on a source folder's tables with production parameters."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from muster.llm.bpe import Tokenizer, encode_texts
from muster.llm.extraction import extract_main_text
from muster.llm.jaccard import find_similar_groups
from muster.llm.language_models import fit_language_models
from muster.llm.mixing import Mix, cycling_weights, plan_mix, prose_ratio
from muster.llm.perplexity import evaluate_quality
from muster.llm.pii import detect_pii
from muster.llm.substrings import remove_repeated_passages
from muster.llm.top_k import quantize, top_inner_products
from muster.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from muster.sources.inputs import input_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from a source folder."""
    return spark.read.parquet(input_path(source, name))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout split for toxicity evaluation."""
    return crc32(doc_id.cast("string")) % 5 == 0


def build_toxicity_model(docs: DataFrame, source: str) -> ToxicityModel:
    """Train a toxicity model on the source folder's labels, excluding the holdout split."""
    labels = read_table(docs.sparkSession, source, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out(col("doc_id"))))


def build_standard_mix(docs: DataFrame) -> Mix:
    """Plan a corpus-sized mix with source weights cycling through 1, 2 and 3, favouring prose."""
    return plan_mix(
        docs, cycling_weights([1, 2, 3]), prose_ratio(col("text")), max_epochs=3
    )


def load_standard_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = extract_main_text(read_table(spark, source, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def token_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, source, "documents")
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_texts(
        docs, load_standard_tokenizer(tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score and the labelled examples that support it."""
    docs = read_table(spark, source, "documents")
    held_out = is_held_out(col("doc_id")).alias("held_out")
    scored = score_toxicity(docs, build_toxicity_model(docs, source))
    return scored.select("doc_id", held_out, "score", "predicted", "evidence")


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantised inner product."""
    vector = quantize(col("embedding"), 1024).alias("vector")
    vectors = read_table(spark, source, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return build_standard_mix(read_table(spark, source, "documents")).account()


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents by word-trigram Jaccard similarity of at least 0.9."""
    return find_similar_groups(
        read_table(spark, source, "documents"), ngram=3, threshold=0.9
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, source, "documents"), window=35
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its pattern matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_matches, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pattern_matches = F.filter("spans", lambda span: span["by_pattern"])
    return detect_pii(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            count_matches(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using models of high-quality documents.

    In each language, the worst-scoring documents are rejected at the rate of low-quality labels.
    """
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    models = fit_language_models(docs, labels.filter(col("quality") == 1))
    return evaluate_quality(docs, models, labels=labels)
