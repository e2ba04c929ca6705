"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the session, the previous stage's full output, and the source directory. All but
the last preserve the document schema. See each operator for how it handles edge-case rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from muster.llm.bpe import encode_texts
from muster.llm.jaccard import drop_near_duplicates
from muster.llm.jobs import (
    read_table,
    build_standard_mix,
    load_standard_tokenizer,
    build_toxicity_model,
)
from muster.llm.pii import redact_pii
from muster.llm.text import CHUNK_BYTES, limit_arrow_batch_bytes
from muster.llm.toxicity import drop_toxic
from muster.store.scratch import materialize, scratch_path, scratch_scope


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a vote of their nearest labelled neighbours."""
    # Each task holds the index in memory, leaving little room for text, so cap the Arrow batch
    # size. The cap only applies to actions run inside this block, so materialize here.
    with limit_arrow_batch_bytes(spark, CHUNK_BYTES):
        return materialize(drop_toxic(docs, build_toxicity_model(docs, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, ngram=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` from the redacted text."""
    return redact_pii(docs).withColumn("n_chars", coalesce(length("text"), "n_chars"))


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id."""
    return build_standard_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as byte-level BPE token ids."""
    encoded_df = encode_texts(docs, load_standard_tokenizer())
    return encoded_df.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", resample_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_path = scratch_path(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
