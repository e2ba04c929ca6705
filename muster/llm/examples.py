"""Size-limited samples of labelled documents for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct, xxhash64

from muster.store.scratch import materialize


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` documents, joined with their ``labels`` on ``doc_id``.

    The ids with the smallest hashes are selected, so the sample does not depend on partitioning.
    Duplicate ids are resolved by keeping the maximum row in struct ordering. Only the sampled
    labels are broadcast, and only the sampled texts are shuffled.
    """
    matched_labels = _deduplicate_by_id(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return materialize(
        _deduplicate_by_id(docs.join(broadcast(sampled_labels), "doc_id"))
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    max_rows = df.groupBy("doc_id").agg(F.max(struct(*df.columns)).alias("row"))
    return max_rows.select("row.*")
