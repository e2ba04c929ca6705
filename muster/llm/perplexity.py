"""Document quality scoring by perplexity under per-language Kneser-Ney models of trusted text.

The corpus n-grams are joined with the model shards, and their costs (negative log probabilities)
are summed per document. One row per n-gram would shuffle many times the corpus size, so each block
of documents sends one request row of packed word ids per shard and receives one response row of
packed costs. Requests and responses identify a document only by its index in the block; its id is
sent once, in the block's manifest (the ``roster`` column). Hot shards are replicated across as many
tasks as their load requires.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    log2,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from muster.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    owners,
    row_sums,
    find_run_offsets,
    to_binary,
    to_lists,
)
from muster.llm.count_min import get_block_bytes
from muster.llm.language_models import (
    SHARD_KEY,
    LanguageModels,
    Shard,
    chunk_by_language,
    get_shard_key,
    cast_documents,
)
from muster.llm.ngram_shards import (
    Band,
    ShardAssignment,
    pack_matrix,
    extract_ngrams,
    unpack_matrix,
)
from muster.llm.text import CHUNK_BYTES, limit_arrow_batch_bytes, chunk_slices
from muster.operators.merge import union_by_name
from muster.store.scratch import (
    materialize_for_join,
    materialize,
    eager_shuffle_cleanup,
)

# Bytes of n-grams that a task scores per training word in the shard it loads.
_SCORED_BYTES_PER_SHARD_WORD = 48

# Bytes of text per shard in a block. Scaling blocks with the shard count keeps request rows large.
_BLOCK_BYTES_PER_SHARD = 2**13

# Fraction of rows sampled to estimate the load on each shard. It only affects load balancing.
_LOAD_SAMPLE_FRACTION = 1 / 16

# Fixed-point scale for costs. Integer sums do not depend on the order of aggregation.
_UNITS_PER_BIT = 2**24

# Histogram resolution. Quantiles are exact for per-word costs rounded up to a whole step.
_STEPS_PER_BIT = 1024

_MANIFEST_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "variant": pa.int64(), "n_words": pa.int64()})
)
_PASSTHROUGH_FIELDS = {
    "lang": pa.string(),
    "origin": pa.int32(),
    "block": pa.int64(),
    "roster": _MANIFEST_TYPE,
    "runs": pa.binary(),
}
_REQUEST_SCHEMA = pa.schema(
    {
        **_PASSTHROUGH_FIELDS,
        "band": pa.int64(),
        "shard": pa.int64(),
        "ngrams": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema({**_PASSTHROUGH_FIELDS, "costs": pa.binary()})
_COSTS_SCHEMA = (
    "doc_id bigint, variant bigint, n_words bigint, lang string, cost bigint"
)


def compute_perplexities(
    docs: DataFrame, models: LanguageModels, num_passes: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words`` and the ``perplexity`` of each row's full ``text``.

    The end-of-text marker is scored like a word, so null and empty texts also have a perplexity.
    ``perplexity`` and ``n_words`` are null only for languages with no training words. A null
    language is returned as an empty string. Null ids and duplicate rows are preserved, empty input
    returns no rows, and other columns are ignored.

    The shards are joined in ``num_passes`` passes, each of which rescans the corpus. More passes
    take longer but use less disk, since only one pass's n-grams are stored at a time. The number of
    passes does not affect the result.
    """
    if num_passes < 1:
        raise ValueError("scoring takes at least one turn")
    typed_docs = cast_documents(docs)
    has_model = col("lang").isin(list(models.layouts))
    scorable_docs = typed_docs.where(has_model)
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark), limit_arrow_batch_bytes(
        spark, get_block_bytes(spark)
    ):
        replicas = materialize_for_join(_plan_hot_shard_replicas(scorable_docs, models))
        costs = [
            materialize(_compute_costs(scorable_docs, models, replicas, i, num_passes))
            for i in range(num_passes)
        ]
    # Rows with the same id and text are aggregated together. A pass that scores one emits them all.
    grouped_costs = union_by_name(costs).groupBy("doc_id", "lang", "variant", "n_words")
    counts_per_pass = (count_if(col("turn") == i) for i in range(num_passes))
    num_copies = array_max(array(*counts_per_pass)).alias("copies")
    bits_per_word = expr("cost DIV copies") / (col("n_words") + 1) / _UNITS_PER_BIT
    scored = grouped_costs.agg(F.sum("cost").alias("cost"), num_copies).select(
        "doc_id",
        "lang",
        "n_words",
        F.pow(2.0, bits_per_word).alias("perplexity"),
        explode(sequence(lit(1), "copies")).alias("copy"),
    )
    unscored = typed_docs.where(~has_model).select("doc_id", "lang")
    return scored.drop("copy").unionByName(unscored, allowMissingColumns=True)


def evaluate_quality(
    docs: DataFrame,
    models: LanguageModels,
    quantile: float = 0.9,
    num_passes: int = 4,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return ``compute_perplexities`` output with a per-language ``threshold`` and a ``keep`` flag.

    The threshold is the ``quantile`` of the language's perplexities, rounded up by less than 0.1%.
    Rows at or below it are kept, including ties, as are rows whose language has no model.

    If ``labels`` (``doc_id``, ``quality``) is given, each language's quantile is instead the
    fraction of its labelled rows with quality 1. Null ids and labels are ignored, an id with
    conflicting labels counts as good, and languages with no labelled rows fall back to ``quantile``.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("a quantile lies between 0 and 1")
    step = ceil(log2("perplexity") * _STEPS_PER_BIT)
    scored = materialize(
        compute_perplexities(docs, models, num_passes).withColumn("step", step)
    )
    # Each task pre-aggregates its rows per step, so only small partial histograms are shuffled.
    histogram = scored.dropna(subset="step").groupBy("lang", "step").count()
    target_quantile = lit(float(quantile))
    if labels is not None:
        histogram = histogram.join(
            _compute_good_fractions(scored, labels), "lang", "left"
        )
        target_quantile = coalesce("good_share", target_quantile)
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("step")) / F.sum("count").over(
        lang_window
    )
    candidate_steps = histogram.withColumn("share", cdf).where(
        col("share") >= target_quantile
    )
    thresholds = materialize(
        candidate_steps.groupBy("lang").agg(F.min("step").alias("limit"))
    )
    return scored.join(thresholds, "lang", "left").select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        F.pow(2.0, col("limit") / _STEPS_PER_BIT).alias("threshold"),
        coalesce(col("step") <= col("limit"), lit(True)).alias("keep"),
    )


def _compute_good_fractions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each language's fraction of labelled rows with quality 1, as ``good_share``."""
    is_good = F.max((col("quality") == 1).cast("int")).alias("good")
    doc_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(is_good)
    return (
        docs.join(doc_labels, "doc_id")
        .groupBy("lang")
        .agg(avg("good").alias("good_share"))
    )


def _build_requests(
    docs: DataFrame, models: LanguageModels, pass_index: int = 0, num_passes: int = 1
) -> DataFrame:
    """Build one request row of packed n-grams per document block and shard in this pass.

    One row per block also carries the manifest (``roster``); the shard that gets it varies by block.
    """
    short_ids = models.short_ids
    layouts = models.layouts
    max_shards = max(
        (sum(layout.shards.values()) for layout in layouts.values()), default=0
    )
    block_bytes = min(
        max(max_shards * _BLOCK_BYTES_PER_SHARD, CHUNK_BYTES),
        get_block_bytes(docs.sparkSession),
    )

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, (lang, block) in enumerate(
            chunk_by_language(batches, block_bytes)
        ):
            layout = layouts[lang]
            partition_id = block["origin"][0].as_py()
            block_fields = {"lang": lang, "origin": partition_id, "block": block_id}
            ngrams, offsets = extract_ngrams(
                block["text"], short_ids[lang], layout.order
            )
            doc_indices = owners(offsets)
            pending_manifest = _build_manifest(block, offsets)
            for band in (Band.WHOLE, Band.LONGER, Band.PAIRS):
                assignment = layout.deal(band, ngrams, pass_index, num_passes)
                if num_shards := len(assignment.shards):
                    has_manifest = (
                        np.arange(num_shards) == (partition_id + block_id) % num_shards
                    )
                    yield _build_request_batch(
                        {**block_fields, "band": band.value},
                        assignment.shards,
                        roster=to_lists(
                            pending_manifest,
                            lengths_to_offsets(has_manifest * len(pending_manifest)),
                        ),
                        ngrams=assignment.packed(ngrams[-layout.highest(band) :]),
                        runs=_encode_doc_runs(
                            doc_indices[assignment.positions], assignment
                        ),
                    )
                    pending_manifest = pending_manifest[:0]

    # Sort so that a retried task produces the same block boundaries and block ids.
    hashed_docs = docs.withColumn("variant", xxhash64("text"))
    sorted_docs = hashed_docs.sortWithinPartitions("lang", "doc_id", "variant")
    with_partition_id = sorted_docs.withColumn("origin", spark_partition_id())
    return with_partition_id.mapInArrow(
        generate_requests, from_arrow_schema(_REQUEST_SCHEMA)
    )


def _build_request_batch(
    constants: dict[str, str | int], shards: np.ndarray, **columns: pa.Array
) -> pa.RecordBatch:
    """Build one request row per shard from the per-shard ``columns`` and the shared ``constants``."""
    constant_columns = {
        name: pa.repeat(value, len(shards)) for name, value in constants.items()
    }
    return pa.record_batch(
        {**constant_columns, "shard": shards, **columns}, _REQUEST_SCHEMA
    )


def _build_manifest(block: pa.RecordBatch, offsets: np.ndarray) -> pa.Array:
    """Return the id, variant and word count of each document in a block, given its n-gram offsets."""
    word_counts = pa.array(np.diff(offsets) - 1)
    return (
        block.select(["doc_id", "variant"])
        .append_column("n_words", word_counts)
        .to_struct_array()
    )


def _encode_doc_runs(doc_indices: np.ndarray, assignment: ShardAssignment) -> pa.Array:
    """Run-length encode the document indices of each shard's n-grams."""
    runs = find_run_offsets(doc_indices, owners(assignment.offsets))
    return pack_matrix(
        np.stack([doc_indices[runs[:-1]], np.diff(runs)]),
        np.searchsorted(runs, assignment.offsets),
    )


def _plan_hot_shard_replicas(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return the shards with too much load for one task and the number of ``replicas`` each needs."""
    sampled_bytes_per_task = (
        models.shard_words * _SCORED_BYTES_PER_SHARD_WORD * _LOAD_SAMPLE_FRACTION
    )
    num_replicas = ceil(F.sum(octet_length("ngrams")) / sampled_bytes_per_task).alias(
        "replicas"
    )
    requests = _build_requests(docs.sample(_LOAD_SAMPLE_FRACTION, seed=0), models)
    return requests.groupBy(SHARD_KEY).agg(num_replicas).where("replicas > 1")


def _compute_costs(
    docs: DataFrame,
    models: LanguageModels,
    replicas: DataFrame,
    pass_index: int,
    num_passes: int,
) -> DataFrame:
    """Compute each document's partial cost from the shards in this pass."""
    layouts = models.layouts
    smoothing = models.smoothing

    def score_group(shard_requests: pa.Table, shard_rows: pa.Table) -> pa.Table:
        if not len(shard_requests):
            return pa.table({})
        lang, band, _ = get_shard_key(shard_requests)
        shard = Shard(shard_rows, band, layouts[lang], smoothing[lang])
        chunks = (
            shard_requests[chunk_slice]
            for chunk_slice in chunk_slices(shard_requests["ngrams"])
        )
        return pa.concat_tables(
            _score_requests(chunk, shard, layouts[lang].highest(band))
            for chunk in chunks
        )

    def group_by_replica(df: DataFrame, replica: Column) -> GroupedData:
        with_replica_counts = df.join(replicas, SHARD_KEY, "left").fillna(
            1, ["replicas"]
        )
        return with_replica_counts.withColumn("replica", replica).groupBy(
            *SHARD_KEY, "replica"
        )

    assigned_replica = col("origin") % col("replicas")
    all_replicas = explode(sequence(lit(0), col("replicas") - 1))
    requests = group_by_replica(
        _build_requests(docs, models, pass_index, num_passes), assigned_replica
    )
    shards = group_by_replica(
        models.shards.where(col("shard") % num_passes == pass_index), all_replicas
    )
    responses = requests.cogroup(shards).applyInArrow(
        score_group, from_arrow_schema(_RESPONSE_SCHEMA)
    )
    costs = responses.groupBy("origin", "block").applyInArrow(
        _sum_block_costs, _COSTS_SCHEMA
    )
    return costs.withColumn("turn", lit(pass_index))


def _score_requests(requests: pa.Table, shard: Shard, order: int) -> pa.Table:
    """Return one response per request, holding the total cost of each of its document runs."""
    ngrams, _ = unpack_matrix(requests["ngrams"], order)
    (_, run_lengths), offsets = unpack_matrix(requests["runs"], 2)
    costs = np.rint(np.log2(shard.factors(ngrams)) * -_UNITS_PER_BIT).astype(np.int64)
    return _build_responses(
        requests, to_binary(row_sums(costs, lengths_to_offsets(run_lengths)), offsets)
    )


def _build_responses(requests: pa.Table, costs: pa.Array) -> pa.Table:
    return requests.select(list(_PASSTHROUGH_FIELDS)).append_column("costs", costs)


def _sum_block_costs(answers: pa.Table) -> pa.Table:
    """Sum the costs in one block's shard responses, returning a row per document in its manifest."""
    docs = pa.Table.from_struct_array(answers["roster"].combine_chunks().flatten())
    (doc_indices, _), _ = unpack_matrix(answers["runs"].drop_null(), 2)
    costs, _ = from_binary(answers["costs"].drop_null())
    totals = np.zeros(len(docs), np.int64)
    np.add.at(totals, doc_indices, costs.view(np.int64))
    lang = pa.repeat(answers["lang"][0], len(docs))
    return docs.append_column("lang", lang).append_column("cost", pa.array(totals))
