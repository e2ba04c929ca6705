"""Mix data sources to target weights using only built-in Spark functions.

Each source gets a word budget. It supplies as many full epochs as fit, and the remainder is a
weighted sample without replacement (Efraimidis and Spirakis, 2006): each document draws an
exponential key divided by its quality, and documents are selected in key order up to the budget.

Planning never sorts a whole source or shuffles text. Sizes are aggregated into narrow key buckets,
prefix sums locate the bucket where the budget runs out, and only that bucket is sorted. The plan
has one row per source, with its cutoff key.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from muster.llm.text import WORD_PATTERN
from muster.operators.ordering import max_group_rows, number_rows
from muster.store.scratch import materialize

# Adds ``weight`` to a DataFrame with one row per ``source`` and its ``source_size`` in words.
Weighting = Callable[[DataFrame], DataFrame]

_LEAST_QUALITY, _MOST_QUALITY = 1e-9, 1e9


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up sources in ``weights``, else uses ``default_weight``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        source = col("source")
        cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return sources.withColumn(
            "weight", coalesce(*cases, lit(float(default_weight)))
        )

    return add_weights


def cycling_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns weights round-robin in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, "place", [col("source").asc_nulls_last()])
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        weight = lit([float(value) for value in weights])[weight_index]
        return numbered.withColumn("weight", weight).drop("place")

    return add_weights


def prose_ratio(text: Column) -> Column:
    """Estimate quality as the fraction of characters that are not uppercase, digits or symbols."""
    non_prose_chars = length(regexp_replace(text, r"[\p{Ll}\s\p{Lo}\p{M}]+", ""))
    return 1 - try_divide(non_prose_chars, length(text))


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    quality: Column | None = None,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> "Mix":
    """Plan how many copies of each (``doc_id``, ``text``, ``source``) row the mix includes.

    The budget, ``total_share`` of all words, is split across sources by weight. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed until none
    exceeds its cap. Documents are never split, so a source misses its target by at most half a
    document. ``quality`` is the sampling weight for the final partial epoch, uniform by default.

    The result is deterministic for the same rows and seed, regardless of partitioning. A null source
    is treated like any other. Null text has no words, and a source with no words or weight supplies
    nothing. Null, NaN and non-positive qualities are sampled last. Rows with the same id, text and
    quality tie and are included or excluded together. Other columns are ignored.
    """
    key = _sampling_key(lit(1.0) if quality is None else quality, seed)
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count.alias("size"), key.alias("key"))
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weighted_sources = materialize(weighting(sources))
    budgets = _add_budgets(weighted_sources, total_share, max_epochs)
    plan = _join_on_source(budgets, _find_cutoff_keys(doc_sizes, budgets), "left")
    plan = plan.select("source", "source_size", "target", "epochs", "last_key")
    return Mix(docs, key, doc_sizes, materialize(plan))


class Mix:
    """A planned mix, available as a per-document report or as the sampled documents."""

    def __init__(
        self, docs: DataFrame, key: Column, doc_sizes: DataFrame, plan: DataFrame
    ):
        self._docs = docs
        self._key = key
        self._sized = doc_sizes
        self._plan = plan

    def account(self) -> DataFrame:
        """Report each row's ``size``, source size and target, ``copies`` and words ``taken``."""
        planned = self._with_copies(self._sized).withColumn(
            "taken", expr("copies * size")
        )
        return planned.select(
            "doc_id", "size", "source_size", "target", "taken", "copies", "source"
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, once per planned copy."""
        keyed = self._docs.select(
            struct("*").alias("row"), "source", self._key.alias("key")
        )
        repeats = explode(array_repeat(lit(0), "copies"))
        return self._with_copies(keyed).select("row", repeats).select("row.*")

    def _with_copies(self, keyed: DataFrame) -> DataFrame:
        extra_copy = when(col("key") <= col("last_key"), 1).otherwise(0)
        return _join_on_source(keyed, self._plan).withColumn(
            "copies", col("epochs") + extra_copy
        )


def _sampling_key(quality: Column, seed: int) -> Column:
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_LEAST_QUALITY))
    return -log((hash_bits + 0.5) / 2**52) / least(weight, lit(_MOST_QUALITY))


def _add_budgets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add each source's word ``target``, split into full ``epochs`` and a remainder (``rest``)."""
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    cap = size * max_epochs

    # Each iteration collects one row and redistributes the remaining budget to uncapped sources.
    allocation, n_capped = lit(0.0), -1
    while True:
        exceeds_cap = allocation > cap
        totals = sources.agg(
            count_if(exceeds_cap).alias("capped"),
            zeroifnull(F.sum(size)).alias("words"),
            zeroifnull(F.sum(when(exceeds_cap, cap))).alias("capped_words"),
            F.sum(when(~exceeds_cap, weight)).alias("free_weight"),
        ).first()
        if totals.capped <= n_capped or not totals.free_weight:
            break
        remaining_words = float(
            Fraction(str(total_share)) * totals.words - totals.capped_words
        )
        allocation = weight * remaining_words / totals.free_weight
        n_capped = totals.capped

    target = least(allocation, cap.cast("double"))
    epochs = zeroifnull(floor(try_divide(target, size))).cast("int")
    return sources.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    )


def _find_cutoff_keys(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's largest key for which over half the words fit in the partial epoch."""
    # The density of log(key) stays below 1/e for any quality distribution, so each bucket is
    # expected to stay under the group row limit, even in the largest source.
    resolution = ceil(col("documents") / max_group_rows(doc_sizes.sparkSession))
    partial_epochs = budgets.filter("rest > 0").select(
        "source", "rest", resolution.alias("resolution")
    )
    bucket = floor(log("key") * col("resolution"))
    bucketed = _join_on_source(doc_sizes, partial_epochs).withColumn("band", bucket)

    buckets = bucketed.groupBy("source", "rest", "band").agg(
        F.sum("size").alias("size"), F.max("key").alias("key")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("band")
    ) - col("size")
    buckets = materialize(
        buckets.withColumn("room", col("rest") - preceding_size).filter("room > 0")
    )

    cutoff_buckets = buckets.filter("size > room").select("source", "band", "room")
    cutoff_bucket_docs = _join_on_source(bucketed, cutoff_buckets, also="band")
    key_sizes = cutoff_bucket_docs.groupBy("source", "room", "key").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("source").orderBy("key"))
        - col("size") / 2
    )
    keys_in_budget = (
        key_sizes.withColumn("middle", midpoint)
        .filter("middle < room")
        .select("source", "key")
    )
    selected_keys = (
        buckets.filter("size <= room")
        .select("source", "key")
        .unionByName(keys_in_budget)
    )
    return selected_keys.groupBy("source").agg(F.max("key").alias("last_key"))


def _join_on_source(
    df: DataFrame, per_source: DataFrame, how: str = "inner", also: str | None = None
) -> DataFrame:
    """Perform a null-safe join on ``source`` and the optional extra join key ``also``.

    Spark knows the size of a materialized table, so it broadcasts a small one and otherwise splits
    the skewed partition of a hot source.
    """
    key_aliases = {key: f"other_{key}" for key in ("source", also) if key}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(per_source.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
