"""Exact Jaccard similarity self-join of documents on word n-grams, using prefix filtering.

1. A sharded count-min sketch estimates corpus-wide n-gram frequencies, which order each set rarest
   first. Most prefixes contain only n-grams that occur once, so those documents are pruned.
2. Identical sets are deduplicated, regardless of the number of copies.
3. The remaining sets are joined on their prefix n-grams. N-grams in the same longest prefix form a
   group, so a set is shuffled once per group rather than once per n-gram or candidate pair.
4. In a large group, the sets very close to a centre set form a ball. Jaccard distance is a metric,
   so pairs within a ball need no verification and many near-duplicates take only linear time.
5. A large group is split into chunks. Each pair of chunks that may contain a new link is a tile,
   processed by one task. A tile emits a spanning forest and link counts, never the pairs.
"""

from fractions import Fraction
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from muster.llm.arrays import (
    mix_hash,
    lengths_to_offsets,
    owners,
    concat_ranges,
    row_sums,
    find_run_offsets,
    to_binary,
    to_lists,
)
from muster.llm.count_min import CountMin, get_block_bytes, assign_blocks, row_hash
from muster.llm.prefix_join import (
    find_sets_near_centre,
    join_tile,
    min_required_overlap,
)
from muster.llm.text import hash_shingles, split_words
from muster.operators.components import connected_components
from muster.store.scratch import materialize

_SETS_SCHEMA = (
    "node bigint, doc_id bigint, row_hash bigint, size bigint, digest binary,"
    " prefix array<bigint>, lead bigint, tokens binary"
)

# A token packs an n-gram's frequency bucket (four per doubling of its count) above its hash bits.
_HASH_BITS = 57
_MAX_COUNT = 2**16 - 1

# When sizing chunks, each set counts as at least this many tokens, to bound the pairs per tile.
_MIN_TOKENS = 256
# Fewer sets than this are not worth splitting across tasks.
_MIN_SETS_PER_CHUNK = 64


def find_similar_groups(
    docs: DataFrame, ngram: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Reads ``doc_id`` and ``text`` and ignores other columns. Words are ASCII-lowercased, and a text
    with fewer than ``ngram`` words is a single n-gram. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in its connected component) and ``n_links``
    (the number of other rows it is directly linked to).

    Null texts and texts without words match nothing. Duplicate rows count as copies of each other.
    Null ids are preserved but never label a component that has a non-null id. Empty input returns
    no rows.
    """
    return _assign_groups(docs, ngram, threshold, count_links=True).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.8,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Keep one row per ``find_similar_groups`` component, with its columns unchanged.

    Keeps the row with the smallest id, or one of them if there are several. The keys of the other
    rows are broadcast if there are at most ``max_broadcast_rows``, and shuffled otherwise.
    """
    grouped = _assign_groups(docs, ngram, threshold, count_links=False).filter(
        isnotnull("first")
    )
    is_canonical = expr("doc_id <=> first.doc_id AND row_hash = first.row_hash").alias(
        "stays"
    )
    key_counts = grouped.groupBy(
        struct("doc_id", "row_hash").alias("key"), is_canonical
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").drop("count")
    )
    n_keys, n_repeated_canonical = duplicate_keys.agg(
        count("*"), count_if("stays")
    ).first()

    key = struct(
        col("doc_id").cast("long").alias("doc_id"), row_hash().alias("row_hash")
    )
    keyed = docs.select(struct("*").alias("row"), key.alias("key"))
    if n_keys <= max_broadcast_rows:
        duplicate_keys = broadcast(duplicate_keys)
    flagged = keyed.join(duplicate_keys, "key", "left")
    deduplicated = flagged.filter(col("stays").isNull())
    if n_repeated_canonical:
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _assign_groups(
    docs: DataFrame, ngram: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return each row's set ``size`` and, for candidates, link count and canonical ``first`` row.

    Without ``count_links``, the ball radius doubles because each set need only match the centre.
    """
    if ngram < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n-grams need a word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    sets = materialize(_build_ordered_sets(docs, ngram, exact_threshold))

    first_row = F.min(
        struct(col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash")
    )
    non_empty_sets = sets.filter(col("size") > 0)
    distinct_sets = non_empty_sets.groupBy("digest").agg(
        F.min("node").alias("node"),
        count("*").alias("copies"),
        first_row.alias("first"),
        F.max(size("prefix")).alias("prefix"),
    )
    distinct_sets = materialize(
        distinct_sets.filter("copies > 1 OR prefix > 0").drop("prefix")
    )
    forest = materialize(
        _link_similar_sets(
            sets,
            distinct_sets,
            exact_threshold,
            (1 + exact_threshold) / 2 if count_links else exact_threshold,
        )
    )

    edges = forest.filter("node != root").select(
        col("root").alias("a"), col("node").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("id", "node")
    degrees = forest.groupBy("node").agg(F.sum("links").alias("links"))
    members = materialize(
        distinct_sets.join(components, "node", "left")
        .join(degrees, "node", "left")
        .select(
            "digest",
            "first",
            coalesce("component", "node").alias("component"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        )
    )
    canonical_rows = materialize(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    labels = materialize(
        members.drop("first").join(canonical_rows, "component").drop("component")
    )
    grouped = sets.select("doc_id", "row_hash", "size", "digest").join(
        labels, "digest", "left"
    )
    return grouped if count_links else grouped.drop("n_links")


def _build_ordered_sets(docs: DataFrame, ngram: int, threshold: Fraction) -> DataFrame:
    blocks, text_bytes = assign_blocks(docs)
    sketch = CountMin.sized_for(
        docs.sparkSession, text_bytes, depth=1, ceiling=_MAX_COUNT
    )

    def build_block_sets(block: pa.Table, totals: pa.Table) -> pa.Table:
        hashes, offsets = _hash_distinct_ngrams(block, ngram)
        return _build_set_rows(
            block, hashes, offsets, sketch.estimate(hashes, totals), threshold
        )

    totals = sketch.totals(blocks, lambda block: _hash_distinct_ngrams(block, ngram)[0])
    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(build_block_sets, _SETS_SCHEMA)
    )


def _hash_distinct_ngrams(block: pa.Table, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_shingles(split_words(pc.ascii_lower(block["text"])), ngram)
    row_ids = owners(offsets)
    sort_order = np.argsort(hashes + mix_hash(np.arange(len(block)))[row_ids])
    is_distinct = np.zeros(len(hashes), bool)
    is_distinct[
        sort_order[find_run_offsets(hashes[sort_order], row_ids[sort_order])[:-1]]
    ] = True
    return hashes[is_distinct], lengths_to_offsets(row_sums(is_distinct, offsets))


def _build_set_rows(
    block: pa.Table,
    hashes: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    """Build one row per document. Only candidate sets include their tokens, once per block."""
    sizes, is_shared = np.diff(offsets), counts > 1
    digests = np.column_stack(
        [row_sums(mix_hash(hashes, seed), offsets) for seed in range(2)]
    )
    first_in_block = np.zeros(len(block), bool)
    first_in_block[np.unique(digests, axis=0, return_index=True)[1]] = True

    # N-grams that occur once sort first and cannot match, so they only consume prefix positions.
    shared_sizes = row_sums(is_shared, offsets)
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = (
        np.clip(shared_sizes - min_overlaps + 1, 0, shared_sizes) * first_in_block
    )
    # The smaller set of a similar pair shares a token with the other in this leading sub-prefix.
    lead_lengths = shared_sizes - min_required_overlap(sizes, sizes, threshold) + 1

    token_indices = np.flatnonzero(is_shared & np.repeat(prefix_lengths > 0, sizes))
    frequency_buckets = np.searchsorted(
        2 ** (np.arange(1, 64) / 4), counts[token_indices]
    )
    tokens = frequency_buckets << _HASH_BITS | (
        hashes[token_indices] >> (64 - _HASH_BITS)
    ).view(np.int64)
    token_offsets = lengths_to_offsets(shared_sizes * (prefix_lengths > 0))
    tokens = tokens[np.lexsort((tokens, owners(token_offsets)))]
    return pa.table(
        {
            "node": block["block"].to_numpy() << 32 | np.arange(len(block)),
            "doc_id": block["doc_id"],
            "row_hash": block["row_hash"],
            "size": sizes,
            "digest": to_binary(digests.ravel(), 2 * np.arange(len(block) + 1)),
            "prefix": to_lists(
                tokens[concat_ranges(token_offsets[:-1], prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            ),
            "lead": lead_lengths,
            "tokens": to_binary(tokens, token_offsets),
        }
    )


def _link_similar_sets(
    sets: DataFrame,
    distinct_sets: DataFrame,
    threshold: Fraction,
    ball_threshold: Fraction,
) -> DataFrame:
    """Return rows of a ``node``, a ``root`` it is connected to, and a partial ``links`` count."""
    candidates = sets.filter(size("prefix") > 0)
    routes = materialize(_route_candidates(candidates, distinct_sets))
    tokens = candidates.select("node", "tokens")
    groups = routes.groupBy("group").agg(
        _chunks(sets.sparkSession), count("*").alias("sets")
    )
    large_groups = materialize(groups.filter("chunks > 1"))
    balls = materialize(
        _assign_balls(routes.join(large_groups, "group"), tokens, ball_threshold)
    )

    ball_sizes = materialize(balls.groupBy("ball").agg(F.sum("copies").alias("total")))
    ball_links = balls.join(ball_sizes, "ball").selectExpr(
        "node", "ball", "total - copies"
    )
    tiles = _tiles(
        routes.join(balls.drop("copies"), "node", "left"), tokens, large_groups
    )
    tile_links = tiles.groupBy("group", "low", "high").applyInArrow(
        lambda tile: join_tile(tile, threshold),
        "node bigint, root bigint, links bigint",
    )
    return tile_links.union(ball_links)


def _route_candidates(candidates: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return one row per distinct set and token group, with its shared join keys in ``joins``."""
    prefix_length = least(size("prefix"), lit(2**15 - 1)).cast("long")
    label = shiftleft(prefix_length, 48) + shiftrightunsigned(xxhash64("node"), 16)
    labelled = candidates.select("node", "size", "prefix", "lead", label.alias("label"))
    deduplicated = labelled.join(distinct_sets.select("node", "copies"), "node")
    postings = deduplicated.select("*", posexplode("prefix").alias("place", "token"))

    has_lead_token = bool_or(col("place") < col("lead")).alias("leads")
    token_stats = postings.groupBy("token").agg(
        F.max("label").alias("group"), count("*").alias("sets"), has_lead_token
    )
    token_groups = materialize(
        token_stats.filter("sets > 1 AND leads").select("token", "group")
    )
    is_centre = (col("label") == col("group")).alias("is_centre")
    grouped = postings.join(token_groups, "token").groupBy(
        "node", "size", "copies", "group", is_centre
    )
    return grouped.agg(collect_list("token").alias("joins"), has_lead_token)


def _assign_balls(
    routes: DataFrame, tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign each ``node`` near a group's centre to a ``ball``, preferring the largest group."""
    all_chunks = sequence(lit(0), col("chunks") - 1)
    hashed_chunk = array(pmod(xxhash64("node"), "chunks"))
    chunk = explode(when(col("is_centre"), all_chunks).otherwise(hashed_chunk))
    chunked = routes.drop("joins").join(tokens, "node").withColumn("chunk", chunk)

    def find_ball_members(chunk_rows: pa.Table) -> pa.Table:
        return find_sets_near_centre(chunk_rows, threshold).select(
            ["node", "copies", "sets", "ball"]
        )

    schema = "node bigint, copies bigint, sets bigint, ball bigint"
    ball_members = chunked.groupBy("group", "chunk").applyInArrow(
        find_ball_members, schema
    )
    largest_group_ball = F.max(struct("sets", "ball"))["ball"]
    return ball_members.groupBy("node", "copies").agg(largest_group_ball.alias("ball"))


def _tiles(routes: DataFrame, tokens: DataFrame, large: DataFrame) -> DataFrame:
    """Replicate each set to every tile (``low``, ``high``) that includes its group's ``chunk``.

    Sets in the same ball need no comparison, nor do sets that join only on tokens past their
    ``lead`` sub-prefix, such as pages built from one template. Each such cluster is a ``circle``.
    The chunks of the largest cluster are numbered last and are never paired with each other.
    """
    routes = routes.withColumn("circle", coalesce("ball", when(~col("leads"), -1)))
    large_routes = routes.join(large.select("group"), "group")
    cluster_sizes = (
        large_routes.dropna(subset="circle").groupBy("group", "circle").count()
    )
    largest_cluster = F.max(struct("count", "circle"))["circle"]
    largest_clusters = cluster_sizes.groupBy("group").agg(
        largest_cluster.alias("fullest")
    )
    in_largest = coalesce(col("circle") == col("fullest"), lit(False))
    flagged = large_routes.join(
        materialize(largest_clusters), "group", "left"
    ).withColumn("inside", in_largest)
    chunk_counts = flagged.groupBy("group", "fullest", "inside").agg(
        _chunks(routes.sparkSession)
    )
    chunk_plan = chunk_counts.groupBy("group", "fullest").agg(
        F.sum("chunks").alias("chunks"),
        expr("sum(if(inside, 0, chunks))").alias("outer"),
    )

    planned = routes.join(materialize(chunk_plan), "group", "left").fillna(
        1, ["chunks", "outer"]
    )
    n_chunks = col("chunks")
    n_outer = col("outer")
    node_hash = xxhash64("node")
    chunk = when(in_largest, n_outer + pmod(node_hash, n_chunks - n_outer)).otherwise(
        pmod(node_hash, n_outer)
    )
    paired_chunks = sequence(lit(0), when(in_largest, n_outer).otherwise(n_chunks) - 1)
    chunked = (
        planned.filter(n_outer > 0).join(tokens, "node").withColumn("chunk", chunk)
    )
    return chunked.withColumn("other", explode(paired_chunks)).select(
        *("group", "node", "copies", "size", "tokens", "joins", "chunk"),
        coalesce("ball", -1 - col("node")).alias("ball"),
        least("chunk", "other").alias("low"),
        greatest("chunk", "other").alias("high"),
    )


def _chunks(spark: SparkSession) -> Column:
    """Return the number of ``chunks`` needed for each tile to fit a task and to use all tasks."""
    n_sets = count("*")
    tokens_per_chunk = max(get_block_bytes(spark) // 16, _MIN_TOKENS)
    chunks_for_memory = ceil(
        F.sum(greatest("size", lit(_MIN_TOKENS))) / tokens_per_chunk
    )
    chunks_for_all_tasks = (
        isqrt(2 * int(spark.conf.get("spark.sql.shuffle.partitions"))) + 1
    )
    chunks_for_parallelism = least(
        ceil(n_sets / _MIN_SETS_PER_CHUNK), lit(chunks_for_all_tasks)
    )
    return least(greatest(chunks_for_memory, chunks_for_parallelism), n_sets).alias(
        "chunks"
    )
