"""Find pairs of rows whose texts are within edit distance 1, without comparing all pairs.

Two texts differ by one substitution if deleting the same position from both makes them equal, and
by one insertion if deleting a character from the longer gives the shorter. Single-character
deletions therefore serve as join keys. Only near-identical texts match in that join, so the cost
scales with the input and output size instead of quadratically with block size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    substr,
    transform,
    when,
    xxhash64,
)

from muster.store.scratch import materialize

# Rows with identical text are salted into tiles of about this size to spread the join across tasks.
TILE_ROWS = 256

# Texts are hashed in segments of this length, so each deletion only rehashes one segment.
_PIECE_LENGTH = 256

_SIDES = ("left", "right")


def find_pairs_within_one_edit(df: DataFrame) -> DataFrame:
    """Find pairs of rows in the same ``block`` whose ``text`` is within edit distance 1.

    Returns ``id_a`` < ``id_b`` and ``distance``. ``id`` must be unique, and empty texts never
    match. Make ``block`` a struct for null-safe comparison of its values.
    """
    block_sizes_df = df.groupBy("block").count()
    multi_row_blocks_df = materialize(
        block_sizes_df.filter(col("count") > 1).select("block")
    )
    eligible_df = materialize(
        df.join(multi_row_blocks_df, "block", "left_semi")
    ).filter(col("text") != "")
    distinct_texts_df = materialize(
        eligible_df.groupBy("block", "text").agg(
            F.min("id").alias("spelling"), count("*").alias("copies")
        )
    )
    exact_matches_df = distinct_texts_df.filter(col("copies") > 1).select(
        col("spelling").alias("left"),
        col("spelling").alias("right"),
        lit(0).alias("distance"),
    )
    matches_df = materialize(
        exact_matches_df.unionByName(_match_similar_strings(distinct_texts_df))
    )
    matched_ids_df = matches_df.select(explode(array(*_SIDES)).alias("spelling"))
    matched_texts_df = materialize(
        distinct_texts_df.join(matched_ids_df, "spelling", "left_semi")
    )
    return _expand_to_id_pairs(
        matches_df,
        matched_texts_df,
        eligible_df.join(matched_texts_df, ["block", "text"]),
    )


def _hash_segment(piece: Column, number: Column) -> Column:
    return when(piece != "", xxhash64(piece, number)).otherwise(0)


def _xor_hashes(hashes: Column) -> Column:
    return aggregate(hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x))


def _generate_deletions(texts_df: DataFrame) -> DataFrame:
    """Generate one row per single-character deletion from the segments in ``pieces``.

    ``place`` is the deleted position, ``rest`` is the hash of the remaining text, and ``ends_run``
    marks the last character in a run of identical characters.

    A text's hash is the XOR of its segment ``hashes``. Regardless of its position in a segment, a
    deletion leaves earlier segments unchanged and shifts later ones by one character.
    """
    pieces, number, extended, pos = (
        col(name) for name in ("pieces", "number", "wide", "at")
    )

    def append_next_char(piece: Column, index: Column) -> Column:
        return concat_ws("", piece, left(get(pieces, index + 1), lit(1)))

    def hash_shifted_segment(piece: Column, index: Column) -> Column:
        return _hash_segment(substr(append_next_char(piece, index), lit(2)), index)

    segments_df = texts_df.withColumn(
        "shifted", transform(pieces, hash_shifted_segment)
    ).select(
        "*",
        posexplode_outer(transform(pieces, append_next_char)).alias("number", "wide"),
    )
    other_hashes = concat(
        F.slice("hashes", 1, number), F.slice("shifted", number + 2, size(pieces))
    )
    positions = sequence(lit(1), least(length(extended), lit(_PIECE_LENGTH)))
    deletions_df = segments_df.withColumn(
        "around", _xor_hashes(other_hashes)
    ).withColumn("at", explode(positions))
    segment_hash = _hash_segment(overlay(extended, lit(""), pos, 1), number)
    return deletions_df.select(
        "spelling",
        "block",
        (number * _PIECE_LENGTH + pos).alias("place"),
        segment_hash.bitwiseXOR(col("around")).alias("rest"),
        (substr(extended, pos, lit(1)) != substr(extended, pos + 1, lit(1))).alias(
            "ends_run"
        ),
    )


def _build_join_keys(texts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the ``left`` and ``right`` join inputs. Texts one edit apart share a ``rest`` key."""
    segments = regexp_extract_all("text", lit(f"(?s).{{1,{_PIECE_LENGTH}}}"), 0)
    segmented_df = texts_df.withColumn("pieces", segments)
    hashed_df = segmented_df.withColumn("hashes", transform("pieces", _hash_segment))
    deletions_df = _generate_deletions(hashed_df)
    substitution_keys_df = deletions_df.select(
        "spelling", xxhash64("block", "place", "rest")
    )
    # Deletions within a run of identical characters give the same text, so keep only the last.
    deletion_keys_df = deletions_df.filter("ends_run").select(
        "spelling", xxhash64("block", "rest")
    )
    full_text_keys_df = hashed_df.select(
        "spelling", xxhash64("block", _xor_hashes(col("hashes")))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could pick a broadcast.
    left_df = (
        substitution_keys_df.union(deletion_keys_df).toDF("left", "rest").hint("merge")
    )
    return left_df, substitution_keys_df.union(full_text_keys_df).toDF(
        "right", "rest"
    ).hint("merge")


def _match_similar_strings(texts_df: DataFrame) -> DataFrame:
    """Return pairs ``left`` < ``right`` of distinct texts with an edit ``distance`` of 1."""
    left_df, right_df = _build_join_keys(texts_df)
    joined_df = left_df.join(right_df, "rest").filter(col("left") != col("right"))
    candidates_df = (
        joined_df.select(least(*_SIDES), greatest(*_SIDES)).toDF(*_SIDES).distinct()
    )
    lookup_df = texts_df.select("spelling", "block", "text")
    for side in _SIDES:
        candidates_df = candidates_df.join(
            lookup_df.toDF(side, f"{side}_block", f"{side}_text"), side
        )
    return (
        candidates_df.filter(col("left_block") == col("right_block"))
        .select(
            "left", "right", levenshtein("left_text", "right_text", 1).alias("distance")
        )
        .filter(col("distance") == 1)
    )


def _expand_to_id_pairs(
    matches_df: DataFrame, texts_df: DataFrame, rows_df: DataFrame
) -> DataFrame:
    """Expand text matches into id pairs, salting the join to spread heavily duplicated texts."""
    n_tiles = ceil(col("copies") / TILE_ROWS)
    salted_df = rows_df.select("spelling", pmod(xxhash64("id"), n_tiles), "id")
    pairs_df = matches_df
    for side in _SIDES:
        tile_counts_df = pairs_df.join(
            texts_df.select("spelling", n_tiles).toDF(side, "tiles"), side
        )
        tile_id = explode(sequence(lit(0), col("tiles") - 1))
        pairs_df = tile_counts_df.withColumn(f"{side}_tile", tile_id).drop("tiles")
    # A tile pair is a small row with a large fan-out, so size-based partitioning gives too few tasks.
    n_partitions = pairs_df.sparkSession.sparkContext.defaultParallelism
    for side in _SIDES:
        keys = [side, f"{side}_tile"]
        ids_df = (
            salted_df.toDF(*keys, f"{side}_id")
            .repartition(n_partitions, *keys)
            .hint("merge")
        )
        pairs_df = pairs_df.repartition(n_partitions, *keys).join(ids_df, keys)
    left_id = col("left_id")
    right_id = col("right_id")
    return pairs_df.filter((col("distance") == 1) | (left_id < right_id)).select(
        least(left_id, right_id).alias("id_a"),
        greatest(left_id, right_id).alias("id_b"),
        "distance",
    )
