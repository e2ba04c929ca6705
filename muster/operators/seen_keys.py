"""Exact tracking of previously seen integer keys, using bitmaps with one bit per key.

A key set is a table with columns ``word`` and ``bits``: key k is bit k mod 64 of word k div 64.
Bitmaps are built by aggregation, so duplicate keys collapse before the shuffle. The union of two
sets is simply the union of their rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    lit,
    shiftright,
    zeroifnull,
)

from muster.store.scratch import materialize


def build_key_bitmaps(df: DataFrame, key: str) -> DataFrame:
    """Build a bitmap of ``key`` values for each distinct combination of the other columns."""
    group_cols = [name for name in df.columns if name != key]
    by_word = df.groupBy(*group_cols, shiftright(key, 6).alias("word"))
    return by_word.agg(bit_or(_bit_mask(key)).alias("bits"))


def subtract_seen_keys(bitmaps_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Remove the keys in ``seen_df`` from the bitmaps."""
    unseen_bits = col("bits").bitwiseAND(bitwise_not(zeroifnull("known")))
    unseen_df = bitmaps_df.join(
        _seen_bitmaps(seen_df, bitmaps_df), "word", "left"
    ).withColumn("bits", unseen_bits)
    return unseen_df.filter(col("bits") != 0).select(bitmaps_df.columns)


def with_seen_flag(df: DataFrame, key: str, seen_df: DataFrame) -> DataFrame:
    """Add a ``seen`` column that is true if the row's ``key`` is set in the ``seen_df`` bitmaps."""
    indexed_df = df.withColumn("word", shiftright(key, 6))
    joined_df = indexed_df.join(
        materialize(_seen_bitmaps(seen_df, indexed_df)), "word", "left"
    )
    is_seen = zeroifnull("known").bitwiseAND(_bit_mask(key)) != 0
    return joined_df.select(*df.columns, is_seen.alias("seen"))


def bitmap_cardinality() -> Column:
    """Return the number of keys in one bitmap row."""
    return bit_count("bits").cast("bigint")


def _bit_mask(key: str) -> Column:
    bit_index = col(key).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def _seen_bitmaps(seen_df: DataFrame, df: DataFrame) -> DataFrame:
    # Keys mostly increase, so this lower bound lets the scan skip nearly all previously seen keys.
    recent_df = seen_df.filter(col("word") >= df.agg(F.min("word")).scalar())
    return recent_df.groupBy("word").agg(bit_or("bits").alias("known"))
