"""Deduplication and upsert operators for keyed tables."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, plus any per-key ``aggregates``.

    Implemented as an aggregation, so each task reduces a hot key to one row before the shuffle.
    """
    return _keep_one_per_key(
        df, keys, lambda values: max_by(values, order_by), aggregates
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the smallest ``order_by`` per key."""
    return _keep_one_per_key(df, keys, lambda values: min_by(values, order_by), {})


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    select_row: Callable[[Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    agg_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    deduped_df = df.groupBy(*keys).agg(select_row(values).alias("_kept"), *agg_cols)
    return deduped_df.select(*keys, "_kept.*", *aggregates).select(
        *df.columns, *aggregates
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace matching target rows and insert the rest. ``updates_df`` must be unique by key."""
    unchanged_df = target_df.join(updates_df.select(*keys), list(keys), "left_anti")
    return unchanged_df.unionByName(updates_df.select(target_df.columns))


def upsert_last(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str], *order_by: str
) -> DataFrame:
    """Like ``upsert``, but allow several rows per key and keep the last by ``order_by``.

    Needs only one shuffle, but of the whole target, so it suits targets no larger than the updates.
    """
    combined_df = union_by_name([target_df, updates_df]).withColumn(
        "_order", struct(*order_by)
    )
    return keep_last(combined_df, keys, "_order").select(target_df.columns)


def attach_stored_row(
    df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``stored``: the matching target row as a struct, or null if there is no match."""
    return df.join(
        target_df.select(*keys, struct("*").alias("stored")), list(keys), "left"
    )


def equals_stored(columns: Sequence[str]) -> Column:
    """Check, null-safely, whether a row from ``attach_stored_row`` equals its stored values."""
    stored = struct(*[col("stored")[name].alias(name) for name in columns])
    return col("stored").isNotNull() & (struct(*columns) == stored)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
