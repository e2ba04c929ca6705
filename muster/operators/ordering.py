"""Row numbering, lag/lead and running aggregates over groups too large for one task.

A standard window sends each group to a single task. These operators range-partition a large group
into consecutive slices instead. Each slice is processed independently, and a one-row summary per
slice carries the result across slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from muster.store.scratch import materialize

MAX_GROUP_ROWS_CONF = "spark.muster.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Expected number of rows that a group at the size limit contributes to the hot key sample.
_SAMPLE_SIZE_AT_LIMIT = 200

_SLICE = "_slice"
_PLACE = "_place"
_CARRY = "_carry"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS)))


def number_rows(
    rows: DataFrame, name: str, order: Sequence[str | Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name`` with the 1-based row number per key, or globally if there are no keys.

    ``order`` must have no ties, and the keys must not be null.
    """
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    return number_presorted_rows(
        sorted_df.withColumn(_SLICE, spark_partition_id()), name, _SLICE, keys
    )


def number_presorted_rows(
    rows: DataFrame, name: str, slice_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add row numbers to already sorted rows without shuffling them.

    ``slice_column`` identifies and orders runs of consecutive rows, each within one partition. It
    is replaced by the row number in the output.
    """
    group_cols = list(keys) or ["_all"]
    helper_cols = {_PLACE: monotonically_increasing_id(), "_all": lit(True)}
    indexed_df = materialize(
        rows.withColumns(helper_cols).withColumnRenamed(slice_column, _SLICE)
    )
    slice_stats_df = indexed_df.groupBy(*group_cols, _SLICE).agg(
        count("*").alias("rows"), F.max(_PLACE).alias("last_place")
    )
    # This window is cheap even without keys, as it only processes one row per slice.
    running_count = F.sum("rows").over(Window.partitionBy(*group_cols).orderBy(_SLICE))
    offsets_df = slice_stats_df.select(
        *group_cols, _SLICE, (running_count - col("last_place")).alias(_CARRY)
    )
    # Without keys there is only one offset per slice, so broadcast them. With keys, let Spark
    # choose the join strategy from their materialized size.
    offsets_df = materialize(offsets_df) if keys else broadcast(offsets_df)
    joined_df = indexed_df.join(offsets_df, [*group_cols, _SLICE])
    row_number = (col(_PLACE) + col(_CARRY)).alias(name)
    return joined_df.select(*rows.drop(slice_column).columns, row_number)


def page_number(row_number: Column, page_size: int) -> Column:
    """Return the 1-based page that contains ``row_number``, given ``page_size`` rows per page."""
    return call_function("div", row_number - 1, lit(page_size)) + 1


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Return the keys whose row count nears or exceeds ``max_group_rows``, or None if none do.

    Counts are estimated from a sample. This only affects how rows are partitioned, not the results.
    """
    max_rows = max_group_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLE_SIZE_AT_LIMIT / max_rows)
    counts_df = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_keys_df = materialize(
        counts_df.filter(col("count") > max_rows * fraction / 2).select(key)
    )
    return None if hot_keys_df.isEmpty() else hot_keys_df


@dataclass(frozen=True)
class SkewAwareWindow:
    """Window functions partitioned by ``key`` and sorted by ``order``, with ``hot`` keys sliced.

    ``order`` must have no ties, and nulls sort first. Call ``arrange`` once, then add any number
    of columns; they share a single shuffle.
    """

    key: str
    order: str
    hot: DataFrame | None

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows of hot keys and add a slice id. Other rows are not shuffled."""
        null_slice = lit(None).cast("int")
        if self.hot is None:
            return rows.withColumn(_SLICE, null_slice)
        hot_df = rows.join(self.hot, self.key, "left_semi").repartitionByRange(
            self.key, self.order
        )
        sliced_df = materialize(hot_df.withColumn(_SLICE, spark_partition_id()))
        non_hot_df = rows.join(self.hot, self.key, "left_anti").withColumn(
            _SLICE, null_slice
        )
        return non_hot_df.unionByName(sliced_df)

    def previous(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column ``name`` with the last non-null ``value`` in the group's preceding rows."""
        in_slice = last(value, ignorenulls=True).over(_preceding_rows(self._in_slice))
        slice_last = max_by(value, when(value.isNotNull(), struct(self.order)))
        carry = last(_CARRY, ignorenulls=True).over(
            _preceding_rows(self._across_slices)
        )
        return self._add(
            rows, name, in_slice, slice_last, carry, coalesce(name, _CARRY)
        )

    def following(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column ``name`` with the next row's ``value``.

        ``value`` may be null only in the first row of a group.
        """
        in_slice = lead(value).over(self._in_slice)
        slice_first = min_by(value, struct(self.order))
        carry = lead(_CARRY).over(self._across_slices)
        return self._add(
            rows, name, in_slice, slice_first, carry, coalesce(name, _CARRY)
        )

    def sum_before(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column ``name`` with the sum of ``value`` over the group's preceding rows, or 0."""
        in_slice = zeroifnull(F.sum(value).over(_preceding_rows(self._in_slice)))
        carry = F.sum(_CARRY).over(_preceding_rows(self._across_slices))
        return self._add(
            rows, name, in_slice, F.sum(value), carry, col(name) + zeroifnull(_CARRY)
        )

    def greatest_before(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column ``name`` with the maximum ``value`` over the group's preceding rows."""
        in_slice = F.max(value).over(_preceding_rows(self._in_slice))
        carry = F.max(_CARRY).over(_preceding_rows(self._across_slices))
        return self._add(
            rows, name, in_slice, F.max(value), carry, greatest(name, _CARRY)
        )

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(self.key, _SLICE).orderBy(self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(_SLICE)

    def _add(
        self,
        rows: DataFrame,
        name: str,
        in_slice: Column,
        slice_agg: Column,
        carry: Column,
        combined: Column,
    ) -> DataFrame:
        """Compute ``in_slice`` and combine it with the carry from the other slices' aggregates."""
        result_df = rows.withColumn(name, in_slice)
        if self.hot is None:
            return result_df
        by_slice = rows.filter(col(_SLICE).isNotNull()).groupBy(self.key, _SLICE)
        carry_df = materialize(
            by_slice.agg(slice_agg.alias(_CARRY)).withColumn(_CARRY, carry)
        )
        joined_df = result_df.join(carry_df, [self.key, _SLICE], "left")
        return joined_df.withColumn(name, combined).drop(_CARRY)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
