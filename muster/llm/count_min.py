"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

A fixed-size sketch saturates and inflates every estimate, while a large enough one does not fit on
a single machine. Documents are therefore hash-partitioned into blocks, and counters are split into
shards. Each block sketches its own keys and sends its non-zero counters to their shards. Each shard
sums them and returns totals for only the counters that a block sent. Nothing is broadcast or
collected, and a hot key found in a third of all documents costs one counter per block and sketch row.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from muster.llm.arrays import (
    from_varints,
    mix_hash,
    lengths_to_offsets,
    find_run_offsets,
    to_varints,
)
from muster.llm.text import sanitize_text

BLOCK_BYTES_CONF = "spark.muster.blockBytes"
DEFAULT_BLOCK_BYTES = 4 * 2**20

_SHARD_CELLS_PER_BLOCK_BYTE = 2


def get_block_bytes(spark: SparkSession) -> int:
    """Return the bytes of text a task processes at a time. It needs about 40x that in memory."""
    return int(spark.conf.get(BLOCK_BYTES_CONF, str(DEFAULT_BLOCK_BYTES)))


def row_hash() -> Column:
    """Return a hash of each row's ``doc_id`` and ``text``."""
    return xxhash64(col("doc_id").cast("long"), sanitize_text("text"))


def assign_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return ``doc_id``, ``text``, ``row_hash`` and ``block`` per row, and the total text bytes.

    Blocks are assigned by content hash, so a retried task sees the same rows. The hash includes
    ``doc_id``, which spreads duplicate texts across blocks.
    """
    spark = docs.sparkSession
    text_df = docs.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    total_bytes = text_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_blocks = max(
        ceil(total_bytes / get_block_bytes(spark)),
        spark.sparkContext.defaultParallelism,
    )
    hashed_df = text_df.withColumn("row_hash", row_hash())
    return hashed_df.withColumn("block", pmod("row_hash", lit(num_blocks))), total_bytes


@dataclass(frozen=True)
class CountMin:
    """A ``depth`` x ``width`` sketch in equal-size shards. Counters saturate at ``ceiling``."""

    depth: int
    width: int
    ceiling: int
    shard_cells: int

    @classmethod
    def sized_for(
        cls, spark: SparkSession, text_bytes: int, depth: int, ceiling: int
    ) -> "CountMin":
        """Create a sketch with one counter per byte of text in each row, or about six per word."""
        cells_per_core = ceil(
            depth * text_bytes / spark.sparkContext.defaultParallelism
        )
        shard_cells = min(
            cells_per_core, _SHARD_CELLS_PER_BLOCK_BYTE * get_block_bytes(spark)
        )
        return cls(depth, text_bytes, ceiling, shard_cells)

    @property
    def shards(self) -> int:
        """The number of shards."""
        return ceil(self.depth * self.width / self.shard_cells)

    def totals(
        self, blocks: DataFrame, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Sketch each block's keys and merge by shard. Pass a block's totals to ``estimate``."""

        def sketch_block(block: pa.Table) -> pa.Table:
            return self._sparse_sketch(block["block"][0], extract_keys(block))

        def merge_shard(shard: pa.Table) -> pa.Table:
            return self._merge(shard)

        key_schema = "block bigint, shard bigint"
        partial_sketches = blocks.groupBy("block").applyInArrow(
            sketch_block, f"{key_schema}, gaps binary, counts binary"
        )
        return partial_sketches.groupBy("shard").applyInArrow(
            merge_shard, f"{key_schema}, counts binary"
        )

    def estimate(self, keys: np.ndarray, totals: pa.Table) -> np.ndarray:
        """Estimate the corpus-wide frequency of each key in a block.

        Estimates are capped at ``ceiling`` but otherwise never undercount. ``keys`` must be the
        keys that the block was sketched with, in any order.
        """
        _, counter_indices = np.unique(self._cells(keys), return_inverse=True)
        counts, _ = from_varints(totals.sort_by("shard")["counts"])
        return counts[counter_indices].reshape(self.depth, len(keys)).min(axis=0)

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        row_cells = [
            mix_hash(keys, row) % self.width + row * self.width
            for row in range(self.depth)
        ]
        return np.concatenate(row_cells).view(np.int64)

    def _sparse_sketch(self, block: pa.Scalar, keys: np.ndarray) -> pa.Table:
        """Return one row per shard with its non-zero counters and their delta-encoded indices."""
        cells, counts = np.unique(self._cells(keys), return_counts=True)
        shards = cells // self.shard_cells
        offsets = find_run_offsets(shards)
        shard_starts = offsets[:-1]
        deltas = np.diff(cells, prepend=0)
        deltas[shard_starts] = cells[shard_starts] % self.shard_cells
        return pa.table(
            {
                "block": pa.repeat(block, len(shard_starts)),
                "shard": shards[shard_starts],
                "gaps": to_varints(deltas, offsets),
                "counts": to_varints(np.minimum(counts, self.ceiling), offsets),
            }
        )

    def _merge(self, shard: pa.Table) -> pa.Table:
        deltas, offsets = from_varints(shard["gaps"])
        prefix_sums = lengths_to_offsets(deltas)
        cells = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
        counters = np.zeros(
            self.shard_cells, np.min_scalar_type(self.ceiling * len(shard))
        )
        np.add.at(
            counters, cells, from_varints(shard["counts"])[0].astype(counters.dtype)
        )
        counts = to_varints(np.minimum(counters[cells], self.ceiling), offsets)
        return shard.select(["block", "shard"]).append_column("counts", counts)
