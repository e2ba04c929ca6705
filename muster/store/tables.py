"""Read and write the three hiring tables of a store.

Hires are partitioned by hire year. Upserts are first appended to a table of pending changes, so a
small correction needs only a small write. In that table each new row has sign +1 and the row it
replaces has sign -1. Reports sum the signs across both tables and never need to join on id. Once
enough changes are pending, they are compacted into the affected year partitions.
"""

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    isnotnull,
    lit,
    posexplode,
    struct,
)

from muster.functions.timestamps import in_year
from muster.operators.merge import union_by_name, attach_stored_row
from muster.schemas import DEPARTMENTS, HIRES, HIRE_COLUMNS, JOBS, TABLES
from muster.store.scratch import scratch_path
from muster.store.versions import Snapshot, Store, Transaction

PENDING_HIRES = "pending_hires"

# Compact once pending changes exceed this fraction of the base table's bytes, or this many writes.
MAX_PENDING_SHARE = 0.1
MAX_PENDING_WRITES = 200

_log = logging.getLogger(__name__)


class HiringTables(NamedTuple):
    """Departments, jobs and hires from a single snapshot of a store.

    ``signed_hires`` is for counting: summing ``sign`` over any group gives its number of hires.
    """

    departments: DataFrame
    jobs: DataFrame
    hires: DataFrame
    signed_hires: DataFrame

    def with_department(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``department`` name by joining on ``department_id``."""
        departments_df = self.departments.withColumnRenamed("id", "department_id")
        return df.join(departments_df, "department_id", how)

    def with_job(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``job`` name by joining on ``job_id``."""
        return df.join(self.jobs.withColumnRenamed("id", "job_id"), "job_id", how)

    def with_names(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add department and job names. Spark only broadcasts a dimension with small files."""
        return self.with_job(self.with_department(df, how), how)


def open_tables(
    spark: SparkSession, location: str, year: int | None = None
) -> HiringTables:
    """Read the current tables of the store at ``location``, optionally filtering hires by year."""
    return read_tables(Store(spark, location).snapshot(), year)


def read_tables(snapshot: Snapshot, year: int | None = None) -> HiringTables:
    """Read the hiring tables of a snapshot, optionally filtering hires by year."""
    base_df, pending_df = _read_base_and_pending(snapshot, year)
    return HiringTables(
        snapshot.read(DEPARTMENTS.name),
        snapshot.read(JOBS.name),
        _apply_pending(snapshot, base_df, pending_df).select(*HIRE_COLUMNS),
        _union_signed(base_df, pending_df),
    )


def read_current_hires(snapshot: Snapshot, year: int | None = None) -> DataFrame:
    """Return the current row for each hire, with the ``seq`` and ``batch_id`` that wrote it."""
    return _apply_pending(snapshot, *_read_base_and_pending(snapshot, year))


def read_signed_hires(snapshot: Snapshot, year: int | None = None) -> DataFrame:
    """Return rows whose ``sign`` sums to the current hire count. No join is required."""
    return _union_signed(*_read_base_and_pending(snapshot, year))


def read_all_tables(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return all tables of a snapshot by name, with pending changes applied to the hires."""
    return {
        name: (
            read_current_hires(snapshot) if name == HIRES.name else snapshot.read(name)
        )
        for name in snapshot.tables
        if name != PENDING_HIRES
    }


def hires_version(snapshot: Snapshot) -> int:
    """Return the store version in which the hires were last written."""
    table_names = {HIRES.name, PENDING_HIRES} & snapshot.tables.keys()
    return max(snapshot.tables[name].version for name in table_names)


def create_tables(transaction: Transaction) -> None:
    """Create any of the three hiring tables that do not exist yet."""
    for table in TABLES:
        transaction.create(table.name, table.schema)


def open_working_store(
    spark: SparkSession, source: str, location: str | None = None
) -> Store:
    """Open a job's target store at ``location``, or a temporary store in scratch space.

    An empty store is initialized as a shallow clone of ``source``. It references the source files,
    so no data is copied and ``source`` is never modified.
    """
    store = Store(spark, location or scratch_path(spark))
    if location is None:
        _log.info(
            "no store was given, so all writes go to a trial store that is not kept"
        )
    with store.transaction() as transaction:
        if not transaction.tables:
            transaction.adopt(Store(spark, source))
        create_tables(transaction)
    return store


def append_hires(transaction: Transaction, df: DataFrame) -> DataFrame:
    """Append hires whose ids are new, without rewriting any file, and return the written rows."""
    return transaction.append(HIRES.name, df.to(HIRES.schema), F.year("hire_datetime"))


def plan_upsert(snapshot: Snapshot, df: DataFrame) -> DataFrame:
    """Attach to each hire the ``stored`` row it would replace, if any. Expects one row per id."""
    df = df.to(HIRES.schema)
    # For small inputs, Spark broadcasts these ids and scans the hires without a shuffle.
    matched_df = read_current_hires(snapshot).join(df.select("id"), "id", "left_semi")
    return attach_stored_row(df, matched_df, ["id"])


def signed_changes(planned: DataFrame) -> DataFrame:
    """Expand a planned upsert into new rows with ``sign`` 1 and replaced rows with ``sign`` -1."""
    new_and_old = posexplode(array(struct(*HIRES.schema.names), "stored")).alias(
        "replaced", "row"
    )
    changes_df = planned.select(new_and_old).filter(isnotnull("row"))
    return changes_df.select("row.*", (1 - 2 * col("replaced")).alias("sign"))


def upsert_hires(transaction: Transaction, df: DataFrame) -> DataFrame:
    """Upsert hires and return the written rows. Expects one row per id."""
    return write_upsert(transaction, plan_upsert(transaction, df))


def write_upsert(transaction: Transaction, planned: DataFrame) -> DataFrame:
    """Write an upsert planned against the transaction's current state and return the new rows."""
    written_df = transaction.append(PENDING_HIRES, signed_changes(planned))
    pending_partitions = transaction.folders(PENDING_HIRES)
    max_pending_bytes = MAX_PENDING_SHARE * sum(
        p.size for p in transaction.folders(HIRES.name)
    )
    if (
        len(pending_partitions) > MAX_PENDING_WRITES
        or sum(p.size for p in pending_partitions) > max_pending_bytes
    ):
        compact_pending_hires(transaction)
    return written_df.filter("sign > 0").drop("sign")


def collect_hire_years(df: DataFrame) -> set[int]:
    """Collect the distinct calendar years of ``hire_datetime``."""
    return set(df.agg(collect_set(F.year("hire_datetime"))).first()[0])


def compact_pending_hires(
    transaction: Transaction, years: Collection[int] | None = None
) -> None:
    """Merge pending changes into the affected year partitions, or only into the given ``years``.

    If the hires table is not yet partitioned by year, it is rewritten in full.
    """
    year_col = F.year("hire_datetime")
    pending_df = transaction.read(PENDING_HIRES)
    remaining_df = None
    if not is_partitioned_by_year(transaction):
        years = None
    elif years is None:
        years = collect_hire_years(pending_df)
    elif not (other_years_df := pending_df.filter(~year_col.isin(*years))).isEmpty():
        pending_df = pending_df.filter(year_col.isin(*years))
        remaining_df = _net_changes(other_years_df)
    merged_df = _apply_pending(
        transaction, transaction.read(HIRES.name, years), pending_df
    )
    transaction.replace_years(HIRES.name, merged_df, year_col, only=years)
    if remaining_df is None:
        transaction.drop(PENDING_HIRES)
    else:
        transaction.replace(PENDING_HIRES, remaining_df)


def is_partitioned_by_year(snapshot: Snapshot) -> bool:
    """Return False if the hires still include unpartitioned files from a plain directory."""
    return all(partition.year is not None for partition in snapshot.folders(HIRES.name))


def ensure_partitioned_by_year(transaction: Transaction) -> None:
    """Rewrite the hires table partitioned by year, unless it already is."""
    if not is_partitioned_by_year(transaction):
        transaction.replace_years(
            HIRES.name, transaction.read(HIRES.name), F.year("hire_datetime")
        )


def compact(transaction: Transaction) -> None:
    """Merge all pending hires, and compact each append-only table into a single directory."""
    if PENDING_HIRES in transaction.tables:
        compact_pending_hires(transaction)
    compact_appended_tables(transaction, max_folders=1)


def compact_appended_tables(transaction: Transaction, max_folders: int) -> None:
    """Rewrite each table that appends have split across more than ``max_folders`` directories."""
    for name in transaction.tables.keys() - {PENDING_HIRES}:
        if (
            sum(partition.year is None for partition in transaction.folders(name))
            > max_folders
        ):
            transaction.replace(name, transaction.read(name))


def _read_base_and_pending(
    snapshot: Snapshot, year: int | None
) -> tuple[DataFrame, DataFrame | None]:
    def filter_by_year(df: DataFrame) -> DataFrame:
        return df if year is None else df.filter(in_year(col("hire_datetime"), year))

    base_df = filter_by_year(
        snapshot.read(HIRES.name, None if year is None else [year])
    )
    if PENDING_HIRES not in snapshot.tables:
        return base_df, None
    return base_df, filter_by_year(snapshot.read(PENDING_HIRES))


def _union_signed(base_df: DataFrame, pending_df: DataFrame | None) -> DataFrame:
    signed_df = base_df.withColumn("sign", lit(1))
    return signed_df if pending_df is None else signed_df.unionByName(pending_df)


def _apply_pending(
    snapshot: Snapshot, base_df: DataFrame, pending_df: DataFrame | None
) -> DataFrame:
    if pending_df is None:
        return base_df
    if len(snapshot.folders(PENDING_HIRES)) > 1:
        pending_df = _net_changes(pending_df)
    unchanged_df = base_df.join(
        pending_df.filter("sign < 0").select("id"), "id", "left_anti"
    )
    return union_by_name([unchanged_df, pending_df.filter("sign > 0").drop("sign")])


def _net_changes(pending_df: DataFrame) -> DataFrame:
    """Cancel out rows that were added by one write and replaced by a later one."""
    net_df = pending_df.groupBy(*HIRES.schema.names).agg(
        F.sum("sign").cast("int").alias("sign")
    )
    return net_df.filter("sign != 0")
