"""Versioned Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory. A small numbered manifest then lists the directories
that make up each table, and readers use the latest manifest. As a result, incomplete writes are
invisible, readers keep a consistent snapshot indefinitely, and nothing is overwritten or deleted.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from muster.schemas import TABLES
from muster.store.files import FileSystem

_YEAR = "year"

_log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. No changes were applied, so the job is safe to retry."""


class TablePartition(NamedTuple):
    """A data directory holding one year of a table, or rows of any year if ``year`` is None."""

    path: str
    size: int
    year: int | None = None


class StoredTable(NamedTuple):
    """A table's manifest entry. ``version`` identifies the commit that last changed the table."""

    schema: dict
    folders: list[TablePartition]
    version: int


class Snapshot:
    """The tables and per-stream progress of a store as of one commit."""

    def __init__(
        self,
        store: "Store",
        version: int,
        tables: dict[str, StoredTable],
        progress: dict[str, int],
    ):
        self.store = store
        self.version = version
        self.tables = tables
        self.progress = progress

    def frozen(self) -> "Snapshot":
        """Return a copy of the current state that is unaffected by later transaction writes."""
        return Snapshot(
            self.store, self.version, dict(self.tables), dict(self.progress)
        )

    def folders(self, name: str) -> list[TablePartition]:
        """Return a table's partitions, or an empty list if the table does not exist."""
        return self.tables[name].folders if name in self.tables else []

    def read(self, name: str, years: Collection[int] | None = None) -> DataFrame:
        """Read a table. ``years`` only prunes partitions; it does not filter rows."""
        if name not in self.tables:
            raise LookupError(f"no table {name!r} in {self.store.location}")
        partitions = [
            partition
            for partition in self.folders(name)
            if years is None or partition.year is None or partition.year in years
        ]
        return self._scan(name, partitions)

    def _scan(self, name: str, partitions: Sequence[TablePartition]) -> DataFrame:
        spark, table = self.store.spark, self.tables[name]
        schema = StructType.fromJson(table.schema)
        if not partitions:
            columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return spark.range(0).select(*columns).limit(0)
        return spark.read.schema(schema).parquet(
            *[partition.path for partition in partitions]
        )


class Transaction(Snapshot):
    """The uncommitted next version of a store, with read-your-writes semantics."""

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self.tables.setdefault(name, StoredTable(schema.jsonValue(), [], self.version))

    def adopt(self, source: "Store") -> None:
        """Shallow-clone the current tables of another store by referencing their files."""
        if source.location != self.store.location and not source.files.exists(
            source.location
        ):
            raise FileNotFoundError(source.location)
        source_snapshot = source.snapshot()
        for name, table in source_snapshot.tables.items():
            # Shift versions so they keep their relative order but precede any write to this store.
            self.tables[name] = table._replace(
                version=table.version - source_snapshot.version
            )

    def drop(self, name: str) -> None:
        """Drop a table from this and later versions."""
        del self.tables[name]

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows."""
        return self._write(name, df, kept=[])

    def replace_years(
        self,
        name: str,
        df: DataFrame,
        year_col: Column,
        only: Collection[int] | None = None,
    ) -> DataFrame:
        """Partition ``df`` by ``year_col``, replacing the years in ``only`` or the whole table."""
        retained_partitions = [
            p for p in self.folders(name) if only is not None and p.year not in only
        ]
        return self._write(name, df, retained_partitions, year_col)

    def append(
        self, name: str, df: DataFrame, year_col: Column | None = None
    ) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return the written rows."""
        return self._write(name, df, self.folders(name), year_col)

    def append_missing(
        self, name: str, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Append only the rows whose keys are not in the table, so reruns are idempotent."""
        if name in self.tables:
            existing_keys_df = self.read(name).select(struct(*keys).alias("_held"))
            df = df.join(existing_keys_df, struct(*keys) == col("_held"), "left_anti")
        return self.append(name, df)

    def _write(
        self,
        name: str,
        df: DataFrame,
        kept: list[TablePartition],
        year_col: Column | None = None,
    ) -> DataFrame:
        fs = self.store.files
        path = f"{self.store.location}/{name}/{self.version:08d}-{uuid4().hex[:12]}"
        if year_col is None:
            df.write.parquet(path)
            new_partitions = [TablePartition(path, fs.size(path))]
        else:
            df.withColumn(_YEAR, year_col).write.parquet(path, partitionBy=_YEAR)
            new_partitions = [
                TablePartition(
                    f"{path}/{child}",
                    fs.size(f"{path}/{child}"),
                    int(child.split("=")[1]),
                )
                for child in fs.names(path)
                if child.startswith(f"{_YEAR}=")
            ]
        schema = df.schema.jsonValue()
        self.tables[name] = StoredTable(schema, kept + new_partitions, self.version)
        return self._scan(name, new_partitions)


class Store:
    """A directory of tables that supports one writer at a time and any number of readers.

    A directory without manifests is treated as version 0, made up of whichever of
    ``departments.parquet``, ``jobs.parquet`` and ``hired_employees.parquet`` it contains, so
    existing data does not need to be imported.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.files = FileSystem(spark, location)
        self.location = self.files.qualify(location)

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        version = self._newest_version()
        if version == 0:
            return Snapshot(self, 0, self._plain_tables(), {})
        manifest = json.loads(self.files.read_text(self._manifest_path(version)))
        tables = {
            name: StoredTable(
                **entry | {"folders": [TablePartition(**p) for p in entry["folders"]]}
            )
            for name, entry in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["progress"])

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits all writes on exit, or none if the block raises."""
        base = self.snapshot()
        transaction = Transaction(
            self, base.version + 1, dict(base.tables), dict(base.progress)
        )
        yield transaction
        if (transaction.tables, transaction.progress) != (base.tables, base.progress):
            self._commit(transaction)

    def _commit(self, transaction: Transaction) -> None:
        tables = {
            name: table._asdict() | {"folders": [p._asdict() for p in table.folders]}
            for name, table in transaction.tables.items()
        }
        manifest = json.dumps({"tables": tables, "progress": transaction.progress})
        try:
            self.files.create_text(self._manifest_path(transaction.version), manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} changed during this write"
            ) from error
        changed_tables = [
            name
            for name, table in transaction.tables.items()
            if table.version == transaction.version
        ]
        _log.info(
            "%s: committed version %d, writing %s",
            self.location,
            transaction.version,
            changed_tables,
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/_manifests/{version:08d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no listing."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _plain_tables(self) -> dict[str, StoredTable]:
        tables = {}
        for table in TABLES:
            path = f"{self.location}/{table.name}.parquet"
            if self.files.exists(path):
                partition = TablePartition(path, self.files.size(path))
                tables[table.name] = StoredTable(
                    table.schema.jsonValue(), [partition], 0
                )
        return tables
