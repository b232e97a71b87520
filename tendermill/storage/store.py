"""A table store on plain Parquet with atomic multi-table commits.

Spark writes each result to a new subfolder of `data/`. Once all writes finish, a single manifest in `manifests/`
records each table's current subfolders and the batches applied so far. A table is the union of its folders.
Committed files are never modified or deleted, and a store supports one writer at a time.
"""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendermill.session import with_default_settings
from tendermill.storage.files import HadoopPath, ManagedFolder
from tendermill.storage.scratch import create_scratch_folder

# Identifies an input batch by mapping each source name to a monotonically increasing offset.
Batch = Mapping[str, int]

_PARTITION_COLUMN = "part"
_COMPRESSION_SETTING = "spark.sql.parquet.compression.codec"
# Without concurrent writers, each task of a partitioned write would sort all its rows by partition and spill.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class Snapshot:
    """A point-in-time view of a store's committed tables."""

    def __init__(self, spark: SparkSession, root: HadoopPath):
        self.spark = spark
        self._data = root / "data"
        self._manifests = root / "manifests"
        latest = self._manifests.last_name("*.json")
        manifest = json.loads((self._manifests / latest).read_text()) if latest else {}
        self.version: int = manifest.get("version", 0)
        self.batches: dict[str, int] = manifest.get("batches", {})
        self.tables: dict[str, dict] = manifest.get("tables", {})

    def has_applied(self, batch: Batch) -> bool:
        """Return whether every source in `batch` has been applied at least up to its offset."""
        return all(
            self.batches.get(source, -1) >= offset for source, offset in batch.items()
        )

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        folders = [
            folder
            for folder in self._folders(name)
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        return self._scan(StructType.fromJson(self.tables[name]["schema"]), folders)

    def parts(self, name: str) -> list[str]:
        """Return a table's partition values, or an empty list if any of its folders is unpartitioned."""
        partitions = list(map(_parse_partition_value, self._folders(name)))
        return partitions if all(partitions) else []

    def path_pattern(self, name: str) -> str:
        """Return a glob that matches exactly the table's files, for use with any Parquet reader."""
        return f"{self._data}/{{{','.join(self._folders(name))}}}/*.parquet"

    def unused_folders(self) -> list[str]:
        """List data folders that no table references. They can be expired while no job or older reader is running."""
        referenced = {
            folder.split("/")[0]
            for name in self.tables
            for folder in self._folders(name)
        }
        return [
            f"{self._data}/{name}"
            for name in self._data.names("*")
            if name not in referenced
        ]

    def _folders(self, name: str) -> list[str]:
        if name not in self.tables:
            raise LookupError(f"No table {name} is listed in {self._manifests}.")
        return self.tables[name]["folders"]

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        data_path = str(self._data)
        return self.spark.read.schema(schema).parquet(
            *(f"{data_path}/{folder}" for folder in folders)
        )


class WriteTransaction(Snapshot):
    """A store's uncommitted next version, visible only to this transaction. Writes return the rows as written.

    Multiple threads may write concurrently as long as they write to different tables.
    """

    def __init__(self, spark: SparkSession, root: HadoopPath):
        super().__init__(spark, root)
        self.version += 1
        self._written: list[ManagedFolder] = []
        self._held: list[ManagedFolder] = []

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        order: Sequence[str] = (),
        only: Collection = (),
        presorted_df: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite a table, or just the partitions listed in `only`.

        Each value of `partition_expr` (letters, digits and dashes only) gets a folder of files sorted by `order`.
        `presorted_df` holds additional rows read from such partitions, which are copied without a shuffle or sort.
        """
        retained_folders = self._folders_outside(name, only)
        new_folders = (
            []
            if partition_expr is None
            else self._write_parts(name, df, partition_expr, order, presorted_df)
        )
        if not retained_folders and not new_folders:
            new_folders = [
                self._write(name, df if partition_expr is None else df.limit(0)).name
            ]
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "folders": retained_folders + new_folders,
        }
        return self._scan(df.schema, new_folders)

    def replace_except(
        self,
        name: str,
        df: DataFrame,
        condition: Column,
        partition_expr: Column | None = None,
        only: Collection = (),
    ) -> DataFrame:
        """Like `replace` for a `df` read from the table itself, but exclude and return the rows matching `condition`.

        A single pass rewrites the remaining rows and materializes the excluded ones, without a shuffle or sort.
        """
        column, partition_value = (
            ("destination", F.lit(name))
            if partition_expr is None
            else (_PARTITION_COLUMN, partition_expr)
        )
        folder = self._new_folder(name)
        excluded_folder = folder.new_folder(f"{column}=held")
        self._held.append(excluded_folder)
        routed_df = df.withColumn(
            column,
            F.when(
                condition, excluded_folder.name.removeprefix(f"{column}=")
            ).otherwise(partition_value),
        )
        self._fill(
            folder,
            with_default_settings(self.spark, routed_df, _CONCURRENT_WRITER_SETTINGS),
            [column],
        )
        subfolders = folder.names(f"{column}=*")
        new_folders = [
            f"{folder.name}/{subfolder}"
            for subfolder in subfolders
            if subfolder != excluded_folder.name
        ]
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "folders": self._folders_outside(name, only) + new_folders,
        }
        return self._scan(
            df.schema,
            (
                [f"{folder.name}/{excluded_folder.name}"]
                if excluded_folder.name in subfolders
                else []
            ),
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Append rows to a table, creating it if needed. See `replace` for `partition_expr` and `order`."""
        for folder in (
            [self._write(name, df).name]
            if partition_expr is None
            else self._write_parts(name, df, partition_expr, order)
        ):
            self._add_folder(name, df.schema, folder)

    def append_split(
        self, df: DataFrame, destination: Column, columns: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Append each row to its `destination` table in a single pass. `columns` maps each table to its columns."""
        folder = self._write(
            "split", df.withColumn("destination", destination), ["destination"]
        )
        for name, table_columns in columns.items():
            subfolder = f"destination={name}"
            projected_df = df.select(*table_columns)
            if not folder.names(subfolder):
                projected_df.limit(0).write.parquet(f"{folder}/{subfolder}")
            self._add_folder(name, projected_df.schema, f"{folder.name}/{subfolder}")
        return self._scan(
            df.schema, [f"{folder.name}/destination={name}" for name in columns]
        )

    def drop(self, *names: str) -> None:
        """Remove tables from the manifest if they exist. Their files are not deleted."""
        for name in names:
            self.tables.pop(name, None)

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result for the duration of the transaction."""
        folder = self._write("held", df, codec=None)
        self._held.append(folder)
        return self._scan(df.schema, [folder.name])

    def publish(self) -> None:
        """Commit all changes atomically. Raises FileExistsError if another writer committed first."""
        manifest = {
            "version": self.version,
            "batches": self.batches,
            "tables": self.tables,
        }
        (self._manifests / f"{self.version:010d}.json").create(
            json.dumps(manifest).encode()
        )
        for folder in self._held:
            folder.remove()

    def discard(self) -> None:
        """Roll back the transaction by deleting everything it has written."""
        for folder in self._written:
            folder.remove()

    def _folders_outside(self, name: str, only: Collection) -> list[str]:
        """Return the folders to retain when overwriting the partitions in `only`. A full overwrite retains none."""
        return (
            [
                folder
                for folder in self._folders(name)
                if _parse_partition_value(folder) not in only
            ]
            if only
            else []
        )

    def _write_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        order: Sequence[str],
        presorted_df: DataFrame | None = None,
    ) -> list[str]:
        partitioned_df = df.withColumn(_PARTITION_COLUMN, partition_expr).hint(
            "rebalance", _PARTITION_COLUMN
        )
        if order:
            partitioned_df = partitioned_df.sortWithinPartitions(
                _PARTITION_COLUMN, *order
            )
        if presorted_df is not None:
            partitioned_df = partitioned_df.unionByName(
                presorted_df.withColumn(_PARTITION_COLUMN, partition_expr)
            )
        if presorted_df is not None or not order:
            partitioned_df = with_default_settings(
                self.spark, partitioned_df, _CONCURRENT_WRITER_SETTINGS
            )
        folder = self._write(name, partitioned_df, [_PARTITION_COLUMN])
        return [
            f"{folder.name}/{subfolder}"
            for subfolder in folder.names(f"{_PARTITION_COLUMN}=*")
        ]

    def _write(
        self,
        label: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        codec: str | None = "zstd",
    ) -> ManagedFolder:
        folder = self._new_folder(label)
        self._fill(folder, df, partition_by, codec)
        return folder

    def _new_folder(self, label: str) -> ManagedFolder:
        folder = self._data.new_folder(f"{self.version:010d}-{label}")
        self._written.append(folder)
        return folder

    def _fill(
        self,
        folder: ManagedFolder,
        df: DataFrame,
        partition_by: list[str] | None,
        codec: str | None = "zstd",
    ) -> None:
        """Write Parquet. Long-lived tables merit a stronger `codec` than Spark's default; session config overrides it."""
        df.write.parquet(
            str(folder),
            partitionBy=partition_by,
            compression=self.spark.conf.get(_COMPRESSION_SETTING, codec),
        )

    def _add_folder(self, name: str, schema: StructType, folder: str) -> None:
        table = self.tables.setdefault(
            name, {"schema": schema.jsonValue(), "folders": []}
        )
        stored_schema = StructType.fromJson(table["schema"])
        if {column.simpleString() for column in stored_schema} != {
            column.simpleString() for column in schema
        }:
            raise ValueError(
                f"Table {name} holds {stored_schema.simpleString()}, not {schema.simpleString()}."
            )
        table["folders"].append(folder)


class Store:
    """A set of tables under `path`. Without a path, they are kept in scratch storage until the application exits."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = HadoopPath(spark, path or create_scratch_folder(spark, "store"))

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. Tables read from the same snapshot are mutually consistent."""
        return Snapshot(self.spark, self.root)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the latest snapshot."""
        return name in self.snapshot().tables

    def has_applied(self, batch: Batch) -> bool:
        """Return whether the batch is recorded as applied."""
        return self.snapshot().has_applied(batch)

    @contextmanager
    def update(self, batch: Batch | None = None) -> Iterator[WriteTransaction]:
        """Open a transaction that commits and records `batch` as applied on success, and rolls back on error."""
        txn = WriteTransaction(self.spark, self.root)
        try:
            yield txn
        except Exception:
            txn.discard()
            raise
        txn.batches.update(batch or {})
        txn.publish()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table and return the stored result."""
        with self.update() as txn:
            return txn.replace(name, df)


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]
