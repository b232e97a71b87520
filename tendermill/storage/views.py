"""SQL views that expose a warehouse's latest data to analysts.

Each table has a stable base view that all writers update. It is registered in every database recorded in the warehouse,
and as a global temporary view for the running application's sessions. All other views are defined in SQL on top of
these. Spark re-resolves SQL views on every query, whereas a DataFrame-backed view would keep its original file listing.
"""

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tendermill.storage.files import HadoopPath
from tendermill.storage.store import Batch, WriteTransaction, Snapshot, Store

# Raw tables use a separate database, named after the models database plus this suffix.
RAW_SUFFIX = "_raw"


class ViewCatalog:
    """Manages the views of the warehouse at `root`. Once given, a `database` is persisted for all later writers."""

    def __init__(
        self, spark: SparkSession, root: HadoopPath, database: str | None = None
    ):
        self._spark = spark
        self._shared_prefix = (
            f"tendermill_{hashlib.sha256(str(root).encode()).hexdigest()[:16]}_"
        )
        self._recorded = root / "databases"
        if database:
            for db_suffix in ("", RAW_SUFFIX):
                spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database + db_suffix)}"
                )
            if database not in self._recorded.names("*"):
                (self._recorded / database).create(b"")

    def databases(self) -> list[str]:
        """Return the recorded databases that exist in this session's catalog."""
        return [
            name
            for name in self._recorded.names("*")
            if self._spark.catalog.databaseExists(name)
        ]

    def point_at_table(
        self, snapshot: Snapshot, name: str, db_suffix: str = ""
    ) -> None:
        """Create or replace the view of a stored table as of `snapshot`."""
        df = snapshot.read(name)
        df.createOrReplaceGlobalTempView(self._shared_prefix + name)
        self._point(
            name, select_parquet_sql(snapshot.path_pattern(name), df.columns), db_suffix
        )

    def point_at_files(
        self, name: str, path: str, columns: Sequence[str], db_suffix: str = ""
    ) -> None:
        """Create or replace a view over the Parquet files found under `path` at query time."""
        query = select_parquet_sql(path, columns)
        self._spark.sql(
            f"CREATE OR REPLACE GLOBAL TEMPORARY VIEW {self._shared_prefix}{name} AS {query}"
        )
        self._point(name, query, db_suffix)

    def define(self, name: str, query: str) -> None:
        """Define a view. In `query`, prefix raw tables with `@raw.` and all other tables with `@models.`."""
        self._create(
            f"TEMPORARY VIEW {name}", query.replace("@raw.", "").replace("@models.", "")
        )
        for database in self.databases():
            qualified_query = query.replace(
                "@raw", _quote_identifier(database + RAW_SUFFIX)
            ).replace("@models", _quote_identifier(database))
            self._create(f"VIEW {_quote_identifier(database)}.{name}", qualified_query)

    def _point(self, name: str, query: str, db_suffix: str) -> None:
        global_temp_db = self._spark.conf.get("spark.sql.globalTempDatabase")
        self._create(
            f"TEMPORARY VIEW {name}",
            f"SELECT * FROM {global_temp_db}.{self._shared_prefix}{name}",
        )
        for database in self.databases():
            self._create(
                f"VIEW {_quote_identifier(database + db_suffix)}.{name}", query
            )

    def _create(self, view_clause: str, query: str) -> None:
        self._spark.sql(f"CREATE OR REPLACE {view_clause} AS {query}")


class CatalogedStore(Store):
    """A store that refreshes the views of selected tables whenever it commits a change to them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        names: ViewCatalog,
        table_names: Sequence[str],
        db_suffix: str = "",
    ):
        super().__init__(spark, path)
        self._names = names
        self._named = table_names
        self._suffix = db_suffix

    def repoint(self, previous: Snapshot | None = None) -> None:
        """Point the views at the latest snapshot, skipping tables unchanged since `previous` if it is given."""
        current = self.snapshot()
        for name in self._named:
            if name in current.tables and (
                previous is None or previous.tables.get(name) != current.tables[name]
            ):
                self._names.point_at_table(current, name, self._suffix)

    @contextmanager
    def update(self, batch: Batch | None = None) -> Iterator[WriteTransaction]:
        previous = self.snapshot()
        with super().update(batch) as txn:
            yield txn
        self.repoint(previous)


def select_parquet_sql(path: str, columns: Sequence[str]) -> str:
    """Build a SELECT statement over the Parquet files found under `path` at query time."""
    return f"SELECT {', '.join(map(_quote_identifier, columns))} FROM parquet.{_quote_identifier(path)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
