"""Tables hash-bucketed by key, so that a batch reads and rewrites only the affected buckets."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.operators.joins import batch_lookup_join, lookup_join
from tendermill.operators.sieves import may_match
from tendermill.storage.sizes import estimated_bytes, fits_broadcast_in_memory
from tendermill.storage.store import WriteTransaction, Snapshot

# Target size of a bucket's Parquet files. Override it with BUCKET_BYTES_SETTING.
BUCKET_BYTES = 256 * 2**20
BUCKET_BYTES_SETTING = "spark.tendermill.bucketBytes"

# A batch adds a file to each partition it changes. Partitions are compacted once they average more small files than this.
MAX_SMALL_FILES = 8
_SMALL_FILE_BYTES = 2**20

_UNDATED_PARTITION = "undated"


def month_partition(time_column: str) -> Column:
    """Return the month partition name for a date or timestamp column."""
    return F.coalesce(
        F.trunc(F.col(time_column).cast("date"), "month").cast("string"),
        F.lit(_UNDATED_PARTITION),
    )


def month_partitions(days: Collection[date | None]) -> set[str]:
    """Return the `month_partition` values for the given days."""
    return {str(day.replace(day=1)) if day else _UNDATED_PARTITION for day in days}


@dataclass(frozen=True)
class KeyedTable:
    """A bucketed table that supports lookups and upserts by `key`. Key matching is null-safe.

    Partitions are named like `3-of-8`, and their files are sorted by `order`, then by key. If `month_of` names a time
    column, each bucket is subpartitioned by month, e.g. `3-of-8-in-2019-09-01`. A large batch touches every bucket but
    mostly recent rows, so only those months are rewritten. Their unchanged rows are copied without a shuffle.
    If `is_sorted` is false, rows are written in arrival order, so tasks do not need to buffer them.

    An unpartitioned table counts as a single bucket. The bucket count increases whenever partitions exceed twice the
    target bucket size, so the total cost of rebucketing is about twice the final table size.
    """

    name: str
    key: Sequence[str]
    order: Sequence[str] = ()
    month_of: str | None = None
    is_sorted: bool = True

    def start(
        self, txn: WriteTransaction, df: DataFrame, sized_like: DataFrame | None = None
    ) -> DataFrame:
        """Create or overwrite the table with `df` and return the stored rows.

        Spark cannot estimate a join's output size, so if `df` comes from a join, pass a similarly sized `sized_like`.
        """
        return self._write(
            txn, df, _estimate_bucket_count(df if sized_like is None else sized_like)
        )

    def rows_of(
        self, snapshot: Snapshot, keys: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Return the stored rows that match `keys`, which should be materialized.

        If `label` names an additional column in `keys`, each row is returned once per label for its key.
        """
        bucket_rows = snapshot.read(
            self.name, self._parts_in(snapshot, self._touched(snapshot, keys))
        )
        if label is None:
            return self._join(bucket_rows, keys, "semi")
        return batch_lookup_join(
            bucket_rows, keys.select(*self.key, label), self.key, "inner"
        )

    def months_of(self, snapshot: Snapshot, days: Collection[date | None]) -> DataFrame:
        """Read the month partitions that cover `days`, or the whole table if it is unpartitioned."""
        partitions = snapshot.parts(self.name)
        months = tuple(month_partitions(days))
        return snapshot.read(
            self.name,
            (
                {partition for partition in partitions if partition.endswith(months)}
                if partitions
                else None
            ),
        )

    def upsert(
        self,
        txn: WriteTransaction,
        df: DataFrame,
        keys: DataFrame | None = None,
        outgoing: DataFrame | None = None,
    ) -> None:
        """Replace all stored rows that match `keys` with `df`, creating the table if it does not exist.

        `keys` defaults to `df`. It must include every key in `df` and should be materialized.
        If the result of `rows_of` for these keys is already materialized, pass it as `outgoing`, with at least
        the `key` and `month_of` columns. This avoids a second lookup of keys that are new to the table.
        """
        keys = df if keys is None else keys
        if self.name not in txn.tables:
            self.start(txn, df, sized_like=keys)
            return
        num_buckets = self._bucket_count(txn)
        buckets = self._touched(txn, keys)
        partitions = buckets
        existing_partitions = self._parts_in(txn, buckets)
        bucket_rows = txn.read(self.name, existing_partitions)
        if (
            _estimate_bucket_count(bucket_rows, keys)
            > 2 * max(1, len(existing_partitions or ()))
            and (growth := self._growth(txn, keys)) > 2
        ):
            num_buckets = num_buckets * growth
            partitions = None
        elif buckets and self.month_of:
            matched = (
                self._join(bucket_rows, keys, "semi") if outgoing is None else outgoing
            )
            partitions = _collect_distinct(
                matched.unionByName(df.select(*matched.columns)),
                self._part(num_buckets),
            )
        if partitions == set():
            return
        target_df = txn.read(self.name, partitions)
        keys = (keys if outgoing is None else outgoing).select(*self.key)
        can_broadcast = fits_broadcast_in_memory(keys)
        needs_rebucketing = num_buckets > self._bucket_count(txn)
        if (
            needs_rebucketing
            or (partitions and _is_fragmented(target_df, len(partitions)))
            or (can_broadcast and num_buckets == 1)
        ):
            self._write(
                txn,
                self._join(target_df, keys, "anti").unionByName(df),
                num_buckets,
                partitions or (),
            )
        elif can_broadcast:
            self._write(
                txn,
                target_df.limit(0).unionByName(df),
                num_buckets,
                partitions,
                self._join(target_df, keys, "anti"),
            )
        else:
            # A single pass copies the unaffected rows and separates the few candidates that need the exact join.
            partition_expr = None if num_buckets == 1 else self._part(num_buckets)
            candidates = txn.replace_except(
                self.name,
                target_df,
                may_match(target_df, keys, self.key),
                partition_expr,
                partitions or (),
            )
            append_df = lookup_join(
                candidates, keys.hint("merge"), self.key, "anti"
            ).unionByName(df)
            txn.append(
                self.name,
                self._sorted(append_df) if num_buckets == 1 else append_df,
                partition_expr,
                self._sort_order(),
            )

    def _write(
        self,
        txn: WriteTransaction,
        df: DataFrame,
        num_buckets: int,
        only: Collection[str] = (),
        unchanged_df: DataFrame | None = None,
    ) -> DataFrame:
        if num_buckets == 1:
            return txn.replace(self.name, self._sorted(df))
        return txn.replace(
            self.name,
            df,
            self._part(num_buckets),
            self._sort_order(),
            only,
            unchanged_df,
        )

    def _sort_order(self) -> list[str]:
        return [*self.order, *self.key] if self.is_sorted else []

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._sort_order()) if self.is_sorted else df

    def _join(self, target_df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return batch_lookup_join(target_df, keys.select(*self.key), self.key, how)

    def _bucket(self, num_buckets: int) -> Column:
        return F.concat(
            F.pmod(F.xxhash64(*self.key), F.lit(num_buckets)).cast("string"),
            F.lit(f"-of-{num_buckets}"),
        )

    def _part(self, num_buckets: int) -> Column:
        return F.concat_ws(
            "-in-",
            self._bucket(num_buckets),
            *([month_partition(self.month_of)] if self.month_of else []),
        )

    def _bucket_count(self, snapshot: Snapshot) -> int:
        return next(
            (int(partition.split("-")[2]) for partition in snapshot.parts(self.name)), 1
        )

    def _touched(self, snapshot: Snapshot, keys: DataFrame) -> set[str] | None:
        """Return the buckets that `keys` hash to, or None if the table is unpartitioned."""
        num_buckets = self._bucket_count(snapshot)
        return (
            None
            if num_buckets == 1
            else _collect_distinct(keys, self._bucket(num_buckets))
        )

    def _parts_in(
        self, snapshot: Snapshot, buckets: set[str] | None
    ) -> set[str] | None:
        return buckets and {
            partition
            for partition in snapshot.parts(self.name)
            if partition.split("-in-")[0] in buckets
        }

    def _growth(self, snapshot: Snapshot, batch: DataFrame) -> int:
        """Estimate the ratio of average partition size to target size after adding `batch`, rounded up."""
        num_partitions = max(
            len(snapshot.parts(self.name)), self._bucket_count(snapshot)
        )
        return math.ceil(
            _estimate_bucket_count(snapshot.read(self.name), batch) / num_partitions
        )


def _collect_distinct(df: DataFrame, name: Column) -> set[str]:
    return {value for (value,) in df.select(name).distinct().collect()}


def _is_fragmented(df: DataFrame, num_partitions: int) -> bool:
    return (
        len(df.inputFiles())
        > MAX_SMALL_FILES * num_partitions + estimated_bytes(df) / _SMALL_FILE_BYTES
    )


def _estimate_bucket_count(*tables: DataFrame) -> int:
    bucket_bytes = int(
        tables[0].sparkSession.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES))
    )
    return max(1, math.ceil(sum(map(estimated_bytes, tables)) / bucket_bytes))
