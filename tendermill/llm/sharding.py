"""Range-partition documents into shards of nearly equal byte size using histogram sort.

Each round counts the exact bytes below a list of probe keys, using a table of only keys and sizes. If no probe is
close enough to a target boundary, the next round probes the surrounding gap more finely. The full rows are
shuffled once, at the end. No sampling is involved, so the result is deterministic.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType, StringType

from tendermill.llm.rows import unique_column_name, text_or_empty
from tendermill.llm.workers import with_computed_columns
from tendermill.storage.scratch import materialize

ROW_OVERHEAD_BYTES = 16
PROBES_PER_ROUND = 8192
MIN_PROBES_PER_GAP = 4


class Splitter(NamedTuple):
    """A range boundary key with the exact byte and row counts below it."""

    key: bytes
    bytes_below: int
    rows_below: int


class _Bin(NamedTuple):
    """A histogram bin of the rows between two adjacent probes. `start` holds their minimum key."""

    start: Splitter
    last_key: bytes
    size: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    tolerance: float = 0.001,
    task_bytes: int = 1 << 30,
) -> DataFrame:
    """Add `size`, a zero-based `shard`, and `slot`, the row's consecutive zero-based position within its shard.

    `size` is the text's UTF-8 byte length (0 for null) plus 16. Shards and slots are ordered by `order_by`, a list
    of integer, string or binary columns, nulls first. Each boundary is within `tolerance` times the shard size of
    its target, or as close as possible without splitting a key: rows with the same key, such as duplicates, stay
    together, ordered by text. Too few keys leave shards empty. Existing columns with the output names are overwritten.

    Shards larger than `task_bytes` are sorted by multiple tasks, with slot offsets taken from the histogram.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key_col, partition_col, first_slot_col = (
        unique_column_name(docs, name) for name in ("key", "part", "first_slot")
    )
    row_size = F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    keyed_docs = docs.withColumns(
        {key_col: _sort_key(docs, order_by), "size": row_size}
    )
    sizes = materialize(keyed_docs.select(F.col(key_col).alias("key"), "size"), "sizes")

    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    partitions_per_shard = max(1, math.ceil(total_bytes / num_shards / task_bytes))
    num_partitions = num_shards * partitions_per_shard
    splitters = find_splitters(
        sizes,
        total_bytes,
        num_partitions,
        slack=min(
            tolerance * total_bytes / num_shards, total_bytes / num_partitions / 4
        ),
    )
    rows_below = np.array([splitter.rows_below for splitter in splitters])
    shard_ids = np.arange(num_partitions) // partitions_per_shard

    assigned = _with_range_values(
        keyed_docs,
        key_col,
        [splitter.key for splitter in splitters],
        {
            partition_col: np.arange(num_partitions),
            "shard": shard_ids,
            first_slot_col: rows_below - rows_below[shard_ids * partitions_per_shard],
        },
    ).withColumns({name: F.col(name).cast("int") for name in (partition_col, "shard")})
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(key_col, "text")
    )
    repartitioned = assigned.repartitionById(num_partitions, F.col(partition_col))
    return repartitioned.withColumn(
        "slot", F.col(first_slot_col) + row_number - 1
    ).drop(key_col, partition_col, first_slot_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by `shard` and sorted by `slot`."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def find_splitters(
    sizes: DataFrame, total_bytes: int, num_partitions: int, slack: float
) -> list[Splitter]:
    """Find the lower bounds of `num_partitions` evenly sized key ranges over a DataFrame of `key` and `size`.

    Each bound is within `slack` bytes of its target, unless a single key spans more than that.
    """
    splitters = dict.fromkeys(
        range(1 if total_bytes else num_partitions), Splitter(b"", 0, 0)
    )
    probes: set[bytes] = set()
    while len(splitters) < num_partitions:
        bins, end = _build_histogram(sizes, sorted({b"", *probes}))
        bounds = [*(bin_.start for bin_ in bins), end]
        gaps = set()
        for partition in set(range(num_partitions)) - splitters.keys():
            target_bytes = total_bytes * partition / num_partitions
            upper_index = bisect_left(
                bounds, target_bytes, key=lambda bound: bound.bytes_below
            )
            target_bin = bins[upper_index - 1]
            nearest = min(
                target_bin.start,
                bounds[upper_index],
                key=lambda bound: abs(bound.bytes_below - target_bytes),
            )
            if (
                abs(nearest.bytes_below - target_bytes) <= slack
                or target_bin.start.key == target_bin.last_key
            ):
                splitters[partition] = nearest
            else:
                gaps.add(
                    (target_bin.start.key, target_bin.last_key, bounds[upper_index].key)
                )
        probes_per_gap = max(MIN_PROBES_PER_GAP, PROBES_PER_ROUND // max(1, len(gaps)))
        probes = {
            probe
            for low, high, next_key in gaps
            for probe in (*_interpolate_keys(low, high, probes_per_gap), next_key)
        }
    return sorted(splitters.values())


def _build_histogram(
    sizes: DataFrame, probes: list[bytes]
) -> tuple[list[_Bin], Splitter]:
    """Return the non-empty bins between probes (at most one per probe) and a splitter past the last key."""
    binned = _with_range_values(sizes, "key", probes, {"bin": np.arange(len(probes))})
    bin_stats = binned.groupBy("bin").agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    _bin_ids, min_keys, max_keys, byte_counts, row_counts = zip(
        *sorted(bin_stats.collect())
    )
    keys = [*map(bytes, min_keys), bytes(max_keys[-1]) + b"\0"]
    *starts, end = map(
        Splitter,
        keys,
        accumulate(byte_counts, initial=0),
        accumulate(row_counts, initial=0),
    )
    return list(map(_Bin, starts, map(bytes, max_keys), byte_counts)), end


def _interpolate_keys(low: bytes, high: bytes, num_steps: int) -> list[bytes]:
    """Return `low`, `high` and evenly spaced keys between them."""
    width = max(len(low), len(high))
    first, last = (int.from_bytes(key.ljust(width, b"\0")) for key in (low, high))
    return [
        low,
        high,
        *(
            (first + (last - first) * step // num_steps).to_bytes(width)
            for step in range(1, num_steps)
        ),
    ]


def _with_range_values(
    df: DataFrame,
    key_col: str,
    lower_bounds: list[bytes],
    values: dict[str, np.ndarray],
) -> DataFrame:
    """Add the `values` for the range containing each row's key. `lower_bounds` are inclusive and must be sorted."""
    broadcast_ranges = df.sparkSession.sparkContext.broadcast((lower_bounds, values))

    def look_up_ranges(keys: pa.Array) -> dict[str, np.ndarray]:
        bounds, columns = broadcast_ranges.value
        indices = [
            bisect_right(bounds, key) - 1 for key in keys.to_numpy(zero_copy_only=False)
        ]
        return {name: column[indices] for name, column in columns.items()}

    return with_computed_columns(
        df,
        [F.col(key_col)],
        lambda: look_up_ranges,
        ", ".join(f"{name} long" for name in values),
    )


def _sort_key(docs: DataFrame, order_by: Sequence[Column | str]) -> Column:
    """Encode the `order_by` columns as an order-preserving binary key."""
    parts = []
    for column, field in zip(order_by, docs.select(*order_by).schema):
        column = F.col(column) if isinstance(column, str) else column
        if isinstance(field.dataType, IntegralType):
            hex_digits = F.lpad(
                F.hex(column.cast("long").bitwiseXOR(-(2**63))), 16, "0"
            )
        elif isinstance(field.dataType, StringType | BinaryType):
            # Prepend 01 to each byte and terminate with 00, so a prefix sorts first regardless of later columns.
            hex_digits = F.concat(
                F.regexp_replace(F.hex(column), "..", "01$0"), F.lit("00")
            )
        else:
            raise TypeError(
                f"Cannot shard by {field.name}, which is of type {field.dataType.simpleString()}."
            )
        parts.append(F.coalesce(F.concat(F.lit("01"), hex_digits), F.lit("00")))
    return F.unhex(F.concat(*parts))
