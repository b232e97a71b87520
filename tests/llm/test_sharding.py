"""Test histogram sort sharding for ordering, balance, contiguous slots and a single shuffle."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest

from tendermill.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    row_multiset,
    documents,
    edge_case_documents,
    get_executed_plan,
)


def collect_in_shard_order(sharded_df) -> list:
    """Collect rows sorted by shard and slot, asserting that each shard's slots are contiguous from 0."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    for _, shard_rows in groupby(rows, key=lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))
    return rows


def compute_boundary_errors(rows: list, num_shards: int) -> list[float]:
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row["size"]
    cumulative_sizes = accumulate(shard_sizes[shard] for shard in range(num_shards))
    return [
        abs(size - shard_sizes.total() * (shard + 1) / num_shards)
        for shard, size in enumerate(cumulative_sizes)
    ]


@pytest.fixture(scope="module")
def skewed():
    """Return documents with ids clustered at very different magnitudes, a third of which share the same text."""
    rng = random.Random(5)
    ids = {
        *range(1500),
        *(2**60 + offset for offset in range(1000)),
        *(-(3**power) for power in range(39)),
    }
    return [
        (doc_id, "same" if doc_id % 3 == 0 else "é" * rng.randint(0, 60))
        for doc_id in ids
    ]


@pytest.mark.parametrize("task_bytes", [1 << 30, 5000])
def test_shards_are_range_partitioned_and_balanced_within_tolerance(
    spark, skewed, task_bytes
):
    rows = collect_in_shard_order(
        assign_shards(
            documents(spark, skewed), 7, tolerance=0.01, task_bytes=task_bytes
        )
    )
    assert [(row.doc_id, row.text, row["size"]) for row in rows] == [
        (doc_id, text, len(text.encode()) + 16) for doc_id, text in sorted(skewed)
    ]
    assert (
        max(compute_boundary_errors(rows, 7))
        <= 0.01 * sum(row["size"] for row in rows) / 7
    )


def test_zero_tolerance_gives_optimal_boundaries_even_within_hot_key(spark, skewed):
    rows = collect_in_shard_order(
        assign_shards(documents(spark, skewed), 40, ["text", "doc_id"], tolerance=0)
    )
    assert [(row.text, row.doc_id) for row in rows] == sorted(
        (text, doc_id) for doc_id, text in skewed
    )
    assert (
        max(compute_boundary_errors(rows, 40)) <= max(row["size"] for row in rows) / 2
    )


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    corpus = edge_case_documents()
    docs_df = documents(spark, corpus, "size", "shard", "slot")
    sharded_df = assign_shards(docs_df, 40)
    rows = collect_in_shard_order(sharded_df)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(corpus)
    assert rows[0].doc_id is None and {row["size"] for row in rows if not row.text} == {
        16
    }
    assert all(0 <= row.shard < 40 for row in rows)
    assert row_multiset(sharded_df) == row_multiset(
        assign_shards(docs_df.repartition(5), 40)
    )
    assert_colliding_columns_preserved(sharded_df)


def test_rows_are_shuffled_once_and_written_in_slot_order(spark, skewed, tmp_path):
    sharded_df = assign_shards(documents(spark, skewed), 3)
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    shard_tables = [
        pq.read_table(tmp_path / f"shards/shard={shard}") for shard in range(3)
    ]
    assert [
        doc_id
        for shard_table in shard_tables
        for doc_id in shard_table["doc_id"].to_pylist()
    ] == sorted(dict(skewed))


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).isEmpty()
