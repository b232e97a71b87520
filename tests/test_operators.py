"""Test generic operators against brute-force implementations, using groups that span multiple range blocks."""

import math
import statistics
from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tendermill.operators import ordered
from tendermill.operators.joins import (
    lookup_join,
    semi_join_on_reference,
    anti_join_on_reference,
)
from tendermill.operators.repeats import COPIES_PER_BLOCK, row_hash, repeat_rows
from tendermill.operators.upserts import filter_newer_updates
from tendermill.plans.queries import merge_chargeback_updates
from tendermill.sources.reports import CHARGEBACK
from tests.compare import assert_same_rows
from tests.rows import append_rows, create_table_df, make_message, record

# Half of all rows fall in one group.
SKEWED_GROUP_KEYS = ["hot", "hot", "hot", "a", "z", None]


@pytest.fixture
def many_blocks(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "12")


def test_hot_key_is_split_across_blocks(spark, many_blocks):
    blocks_df = ordered.assign_range_blocks(
        spark.range(1200).withColumn("key", F.lit("hot")), ["key", "id"]
    )
    assert max(size for _, size in blocks_df.groupBy("block").count().collect()) <= 200


def test_order_statistics_are_exact(spark, many_blocks):
    rng = Random(1)
    rows = [
        (rng.choice(SKEWED_GROUP_KEYS), rng.choice([None, *range(-40, 40)]))
        for _ in range(700)
    ] + [("one", 5)]
    weighted_rows = [(*row, copies) for row, copies in Counter(rows).items()]
    counts_df = spark.createDataFrame(
        weighted_rows, "key string, value int, copies long"
    )
    values_by_key = {
        key: sorted(value for k, value in rows if k == key and value is not None)
        for key, _ in rows
    }

    assert dict(ordered.exact_medians(counts_df, ["key"], "value").collect()) == {
        key: statistics.median(group) for key, group in values_by_key.items()
    }
    positions = {"p95": ordered.percentile_position(95)}
    assert dict(
        ordered.order_statistics(counts_df, ["key"], "value", positions).collect()
    ) == {
        key: group[math.ceil(95 * len(group) / 100) - 1]
        for key, group in values_by_key.items()
    }


def test_forward_fill_spans_all_null_blocks(spark, many_blocks):
    observed = {30: "first", 31: "second", 170: "third"}
    df = spark.createDataFrame(
        [(time, observed.get(time)) for time in range(200)], "time int, value string"
    )
    expected = {
        time: observed.get(max((t for t in observed if t <= time), default=None))
        for time in range(200)
    }
    assert dict(ordered.forward_fill(df, "time", ["value"]).collect()) == expected


def test_version_history_continues_across_blocks(spark, many_blocks):
    rng = Random(2)
    histories = {
        "steady": [True] * 120,
        "slow": [False] * 90 + [True] * 90 + [False],
        "restless": [rng.random() < 0.5 for _ in range(150)],
        "single": [False],
    }
    observations, expected = [], []
    for key, flags in histories.items():
        timeline = [(time or None, flag) for time, flag in enumerate(flags)]
        observations += [(key, *observation) for observation in timeline]
        starts = [
            next(run)
            for _, run in groupby(timeline, key=lambda observation: observation[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        expected += [
            (key, index + 1, flag, time, ends[index])
            for index, (time, flag) in enumerate(starts)
        ]

    df = spark.createDataFrame(observations, "key string, time int, flag boolean")
    assert_same_rows(
        ordered.build_version_history(df, "key", "time", "flag").collect(), expected
    )


def test_repeat_rows_splits_large_copy_counts_across_tasks(spark):
    num_copies = 2 * COPIES_PER_BLOCK + 1
    repeated_df = repeat_rows(
        spark.createDataFrame(
            [("many", num_copies), ("one", 1)], "key string, copies long"
        )
    )
    aggregates = (
        F.count("*"),
        F.count_distinct("copy"),
        F.max("copy"),
        F.count_distinct("task"),
    )
    assert_same_rows(
        repeated_df.withColumn("task", F.spark_partition_id())
        .groupBy("key")
        .agg(*aggregates)
        .collect(),
        [("many", num_copies, num_copies, num_copies, 3), ("one", 1, 1, 1, 1)],
    )


def test_row_hash_avoids_concatenation_collisions(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        ("", None),
        (None, ""),
        ("-", None),
        (None, None),
        ("1:a", ""),
        ("", ""),
    ]
    assert (
        spark.createDataFrame(rows * 2, "a string, b string")
        .select(row_hash(["a", "b"]))
        .distinct()
        .count()
        == 8
    )


def test_null_keys_match_in_lookup_join_but_not_in_reference_joins(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "external_ref string")
    lookup_df = spark.createDataFrame(
        [("a", 1), (None, 2)], "external_ref string, value int"
    )
    assert dict(lookup_join(df, lookup_df, ["external_ref"]).collect()) == {
        "a": 1,
        "b": None,
        None: 2,
    }
    assert_same_rows(semi_join_on_reference(df, lookup_df).collect(), [("a",)])
    assert_same_rows(anti_join_on_reference(df, lookup_df).collect(), [("b",), (None,)])


def test_latest_update_replaces_all_rows_with_same_reference(spark, tmp_path):
    report = [record("a"), record("a"), record("b"), record("b"), record(None)]
    updates = [
        make_message(9, "2019-10-01", record("a", "earlier")),
        make_message(1, "2019-10-02", record("a", "lower id")),
        make_message(2, "2019-10-02", record("a", None)),
        make_message(3, "2019-10-02", record("A", "new")),
        make_message(4, "2019-10-02", record(None, "rejected")),
    ]
    data_dir = append_rows(
        tmp_path, chargeback_report=report, chargeback_updates=updates * 2
    )
    assert_same_rows(
        merge_chargeback_updates(spark, data_dir)
        .select("external_ref", "chargeback")
        .collect(),
        [("a", None), ("A", "new"), ("b", "FALSE"), ("b", "FALSE"), (None, "FALSE")],
    )


def test_duplicate_and_stale_updates_are_filtered_out(spark):
    stored = [
        make_message(5, "2019-10-02", record(ref))
        for ref in ("repeated", "overtaken", "revised")
    ]
    updates = [
        stored[0],
        make_message(6, "2019-10-01", record("overtaken")),
        make_message(7, "2019-10-02", record("revised")),
    ]
    newer_df = filter_newer_updates(
        create_table_df(spark, CHARGEBACK.feed, stored),
        create_table_df(spark, CHARGEBACK.feed, updates),
    )
    assert newer_df.select("external_ref", "update_id").collect() == [("revised", 7)]
