"""Nearest neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors cannot skew either.
Every block is searched against every shard, and the results are merged by a top-k that starts map-side.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.llm.arrays import concat_ranges, run_offsets
from tendermill.llm.rows import hash_bucket
from tendermill.llm.vantage_tree import VantagePointTree
from tendermill.llm.workers import prepare_workers

MIN_SHARDS = 8
QUERY_BATCH_SIZE = 1024
RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    relaxation: float = 1.0,
    shard_rows: int = 1 << 15,
    block_rows: int = 1 << 15,
) -> DataFrame:
    """Find the top `count` neighbours of each query by inner product.

    Both inputs need an integer `vec_id` and an array `embedding`; other columns are ignored. The result has
    `query_id`, `rank` (one-based), `vec_id` and `score`. A query never matches its own id, and gets fewer rows if there
    are too few candidates. Scores are exact, in double precision, and ties go to the smaller id. A `relaxation` of 1
    gives an exact search; larger values prune more at some cost in recall.

    Rows with a null id are dropped, as are vectors that are null, empty or all zero, or contain a null or non-finite
    value. Only vectors of the same dimension are compared. Duplicate ids keep their lexicographically smallest vector.
    """
    if count < 1 or relaxation < 1:
        raise ValueError("count and relaxation must be at least 1.")
    prepare_workers(vectors.sparkSession)
    num_shards = max(MIN_SHARDS, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    def bucket_and_replicate(
        df: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ):
        replica_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))
        )
        replicated = (
            _filter_valid_vectors(df)
            .withColumn(bucket_column, hash_bucket(num_buckets, "vec_id"))
            .withColumn(replica_column, replica_ids)
        )
        return replicated.groupBy("shard", "block", "dimensions")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(shard, block, count, relaxation), RESULT_SCHEMA
        )

    cogrouped = bucket_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).cogroup(bucket_and_replicate(queries, "block", num_blocks, "shard", num_shards))
    candidates = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= count
    )


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of `ground_truth` neighbours present in `retrieved`, or 1 if `ground_truth` is empty."""
    flagged = retrieved.select("query_id", "vec_id", F.lit(1).alias("is_found"))
    recall = (
        ground_truth.join(flagged, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.zeroifnull("is_found")))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    valid_vectors = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return valid_vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        vector.alias("embedding"),
        F.size(vector).alias("dimensions"),
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, count: int, relaxation: float
) -> Iterator[pa.RecordBatch]:
    if not len(shard) or not len(block):
        return
    ids, vectors = _to_matrix(shard)
    # Duplicate vectors tie, so only their `count` smallest ids can rank. Keep one extra to allow for a self-match.
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    candidate_indices = np.sort(
        order[_positions_within_runs(group_ids[order]) <= count]
    )
    ids = ids[candidate_indices]
    vectors = vectors[candidate_indices]
    tree = VantagePointTree(vectors)
    columns = vectors.T.copy()

    query_ids, queries = _to_matrix(block)
    for batch_start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries[batch_start : batch_start + QUERY_BATCH_SIZE]
        query_indices, vec_indices = tree.search(batch, count + 1, relaxation)
        # Sum in a fixed order so identical vectors get identical floating-point scores in every shard.
        score = sum(
            query_col[query_indices] * vec_col[vec_indices]
            for query_col, vec_col in zip(batch.T.copy(), columns)
        )
        query_id = query_ids[batch_start + query_indices]
        vec_id = ids[vec_indices]
        order = np.lexsort((vec_id, -score, query_id))
        order = order[query_id[order] != vec_id[order]]
        order = order[_positions_within_runs(query_id[order]) < count]
        yield pa.record_batch(
            [query_id[order], vec_id[order], score[order]], schema=RESULT_SCHEMA
        )


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a matrix of the lexicographically smallest vector for each id."""
    ids = table["vec_id"].to_numpy()
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(ids), -1)
    )
    order = (
        np.argsort(ids)
        if len(np.unique(ids)) == len(ids)
        else np.lexsort((*vectors.T[::-1], ids))
    )
    first_indices = order[run_offsets(ids[order])[:-1]]
    return ids[first_indices], vectors[first_indices]


def _positions_within_runs(values: np.ndarray) -> np.ndarray:
    return concat_ranges(0, np.diff(run_offsets(values)))
