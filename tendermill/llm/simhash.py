"""Near-duplicate detection using SimHash fingerprints and a Gray-order index.

Texts are read once and never shuffled. Fingerprints are deduplicated and assigned to bounded-size shards so that
every near-duplicate pair shares a shard, and each shard is searched with a `GrayIndex`. A shard emits one edge per
linked fingerprint rather than every pair, and connected components merges the results across shards.
"""

import math
from collections.abc import Iterable
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.llm.arrays import (
    flatten,
    concat_ranges,
    run_offsets,
    split_at_whitespace,
)
from tendermill.llm.components import connected_components
from tendermill.llm.gray_index import GrayIndex
from tendermill.llm.rows import (
    KEY_COLUMNS,
    doc_id,
    document_key_exprs,
    select_with_key,
    unique_column_name,
    text_as_utf8,
)
from tendermill.llm.workers import prepare_workers, with_computed_columns
from tendermill.storage.scratch import materialize

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
SHARD_KEYS = ["mask", "pattern"]


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash `fingerprint`: a long with the bits set in more than half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is `shingle_words` consecutive words
    joined by spaces, weighted by its frequency. A text with fewer words forms a single shingle, and a
    null or blank text has a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return with_computed_columns(
        docs,
        [text_as_utf8()],
        lambda: partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`, including duplicate rows.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, so all null and blank
    texts are linked. `component_id` is the smallest id in the connected component, or null if all its ids are null.
    Columns other than `doc_id` and `text` are ignored, and empty input produces empty output.
    """
    groups = _with_canonical_keys(docs, shingle_words, max_distance)
    return groups.select(
        doc_id().alias("doc_id"),
        "fingerprint",
        doc_id("keeper.doc").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the row with the smallest id from each of the `near_duplicate_groups`, unchanged.

    Ties on id are broken by text hash, and exact duplicates are reduced to one row.
    """
    groups = _with_canonical_keys(docs, shingle_words, max_distance)
    join_keys = [unique_column_name(docs, name) for name in KEY_COLUMNS]
    canonical_keys = (
        groups.filter(F.struct(*KEY_COLUMNS) == F.col("keeper"))
        .select(*KEY_COLUMNS)
        .toDF(*join_keys)
    )
    canonical_docs = docs.withColumns(dict(zip(join_keys, document_key_exprs()))).join(
        canonical_keys, join_keys, "left_semi"
    )
    return canonical_docs.dropDuplicates(join_keys).drop(*join_keys)


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int, max_shard_rows: int = 1 << 14
) -> DataFrame:
    """Return `fingerprint` and `component` for each distinct fingerprint within `max_distance` bits of another."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15.")
    prepare_workers(fingerprints.sparkSession)

    def find_spanning_edges(shard: pa.Table) -> pa.Table:
        index = GrayIndex(shard["fingerprint"].to_numpy().view(np.uint64))
        leaves = index.leaves.view(np.int64)
        roots = leaves[index.roots(max_distance)]
        return pa.table(
            {"leaf": leaves[leaves != roots], "root": roots[leaves != roots]}
        )

    shards = _assign_shards(
        fingerprints.select("fingerprint"), max_distance, max_shard_rows
    )
    edges = shards.groupBy(*SHARD_KEYS).applyInArrow(
        find_spanning_edges, "leaf long, root long"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's `KEY_COLUMNS` and `fingerprint`, with the smallest key in its group as `keeper`."""
    fingerprints = materialize(
        with_fingerprints(select_with_key(docs, "text"), shingle_words).drop("text"),
        "fingerprints",
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*KEY_COLUMNS)).alias("keeper")
        ),
        "distinct",
    )
    components = fingerprint_components(distinct, max_distance)
    min_keys = (
        distinct.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("keeper").alias("best"))
    )
    component_keys = components.join(materialize(min_keys, "keepers"), "component")
    canonical_keys = distinct.join(component_keys, "fingerprint", "left").select(
        "fingerprint", F.coalesce("best", "keeper")
    )
    # Materialize both sides so AQE can split partitions skewed by a large group of exact duplicates.
    return fingerprints.join(
        materialize(canonical_keys.toDF("fingerprint", "keeper"), "keepers"),
        "fingerprint",
    )


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, max_rows: int
) -> DataFrame:
    """Assign fingerprints to shards keyed by a bit `mask` and the masked value, `pattern`.

    Near-duplicate fingerprints match on at least one of any `max_distance + 1` disjoint bands of bits. The initial
    bands are just wide enough for uniformly distributed fingerprints. Oversized shards are split again by the
    same rule, using all the bits not yet in their mask.
    """
    num_bands = max_distance + 1
    target_rows = max(1, max_rows // 8)
    band_width = max(4, math.ceil(math.log2(1 + fingerprints.count() / target_rows)))
    child_masks = {
        0: _refine_masks(0, range(min(64, band_width * num_bands)), num_bands)
    }
    pending = fingerprints.withColumn("mask", _to_signed_long(0))
    finalized = []
    while True:
        mask_lookup = F.create_map(
            *(
                x
                for mask in child_masks
                for x in (
                    _to_signed_long(mask),
                    F.array(*map(_to_signed_long, child_masks[mask])),
                )
            )
        )
        assignments = pending.select(
            "fingerprint", F.explode(mask_lookup[F.col("mask")]).alias("mask")
        )
        assignments = assignments.withColumn(
            "pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        shard_sizes = assignments.groupBy(*SHARD_KEYS).count()
        oversized = materialize(
            shard_sizes.filter(
                (F.col("count") > max_rows) & (F.bit_count("mask") <= 64 - num_bands)
            ),
            "hot",
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, assignments)
        finalized.append(assignments.join(oversized, SHARD_KEYS, "left_anti"))
        pending = materialize(
            assignments.join(oversized, SHARD_KEYS, "left_semi"), "crowded"
        )
        # Safe to collect: the number of masks depends on the split depth, not the row count.
        masks = [
            row.mask % 2**64 for row in oversized.select("mask").distinct().collect()
        ]
        child_masks = {
            mask: _refine_masks(mask, range(64), num_bands) for mask in masks
        }


def _refine_masks(mask: int, bits: Iterable[int], num_bands: int) -> list[int]:
    free_bits = [1 << bit for bit in bits if not mask >> bit & 1]
    return [mask + sum(free_bits[band::num_bands]) for band in range(num_bands)]


def _to_signed_long(unsigned: int) -> Column:
    return F.lit(unsigned - (unsigned >> 63 << 64)).cast("long")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict[str, np.ndarray]:
    words, doc_offsets = split_at_whitespace(texts)
    empty, space = (pa.scalar(value, words.type) for value in (b"", b" "))
    word_buffer, word_offsets = flatten(
        pc.binary_join_element_wise(words, empty, space)
    )
    word_counts = np.diff(doc_offsets)
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_widths + 1, 0)

    doc_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = concat_ranges(doc_offsets[:-1], shingle_counts)
    starts = word_offsets[first_words]
    stops = word_offsets[first_words + shingle_widths[doc_indices]] - 1
    slice_bytes = word_buffer.tobytes().__getitem__
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(doc_indices), SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + SHINGLE_BATCH_SIZE)
        shingles = map(
            slice_bytes, map(slice, starts[batch].tolist(), stops[batch].tolist())
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bits = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .astype(np.uint16)
            .reshape(-1, 64)
        )
        run_starts = run_offsets(doc_indices[batch])[:-1]
        # Sum four 16-bit counters per uint64; a batch is too small to overflow them.
        bit_counts[doc_indices[batch][run_starts]] += np.add.reduceat(
            bits.view(np.uint64), run_starts
        ).view(np.uint16)
    majority = 2 * bit_counts > shingle_counts[:, None]
    return {"fingerprint": np.packbits(majority, bitorder="little").view("<i8")}
