"""Partition candidate duplicate text so that identical substrings always land in the same shard.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the smallest hash of its shorter
substrings. Identical windows share an anchor, and adjacent windows usually do, so anchors are far fewer than bytes.

1. Hash-partition documents into blocks of a few megabytes, and collect each block's distinct anchors.
2. Discard anchors that occur in only one document, along with their windows. Assign every other anchor to a *group*
   (the `home` column), identified by one of the text sections in which it occurs.
3. Extract each block's *passages*: maximal runs of windows in the same group.

The windows of a duplicated span mostly belong to the same group, so the span is shuffled as a single passage.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.llm.arrays import (
    RaggedArray,
    sliding_uint64,
    flatten,
    concat_ranges,
    run_offsets,
    batch_by_size,
)
from tendermill.llm.rows import KEY_COLUMNS, hash_bucket, select_with_key, text_as_utf8
from tendermill.llm.workers import prepare_workers

MIN_WINDOW_BYTES = 8
BATCH_BYTES = 1 << 16

# Documents are processed in sections of this many windows, which bounds the passage length.
WINDOWS_PER_SECTION = 1 << 14

# A group id is a block id followed by the low bits of a section index. Multiple sections may share a group id.
SECTION_BITS = 16
NO_GROUP = -1

# Records store only an anchor's low bits; the high bits are the row's bucket. Hash collisions only add extra passages.
ANCHOR_BITS = 32
OCCURRENCE_DTYPE = np.dtype(
    [("anchor", "<u4"), ("section", "<u2"), ("in_several", "?")]
)
ASSIGNMENT_DTYPE = np.dtype([("anchor", "<u4"), ("home", "<i8")])

# An odd multiplier with evenly mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. `start` is the first window's byte offset in its document."""

    section: np.ndarray
    document: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


class _AnchorConfig(NamedTuple):
    """Anchor settings: the `window` size in bytes, the number of 8-byte `words` per hash and the number of `buckets`."""

    window: int
    words: int
    buckets: int


def find_shared_passages(
    docs: DataFrame, window_bytes: int, block_bytes: int
) -> DataFrame:
    """Find passages that may be duplicated across documents.

    The result has `home`, `KEY_COLUMNS`, `start` and `passage`, the document's bytes beginning at offset `start`.
    If a substring of `window_bytes` bytes appears in multiple documents, every occurrence lies within a passage, and
    those passages share a `home`. Texts are shuffled once; a common anchor costs one record per block, not per document.
    """
    if window_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"Repeats must be at least {MIN_WINDOW_BYTES} bytes long.")
    texts = select_with_key(docs, text_as_utf8().alias("text")).filter(
        F.length("text") >= window_bytes
    )
    return _shared(
        texts, KEY_COLUMNS, window_bytes, max(1, window_bytes // 16), block_bytes
    )


def refine_passages(
    passages: DataFrame, window_bytes: int, block_bytes: int
) -> DataFrame:
    """Run the `find_shared_passages` search on existing passages, using longer anchors.

    The input has `KEY_COLUMNS`, `start` and `passage`, and each passage must be at least one window long. Anchors span
    nearly a full window here, so they also filter out the unique text around a common phrase.
    """
    texts = passages.select(
        *KEY_COLUMNS, F.col("start").alias("base"), F.col("passage").alias("text")
    )
    # Use smaller blocks: longer anchors are several times denser, and a task holds all its block's anchors in memory.
    shared = _shared(
        texts,
        [*KEY_COLUMNS, "base"],
        window_bytes,
        window_bytes // 8,
        max(1, block_bytes // 4),
    )
    return shared.select(
        "home", *KEY_COLUMNS, (F.col("base") + F.col("start")).alias("start"), "passage"
    )


def _shared(
    texts: DataFrame,
    key_columns: Sequence[str],
    window_bytes: int,
    num_words: int,
    block_bytes: int,
) -> DataFrame:
    """Find candidate shared passages in `texts`, whose rows are identified by the long-typed `key_columns`."""
    prepare_workers(texts.sparkSession)
    num_blocks = max(
        1, math.ceil((texts.agg(F.sum(F.length("text"))).first()[0] or 0) / block_bytes)
    )
    config = _AnchorConfig(window_bytes, num_words, buckets=num_blocks)

    def group_by_block():
        return texts.withColumn("block", hash_bucket(num_blocks, *key_columns)).groupBy(
            "block"
        )

    def collect_occurrences(block: pa.Table) -> pa.Table:
        return _collect_anchor_occurrences(block, key_columns, config)

    def extract_passages(block: pa.Table, assignments: pa.Table) -> pa.Table:
        return _extract_passages(block, assignments, key_columns, config)

    occurrences = group_by_block().applyInArrow(
        collect_occurrences, "bucket long, sightings binary, block long"
    )
    assignments = occurrences.groupBy("bucket").applyInArrow(
        _assign_anchor_groups, "block long, placements binary, bucket long"
    )
    schema = f"home long, {', '.join(f'{name} long' for name in key_columns)}, start long, passage binary"
    return (
        group_by_block()
        .cogroup(assignments.groupBy("block"))
        .applyInArrow(extract_passages, schema)
    )


def compute_window_anchors(
    data: np.ndarray, window_bytes: int, num_words: int
) -> np.ndarray:
    """Return the minimum hash over all substrings of `8 * num_words` bytes in each sliding window of `data`."""
    words = sliding_uint64(data).copy()
    hashes = np.zeros(len(data) - 8 * num_words + 1, np.uint64)
    for i in range(num_words):
        hashes += words[8 * i : 8 * i + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    width = 1
    target_width = window_bytes - 8 * num_words + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _iter_anchor_runs(
    texts: RaggedArray, config: _AnchorConfig
) -> Iterator[_AnchorRuns]:
    """Yield the anchor runs for all windows, in batches of sections. Each text must be at least one window long."""
    window_bytes, num_words, num_buckets = config
    window_counts = texts.lengths - window_bytes + 1
    section_counts = -(-window_counts // WINDOWS_PER_SECTION)
    section_docs = np.repeat(np.arange(len(section_counts)), section_counts)
    section_starts = (
        texts.offsets[section_docs]
        + concat_ranges(0, section_counts) * WINDOWS_PER_SECTION
    )
    section_ends = np.minimum(
        section_starts + WINDOWS_PER_SECTION,
        texts.offsets[section_docs] + window_counts[section_docs],
    )

    for batch in batch_by_size(
        section_ends - section_starts + window_bytes, BATCH_BYTES
    ):
        batch_offset = section_starts[batch.start]
        anchors = compute_window_anchors(
            texts.values[
                batch_offset : section_ends[batch.stop - 1] + window_bytes - 1
            ],
            window_bytes,
            num_words,
        )
        is_start = np.append(True, anchors[1:] != anchors[:-1])
        is_start[section_starts[batch] - batch_offset] = True
        starts = batch_offset + np.flatnonzero(is_start)
        sections = (
            batch.start + np.searchsorted(section_starts[batch], starts, "right") - 1
        )
        run_lengths = (
            np.minimum(
                np.append(starts[1:], batch_offset + len(anchors)),
                section_ends[sections],
            )
            - starts
        )
        within_text = run_lengths > 0
        starts = starts[within_text]
        sections = sections[within_text]
        run_lengths = run_lengths[within_text]
        doc_indices = section_docs[sections]
        truncated_anchors = (
            anchors[starts - batch_offset] % (num_buckets << ANCHOR_BITS)
        ).astype(np.int64)
        yield _AnchorRuns(
            sections,
            doc_indices,
            starts - texts.offsets[doc_indices],
            run_lengths,
            truncated_anchors,
        )


def _collect_anchor_occurrences(
    block: pa.Table, key_columns: Sequence[str], config: _AnchorConfig
) -> pa.Table:
    """Return a block's distinct anchors, packed into one row per anchor bucket."""
    texts = flatten(
        block.sort_by([(name, "ascending") for name in key_columns])["text"]
    )
    runs = _AnchorRuns(*map(np.concatenate, zip(*_iter_anchor_runs(texts, config))))
    order = np.argsort(runs.anchor)
    anchor_starts = run_offsets(runs.anchor[order])[:-1]
    min_per_anchor, max_per_anchor = (
        partial(ufunc.reduceat, indices=anchor_starts)
        for ufunc in (np.minimum, np.maximum)
    )

    occurrences = np.empty(len(anchor_starts), OCCURRENCE_DTYPE)
    buckets, occurrences["anchor"] = np.divmod(
        runs.anchor[order[anchor_starts]], 1 << ANCHOR_BITS
    )
    occurrences["section"] = min_per_anchor(runs.section[order]) % (1 << SECTION_BITS)
    occurrences["in_several"] = min_per_anchor(runs.document[order]) != max_per_anchor(
        runs.document[order]
    )
    unique_buckets, packed = _pack_by_key(buckets, occurrences)
    return pa.table(
        {
            "bucket": unique_buckets,
            "sightings": packed,
            "block": pa.repeat(block["block"][0], len(unique_buckets)),
        }
    )


def _assign_anchor_groups(bucket: pa.Table) -> pa.Table:
    """Assign a group to each anchor found in multiple documents, returning one packed row per block that has any."""
    packed = flatten(bucket["sightings"])
    occurrences = packed.values.view(OCCURRENCE_DTYPE)
    order = np.argsort(occurrences["anchor"])
    anchors = occurrences["anchor"][order]
    blocks = np.repeat(
        bucket["block"].to_numpy(), packed.lengths // OCCURRENCE_DTYPE.itemsize
    )[order]

    offsets = run_offsets(anchors)
    counts = np.diff(offsets)
    group_ids = np.minimum.reduceat(
        blocks << SECTION_BITS | occurrences["section"][order], offsets[:-1]
    )
    is_shared = np.repeat(counts > 1, counts) | occurrences["in_several"][order]
    assignments = np.empty(np.count_nonzero(is_shared), ASSIGNMENT_DTYPE)
    assignments["anchor"], assignments["home"] = (
        anchors[is_shared],
        np.repeat(group_ids, counts)[is_shared],
    )
    unique_blocks, packed = _pack_by_key(blocks[is_shared], assignments)
    return pa.table(
        {
            "block": unique_blocks,
            "placements": packed,
            "bucket": pa.repeat(bucket["bucket"][0], len(unique_blocks)),
        }
    )


def _extract_passages(
    block: pa.Table,
    assignments: pa.Table,
    key_columns: Sequence[str],
    config: _AnchorConfig,
) -> pa.Table:
    packed = flatten(assignments["placements"])
    records = packed.values.view(ASSIGNMENT_DTYPE)
    buckets = np.repeat(
        assignments["bucket"].to_numpy(), packed.lengths // ASSIGNMENT_DTYPE.itemsize
    )
    anchors = buckets << ANCHOR_BITS | records["anchor"]
    order = np.argsort(anchors)
    # Append a maximum-value sentinel so searchsorted always returns a valid index.
    anchors = np.append(anchors[order], 2**63 - 1)
    anchor_groups = np.append(records["home"][order], NO_GROUP)

    texts = flatten(block["text"])
    span_batches = [np.zeros((4, 0), np.int64)]
    for runs in _iter_anchor_runs(texts, config):
        anchor_indices = np.searchsorted(anchors, runs.anchor)
        group_ids = np.where(
            anchors[anchor_indices] == runs.anchor,
            anchor_groups[anchor_indices],
            NO_GROUP,
        )
        first_runs = np.flatnonzero(
            np.append(
                True,
                (group_ids[1:] != group_ids[:-1])
                | (runs.section[1:] != runs.section[:-1]),
            )
        )
        span_lengths = np.add.reduceat(runs.windows, first_runs) + config.window - 1
        spans = np.stack(
            [
                group_ids[first_runs],
                runs.document[first_runs],
                runs.start[first_runs],
                span_lengths,
            ]
        )
        span_batches.append(spans[:, group_ids[first_runs] != NO_GROUP])

    group_ids, doc_indices, starts, lengths = np.concatenate(span_batches, axis=1)
    byte_ranges = zip((texts.offsets[doc_indices] + starts).tolist(), lengths.tolist())
    passages = pa.array(
        [
            texts.values[offset : offset + size].tobytes()
            for offset, size in byte_ranges
        ],
        pa.binary(),
    )
    doc_keys = {name: block[name].take(doc_indices) for name in key_columns}
    return pa.table(
        {"home": group_ids, **doc_keys, "start": starts, "passage": passages}
    )


def _pack_by_key(keys: np.ndarray, records: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct keys and each key's records packed into a single binary value."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    return keys[order[offsets[:-1]]], RaggedArray(
        records.take(order), offsets
    ).to_binary().cast(pa.binary())
