"""Detect and remove duplicate substrings across documents using suffix arrays.

`find_shared_passages` assigns all occurrences of a substring to the same bucket (the `home` column). Each task builds
suffix arrays over a few buckets at a time and extracts the maximal repeats. Offsets and lengths are in UTF-8 bytes.

A bucket too large for one task, e.g. for a line found in a third of all documents, is salted into parts. Spans not
marked as duplicates within their part are then compared across parts, so the result stays exact.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tendermill.llm.passages import refine_passages, find_shared_passages
from tendermill.llm.rows import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    hash_bucket,
    doc_id,
    unique_column_name,
    text_as_utf8,
    join_on_document_key,
)
from tendermill.llm.suffix_array import RepeatFinder
from tendermill.llm.workers import with_computed_columns
from tendermill.storage.scratch import materialize

ROWS_PER_BATCH = 10_000
REPEAT_ID_DIGITS = 32
# Memory overhead per passage in a task, excluding its text.
BYTES_PER_PASSAGE = 400
# Exploded windows take about 50x the space of their text. This many slices reduce the peak to about 2x.
MAX_SLICES = 32
SPANS_SCHEMA = "array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class BatchLimits:
    """Limits on the bytes of text processed at once, per task or, for `compared`, across all window-comparison tasks.

    These bound memory and disk usage and never affect which bytes are removed.
    """

    block: int = 4 << 20
    suffix_array: int = 1 << 16
    home: int = 1 << 19
    compared: int = 1 << 23


class _PassageLocation(NamedTuple):
    """The document key and byte offset of one occurrence of a passage."""

    doc: int
    version: int
    start: int


class _Shard(NamedTuple):
    """Distinct passages and their locations, sorted by document. A partial shard is one part of an oversized bucket."""

    passages: list[bytes]
    copies: list[list[_PassageLocation]]
    is_partial: bool


def remove_repeats(
    docs: DataFrame, min_length: int = 50, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also occurs in a document with a smaller id.

    Adds `removed`, the merged removed spans as `start` and `stop` byte offsets; `kept`, the remaining bytes; and
    `kept_text`, which is `kept` decoded without the partial characters left at span boundaries.

    Substrings are matched against the original input and never cross document boundaries. Repeats within a document
    or between rows with the same id are retained. Null ids sort last. Null and short texts are unchanged; a null
    text has empty `kept` and null `kept_text`. Existing columns with the output names are overwritten.
    """
    return _with_removed_spans(
        docs, min_length, limits, names=("removed", "kept", "kept_text")
    )


def deduplicate_substrings(
    docs: DataFrame, min_length: int = 50, length_column: str | None = None
) -> DataFrame:
    """Replace `text` with `kept_text` from `remove_repeats`, dropping rows that become empty. Adds no columns.

    If `length_column` exists in `docs`, it is updated to the remaining character count of each modified text.
    """
    removed_col, _kept_col, text_col = names = tuple(
        unique_column_name(docs, name) for name in ("removed", "kept", "text")
    )
    is_modified = F.size(removed_col) > 0
    updates = {"text": F.col(text_col)}
    if length_column in docs.columns:
        length = F.length(text_col).cast(docs.schema[length_column].dataType)
        updates[length_column] = F.when(is_modified, length).otherwise(
            F.col(length_column)
        )
    deduplicated = _with_removed_spans(docs, min_length, BatchLimits(), names)
    return (
        deduplicated.where(~is_modified | (F.col(text_col) != ""))
        .withColumns(updates)
        .drop(*names)
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = 50, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat shared by documents with different ids.

    The columns are `repeat_id` (a digest of the repeated bytes), `length`, `doc_id` and `start`. Repeats that span
    several buckets or sections, such as very long ones or those containing more frequent text, are reported as
    overlapping spans. In a bucket larger than `limits.home` bytes, each part's maximal repeats become candidates
    that are looked up in all parts; text not repeated within any single part is reported per window. Null and short
    texts have no repeats, duplicate rows count once, and other columns are ignored.
    """
    passages = _partition_passages(docs, min_length, limits)
    unsalted = passages.where(F.col("part") == 0)
    salted = passages.where(F.col("part") > 0)
    schema = "repeat_id string, length long, doc long, start long"
    occurrences = _map_shards(
        unsalted, lambda shard: _iter_occurrences(shard, min_length), schema, limits
    )
    candidates = _map_shards(
        salted,
        lambda shard: _iter_repeat_candidates(shard, min_length),
        "stretch binary, length long",
        limits,
    )
    occurrences = occurrences.unionByName(
        _find_occurrences_across_parts(salted, candidates, min_length)
    )
    return occurrences.select("repeat_id", "length", doc_id().alias("doc_id"), "start")


def _with_removed_spans(
    docs: DataFrame, min_length: int, limits: BatchLimits, names: tuple[str, ...]
) -> DataFrame:
    """Add the three output columns of `remove_repeats` under the given names."""
    removed_col, kept_col, kept_text_col = names
    passages = _partition_passages(docs, min_length, limits)
    schema = f"{KEY_SCHEMA}, start long, stop long, unsettled binary"
    shard_spans = materialize(
        _map_shards(
            passages,
            lambda shard: _find_duplicate_spans(shard, min_length),
            schema,
            limits,
        ),
        "cuts",
    )
    duplicates = shard_spans.where(F.col("unsettled").isNull()).drop("unsettled")
    duplicates = duplicates.unionByName(
        _find_duplicates_across_parts(
            shard_spans.where(F.col("unsettled").isNotNull()), min_length, limits
        )
    )
    spans = duplicates.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias(removed_col)
    )

    def remove_batch_spans(texts: pa.Array, span_lists: pa.Array) -> dict[str, tuple]:
        return dict(
            zip(
                names,
                zip(*map(_remove_spans, texts.to_pylist(), span_lists.to_pylist())),
            )
        )

    # Only send a text to the Python worker if it has spans to remove.
    inputs = [
        F.when(F.col(removed_col).isNull(), b"").otherwise(text_as_utf8()),
        F.col(removed_col),
    ]
    schema = f"{removed_col} {SPANS_SCHEMA}, {kept_col} binary, {kept_text_col} string"
    deduplicated = with_computed_columns(
        join_on_document_key(docs, spans), inputs, lambda: remove_batch_spans, schema
    )
    return deduplicated.withColumns(
        {
            kept_col: F.coalesce(kept_col, text_as_utf8()),
            kept_text_col: F.coalesce(kept_text_col, "text"),
        }
    )


def _partition_passages(
    docs: DataFrame, min_length: int, limits: BatchLimits
) -> DataFrame:
    """Return shared passages with a salt column, `part`: 0 for unsplit buckets, 1 and up for oversized ones."""
    passages = materialize(
        find_shared_passages(docs, min_length, limits.block), "passages"
    )
    bucket_bytes = F.sum(F.length("passage") + BYTES_PER_PASSAGE)
    part_counts = passages.groupBy("home").agg(
        F.ceil(bucket_bytes / limits.home).alias("parts")
    )
    oversized_buckets = materialize(
        part_counts.where(F.col("parts") > 1), "large-homes"
    )
    salt = F.coalesce(hash_bucket(F.col("parts"), *KEY_COLUMNS, "start") + 1, F.lit(0))
    return passages.join(oversized_buckets, "home", "left").select(
        "home", salt.alias("part"), "passage", *_PassageLocation._fields
    )


def _map_shards(
    passages: DataFrame,
    shard_fn: Callable[[_Shard], Iterable[tuple]],
    schema: str,
    limits: BatchLimits,
) -> DataFrame:
    """Apply `shard_fn` to each shard and return the resulting rows. Each task streams through its buckets."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_numpy(zero_copy_only=False).tolist() for column in batch]
            for batch in batches
        )
        shards = _iter_shards(
            (row for batch in columns for row in zip(*batch)), limits.suffix_array
        )
        rows = (row for shard in shards for row in shard_fn(shard))
        while batch := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch)), schema=arrow_schema)

    return (
        passages.repartition("home", "part")
        .sortWithinPartitions("home", "part")
        .mapInArrow(process_partition, schema)
    )


def _iter_shards(rows: Iterable[tuple], target_bytes: int) -> Iterator[_Shard]:
    """Pack small buckets into shards of about `target_bytes`. This is safe because buckets share no windows."""

    def build_shard(
        locations_by_passage: dict[bytes, set[_PassageLocation]], is_partial: bool
    ) -> _Shard:
        return _Shard(
            list(locations_by_passage),
            [sorted(locations) for locations in locations_by_passage.values()],
            is_partial,
        )

    buffer, buffered_bytes = {}, 0
    for (_bucket, part), group in groupby(rows, key=lambda row: row[:2]):
        locations_by_passage = defaultdict(set)
        for _, _, passage, *location in group:
            locations_by_passage[passage].add(_PassageLocation(*location))
        if part:
            yield build_shard(locations_by_passage, True)
            continue
        buffer |= locations_by_passage
        buffered_bytes += sum(map(len, locations_by_passage))
        if buffered_bytes >= target_bytes:
            yield build_shard(buffer, False)
            buffer, buffered_bytes = {}, 0
    if buffer:
        yield build_shard(buffer, False)


def _find_duplicate_spans(shard: _Shard, min_length: int) -> Iterator[tuple]:
    """Yield spans that duplicate an earlier document and, for a partial shard, all other spans with their bytes.

    Only the first occurrence of a passage is indexed; occurrences in later documents are full duplicates.
    """
    finder = RepeatFinder(
        shard.passages,
        np.array([locations[0].doc for locations in shard.copies]),
        min_length,
    )
    passage_indices = finder.passage.tolist()
    offsets = finder.offset.tolist()
    duplicate_spans = defaultdict(list)
    for repeat in finder.maximal_repeats():
        for suffix in repeat.echoes:
            duplicate_spans[passage_indices[suffix]].append(
                (offsets[suffix], offsets[suffix] + repeat.length)
            )

    for index, (passage, locations) in enumerate(zip(shard.passages, shard.copies)):
        spans = list(
            _split_passage_spans(
                duplicate_spans.get(index, []), len(passage), min_length
            )
        )
        for doc, version, offset in locations:
            for start, stop, is_repeat in (
                spans if doc == locations[0].doc else [(0, len(passage), True)]
            ):
                if is_repeat or shard.is_partial:
                    yield doc, version, offset + start, offset + stop, (
                        None if is_repeat else passage[start:stop]
                    )


def _split_passage_spans(
    repeats: list[tuple[int, int]], passage_length: int, window_size: int
) -> Iterator[tuple[int, int, bool]]:
    """Yield `(start, stop, is_repeat)` for the bytes covered by each run of windows inside or outside `repeats`."""
    overlap = window_size - 1
    run_start = next_window = 0
    for start, stop in sorted(repeats):
        if start > next_window:
            if next_window:
                yield run_start, next_window + overlap, True
            yield next_window, start + overlap, False
            run_start = start
        next_window = max(next_window, stop - overlap)
    if next_window:
        yield run_start, next_window + overlap, True
    if next_window + overlap < passage_length:
        yield next_window, passage_length, False


def _find_duplicates_across_parts(
    spans: DataFrame, window_size: int, limits: BatchLimits
) -> DataFrame:
    """Return spans of windows that survived deduplication in their part but match an earlier document in another.

    Most of these windows are unique and are filtered out using long anchors. The rest are compared byte for byte,
    one slice of buckets at a time, and each slice's shuffle data is released before the next slice starts.
    """
    if spans.isEmpty():
        return spans.drop("unsettled")
    spans = spans.withColumnRenamed("unsettled", "passage")
    passages = materialize(
        refine_passages(spans, window_size, limits.block), "unsettled"
    )
    num_windows = (
        passages.agg(F.sum(F.length("passage") - window_size + 1)).first()[0] or 1
    )
    num_slices = min(MAX_SLICES, math.ceil(num_windows / limits.compared))
    slices = (
        passages.where(hash_bucket(num_slices, "home") == index)
        for index in range(num_slices)
    )
    return reduce(
        DataFrame.union,
        (
            materialize(_find_repeated_runs(slice_df, window_size), "runs")
            for slice_df in slices
        ),
    )


def _find_repeated_runs(passages: DataFrame, window_size: int) -> DataFrame:
    """Return `KEY_COLUMNS`, `start` and `stop` for merged runs of windows that also occur in an earlier document."""
    windows = _explode_substrings(passages, "passage", window_size)
    windows = windows.select(
        *KEY_COLUMNS, (F.col("start") + F.col("offset")).alias("start"), "substring"
    )
    # Windows of a common phrase share a prefix, so sorting by hash first is much faster.
    by_substring = Window.partitionBy(F.hash("substring"), "substring")
    ranked = windows.withColumn("place", F.rank().over(by_substring.orderBy("doc")))
    duplicates = (
        ranked.where("place > 1")
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("start")).alias("starts"))
    )
    first_offsets = F.filter(
        "starts",
        lambda offset, i: F.coalesce(
            offset - F.get("starts", i - 1) > window_size, F.lit(True)
        ),
    )
    last_offsets = F.filter(
        "starts",
        lambda offset, i: F.coalesce(
            F.get("starts", i + 1) - offset > window_size, F.lit(True)
        ),
    )
    runs = F.zip_with(
        first_offsets,
        last_offsets,
        lambda first, last: F.struct(
            first.alias("start"), (last + window_size).alias("stop")
        ),
    )
    return duplicates.select(*KEY_COLUMNS, F.inline(runs))


def _explode_substrings(df: DataFrame, text: str, length: int | Column) -> DataFrame:
    """Explode the column named by `text` into one row per `substring` of `length`, with its zero-based `offset`."""
    exploded = df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.length(text) - length))
    )
    return exploded.withColumn(
        "substring", F.substring(text, F.col("offset") + 1, length)
    )


def _find_shared_repeats(
    shard: _Shard, min_length: int
) -> Iterator[tuple[bytes, list[tuple[bytes, int, list[_PassageLocation]]]]]:
    """Yield each cross-document maximal repeat in a shard with its `(passage, offset, locations)` occurrences."""
    # Index a passage twice if it has multiple locations, so the entire passage is detected as a repeat.
    entries = [
        (passage, group)
        for passage, locations in zip(shard.passages, shard.copies)
        for group in (locations[:1], locations[1:])
        if group
    ]
    passages, location_groups = zip(*entries)
    finder = RepeatFinder(
        passages, np.array([group[0].doc for group in location_groups]), min_length
    )
    suffixes = [
        (passages[i], offset, location_groups[i])
        for i, offset in zip(finder.passage.tolist(), finder.offset.tolist())
    ]
    for repeat in finder.maximal_repeats():
        occurrences = suffixes[repeat.first : repeat.stop]
        if any(group[-1].doc != repeat.origin for _, _, group in occurrences):
            passage, offset, _ = occurrences[0]
            yield passage[offset : offset + repeat.length], occurrences


def _iter_occurrences(shard: _Shard, min_length: int) -> Iterator[tuple]:
    for repeat, occurrences in _find_shared_repeats(shard, min_length):
        digest = hashlib.sha256(repeat).hexdigest()[:REPEAT_ID_DIGITS]
        yield from (
            (digest, len(repeat), loc.doc, loc.start + offset)
            for _, offset, locations in occurrences
            for loc in locations
        )


def _iter_repeat_candidates(
    shard: _Shard, min_length: int
) -> Iterator[tuple[bytes, int]]:
    """Yield `(bytes, substring length)` candidates to look up in other parts: full repeats and all other windows."""
    covered = defaultdict(dict)
    for repeat, occurrences in _find_shared_repeats(shard, min_length):
        yield repeat, len(repeat)
        for passage, offset, _ in occurrences:
            # The longest repeat at each offset is yielded first.
            covered[passage].setdefault(offset, offset + len(repeat))
    for passage in shard.passages:
        spans = _split_passage_spans(
            list(covered[passage].items()), len(passage), min_length
        )
        yield from (
            (passage[start:stop], min_length)
            for start, stop, is_repeat in spans
            if not is_repeat
        )


def _find_occurrences_across_parts(
    passages: DataFrame, candidates: DataFrame, window_size: int
) -> DataFrame:
    """Return all occurrences in `passages` of the candidate substrings that appear in multiple documents.

    Each distinct passage is searched once: matches are located by their first window, then verified by digest.
    """
    prefix_hash = F.xxhash64(F.substring("substring", 1, window_size)).alias("head")
    repeat_id = F.substring(F.sha2("substring", 256), 1, REPEAT_ID_DIGITS).alias(
        "repeat_id"
    )
    candidate_keys = _explode_substrings(candidates, "stretch", F.col("length")).select(
        prefix_hash, "length", repeat_id
    )
    candidate_keys = materialize(candidate_keys.distinct(), "proposals")
    hashed_passages = passages.withColumn("digest", F.unhex(F.sha2("passage", 256)))
    distinct_passages = materialize(
        hashed_passages.select("digest", "passage").distinct(), "distinct-passages"
    )

    windows = _explode_substrings(distinct_passages, "passage", window_size).select(
        "digest", "offset", prefix_hash
    )
    prefix_matches = windows.join(
        candidate_keys.select("head", "length").distinct(), "head"
    ).join(distinct_passages, "digest")
    prefix_matches = prefix_matches.withColumn(
        "substring", F.substring("passage", F.col("offset") + 1, F.col("length"))
    )
    matches = prefix_matches.select("digest", "offset", "length", repeat_id).join(
        candidate_keys, ["repeat_id", "length"], "left_semi"
    )
    # Materialize both sides of these joins so AQE can split partitions skewed by a heavily duplicated passage.
    locations = materialize(
        hashed_passages.select("digest", *_PassageLocation._fields).distinct(), "copies"
    )
    locations = locations.join(materialize(matches, "matches"), "digest")
    locations = locations.select(
        "repeat_id", "length", "doc", (F.col("start") + F.col("offset")).alias("start")
    )
    locations = materialize(locations, "occurrences")
    shared_flags = locations.groupBy("repeat_id").agg(
        (F.min("doc") < F.max("doc")).alias("is_shared")
    )
    return locations.join(
        materialize(shared_flags.where("is_shared"), "shared"), "repeat_id", "left_semi"
    )


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[list[dict], bytes | None, str | None]:
    """Remove sorted spans, returning the merged spans and the remaining bytes and text (both None if no spans)."""
    if not spans:
        return [], None, None
    merged = _merge_spans(spans)
    starts = [0, *(span["stop"] for span in merged)]
    stops = [*(span["start"] for span in merged), len(text)]
    segments = [text[start:stop] for start, stop in zip(starts, stops)]
    return (
        merged,
        b"".join(segments),
        "".join(segment.decode(errors="ignore") for segment in segments),
    )


def _merge_spans(spans: list[dict]) -> list[dict]:
    """Merge adjacent or overlapping spans. The input must be sorted."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    return merged
