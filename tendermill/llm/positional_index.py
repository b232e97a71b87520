"""A persisted positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document: a *segment* holds a few megabytes of text, with consecutive word positions.
Building it therefore needs no shuffle, and posting lists stay short even for the most frequent terms.
A search fetches the posting lists of the query terms and intersects them within each segment, shortest first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tendermill.llm.arrays import (
    RaggedArray,
    flatten,
    lengths_to_offsets,
    concat_ranges,
    batch_by_size,
    split_at_punctuation,
)
from tendermill.llm.rows import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    ascii_lower,
    hash_bucket,
    doc_id,
    select_with_key,
    text_as_utf8,
)
from tendermill.llm.workers import prepare_workers
from tendermill.session import default_settings
from tendermill.storage.scratch import materialize, create_scratch_folder

ENTRY_SCHEMA = f"kind string, segment long, term binary, positions array<int>, {KEY_SCHEMA}, first long, n_words long"
CANDIDATE_BATCH_SIZE = 1 << 19
POSITION_BITS = 32

# Lets a task write the posting and document partitions concurrently, avoiding a sort.
WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms: runs of letters, digits and non-ASCII characters, with A-Z lowercased."""
    return F.regexp_extract_all(
        ascii_lower(text), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index made up of a postings table and a documents table.

    `postings` has `segment`, `term` and the term's ascending `positions` in the segment. `documents` has one row
    per input row, with `segment`, `KEY_COLUMNS`, the position of the `first` word, and `n_words`.
    """

    postings: DataFrame
    documents: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str | None = None, segment_bytes: int = 8 << 20
    ) -> PositionalIndex:
        """Index all words in `docs` into a new folder (a scratch folder by default). Null texts count as empty."""
        spark = docs.sparkSession
        prepare_workers(spark)
        folder = folder or f"{create_scratch_folder(spark, 'index')}/entries"
        schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The same task attempt writes a segment's postings and documents, so their segment ids are consistent.
            segment_ids = count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                for segment_rows in batch_by_size(
                    flatten(batch["text"]).lengths, segment_bytes
                ):
                    yield from _build_segment_entries(
                        next(segment_ids), batch[segment_rows], schema
                    )

        with default_settings(spark, WRITER_SETTINGS):
            entries = select_with_key(docs, text_as_utf8().alias("text")).mapInArrow(
                index_partition, ENTRY_SCHEMA
            )
            entries.write.option("parquet.enable.dictionary", False).partitionBy(
                "kind"
            ).parquet(folder)
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PositionalIndex:
        """Load an index written by `build`."""
        entries = spark.read.schema(ENTRY_SCHEMA).parquet(folder)
        return cls(
            entries.where(F.col("kind") == "posting").select(
                "segment", "term", "positions"
            ),
            entries.where(F.col("kind") == "document").select(
                "segment", *KEY_COLUMNS, "first", "n_words"
            ),
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = 32 << 20
    ) -> DataFrame:
        """Find all matches of `phrases`, which has `phrase_id` and a `terms` array as returned by `extract_terms`.

        A match has the terms in order with at most `slop` intervening words; only the shortest match per start
        position is returned. The result has `phrase_id` and `phrase` as strings, `doc_id`, `KEY_COLUMNS`, and the
        zero-based positions of the match's `first_word` and `last_word` in the document. Phrase ids need not be
        unique, and empty phrases match nothing. Phrases are deduplicated before searching, and their size is
        estimated so they can be broadcast in blocks of about `block_bytes`.
        """
        queries = phrases.select(
            F.col("phrase_id").cast("string"),
            F.array_join("terms", " ").alias("phrase"),
        )
        queries = materialize(
            queries.where(F.col("phrase") != "").distinct(), "phrases"
        )
        deduped = (
            queries.select("phrase")
            .distinct()
            .withColumn("terms", F.split("phrase", " ").cast("array<binary>"))
        )
        size = queries.agg(
            F.sum(F.octet_length("phrase"))
            + 8 * F.count("*") * F.max(F.size(F.split("phrase", " ")))
        )
        num_blocks = math.ceil((size.first()[0] or 1) / block_bytes)
        block_id = hash_bucket(num_blocks, "phrase")
        block_matches = (
            self._search_block(deduped.where(block_id == i).toArrow(), slop)
            for i in range(num_blocks)
        )
        return (
            reduce(DataFrame.union, block_matches)
            .join(queries, "phrase")
            .withColumn("doc_id", doc_id())
        )

    def _search_block(self, phrases: pa.Table, slop: int) -> DataFrame:
        spark = self.postings.sparkSession
        prepare_workers(spark)
        lengths = pc.list_value_length(phrases["terms"]).to_numpy()
        terms = pc.list_flatten(phrases["terms"]).combine_chunks().dictionary_encode()
        term_ids = np.full((len(lengths), lengths.max(initial=1)), -1, np.int64)
        term_ids[np.arange(term_ids.shape[1]) < lengths[:, None]] = (
            terms.indices.to_numpy()
        )
        phrases_broadcast = spark.sparkContext.broadcast(
            (phrases["phrase"].combine_chunks(), term_ids)
        )

        def search_segment(postings: pa.Table, documents: pa.Table) -> pa.Table:
            phrase_texts, phrase_terms = phrases_broadcast.value
            phrase_idx, first_pos, last_pos = _Postings(postings).matches(
                phrase_terms, slop
            )
            documents = documents.sort_by(
                [("first", "ascending"), ("n_words", "ascending")]
            )
            doc_starts = documents["first"].to_numpy()
            doc_idx = np.searchsorted(doc_starts, first_pos, "right") - 1
            matches = {
                "phrase": phrase_texts.take(phrase_idx),
                **{name: documents[name].take(doc_idx) for name in KEY_COLUMNS},
                "first_word": first_pos - doc_starts[doc_idx],
                "last_word": last_pos - doc_starts[doc_idx],
            }
            return pa.table(matches).filter(
                matches["last_word"] < documents["n_words"].to_numpy()[doc_idx]
            )

        vocabulary = pa.table(
            {"term": terms.dictionary, "number": np.arange(len(terms.dictionary))}
        )
        postings_df = self.postings.join(
            F.broadcast(spark.createDataFrame(vocabulary)), "term"
        ).drop("term")
        segments = postings_df.groupBy("segment").cogroup(
            self.documents.toDF(*self.documents.columns).groupBy("segment")
        )
        schema = f"phrase string, {KEY_SCHEMA}, first_word long, last_word long"
        matches_df = materialize(
            segments.applyInArrow(search_segment, schema), "matches"
        )
        phrases_broadcast.destroy()
        return matches_df


class _Postings:
    """The posting lists of one segment, stored as a sorted array of bit-packed (term id, position) pairs."""

    def __init__(self, postings: pa.Table):
        term_ids = np.repeat(
            postings["number"].to_numpy(),
            pc.list_value_length(postings["positions"]).to_numpy(),
        )
        entries = (
            term_ids << POSITION_BITS
            | pc.list_flatten(postings["positions"]).to_numpy()
        )
        self._entries = np.append(np.sort(entries), 1 << 62)

    def matches(self, phrases: np.ndarray, slop: int) -> np.ndarray:
        """Return each match's phrase index, first and last position. `phrases` has rows of term ids padded with -1."""
        list_starts = np.searchsorted(
            self._entries, np.arange(phrases.max(initial=0) + 2) << POSITION_BITS
        )
        term_freq = np.append(np.diff(list_starts), len(self._entries))[phrases]
        min_freq = term_freq.min(axis=1)
        candidate_phrases = np.flatnonzero(min_freq)

        results = [np.zeros((3, 0), np.int64)]
        for batch_rows in batch_by_size(
            min_freq[candidate_phrases] * (slop + 1), CANDIDATE_BATCH_SIZE
        ):
            batch = candidate_phrases[batch_rows]
            terms = phrases[batch]
            freq_order = np.argsort(term_freq[batch], axis=1)
            rarest = np.take_along_axis(terms, freq_order[:, :1], axis=1).ravel()
            phrase = np.repeat(np.arange(len(batch)), min_freq[batch])
            rarest_positions = self._entries[
                concat_ranges(list_starts[rarest], min_freq[batch])
            ] % (1 << POSITION_BITS)
            starts = (rarest_positions - freq_order[phrase, 0])[:, None] - np.arange(
                slop + 1
            )
            candidates = np.unique(
                (phrase[:, None] << POSITION_BITS | starts)[starts >= 0]
            )
            phrase, start = np.divmod(candidates, 1 << POSITION_BITS)

            for offsets in freq_order.T[1:]:
                offset = offsets[phrase]
                term = terms[phrase, offset]
                within_slop = (term < 0) | (
                    self._next(term, start + offset) - offset <= start + slop
                )
                phrase = phrase[within_slop]
                start = start[within_slop]
            phrase, start, last = self._in_order(terms, phrase, start, slop)
            results.append(np.stack([batch[phrase], start, last]))
        return np.concatenate(results, axis=1)

    def _in_order(
        self, terms: np.ndarray, phrase: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Return the candidates whose terms occur in order from `start`, along with the last term's position."""
        last = start - 1
        for offset, column in enumerate(terms.T):
            term = column[phrase]
            last = np.where(term < 0, last, self._next(term, last + 1))
            within_slop = last <= start + offset + (slop if offset else 0)
            phrase = phrase[within_slop]
            start = start[within_slop]
            last = last[within_slop]
        return phrase, start, last

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after `position`, or a value past all positions if there is none."""
        base = term << POSITION_BITS
        return self._entries[np.searchsorted(self._entries, base + position)] - base


def _build_segment_entries(
    segment_id: int, docs: pa.RecordBatch, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def make_batch(kind: str, num_rows: int, **columns: object) -> pa.RecordBatch:
        columns |= {
            "kind": pa.repeat(kind, num_rows),
            "segment": pa.repeat(segment_id, num_rows),
        }
        arrays = [
            (
                pa.array(columns[f.name], f.type)
                if f.name in columns
                else pa.nulls(num_rows, f.type)
            )
            for f in schema
        ]
        return pa.record_batch(arrays, schema=schema)

    words, doc_offsets = split_at_punctuation(docs["text"])
    key_columns = {name: docs[name] for name in KEY_COLUMNS}
    yield make_batch(
        "document",
        len(docs),
        **key_columns,
        first=doc_offsets[:-1],
        n_words=np.diff(doc_offsets),
    )

    terms = words.dictionary_encode()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << POSITION_BITS | np.arange(len(term_ids))).astype(
        np.int32
    )
    posting_lists = RaggedArray(
        positions, lengths_to_offsets(np.bincount(term_ids))
    ).to_lists()
    yield make_batch(
        "posting", len(posting_lists), term=terms.dictionary, positions=posting_lists
    )
