"""Test suffix arrays, maximal repeats and substring deduplication against brute-force references."""

import random
import re
from collections import Counter, defaultdict
from math import inf

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tendermill.llm.repeats import (
    BatchLimits,
    remove_repeats,
    find_repeat_groups,
    deduplicate_substrings,
)
from tendermill.llm.suffix_array import RepeatFinder
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
    words,
)
from tests.metrics import collect_stage_metrics


def find_repeats_brute_force(corpus, min_length: int) -> Counter:
    ranked_docs = [
        (doc_id, inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in corpus
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(ranked_docs, key=lambda row: row[1]):
        for start in range(len(data) - min_length + 1):
            min_rank_by_window.setdefault(data[start : start + min_length], rank)
    results = Counter()
    for doc_id, rank, data in ranked_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if min_rank_by_window[data[start : start + min_length]] < rank:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        results[
            doc_id,
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        ] += 1
    return results


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(7)
    shared_text = random_text(rng, 30)
    base_words = words(rng, 200)
    texts = [
        f"{random_text(rng, 20)} {shared_text} {random_text(rng, 20)}"
        for _ in range(40)
    ]
    texts += [
        " ".join(word if rng.random() > 0.03 else "x" for word in base_words)
        for _ in range(25)
    ]
    texts += [random_text(rng, 50)] * 20 + [random_text(rng, 60) for _ in range(20)]
    texts += ["ab" * size for size in (24, 25, 26, 400)] + [
        shared_text[:30],
        shared_text[30:60],
        f"{random_text(rng, 30)} " * 3,
    ]
    rng.shuffle(texts)
    edge_cases = edge_case_documents()
    longest_text = max((text or "" for _, text in edge_cases), key=len)
    return [
        *enumerate(texts),
        *edge_cases,
        (9500, longest_text[1000:60_000]),
        (9501, "z" * 20_000),
        (None, texts[0]),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=14).map(str.encode), min_size=1, max_size=4
    ),
    st.integers(1, 5),
)
def test_maximal_repeats_and_occurrences_match_brute_force(passages, min_length):
    occurrences = defaultdict(set)
    for passage_id, passage in enumerate(passages):
        for start in range(len(passage)):
            for stop in range(start + min_length, len(passage) + 1):
                occurrences[passage[start:stop]].add((passage_id, start))
    expected = {
        text: positions
        for text, positions in occurrences.items()
        if len(positions) > 1
        and all(
            len(occurrences.get(extended, ())) < len(positions)
            for char in (b"a", b"b")
            for extended in (char + text, text + char)
        )
    }

    finder = RepeatFinder(passages, np.arange(len(passages)), min_length)
    suffixes = list(zip(finder.passage.tolist(), finder.offset.tolist()))
    actual = {}
    for repeat in finder.maximal_repeats():
        passage_id, start = suffixes[repeat.first]
        actual[passages[passage_id][start : start + repeat.length]] = set(
            suffixes[repeat.first : repeat.stop]
        )
    assert actual == expected


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (50, BatchLimits()),
        (50, BatchLimits(block=9000, suffix_array=500, home=700)),
        (17, BatchLimits(block=50_000)),
    ],
    ids=["usual", "homes split into parts", "short repeats"],
)
def test_removal_matches_brute_force(spark, corpus, length, sizes):
    result_df = remove_repeats(
        documents(spark, corpus, "removed", "kept"), length, sizes
    )
    assert row_multiset(
        result_df, "doc_id", "removed", "kept"
    ) == find_repeats_brute_force(corpus, length)


def test_unique_text_around_shared_phrase_is_not_shuffled_per_window(spark):
    rng = random.Random(11)
    phrase = random_text(rng, 30)[:45]
    corpus = [
        (doc_id, f"{rng.randbytes(20).hex()}{phrase}{rng.randbytes(20).hex()}")
        for doc_id in range(1000)
    ]
    docs_df = documents(spark, corpus)
    actual = Counter()

    def run_deduplication():
        actual.update(
            row_multiset(
                remove_repeats(docs_df, 50, BatchLimits(home=50_000)),
                "doc_id",
                "removed",
                "kept",
            )
        )

    assert max(
        collect_stage_metrics(spark, "shuffleWriteRecords", run_deduplication)
    ) < 8 * len(corpus)
    assert actual == find_repeats_brute_force(corpus, 50)


def test_batched_comparison_matches_brute_force(spark, corpus):
    result_df = remove_repeats(
        documents(spark, corpus[:60]), 50, BatchLimits(home=700, compared=5000)
    )
    assert row_multiset(
        result_df, "doc_id", "removed", "kept"
    ) == find_repeats_brute_force(corpus[:60], 50)
    assert (
        len(
            {
                path.rpartition("/")[0]
                for path in result_df.inputFiles()
                if "tendermill-runs" in path
            }
        )
        > 1
    )


def test_default_min_repeat_length_is_50_bytes(spark):
    shared_text = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    docs_df = documents(
        spark,
        [
            (1, f"<{shared_text}>"),
            (2, f"[{shared_text[:49]}]"),
            (3, f"({shared_text})"),
        ],
    )
    assert dict(
        row_multiset(remove_repeats(docs_df), "doc_id", "kept_text").keys()
    ) == {
        1: f"<{shared_text}>",
        2: f"[{shared_text[:49]}]",
        3: "()",
    }


def test_repeat_group_lists_all_occurrences(spark):
    passage = random_text(random.Random(8), 40)
    docs_df = documents(
        spark,
        [
            (1, f"a{passage}b"),
            (2, f"cc{passage}d"),
            (3, passage),
            (4, "other"),
            (5, None),
        ],
    )
    groups_df = find_repeat_groups(docs_df)
    size = len(passage.encode())
    assert row_multiset(groups_df, "length", "doc_id", "start") == Counter(
        [(size, 1, 1), (size, 2, 2), (size, 3, 0)]
    )
    assert len(row_multiset(groups_df, "repeat_id")) == 1


@pytest.mark.parametrize(
    "home", [1 << 19, 3000, 200], ids=["whole homes", "few parts", "a part per passage"]
)
def test_repeat_groups_keep_all_occurrences_when_bucket_is_split(spark, home):
    rng = random.Random(10)
    base_words = words(rng, 80)
    texts = [
        " ".join(word if rng.random() > 0.04 else "x" for word in base_words)
        for _ in range(20)
    ]
    corpus = list(enumerate([*texts, *[random_text(rng, 30)] * 3]))
    doc_bytes = {doc_id: text.encode() for doc_id, text in corpus}
    groups = defaultdict(list)
    covered_offsets = defaultdict(set)
    for repeat_id, length, doc_id, start in find_repeat_groups(
        documents(spark, corpus), 50, BatchLimits(home=home)
    ).collect():
        groups[repeat_id, doc_bytes[doc_id][start : start + length]].append(
            (doc_id, start)
        )
        covered_offsets[doc_id].update(range(start, start + length))

    for (_, repeat), occurrences in groups.items():
        expected = [
            (doc, offset)
            for doc, text in doc_bytes.items()
            for offset in range(len(text))
            if text.startswith(repeat, offset)
        ]
        assert (
            sorted(occurrences) == expected and len({doc for doc, _ in occurrences}) > 1
        )
    for doc_id, spans, _ in find_repeats_brute_force(corpus, 50):
        assert all(covered_offsets[doc_id].issuperset(range(*span)) for span in spans)


def test_deduplication_preserves_schema_and_utf8_boundaries(spark):
    passage = random_text(random.Random(9), 40)
    # é and è share their first UTF-8 byte, so the removed span ends mid-character.
    rows = [
        (1, f"{passage}é"),
        (2, f"new {passage}è end"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows, "removed", "kept").withColumn("n_chars", F.lit(-1))
    deduplicated_df = deduplicate_substrings(docs_df, length_column="n_chars")
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert set(row_multiset(deduplicated_df, "doc_id", "text", "n_chars")) == {
        (1, f"{passage}é", -1),
        (2, "new  end", 8),
        (4, None, -1),
        (5, "", -1),
    }
    assert_colliding_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
