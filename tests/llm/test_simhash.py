"""Test SimHash fingerprints, the Gray-order index and near-duplicate groups against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tendermill.llm.gray_index import GrayIndex, gray_rank
from tendermill.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    row_multiset,
    documents,
    edge_case_documents,
    table,
    words,
)


def compute_reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [
            b" ".join(tokens[i : i + shingle_size])
            for i in range(max(1, len(tokens) - shingle_size + 1))
        ]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(fingerprints, max_distance: int) -> list[set[int]]:
    groups = []
    for value in set(fingerprints):
        adjacent = [
            group
            for group in groups
            if any((value ^ member).bit_count() <= max_distance for member in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return groups


def generate_clustered_fingerprints(
    rng: random.Random, num_clusters: int, cluster_size: int, max_flips: int
) -> set[int]:
    return {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        for centre in [rng.getrandbits(64) for _ in range(num_clusters)]
        for _ in range(cluster_size)
    }


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = ["Two words", "two\tWORDS\n", "É", "é"]
    for _ in range(12):
        tokens = words(rng, 500)
        for _ in range(8):
            texts.append(" ".join(tokens))
            tokens[rng.randrange(500)] = "edited"
    rng.shuffle(texts)
    return [*enumerate(texts + texts[:1] * 50), *edge_case_documents()]


def compute_expected_groups(corpus, max_distance=2):
    fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in corpus
    ]
    for group in find_connected_components(
        (value for _, value in fingerprints), max_distance
    ):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        yield min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        ), members


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ ranks >> 1), ranks)


@pytest.mark.parametrize("size", [1, 4, 5, 700])
@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_index_finds_all_pairs_within_hamming_distance(size, max_distance):
    index = GrayIndex(
        np.array(
            list(generate_clustered_fingerprints(random.Random(size), 10, 100, 4))[
                :size
            ],
            np.uint64,
        )
    )
    actual_pairs = {
        (a, b)
        for left, right in index.links(max_distance)
        for a, b in zip(left, right)
        if a < b
    }
    within_distance = (
        np.bitwise_count(index.leaves[:, None] ^ index.leaves) <= max_distance
    )
    assert actual_pairs == set(zip(*np.nonzero(np.triu(within_distance, 1))))


def test_groups_match_brute_force(spark, corpus):
    groups = list(compute_expected_groups(corpus))
    assert sum(len({value for _, value in members}) > 2 for _, members in groups) > 3
    expected = Counter(
        (doc_id, to_signed_int64(value), min_id)
        for min_id, members in groups
        for doc_id, value in members
    )
    assert (
        row_multiset(
            near_duplicate_groups(
                documents(spark, corpus, "fingerprint", "component_id")
            )
        )
        == expected
    )


def test_oversized_shards_are_split_without_losing_edges(spark):
    fingerprints = generate_clustered_fingerprints(random.Random(2), 2, 300, 4)
    fingerprints_df = table(
        spark, [(to_signed_int64(value),) for value in fingerprints], "fingerprint long"
    )
    actual = {}
    for value, component_id in fingerprint_components(
        fingerprints_df, 2, max_shard_rows=64
    ).collect():
        actual.setdefault(component_id, set()).add(value % 2**64)
    expected = [
        group for group in find_connected_components(fingerprints, 2) if len(group) > 1
    ]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    docs_df = documents(spark, corpus, "fingerprint", "keeper")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        (min_id,) for min_id, _ in compute_expected_groups(corpus)
    )
    assert_colliding_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
