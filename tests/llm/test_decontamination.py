"""Test positional index search and decontamination against brute-force references."""

import random
import re
from collections import Counter

import pytest

from tendermill.llm.decontamination import measure_contamination, drop_contaminated
from tendermill.llm.positional_index import PositionalIndex
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
    table,
    with_colliding_columns,
    words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def extract_terms(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(corpus, items) -> Counter:
    ngram_index = {}
    for item_id, text in items:
        terms = extract_terms(text)
        for start in range(max(1, len(terms) - 9) if terms else 0):
            ngram_index.setdefault(terms[start : start + 10], set()).add(item_id)
    results = Counter()
    for doc_id, text in corpus:
        terms = extract_terms(text)
        matched_positions = set()
        matched_ids = set()
        for n in set(map(len, ngram_index)):
            for start in range(len(terms) - n + 1):
                if terms[start : start + n] in ngram_index:
                    matched_positions.update(range(start, start + n))
                    matched_ids |= ngram_index[terms[start : start + n]]
        results[
            doc_id,
            len(terms),
            tuple(sorted(matched_positions)),
            tuple(sorted(map(str, matched_ids - {None}))),
            bool(matched_positions),
        ] += 1
    return results


@pytest.fixture(scope="module")
def case():
    rng = random.Random(11)
    long_item = words(rng, 30)
    other_item = words(rng, 12)
    null_id_text = random_text(rng, 10)
    items = [
        (2, " ".join(long_item)),
        (10, " ".join(long_item[5:20])),
        (10, " ".join(other_item)),
        (3, "Short, ITEM!"),
        (4, "one"),
    ]
    items += [(5, None), (6, "..."), (None, null_id_text), items[0], (7, "la " * 12)]
    texts = [
        f"{random_text(rng, 9)} {' '.join(long_item)} {random_text(rng, 9)}",
        " ".join(long_item[:9]),
        " ".join(long_item[9:14]),
        " ".join(long_item[:10]) + " break " + " -- ".join(other_item),
        "a short\nitem and a SHORT_ITEM",
        "la " * 9,
        "la " * 25,
        null_id_text,
        f"{random_text(rng, 30_000)} {' '.join(long_item[-10:])}",
    ]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[3]),
        *edge_case_documents(),
    ], items


@pytest.mark.parametrize("segment_bytes", [1 << 20, 300])
def test_contamination_matches_brute_force(spark, case, segment_bytes):
    corpus, items = case
    index = PositionalIndex.build(
        documents(spark, corpus, "segment", "n_words").coalesce(2), None, segment_bytes
    )
    benchmark_df = with_colliding_columns(
        table(spark, items, BENCHMARK_SCHEMA), "terms", "phrase_id"
    )
    assert row_multiset(
        measure_contamination(index, benchmark_df)
    ) == brute_force_contamination(corpus, items)


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_persisted_index_supports_batched_proximity_search(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(0, 40)) for _ in range(30)
    ]
    phrases = [rng.choices("abcdef", k=rng.randint(0, 4)) for _ in range(40)]
    expected = Counter()
    for phrase_id, phrase in enumerate(phrases):
        pattern = re.compile(".*?".join(phrase))
        for doc_id, text in enumerate(map("".join, texts)):
            for match in filter(
                None,
                (pattern.match(text, start) for start in range(len(text)) if phrase),
            ):
                expected[str(phrase_id), doc_id, match.start(), match.end() - 1] += (
                    len(match[0]) <= len(phrase) + slop
                )

    PositionalIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), str(tmp_path / "index")
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    matches_df = index.search(
        table(spark, enumerate(phrases), "phrase_id long, terms array<string>"),
        slop,
        800,
    )
    assert (
        row_multiset(matches_df, "phrase_id", "doc_id", "first_word", "last_word")
        == +expected
    )


def test_drops_only_contaminated_rows(spark, case):
    corpus, items = case
    docs_df = documents(spark, corpus, "contaminated")
    clean_df = drop_contaminated(docs_df, table(spark, items, BENCHMARK_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert row_multiset(clean_df, "doc_id") == Counter(
        row[:1]
        for row in brute_force_contamination(corpus, items).elements()
        if not row[-1]
    )
    assert_colliding_columns_preserved(clean_df)


def test_handles_empty_corpus_or_benchmark(spark, case):
    assert measure_contamination(
        PositionalIndex.build(documents(spark, [])),
        table(spark, case[1], BENCHMARK_SCHEMA),
    ).isEmpty()
    index = PositionalIndex.build(documents(spark, [(1, "two words")]))
    assert row_multiset(
        measure_contamination(index, table(spark, [], BENCHMARK_SCHEMA))
    ) == {(1, 2, (), (), False): 1}
