"""Test token counts against the tokenizer libraries, and the token count cache."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tendermill.llm.piece_model import resolve_tokenizer_path
from tendermill.llm.token_counts import count_tokens
from tests.llm.corpus import row_multiset, documents, edge_case_documents

PIECES = resolve_tokenizer_path("piece_bpe_32k.model")
BYTES = resolve_tokenizer_path("byte_bpe_50k.json")


def get_reference_token_counts(path, texts: list[str]) -> list[int]:
    if path.suffix == ".model":
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(
                    texts
                ),
            )
        )
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]


@pytest.mark.parametrize("path", [PIECES, BYTES], ids=lambda path: path.name)
def test_counts_match_reference_tokenizer_and_cache_is_deduplicated(
    spark, tmp_path, path
):
    corpus = [
        *edge_case_documents(),
        (1, "<s> <|endoftext|>"),
        *((doc_id, "a common text") for doc_id in range(2, 40)),
    ]
    texts = [text or "" for _, text in corpus]
    byte_counts = (len(text.encode()) for text in texts)
    expected = Counter(
        zip(
            (doc_id for doc_id, _ in corpus),
            byte_counts,
            get_reference_token_counts(path, texts),
        )
    )
    docs_df = documents(
        spark, corpus, "n_tokens", "content", "content_digest", "holder"
    )
    assert (
        row_multiset(
            count_tokens(docs_df, path, str(tmp_path)), "doc_id", "n_bytes", "n_tokens"
        )
        == expected
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(set(texts))


def test_cached_counts_are_reused_and_only_misses_are_appended(spark, tmp_path):
    count_tokens(documents(spark, [(1, "old text")]), PIECES, str(tmp_path))
    # Seed the cache with a sentinel count to verify that the text is not encoded again.
    for file in list(tmp_path.rglob("*.parquet")):
        digests = pq.read_table(file, columns=["content_digest"])
        seeded_dir = tmp_path / "forged" / file.parent.relative_to(tmp_path)
        seeded_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            digests.append_column(
                "n_tokens", pa.array([777] * len(digests), pa.int64())
            ),
            seeded_dir / file.name,
        )

    docs_df = documents(spark, [(2, "old text"), (3, "new text")])
    cache_dir = str(tmp_path / "forged")
    columns = "doc_id", "n_tokens", "was_cached"
    assert set(row_multiset(count_tokens(docs_df, PIECES, cache_dir), *columns)) == {
        (2, 777, True),
        (3, 2, False),
    }
    assert set(row_multiset(count_tokens(docs_df, PIECES, cache_dir), *columns)) == {
        (2, 777, True),
        (3, 2, True),
    }
    assert spark.read.parquet(cache_dir).count() == 2
    assert set(row_multiset(count_tokens(docs_df, BYTES, cache_dir), *columns)) == {
        (2, 2, False),
        (3, 2, False),
    }


def test_identical_normalised_texts_share_cache_entry(spark, tmp_path):
    counts_df = count_tokens(
        documents(spark, [(1, "  some text "), (2, "some text")]),
        PIECES,
        str(tmp_path),
        F.trim,
    )
    assert set(row_multiset(counts_df, "n_bytes", "n_tokens")) == {(12, 2), (9, 2)}
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), PIECES).isEmpty()
