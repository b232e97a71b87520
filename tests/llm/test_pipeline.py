"""End-to-end tests for the corpus pipeline and jobs, using a corpus with one injected case per stage."""

import hashlib
import random
import zlib

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tendermill.llm import production, queries
from tendermill.llm.piece_model import resolve_tokenizer_path
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
    table,
)

RNG = random.Random(21)
PASSAGE, ITEM, ORIGINAL = (
    random_text(RNG, word_count) for word_count in (60, 20, 3000)
)
CLEAN_DOCS = [(doc_id, random_text(RNG, 60)) for doc_id in range(100, 300)]
# "grubz" is a made-up placeholder for a toxic word.
TOXIC_DOCS = [
    (doc_id, f"{random_text(RNG, 30)} grubz {random_text(RNG, 30)}")
    for doc_id in range(300, 360)
]
INJECTED_DOCS = [
    (1, ORIGINAL),
    (2, ORIGINAL.replace(" ", "  ") + " more"),
    (3, f"{random_text(RNG, 200)}<{PASSAGE}>"),
    (4, f"before[{PASSAGE}]after"),
    (5, f"{random_text(RNG, 50)} {ITEM}"),
]


def write_corpus(spark, output_dir, rows) -> str:
    labels = [(doc_id, int(doc_id >= 300)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    table(spark, [(8, ITEM), (10, ITEM)], "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*INJECTED_DOCS, *CLEAN_DOCS, *TOXIC_DOCS, *edge_case_documents()],
    )


def test_applies_all_stages_and_preserves_clean_documents(spark, corpus_dir):
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert (
        result_df.dtypes[:-3]
        == production.read_table(spark, corpus_dir, "documents").dtypes
    )
    rows = result_df.collect()
    retained_docs = sorted(
        (row.doc_id, row.text) for row in rows if row.doc_id in range(1000)
    )
    assert retained_docs == [
        INJECTED_DOCS[0],
        INJECTED_DOCS[2],
        (4, "before[]after"),
        *CLEAN_DOCS,
    ]

    reference = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(production.TOKENIZER_FILENAME))
    )
    for row in rows:
        assert (
            row.ids == reference.encode(row.text or "", add_bos=True, add_eos=True)
            and row.is_lossless
        )
        assert row.n_chars == (None if row.text is None else len(row.text))
    assert_colliding_columns_preserved(result_df)


@pytest.mark.parametrize(
    ("stage", "lost"), list(zip(dict(corpus_pipeline.STAGES).values(), [0, 5, 1, 0, 0]))
)
def test_each_stage_handles_edge_case_rows(spark, corpus_dir, stage, lost):
    # Four texts are blank and three are identical. Of those three, the one with a null id duplicates an earlier document.
    docs_df = documents(spark, edge_case_documents())
    result_df = stage(spark, docs_df, corpus_dir)
    retained_rows = row_multiset(result_df, *docs_df.columns)
    assert (
        retained_rows <= row_multiset(docs_df)
        and retained_rows.total() == len(edge_case_documents()) - lost
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


def test_jobs_return_digests_of_operator_results(spark, corpus_dir):
    def get_job_row(job, doc_id):
        return tuple(job(spark, corpus_dir).filter(F.col("doc_id") == doc_id).first())[
            1:
        ]

    def sha256_hex(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    removed_bytes = len(PASSAGE.encode())
    assert get_job_row(queries.benchmark_contamination, 5) == (
        70,
        20,
        2,
        sha256_hex(b"10,8"),
        True,
    )
    assert get_job_row(queries.repeated_text, 4) == (
        removed_bytes + 13,
        removed_bytes,
        1,
        sha256_hex(b"before[]after"),
    )
    assert get_job_row(queries.piece_round_trip, 9000) == (
        2,
        sha256_hex(b"\1\0\0\0\2\0\0\0"),
        sha256_hex(b""),
    )
    assert get_job_row(queries.near_duplicates, 9002) == ("0" * 16, 9000)
    assert get_job_row(queries.document_token_counts, 1)[2] and get_job_row(
        queries.document_token_counts, 9000
    ) == (0, 0, False)
    assert get_job_row(queries.document_shards, 9005)[:3] == (
        19,
        zlib.crc32(b"one"),
        "bytes",
    )


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, corpus_dir, tmp_path):
    flipped_label = F.when(production.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = production.read_table(spark, corpus_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    scores = row_multiset(queries.document_toxicity(spark, corpus_dir))
    assert scores == row_multiset(queries.document_toxicity(spark, str(tmp_path)))
    for doc_id, held_out, _score, predicted in scores:
        assert doc_id is None or held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert predicted == (doc_id in dict(TOXIC_DOCS))
