"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns. Each output is materialized before the next stage reads it, so losing an executor
only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.cli import main
from tendermill.llm import pieces, production
from tendermill.llm.decontamination import drop_contaminated
from tendermill.llm.piece_model import resolve_tokenizer_path
from tendermill.llm.repeats import deduplicate_substrings
from tendermill.llm.rows import text_or_empty
from tendermill.llm.simhash import drop_near_duplicates
from tendermill.llm.toxicity import drop_toxic
from tendermill.storage.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels. Null and empty texts are kept."""
    return drop_toxic(
        docs,
        production.build_toxicity_model(spark, sf_dir),
        production.TOXICITY_THRESHOLD,
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster. Duplicate rows form one cluster, as do all blank texts."""
    return drop_near_duplicates(
        docs, production.SHINGLE_WORDS, production.MAX_BIT_DISTANCE
    )


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document and drop documents this empties. Null and short texts are kept."""
    return deduplicate_substrings(
        docs, production.MIN_REPEAT_BYTES, length_column="n_chars"
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    benchmark = production.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, production.BENCHMARK_WINDOW_WORDS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `ids` (with BOS and EOS tokens), `n_tokens` and `is_lossless` (whether the ids decode to the original text).

    Null and empty texts encode to just BOS and EOS and count as lossless. Existing columns with these names are
    overwritten, and any `decoded` column is dropped.
    """
    encoded = pieces.encode(
        docs,
        resolve_tokenizer_path(production.TOKENIZER_FILENAME),
        begin=True,
        end=True,
        and_decode=True,
    )
    return encoded.withColumn("is_lossless", F.col("decoded") == text_or_empty()).drop(
        "decoded"
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a corpus directory. Empty input produces an empty result."""
    docs = production.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    raise SystemExit(main(jobs={"run": run}))
