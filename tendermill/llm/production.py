"""Production settings and corpus directory layout, shared by the corpus jobs and the pipeline.

A corpus directory contains `documents`, `labels`, `benchmark`, `embeddings` and `pages` as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.llm.toxicity import ToxicityModel, train_toxicity
from tendermill.llm.url_filter import ALLOW, BLOCK

BENCHMARK_WINDOW_WORDS = 10
TOKENIZER_FILENAME = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
PRUNING_RELAXATION = 2.0
NUM_SHARDS = 40
TOXICITY_THRESHOLD = 0.7
MIN_REPEAT_BYTES = 50
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the held-out evaluation split (one third of the corpus)."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def build_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out split."""
    train_labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, corpus_dir, "documents"), train_labels)
