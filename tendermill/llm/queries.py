"""Jobs that apply the operators to the tables in a corpus directory, using the `production` settings.

Each job returns compact rows, with digests in place of long values, so that runs are cheap to store and compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.llm import pieces, production
from tendermill.llm.decontamination import measure_contamination
from tendermill.llm.licences import scan_licences, train_licence_model
from tendermill.llm.neighbours import find_nearest_neighbours
from tendermill.llm.piece_model import resolve_tokenizer_path
from tendermill.llm.positional_index import PositionalIndex
from tendermill.llm.production import read_table
from tendermill.llm.repeats import remove_repeats
from tendermill.llm.rows import text_as_utf8
from tendermill.llm.sharding import assign_shards
from tendermill.llm.simhash import near_duplicate_groups
from tendermill.llm.token_counts import count_tokens
from tendermill.llm.toxicity import score_toxicity
from tendermill.llm.url_filter import classify_pages, create_rule_table


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matching benchmark items."""
    index = PositionalIndex.build(read_table(spark, corpus_dir, "documents"))
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return measure_contamination(
        index, benchmark, production.BENCHMARK_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's confirmed licence families, comma-separated, and its licence statements as JSON."""
    return scan_licences(
        read_table(spark, corpus_dir, "documents"), train_licence_model(spark)
    ).select(
        "doc_id",
        F.array_join("licences", ",").alias("licences"),
        F.size("licence_findings").alias("n_statements"),
        "needs_review",
        F.to_json("licence_findings").alias("statements"),
    )


def document_token_counts(
    spark: SparkSession,
    corpus_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_table(spark, corpus_dir, "documents")
    counts = count_tokens(
        docs,
        resolve_tokenizer_path(production.TOKENIZER_FILENAME, tokenizer_dir),
        cache_dir,
    )
    is_over_limit = F.col("n_tokens") > production.CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", is_over_limit.alias("over_limit")
    )


def embedding_neighbours(
    spark: SparkSession,
    corpus_dir: str,
    relaxation: float = production.PRUNING_RELAXATION,
) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % production.QUERY_STRIDE == 0)
    return find_nearest_neighbours(
        vectors, query_vectors, production.NUM_NEIGHBOURS, relaxation
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal byte size. Checksum order mixes sources and keeps duplicates adjacent."""
    checksum = F.crc32(text_as_utf8())
    return assign_shards(
        read_table(spark, corpus_dir, "documents"),
        production.NUM_SHARDS,
        [checksum, "doc_id"],
    ).select(
        "doc_id",
        "size",
        checksum.alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the toxicity score and predicted label for each document."""
    model = production.build_toxicity_model(spark, corpus_dir)
    scored = score_toxicity(read_table(spark, corpus_dir, "documents"), model)
    predicted = (F.col("score") >= production.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        production.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_text(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and return removal statistics per document."""
    return remove_repeats(
        read_table(spark, corpus_dir, "documents"), production.MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        F.length(text_as_utf8()).cast("long").alias("n_bytes"),
        (F.length(text_as_utf8()) - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the URL rules, directly or through an alias."""
    return classify_pages(
        read_table(spark, corpus_dir, "pages"),
        create_rule_table(spark, production.URL_RULES),
    ).drop("url")


def piece_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece token ids, including BOS and EOS, and of the decoded text."""
    model_path = resolve_tokenizer_path(production.TOKENIZER_FILENAME, tokenizer_dir)
    docs = read_table(spark, corpus_dir, "documents")
    return pieces.encode(
        docs, model_path, begin=True, end=True, packed=True, and_decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, corpus_dir, "documents")
    groups = near_duplicate_groups(
        docs, production.SHINGLE_WORDS, production.MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
