"""Token counting with a digest-keyed cache, so each text is tokenized once per tokenizer version.

The cache is a Parquet dataset of `content_digest` and `n_tokens`, partitioned by `tokenizer_digest` and by the `run`
that added the entries, so runs never write to each other's files.
Lookups use only the digest. Text is shuffled only for distinct cache misses, once each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.llm.rows import join_on_expressions, text_or_empty
from tendermill.llm.workers import with_computed_columns
from tendermill.session import default_settings
from tendermill.storage.files import HadoopPath
from tendermill.storage.scratch import (
    SHUFFLE_CLEANUP_SETTINGS,
    materialize,
    create_scratch_folder,
)

LIBRARY_BY_SUFFIX = {".model": "sentencepiece", ".json": "tokenizers"}


@dataclass(frozen=True)
class Tokenizer:
    """A serialized tokenizer and the name of the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> Tokenizer:
        path = Path(path)
        if path.suffix not in LIBRARY_BY_SUFFIX:
            raise ValueError(f"{path.name} is neither a .model nor a .json tokenizer.")
        return cls(LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 of the library version and tokenizer file, since either can affect token counts."""
        version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(version.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts a text's tokens without added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


class TokenCountCache:
    """Append-only cache of token counts for one tokenizer version."""

    def __init__(self, spark: SparkSession, cache_dir: str, tokenizer: Tokenizer):
        self._spark, self._tokenizer = spark, tokenizer
        self._folder = (
            HadoopPath(spark, cache_dir) / f"tokenizer_digest={tokenizer.digest}"
        )

    def entries(self) -> DataFrame:
        """Return the cached `content_digest` and `n_tokens`. Concurrent runs may have written duplicates."""
        if self._folder.last_name("*/*.parquet") is None:
            return self._spark.range(0).select(
                F.lit(b"").alias("content_digest"), F.col("id").alias("n_tokens")
            )
        return (
            self._spark.read.schema("content_digest binary, n_tokens long")
            .parquet(str(self._folder))
            .drop("run")
        )

    def add(self, texts: DataFrame) -> None:
        """Count tokens for rows of `content_digest` and `content`, and append the counts to the cache."""
        broadcast_tokenizer = self._spark.sparkContext.broadcast(self._tokenizer)

        def make_kernel():
            count_fn = broadcast_tokenizer.value.counter()
            return lambda batch: {
                "n_tokens": list(
                    map(count_fn, batch.cast(pa.large_string()).to_pylist())
                )
            }

        token_counts = with_computed_columns(
            texts, [F.col("content").cast("binary")], make_kernel, "n_tokens long"
        )
        with default_settings(self._spark, SHUFFLE_CLEANUP_SETTINGS):
            token_counts.select("content_digest", "n_tokens").write.parquet(
                f"{self._folder}/run={uuid4()}"
            )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    cache_dir: str | None = None,
    normalise: Callable[[Column], Column] = F.make_valid_utf8,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `was_cached` for each row of `docs`, including duplicates.

    `n_bytes` is the UTF-8 size of the original text, while hashing and tokenization use `normalise(text)`. The
    default only replaces invalid UTF-8, so counts match the library's exactly; pass the normalisation used in
    training to let more texts share a cache entry. Null text is treated as empty and has no tokens. IDs may be null
    or duplicated, other columns are ignored, and empty input produces empty output.

    Counts for cache misses are written to `cache_dir` before this function returns. It defaults to a scratch folder.
    """
    spark = docs.sparkSession
    cache = TokenCountCache(
        spark,
        cache_dir or create_scratch_folder(spark, "token-counts"),
        Tokenizer.read(tokenizer_path),
    )
    content = normalise(text_or_empty())
    normalised_docs = docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        content.alias("content"),
        F.unhex(F.sha2(content, 256)).alias("content_digest"),
    )
    digests = materialize(normalised_docs.drop("content"), "digests")

    # Fetch each text from one representative document, so heavily duplicated texts do not cause skew.
    doc_id_hash = F.xxhash64("doc_id")
    distinct_digests = digests.groupBy("content_digest").agg(
        F.min(doc_id_hash).alias("holder")
    )
    cache_misses = materialize(
        distinct_digests.join(cache.entries(), "content_digest", "left_anti"), "misses"
    )
    if not cache_misses.isEmpty():
        join_keys = ["content_digest", "holder"]
        texts = normalised_docs.select(
            "content_digest", doc_id_hash.alias("holder"), "content"
        ).join(cache_misses, join_keys, "left_semi")
        cache.add(texts.dropDuplicates(join_keys))

    token_counts = (
        cache.entries()
        .join(distinct_digests, "content_digest", "left_semi")
        .dropDuplicates(["content_digest"])
        .join(cache_misses, "content_digest", "left")
        .select(
            "content_digest", "n_tokens", F.col("holder").isNull().alias("was_cached")
        )
    )
    # Both sides are materialized so that AQE can split partitions skewed by heavily duplicated texts.
    doc_counts = join_on_expressions(
        digests,
        materialize(token_counts, "counts"),
        {"content_digest": F.col("content_digest")},
    )
    return doc_counts.drop("content_digest")
