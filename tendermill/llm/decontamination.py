"""Benchmark decontamination: use a positional index to find training documents that contain benchmark passages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.llm.positional_index import PositionalIndex, extract_terms
from tendermill.llm.rows import KEY_COLUMNS, doc_id, text_or_empty, join_on_document_key
from tendermill.storage.scratch import materialize


def build_benchmark_windows(benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Split each item's `text` into sliding windows of `window_words` words, returned as phrases keyed by `item_id`.

    A shorter item produces a single window, and an item with no words produces none.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select(
        F.col("item_id").alias("phrase_id"),
        extract_terms(text_or_empty()).alias("words"),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1)
    )
    windows = items.filter(F.size("words") > 0).withColumn("start", F.explode(starts))
    return windows.select(
        "phrase_id", F.slice("words", F.col("start"), window_words).alias("terms")
    )


def measure_contamination(
    index: PositionalIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed row's overlap with `build_benchmark_windows`. The index is reusable across benchmarks.

    Returns `doc_id`, `n_words`, `hit_words` (sorted zero-based positions of the words within any match), `item_ids`
    (matching item ids as sorted strings) and `contaminated`. A match may contain up to `slop` intervening words.
    Null and empty texts have no words and are never contaminated, and an empty benchmark matches nothing.
    Duplicate documents each get a row, and items that share an id count as one item. An item with a null id
    contributes to `hit_words` but not to `item_ids`. Other columns of either table are ignored.
    """
    matches = index.search(build_benchmark_windows(benchmark, window_words), slop)
    spans = F.collect_set(F.struct("first_word", "last_word"))
    word_positions = F.flatten(
        F.transform(
            spans, lambda span: F.sequence(span["first_word"], span["last_word"])
        )
    )
    hits = matches.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.array_distinct(word_positions)).alias("hit_words"),
        F.sort_array(F.collect_set("phrase_id")).alias("item_ids"),
    )
    return index.documents.join(hits, KEY_COLUMNS, "left").select(
        doc_id().alias("doc_id"),
        "n_words",
        F.coalesce("hit_words", F.array().cast("array<long>")).alias("hit_words"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        hits["hit_words"].isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows of `docs` that `measure_contamination` would flag, and return the rest unchanged."""
    # Null out the ids so that a window shared by several items matches once instead of once per item.
    windows = build_benchmark_windows(benchmark, window_words).withColumn(
        "phrase_id", F.lit(None)
    )
    matches = PositionalIndex.build(docs).search(windows, slop)
    return join_on_document_key(
        docs,
        materialize(matches.select(*KEY_COLUMNS).distinct(), "contaminated"),
        "left_anti",
    )
