"""Toxicity scoring with a recurrent network, trained on a bounded sample and applied to each document's full text."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermill.llm.rows import unique_column_name, text_as_utf8
from tendermill.llm.window_classifier import NetworkSettings, WindowClassifier
from tendermill.llm.workers import with_computed_columns
from tendermill.storage.scratch import materialize


@dataclass(frozen=True)
class ToxicityModel:
    """A trained, picklable toxicity model. Scores every text 0 if `classifier` is None."""

    classifier: WindowClassifier | None

    def scores(self, texts: pa.Array) -> np.ndarray:
        return (
            self.classifier.scores(texts) if self.classifier else np.zeros(len(texts))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 2000,
    bytes_per_label: int = 4 << 20,
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Train a model on the texts in `docs` using `labels`, a table of `doc_id` and `toxic` (0 or 1).

    Training runs on the driver, on full texts sampled by hash: at most `rows_per_label` rows and `bytes_per_label`
    bytes per class. Rows with a null ID or label, empty texts and individual texts over the byte limit are
    skipped. Identical texts are deduplicated and treated as toxic if any copy is labelled toxic. If either class
    ends up empty, training is skipped and the model scores every text 0. No other columns are used as features.
    """
    sample = (
        _sample_training_data(docs, labels, rows_per_label, bytes_per_label)
        .toArrow()
        .sort_by("digest")
    )
    sample_labels = sample["toxic"].to_numpy()
    if len(np.unique(sample_labels)) < 2:
        return ToxicityModel(None)
    return ToxicityModel(WindowClassifier.fit(sample["text"], sample_labels, settings))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add `column` with the probability (0 to 1) that the text is toxic, based on all its overlapping windows.

    Texts with no words, including null and empty ones, score 0. The score depends only on the text, regardless of
    ID or duplicates, and requires no shuffle. An existing column with the same name is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {column: broadcast_model.value.scores(texts)}

    return with_computed_columns(
        docs,
        [text_as_utf8()],
        lambda: score_batch,
        f"`{column}` double",
        batch_length=2 << 20,
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose toxicity score is below `threshold`."""
    score_column = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_column)
        .filter(F.col(score_column) < threshold)
        .drop(score_column)
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a sample of `digest`, `text` and `toxic`, selected by size and digest to avoid shuffling text."""
    texts = docs.select(
        "doc_id",
        F.xxhash64(text_as_utf8()).alias("digest"),
        text_as_utf8().alias("text"),
    )
    sizes = texts.select("doc_id", "digest", F.length("text").alias("size")).filter(
        F.col("size").between(1, max_bytes)
    )
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    deduplicated = (
        sizes.join(valid_labels, "doc_id")
        .groupBy("digest", "size")
        .agg(F.min("doc_id"), F.max("toxic"))
    )
    deduplicated = materialize(
        deduplicated.toDF("digest", "size", "doc_id", "toxic"), "labelled"
    )

    class_samples = (
        deduplicated.filter(F.col("toxic") == label).orderBy("digest").limit(max_rows)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("digest"))
    sample = (
        reduce(DataFrame.union, class_samples)
        .withColumn("bytes", cumulative_bytes)
        .filter(F.col("bytes") <= max_bytes)
    )
    return (
        texts.join(F.broadcast(sample), ["doc_id", "digest"])
        .select("digest", "text", "toxic")
        .distinct()
    )
