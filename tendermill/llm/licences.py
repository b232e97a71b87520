"""Licence detection: classify paragraphs with logistic regression, then confirm families by template matching.

The scan uses built-in DataFrame functions only. Paragraphs are exploded into unigrams and bigrams, which are joined to
the model's broadcast vocabulary. Only the matching feature ids are shuffled, never the text.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.llm import licence_texts
from tendermill.llm.licence_texts import NONE, UNKNOWN
from tendermill.llm.rows import (
    KEY_COLUMNS,
    select_with_key,
    literal_table,
    text_or_empty,
    join_on_document_key,
)
from tendermill.storage.scratch import materialize

# Split on blank lines or after a line that ends a sentence, so hard-wrapped notices are not broken up.
PARAGRAPH_BREAK = r"\n(?:[ \t\r]*\n|(?<=[.!?]\n|[.!?][ \r]\n))\s*"

# These words carry no licence signal. They are only used as features in a bigram with a non-stop word.
STOP_WORDS = (
    "a an and are as at be but by for from had has have in is it its no not of on only or than that the this to "
    "was we with you"
).split()

HOLDOUT_MODULUS = 5
TEMPERATURES = [0.5, 0.6, 0.7, 0.85, 1.0, 1.25, 1.5, 2.0, 3.0]
UNKNOWN_SHIFTS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]
FINDINGS_SCHEMA = "array<struct<paragraph: int, family: string, probability: double, similarity: double, confirmed: boolean>>"


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated paragraph classifier and the templates used to confirm its predictions.

    Each row of `features` has a `feature` id, the `ngram`, its `weights` for the `labels`, the ids of the `templates`
    that contain it, and its associated labels (`speaks_for`). The `templates` field holds each template's family and
    the labels associated with each of its n-grams.
    """

    labels: list[str]
    intercepts: list[float]
    features: DataFrame
    templates: list[tuple[str, list[list[str]]]]
    temperature: float = 1.0
    unknown_shift: float = 0.0


def train_licence_model(
    spark: SparkSession,
    examples: DataFrame | None = None,
    templates: Sequence[tuple[str, str]] | None = None,
    max_examples: int = 50_000,
    max_features: int = 20_000,
) -> LicenceModel:
    """Train a model on `examples` (columns `label` and `text`), defaulting to the synthetic data in `licence_texts`.

    Each label is a family from `templates` (pairs of family and text), `unknown` or `none`. Rows with nulls are
    dropped, and at most `max_examples` distinct rows are sampled by hash. The vocabulary is the `max_features` most
    frequent n-grams plus the template n-grams. A fifth of the examples is held out to calibrate the probabilities and
    the unknown class.
    """
    if examples is None:
        examples = literal_table(
            spark,
            licence_texts.generate_labelled_paragraphs(),
            "label string, text string",
        )
    templates = licence_texts.templates() if templates is None else templates
    sample = (
        examples.select("label", "text")
        .dropna()
        .distinct()
        .withColumn("example", F.xxhash64("label", "text"))
    )
    sample = materialize(
        sample.orderBy("example").limit(max_examples), "licence-examples"
    )
    is_holdout = F.pmod("example", F.lit(HOLDOUT_MODULUS)) == 0

    training = _explode_ngrams(sample.filter(~is_holdout)).groupBy("example", "label")
    training = training.agg(F.collect_set("ngram").alias("ngrams"))
    # Write a single sorted file so that training is deterministic.
    training = materialize(
        training.orderBy("example").limit(max_examples), "licence-training"
    )
    labels = sorted(training.agg(F.collect_set("label")).first()[0])
    if len(labels) < 2:
        raise ValueError("The examples must have at least two labels.")
    template_ngrams = _extract_template_ngrams(spark, templates)
    vocabulary = sorted(
        {*_get_top_ngrams(training, max_features)}.union(*template_ngrams)
    )

    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    ).transform(training)
    indexed = vectors.withColumn(
        "label", F.array_position(F.lit(labels), F.col("label")) - 1
    )
    lr_model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    ).fit(indexed)
    features, labels_by_ngram = [], {}
    for feature_id, (ngram, weights) in enumerate(
        zip(vocabulary, lr_model.coefficientMatrix.toArray().T.round(4))
    ):
        template_ids = [
            i for i, ngrams in enumerate(template_ngrams) if ngram in ngrams
        ]
        labels_by_ngram[ngram] = sorted(
            {labels[weights.argmax()], *(templates[i][0] for i in template_ids)}
        )
        features.append(
            (feature_id, ngram, weights.tolist(), template_ids, labels_by_ngram[ngram])
        )
    schema = "feature int, ngram string, weights array<double>, templates array<int>, speaks_for array<string>"
    model = LicenceModel(
        labels,
        lr_model.interceptVector.toArray().tolist(),
        materialize(literal_table(spark, features, schema), "licence-features"),
        [
            (family, [labels_by_ngram[ngram] for ngram in ngrams])
            for (family, _), ngrams in zip(templates, template_ngrams)
        ],
    )
    return _calibrate_model(model, sample.filter(is_holdout))


def classify_paragraphs(
    paragraphs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return the licence statements in `paragraphs`, which has a `text` column and paragraph key columns.

    The result has the key columns plus `family`, `probability`, `similarity` and `confirmed`. A paragraph is a
    statement if the probability of `none` is below 0.5. Its family is the most probable label, or `unknown` if that
    label's probability is below `min_probability`. `similarity` is the fraction of a template's bigrams found in the
    paragraph, for the family's best-matching template. The family is confirmed if this is at least `min_similarity`.

    A paragraph may name several licences, so n-grams associated with a confirmed family are removed from both the
    paragraph and the templates, and the remainder is reclassified. Each pass adds a row until no new family is
    confirmed. As a result, a name fully contained in a confirmed one, such as CC BY in CC BY-SA, is not also reported.
    """

    def classify(candidates: DataFrame) -> DataFrame:
        return _select_statements(candidates, model, min_probability, min_similarity)

    key_columns = paragraphs.drop("text").columns
    results = [
        materialize(classify(_find_candidates(paragraphs, model)), "licence-statements")
    ]
    while not (confirmed := results[-1].filter("confirmed")).isEmpty():
        remaining = confirmed.select(
            *key_columns,
            "features",
            F.array_append("named", F.col("family")).alias("named"),
        )
        is_new_family = F.col("confirmed") & ~F.array_contains("named", F.col("family"))
        results.append(
            materialize(classify(remaining).filter(is_new_family), "licence-statements")
        )
    return reduce(DataFrame.union, results).drop("features", "named")


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Run `classify_paragraphs` on each document's paragraphs and add the findings as columns.

    `licence_findings` lists the statements by zero-based `paragraph` index. `licences` holds the sorted confirmed
    families, and `needs_review` is true if any statement is unknown or unconfirmed. Null and empty texts have no
    findings. Ties go to the label that sorts last. Duplicate rows get identical results, ids may be null, and existing
    columns with the output names are overwritten.
    """
    paragraphs = select_with_key(docs, text_or_empty().alias("whole")).select(
        *KEY_COLUMNS,
        F.posexplode(F.split("whole", PARAGRAPH_BREAK)).alias("paragraph", "text"),
    )
    statements = classify_paragraphs(paragraphs, model, min_probability, min_similarity)
    findings_agg = F.sort_array(
        F.collect_list(F.struct(*statements.drop(*KEY_COLUMNS).columns))
    )
    joined = join_on_document_key(
        docs,
        materialize(
            statements.groupBy(*KEY_COLUMNS).agg(
                findings_agg.alias("licence_findings")
            ),
            "licences",
        ),
    )

    findings = F.coalesce("licence_findings", F.array().cast(FINDINGS_SCHEMA))
    return joined.withColumns(
        {
            "licence_findings": findings,
            "licences": F.sort_array(
                F.array_distinct(
                    F.filter(findings, lambda finding: finding["confirmed"])["family"]
                )
            ),
            "needs_review": F.exists(findings, lambda finding: ~finding["confirmed"]),
        }
    )


def _explode_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Replace `text` with an `ngram` column, with one row per lowercase unigram and bigram."""
    other_columns = paragraphs.drop("text").columns
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    # Use an outer explode so the optimizer does not tokenize each text a second time to filter out empty arrays.
    exploded = paragraphs.withColumn("words", words).select(
        *other_columns, "words", F.posexplode_outer("words")
    )
    bigram = F.concat("col", F.lit(" "), F.get("words", F.col("pos") + 1))
    return exploded.select(
        *other_columns, F.stack(F.lit(2), "col", bigram).alias("ngram")
    ).filter(F.col("ngram").isNotNull())


def _is_informative(ngram: Column) -> Column:
    return F.size(F.array_except(F.split(ngram, " "), F.lit(STOP_WORDS))) > 0


def _get_top_ngrams(training: DataFrame, limit: int) -> list[str]:
    counts = (
        training.select(F.explode("ngrams").alias("ngram")).groupBy("ngram").count()
    )
    eligible = counts.filter((F.col("count") > 1) & _is_informative(F.col("ngram")))
    return [
        row.ngram
        for row in eligible.orderBy(F.desc("count"), "ngram").limit(limit).collect()
    ]


def _extract_template_ngrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[set[str]]:
    """Return each template's informative bigrams, falling back to the unigram for single-word templates."""
    texts = literal_table(
        spark, enumerate(text for _, text in templates), "template int, text string"
    )
    template_ngrams = [set() for _ in templates]
    for template_id, ngram in (
        _explode_ngrams(texts).filter(_is_informative(F.col("ngram"))).collect()
    ):
        template_ngrams[template_id].add(ngram)
    return [
        {ngram for ngram in ngrams if " " in ngram} or ngrams
        for ngrams in template_ngrams
    ]


def _find_candidates(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return paragraphs with in-vocabulary n-grams, with the feature ids in `features` and an empty `named` array."""
    matched = _explode_ngrams(paragraphs).join(
        F.broadcast(model.features.select("ngram", "feature")), "ngram"
    )
    candidates = matched.groupBy(*paragraphs.drop("text").columns).agg(
        F.collect_set("feature").alias("features")
    )
    return candidates.withColumn("named", F.array().cast("array<string>"))


def _score_candidates(candidates: DataFrame, model: LicenceModel) -> DataFrame:
    """Add `logits` and `templates` (one template id per n-gram match), dropping features of families in `named`."""
    group_columns = candidates.drop("features").columns
    exploded = candidates.select(*group_columns, F.explode("features").alias("feature"))
    weighted = exploded.join(
        F.broadcast(model.features.drop("ngram")), "feature"
    ).filter(_has_no_named_family(F.col("speaks_for")))
    logits = [
        F.sum(F.col("weights")[i]) + intercept
        for i, intercept in enumerate(model.intercepts)
    ]
    return weighted.groupBy(*group_columns).agg(
        F.collect_list("feature").alias("features"),
        F.array(*logits).alias("logits"),
        F.flatten(F.collect_list("templates")).alias("templates"),
    )


def _has_no_named_family(speaks_for: Column) -> Column:
    return ~F.arrays_overlap(speaks_for, F.col("named"))


def _select_statements(
    candidates: DataFrame,
    model: LicenceModel,
    min_probability: float,
    min_similarity: float,
) -> DataFrame:
    """Filter candidates to licence statements, adding the predicted `family` and its template similarity."""
    probabilities = _softmax_probabilities(
        model, F.lit(model.temperature), F.lit(model.unknown_shift)
    )
    scored = _score_candidates(candidates, model).withColumn("chances", probabilities)
    label_scores = F.arrays_zip(
        F.col("chances").alias("probability"), F.lit(model.labels).alias("label")
    )
    licence_scores = F.filter(label_scores, lambda score: score["label"] != NONE)
    is_statement = (
        F.aggregate(licence_scores["probability"], F.lit(0.0), lambda acc, x: acc + x)
        > 0.5
    )
    predictions = scored.filter(is_statement).withColumn(
        "best", F.array_max(licence_scores)
    )
    family = F.when(
        F.col("best.probability") >= min_probability, F.col("best.label")
    ).otherwise(UNKNOWN)

    ngram_labels = F.from_json(
        F.lit(json.dumps([labels for _, labels in model.templates])),
        "array<array<array<string>>>",
    )

    def compute_similarity(template_family: Column, template_id: Column) -> Column:
        match_count = F.size(
            F.filter("templates", lambda matched_id: matched_id == template_id)
        )
        return F.when(
            template_family == F.col("family"),
            F.try_divide(
                match_count,
                F.size(F.filter(ngram_labels[template_id], _has_no_named_family)),
            ),
        )

    similarity = F.array_max(
        F.transform(F.lit([name for name, _ in model.templates]), compute_similarity)
    )
    statements = predictions.withColumn("family", family).withColumn(
        "similarity", F.coalesce(similarity, F.lit(0.0))
    )
    is_confirmed = (F.col("similarity") >= min_similarity).alias("confirmed")
    return statements.select(
        *candidates.columns, "family", "best.probability", "similarity", is_confirmed
    )


def _softmax_probabilities(
    model: LicenceModel, temperature: Column, unknown_shift: Column
) -> Column:
    """Compute the softmax of `logits` after applying temperature scaling and the unknown-class shift."""
    unknown_mask = F.lit([float(label == UNKNOWN) for label in model.labels])

    def exponentiate(logit: Column, is_unknown: Column) -> Column:
        return F.exp(
            (logit - F.array_max("logits")) / temperature + is_unknown * unknown_shift
        )

    exp_logits = F.zip_with("logits", unknown_mask, exponentiate)
    return F.aggregate(
        exp_logits,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(exp_logits, lambda x: x / total),
    )


def _calibrate_model(model: LicenceModel, holdout: DataFrame) -> LicenceModel:
    """Return the model with the temperature and unknown-class shift that minimise holdout log loss in a grid search."""
    trials = _score_candidates(
        _find_candidates(holdout.filter(F.col("label").isin(model.labels)), model),
        model,
    )
    trials = trials.withColumn("temperature", F.explode(F.lit(TEMPERATURES)))
    trials = trials.withColumn("unknown_shift", F.explode(F.lit(UNKNOWN_SHIFTS)))
    probabilities = _softmax_probabilities(
        model, F.col("temperature"), F.col("unknown_shift")
    )
    true_label_prob = F.map_from_arrays(F.lit(model.labels), probabilities)[
        F.col("label")
    ]
    losses = trials.groupBy("temperature", "unknown_shift").agg(
        F.avg(-F.log(true_label_prob + 1e-12)).alias("loss")
    )
    best_params = (
        losses.orderBy(F.round("loss", 9), "temperature", "unknown_shift")
        .drop("loss")
        .first()
    )
    return replace(model, **best_params.asDict()) if best_params else model
