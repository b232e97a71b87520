"""Test the toxicity network's gradients and its held-out accuracy on synthetic toxic text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tendermill.llm.recurrent import ForwardPass, init_weights
from tendermill.llm.toxicity import (
    _sample_training_data,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tendermill.llm.window_classifier import NetworkSettings, WindowClassifier
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    row_multiset,
    documents,
    edge_case_documents,
    get_executed_plan,
    random_text,
    table,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic test vocabulary: any word with one of these stems counts as toxic.
TOXIC_STEMS = ["grubz", "snarf", "blogh"]


def generate_labelled_texts(seed: int, num_texts: int) -> list[tuple[str, int]]:
    rng, rows = random.Random(seed), []
    for i in range(num_texts):
        tokens = words(rng, rng.randint(3, 150))
        label = int(i % 5 == 0)
        for suffix in words(rng, label * rng.randint(1, 3)):
            tokens.insert(rng.randint(0, len(tokens)), rng.choice(TOXIC_STEMS) + suffix)
        rows.append((" ".join(tokens), label))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(1, 500))
    label_rows = [
        *enumerate(labels),
        (0, 1),
        (1, None),
        (None, 1),
        (9000, 1),
        (77_777, 0),
    ]
    docs_df = documents(spark, [*enumerate(texts), *edge_case_documents()], "toxic")
    return train_toxicity(docs_df, table(spark, label_rows, LABELS_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in init_weights(3, 4, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    logit_gradients = rng.normal(size=2)
    weight_gradients, input_gradients = ForwardPass(
        weights, inputs, training=True
    ).gradients(logit_gradients)
    for values, gradient in [
        (inputs, input_gradients),
        *((weights[name], weight_gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs).logits @ logit_gradients
            values[index] += 1e-7
            numerical_gradient = (
                ForwardPass(weights, inputs).logits @ logit_gradients - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)


def test_held_out_accuracy_with_unseen_word_forms(spark, model):
    texts, labels = zip(*generate_labelled_texts(2, 400))
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    assert (
        np.mean(
            [(row.score >= 0.7) == labels[row.doc_id] for row in scored_df.collect()]
        )
        >= 0.99
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_detects_single_toxic_word_at_any_position_in_long_text(spark, model):
    tokens = words(random.Random(3), 20_003)
    positions = [0, 23, 24, 31, 32, 10_000, 20_002, 20_003]
    rows = [
        (position, " ".join([*tokens[:position], "SNARFLO!", *tokens[position:]]))
        for position in positions
    ]
    assert row_multiset(
        drop_toxic(documents(spark, [*rows, (-1, " ".join(tokens))]), model, 0.7),
        "doc_id",
    ) == {(-1,): 1}


def test_weak_signals_accumulate_across_distant_windows():
    def generate_dataset(seed: int) -> tuple[pa.Array, np.ndarray]:
        rng = random.Random(seed)
        texts = []
        stem_counts = np.tile([0, 0, 0, 1, 4], 80)
        for stem_count in stem_counts:
            tokens = words(rng, 240)
            for quarter in rng.sample(range(4), stem_count):
                tokens[60 * quarter + rng.randrange(24)] = rng.choice(
                    TOXIC_STEMS
                ) + random_text(rng, 1)
            texts.append(" ".join(tokens).encode())
        return pa.array(texts), (stem_counts > 1).astype(int)

    classifier = WindowClassifier.fit(*generate_dataset(5), NetworkSettings())
    texts, labels = generate_dataset(6)
    assert np.mean((classifier.scores(texts) >= 0.7) == labels) >= 0.95


def test_edge_case_documents_are_not_flagged_as_toxic(spark, model):
    docs_df = documents(spark, edge_case_documents(), "score")
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == len(edge_case_documents()) and all(
        0 <= row.score < 0.7 for row in rows
    )
    assert {row.score for row in rows if row.text in (None, "", "?!")} == {0}
    filtered_df = drop_toxic(docs_df, model, 0.7)
    assert row_multiset(filtered_df) == row_multiset(docs_df)
    assert_colliding_columns_preserved(filtered_df)


def test_training_sample_respects_row_and_size_limits(spark):
    rng = random.Random(4)
    docs_df = documents(
        spark,
        [
            (doc_id, random_text(rng, 10 if doc_id % 2 else 100))
            for doc_id in range(200)
        ],
    )
    sample = _sample_training_data(
        docs_df, table(spark, [(n, n % 2) for n in range(200)], LABELS_SCHEMA), 20, 5000
    ).collect()
    assert sum(row.toxic for row in sample) == 20
    assert 4000 < sum(len(row.text) for row in sample if not row.toxic) <= 5000


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs_df = documents(spark, [(1, "some text")])
    assert row_multiset(
        score_toxicity(
            docs_df, train_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
        ),
        "score",
    ) == {(0.0,): 1}


def test_trains_with_one_example_per_class(spark):
    docs_df = documents(spark, [(1, "some text"), (2, "...")])
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, table(spark, [(1, 0), (2, 1)], LABELS_SCHEMA))
    )
    assert all(0 <= row.score <= 1 for row in scored_df.collect())


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(documents(spark, []), model).isEmpty()
