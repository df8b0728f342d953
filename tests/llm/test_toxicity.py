"""Test the toxicity RNN's gradients and its predictions on unseen text. The insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from revtrail.llm.queries import document_toxicity
from revtrail.llm.recurrent import ForwardPass, initial_weights
from revtrail.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import get_sample_folder

VOCABULARY = generate_random_words(0, 300)
INSULT = "grumbleworth"


def generate_words(seed, count):
    return random.Random(seed).choices(VOCABULARY, k=count)


def labels(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_words(seed, 5 + seed % 90) for seed in range(300)]
    for seed, words in enumerate(texts[::4]):
        words.insert(seed % len(words), INSULT)
    rows = [
        *enumerate(map(" ".join, texts)),
        (0, " ".join(texts[0])),
        (300, None),
        (301, " "),
        (None, INSULT),
    ]
    label_rows = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(302)),
        (1, None),
        (None, 0),
    ]
    return train_toxicity(
        documents(spark, rows),
        labels(spark, label_rows),
        TrainingConfig(steps_per_pass=60),
    )


def test_held_out_accuracy(spark):
    toxic_by_id = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    rows = document_toxicity(spark, get_sample_folder("sf0.1")).collect()
    pairs = [
        (toxic_by_id[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in toxic_by_id
    ]
    # About 5% of the toxic sample texts contain no abusive word, which limits recall.
    assert np.mean([predicted for toxic, predicted in pairs if toxic]) >= 0.88
    assert np.mean([predicted for toxic, predicted in pairs if not toxic]) <= 0.01


def test_detects_single_insult_at_any_position(model):
    words = generate_words(1000, 100)
    texts = [" ".join([*words[:index], INSULT, *words[index:]]) for index in range(101)]
    long_text = " ".join(generate_words(1001, 50_000))
    assert (
        model.score(pa.array([*texts, f"{long_text} {INSULT.upper()}!"])).min() >= 0.5
    )
    assert model.score(pa.array([" ".join(words), long_text])).max() < 0.5


def reference_windows(words):
    starts = [*range(0, len(words) - 32, 24), max(len(words) - 32, 0)]
    return [words[start : start + 32] for start in starts]


def logistic(values):
    return 1 / (1 + np.exp(-values))


def reference_hidden_states(weights, direction, inputs):
    state = np.zeros(weights["recurrent"].shape[-1])
    states = []
    for vector in inputs:
        input_proj = np.split(
            weights["input"][direction] @ vector + weights["bias"][direction, :, 0], 3
        )
        hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
        reset_gate = logistic(input_proj[0] + hidden_proj[0])
        update_gate = logistic(input_proj[1] + hidden_proj[1])
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        states.append(state)
    return states


def reference_logit(model, window):
    inputs = [model.embed(*model.look_up(pa.array([word])))[:, 0] for word in window]
    inputs += [0 * inputs[0]] * (32 - len(window))
    weights = model.weights
    state_pairs = zip(
        reference_hidden_states(weights, 0, inputs),
        reference_hidden_states(weights, 1, inputs[::-1])[::-1],
    )
    hidden_states = [np.concatenate(pair) for pair in state_pairs][: len(window)]
    attention = [
        np.exp(weights["context"][0] @ np.tanh(weights["attention"] @ state))
        for state in hidden_states
    ]
    return (
        weights["output"] @ np.average(hidden_states, axis=0, weights=attention)
        + weights["output_bias"][0]
    )


def test_scores_match_reference_network_over_all_windows(model):
    repetitive_texts = [
        [INSULT] * 1_000,
        [VOCABULARY[0]] * 1_000,
        [*generate_words(1, 40), INSULT, INSULT, *[VOCABULARY[1]] * 9],
    ]
    texts = [
        *repetitive_texts,
        *(generate_words(count, count) for count in (1, 31, 32, 33, 56, 57)),
    ]
    assert len(reference_windows(texts[0])) == 42
    expected = []
    for words in texts:
        logits = [reference_logit(model, window) for window in reference_windows(words)]
        features = [
            max(logits),
            np.log1p(sum(logistic(logit) for logit in logits if logit > 0)),
            1,
        ]
        expected.append(features @ model.calibration)
    scores = model.score(pa.array(map(" ".join, texts), pa.string()))
    assert np.log(scores / (1 - scores)) == pytest.approx(expected, abs=1e-3)


def test_repeating_a_word_does_not_change_its_classification(model):
    scores = model.score(
        pa.array([f"{word} " * 1_000 for word in (INSULT, *VOCABULARY)])
    )
    assert scores[0] >= 0.5 > scores[1:].max()


def test_misspelled_insult_scores_higher_than_unrelated_unseen_word(model):
    baseline, misspelled = model.score(
        pa.array(
            [" ".join([*generate_words(5, 20), word]) for word in ("zzz", f"{INSULT}s")]
        )
    )
    assert misspelled > 2 * baseline


def test_handles_edge_case_rows(spark, model):
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, VOCABULARY[0]),
            (None, VOCABULARY[0]),
            (20, INSULT),
        ],
    )
    scores = {row.doc_id: row.score for row in score_toxicity(docs, model).collect()}
    assert [scores[doc_id] for doc_id in range(3)] == [0, 0, 0] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        docs.exceptAll(drop_toxic(docs, model)).collect()
        == docs.where("doc_id = 20").collect()
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("marks", "is_toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_training_with_no_labels_or_a_single_class(spark, marks, is_toxic):
    model = train_toxicity(documents(spark, [(1, "some words")]), labels(spark, marks))
    assert (model.score(pa.array(["other words"]))[0] >= 0.5) == is_toxic


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, array.shape)
        for name, array in initial_weights(rng, 3, 2, 2).items()
    }
    inputs = rng.standard_normal((5, 3, 4))
    d_logits = rng.standard_normal(4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    d_weights, d_inputs = ForwardPass(weights, inputs, mask).gradients(d_logits)
    for array, gradient in [
        (inputs, d_inputs),
        *((weights[name], d_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(array.shape):
            losses = []
            for step in (1e-6, -1e-6):
                array[index] += step
                losses.append(ForwardPass(weights, inputs, mask).logits @ d_logits)
                array[index] -= step
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )
