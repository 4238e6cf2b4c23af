"""Tests for the GRU and language identification, using synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from backpay.llm import gru
from backpay.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import documents, with_conflicting_columns
from tests.support import make_df, rows

# The first two languages have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "up": ["abc", "bcd", "cda", "dab"],
    "down": ["cba", "dcb", "adc", "bad"],
    "far": ["ñö", "жу", "語"],
}


def generate_text(rng: random.Random, lang: str, n_words: int = 20) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_labelled_df(spark, values):
    return make_df(spark, values, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    examples = [
        (generate_text(rng, lang), lang) for lang in ["up"] * 900 + ["down", "far"] * 60
    ]
    examples += [(None, "none"), ("123", "digits"), ("abc", None)]
    return fit_language_model(
        with_conflicting_columns(make_labelled_df(spark, examples), "texts", "place"),
        150,
        window=32,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(array.astype(np.float64) for array in gru.init_weights(3, 4, rng))
    )
    windows = rng.integers(0, 3, (7, 5)).astype(np.int16)
    labels = np.array([0, 1, 2, 1, 0])
    windows[4:, 2] = gru.PAD

    def compute_loss(perturbed_weights: gru.Weights) -> float:
        label_probs = gru.predict_position_probs(perturbed_weights, windows)[
            :, labels, np.arange(5)
        ]
        return -np.log(label_probs[windows != gru.PAD]).mean()

    for name, gradient in (
        gru.compute_gradients(weights, windows, labels)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        weights_plus, weights_minus = (
            weights._replace(**{name: getattr(weights, name) + sign * step})
            for sign in (1, -1)
        )
        assert (
            compute_loss(weights_plus) - compute_loss(weights_minus)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-5)


def test_predictions_use_bidirectional_context_and_ignore_padding():
    weights = gru.init_weights(2, 4, np.random.default_rng(1))

    def predict_middle(*codes):
        return gru.predict_position_probs(weights, np.array(codes, np.int16)[:, None])[
            1
        ].tolist()

    assert predict_middle(1, 2, 3) == predict_middle(1, 2, 3, gru.PAD, gru.PAD)
    assert predict_middle(9, 2, 3) != predict_middle(1, 2, 3) != predict_middle(1, 2, 9)


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(1)
    held_out_df = make_labelled_df(
        spark, [(generate_text(rng, lang, 6), lang) for lang in list(SYLLABLES) * 100]
    )
    assert model.languages == ("down", "far", "up")
    assert (
        identify_languages(held_out_df, model)
        .where("lang = lang_pred and score > 0.5")
        .count()
        >= 297
    )


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(2)
    mixed_text = (
        f"{generate_text(rng, 'up', 40_000)} {generate_text(rng, 'down', 120_000)}"
    )
    ((language, score),) = rows(
        identify_languages(documents(spark, [mixed_text]), model), "lang_pred", "score"
    )
    assert language == "down" and score == pytest.approx(0.75, abs=0.06)


def test_handles_edge_case_rows(spark, model):
    texts = [(1, None), (2, ""), (3, "12 ?! ½"), (None, "語語語"), (None, "語語語")]
    result = rows(
        identify_languages(
            with_conflicting_columns(documents(spark, texts), "score", "lang"), model
        ),
        *("doc_id", "lang_pred", "score", "lang"),
    )
    assert result[0] == result[1] and result[0][1] == "far"
    assert result[2:] == [(doc_id, "und", 0, "mine") for doc_id in (1, 2, 3)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_model_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    train_df = make_labelled_df(
        spark, [(generate_text(rng, lang), lang) for lang in list(SYLLABLES) * 30]
    )
    single_partition_weights, multi_partition_weights = (
        fit_language_model(train_df.repartition(n), 20, steps=3).weights for n in (1, 5)
    )
    assert all(map(np.array_equal, single_partition_weights, multi_partition_weights))


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert rows(
        identify_languages(documents(spark, ["abc"]), empty_model), "lang_pred", "score"
    ) == [("und", 0)]


def reference_probabilities(weights: gru.Weights, text: str, window: int) -> np.ndarray:
    """Compute language probabilities with a naive forward pass, one byte and one direction at a time."""

    def iter_hidden_states(direction: int, codes: bytes):
        state = np.zeros(weights.of_state.shape[-1])
        for code in codes:
            input_proj, hidden_proj = weights.of_byte[direction, :, code], [
                state @ m for m in weights.of_state[direction]
            ]
            update, reset = (
                np.clip((input_proj[gate] + hidden_proj[gate]) / 4 + 0.5, 0, 1)
                for gate in (0, 1)
            )
            candidate = input_proj[2] + reset * hidden_proj[2]
            state = (1 - update) * state + update * candidate / (1 + abs(candidate))
            yield state

    data, position_probs = text.encode(), []
    for codes in (
        data[start : start + window] for start in range(0, len(data), window)
    ):
        for forward_state, backward_state in zip(
            iter_hidden_states(0, codes), list(iter_hidden_states(1, codes[::-1]))[::-1]
        ):
            exp_logits = np.exp(
                weights.to_class[0] @ forward_state
                + weights.to_class[1] @ backward_state
                + weights.class_bias[:, 0]
            )
            position_probs.append(exp_logits / exp_logits.sum())
    return np.mean(position_probs, axis=0)


def test_probabilities_match_reference_forward_pass(model):
    rng = random.Random(4)
    texts = [
        "a",
        "x" * 32,
        *(
            f"{generate_text(rng, 'up', n)} {generate_text(rng, 'far', 9)}"
            for n in (1, 7, 30)
        ),
    ]
    expected = [
        reference_probabilities(model.weights, text, model.window) for text in texts
    ]
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_flags_text_as_foreign_only_with_substantial_unseen_content(spark, model):
    known_text = generate_text(random.Random(5), "up", 60)
    foreign_text = "the quick brown fox jumps over it"
    texts = [known_text, f"{known_text} {foreign_text}", "ok", None, foreign_text]
    result = rows(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "is_foreign",
        "novelty",
    )
    assert [row[1] for row in result] == [False] * 4 + [True] and [
        row[2] for row in result[2:]
    ] == [1, 0, 1]
