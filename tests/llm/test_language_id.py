import random

import numpy as np
import pytest

from tests.llm.texts import (
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tipoff.llm.byte_cnn import ByteCnn
from tipoff.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    training_sample,
)
from tipoff.sources.local import create_local_dataframe

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"aa": "ta ne ri mo", "bb": "te na ro mi", "cc": "жу ля ко ши"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def labelled_rows(seed, count):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), weights=[20, 2, 1], k=count)
    return [
        (i, generate_text(rng, 40, SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "dd"), (1, "123 !", "ee"), (2, "tane", None)]
    train_df = create_local_dataframe(
        spark, labelled_rows(1, 600) + invalid_rows, LABELLED_SCHEMA
    )
    return fit_language_model(train_df, max_documents=90, steps=200)


def test_identifies_language_of_unseen_texts(documents, model):
    result = identify_languages(
        documents(labelled_rows(2, 200), LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert all(row.lang_pred == row.lang and 0.8 < row.score <= 1 for row in result)


def test_prediction_uses_entire_long_text(documents, model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 30_000, SYLLABLES['aa'])} {generate_text(rng, 70_000, SYLLABLES['bb'])}"
    (row,) = identify_languages(documents([(1, text)]), model).collect()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.7, abs=0.03))


def test_texts_without_letters_are_undetermined(documents, model):
    rows = [(None, None), (1, ""), (1, ""), (2, "12 ½ — 😀 ²"), (3, "1 ЖУЛЯ")]
    result = identify_languages(with_conflicting_columns(documents(rows)), model)
    actual = [
        (row.lang_pred, row.score > 0) for row in result.orderBy("doc_id").collect()
    ]
    assert actual == [("und", False)] * 4 + [("cc", True)]
    assert_columns_preserved(result, replaced=("score",))
    assert identify_languages(documents([]), model).collect() == []


def test_model_trained_on_empty_input_predicts_undetermined(documents):
    model = fit_language_model(documents([], LABELLED_SCHEMA))
    assert model.predict([b"tane"]) == [("und", 0.0)]


def test_partitioning_does_not_change_the_model(documents):
    train_df = documents(labelled_rows(4, 300), LABELLED_SCHEMA)
    model_a, model_b = (
        fit_language_model(train_df.repartition(n), 50, steps=20) for n in (1, 7)
    )
    assert model_a.predict([b"tane romi"]) == model_b.predict([b"tane romi"])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = ByteCnn.random(3, rng)
    *kernels, weights, bias = (
        parameter.astype(float) for parameter in initial_network.parameters
    )
    network = ByteCnn(kernels, weights, bias)
    windows = rng.integers(97, 123, (6, 20), np.uint8)
    labels = rng.integers(3, size=6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        parameter.flat[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )


def test_training_samples_windows_across_entire_long_text(documents):
    text = "".join(letter * 50_000 for letter in "abcdefgh")
    (row,) = training_sample(
        documents([(1, text, "aa")] * 3, LABELLED_SCHEMA), 10, 96, seed=0
    )
    assert len(row.windows) == 32 and set(b"".join(row.windows)) == set(b"abcdefgh")


def reference_prediction(model, text):
    """Predict the language with loop-based convolution, pooling, softmax and window voting."""
    encoded = f" {text.lower()} ".encode()
    network = model.network
    votes = np.zeros(len(model.languages))
    for start in range(0, len(encoded), 128):
        window = encoded[start : start + 128].ljust(128)
        pooled = [
            max(
                max(
                    0,
                    sum(
                        table[window[offset + i], channel]
                        for i, table in enumerate(kernel)
                    ),
                )
                for offset in range(129 - len(kernel))
            )
            for kernel in network.kernels
            for channel in range(kernel.shape[2])
        ]
        exp_logits = np.exp(np.array(pooled, float) @ network.weights + network.bias)
        votes += (
            sum(byte >= 128 or chr(byte).isalpha() for byte in window)
            * exp_logits
            / exp_logits.sum()
        )
    return model.languages[votes.argmax()], pytest.approx(
        votes.max() / votes.sum(), abs=1e-5
    )


def test_predictions_match_reference_implementation(documents, model):
    rng = random.Random(5)
    texts = [
        " 42 ".join(
            generate_text(rng, rng.randint(0, 30), syllables)
            for syllables in SYLLABLES.values()
        )
        for _ in range(6)
    ]
    for row in identify_languages(documents(enumerate([*texts, "T"])), model).collect():
        assert (row.lang_pred, row.score) == reference_prediction(model, row.text)


def test_breaks_ties_by_language_sort_order(model):
    network = model.network
    tied_network = ByteCnn(
        network.kernels, 0 * network.weights, np.array([0.0, 1.0, 1.0])
    )
    assert LanguageModel(model.languages, tied_network).predict([b"tane"])[0][0] == "bb"
