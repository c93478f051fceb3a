import numpy as np
import pytest

from fallwatch.llm.byte_network import WINDOW_STRIDE, ByteNetwork, byte_windows
from fallwatch.llm.language import (
    LanguageModel,
    document_languages,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import SYLLABLES, documents, generate_text

LABELLED_ROWS = [
    (n, generate_text(40, n, lang), lang)
    for lang in SYLLABLES
    for n in range(300 if lang == "north" else 20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (0, None, "ghost"),
        (0, "123", "ghost"),
        (0, generate_text(9, 0), None),
    ]
    return LanguageModel.fit(
        documents(spark, LABELLED_ROWS + invalid_rows), sample_rows=90
    )


def test_windows_cover_every_byte_of_every_text():
    texts = [
        b"",
        b"a" * (WINDOW_STRIDE - 1),
        b"b" * WINDOW_STRIDE,
        generate_text(200, 0).encode(),
    ]
    windows, text_indices = byte_windows(texts)
    assert [
        windows[text_indices == n, :WINDOW_STRIDE].tobytes().strip()
        for n in range(len(texts))
    ] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(3, 4, np.float64)
    windows = rng.integers(256, size=(6, 20))
    labels = rng.integers(3, size=6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        step = (
            1e-7
            * rng.normal(size=parameter.shape)
            * (network.reach if parameter is network.filters else 1)
        )
        initial_loss = compute_loss()
        parameter += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        parameter -= step


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    assert model.languages == sorted(SYLLABLES)
    cases = {generate_text(12, 999, lang): lang for lang in SYLLABLES}
    cases |= {
        f"{generate_text(500, 1)} {generate_text(30_000, 1, 'south')}": "south",
        generate_text(20, 998).upper(): "north",
    }
    cases |= dict.fromkeys([None, "", " 12 !? 😀 €"], "und")
    actual = identify_languages(
        documents(spark, [(None, text, "east") for text in cases]), model
    ).collect()
    assert {row.text: row.lang_pred for row in actual} == cases
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in actual
    )


def test_filter_drops_mixed_and_undetermined_languages(spark, model):
    mixed_text = " ".join(
        generate_text(200 if lang == "east" else 400, 7, lang) for lang in SYLLABLES
    )
    docs = documents(
        spark,
        [(1, generate_text(30, 997, "south")), (2, mixed_text), (3, "42"), (4, None)],
    )
    assert (
        filter_by_language(docs, model).collect() == docs.where("doc_id = 1").collect()
    )


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs = documents(spark, [(1, "words", None), (2, "42", None)])
    model = LanguageModel.fit(docs)
    assert {
        (row.lang_pred, row.score) for row in identify_languages(docs, model).collect()
    } == {("und", 0)}
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [1]


def test_fit_is_invariant_to_row_order_ids_and_duplicates(spark, model):
    rows = [
        (None, text, lang) for _, text, lang in reversed(LABELLED_ROWS)
    ] + LABELLED_ROWS[:1] * 200
    refit_model = LanguageModel.fit(documents(spark, rows), sample_rows=90)
    assert np.array_equal(refit_model.network.filters, model.network.filters)


def test_held_out_accuracy(spark, sample_dir, sample):
    predictions = (
        document_languages(spark, sample_dir)
        .toPandas()
        .merge(sample("documents"), on="doc_id")
    )
    assert (
        len(predictions) == len(sample("documents"))
        and 0.1 < predictions.held_out.mean() < 0.3
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97
