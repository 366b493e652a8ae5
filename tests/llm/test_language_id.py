"""Tests for language identification, evaluated on held-out documents."""

import numpy as np
import pytest

from hearthbook.llm import queries
from hearthbook.llm.language_id import fit_language_model, identify_language
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, values


@pytest.fixture(scope="module")
def corpus(spark, corpus_dir):
    return queries.read_table(spark, corpus_dir, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(corpus.where("doc_id % 2 = 0"))


def test_predicts_language_of_held_out_documents(spark, corpus_dir, corpus):
    result = queries.language_id(spark, corpus_dir).join(corpus, "doc_id").toPandas()
    assert len(result) == corpus.count()
    assert result.held_out.mean() == pytest.approx(0.2, abs=0.05)
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98
    assert result.score.between(0, 1).all()


def test_weights_are_sparse_and_short_text_scores_are_calibrated(model, corpus):
    observed_features = model.idf < model.idf.max()
    assert np.count_nonzero(model.weights) < 0.5 * observed_features.sum() * len(
        model.languages
    )
    held_out = values(corpus.where("doc_id % 2 = 1 AND n_chars > 300"), "text lang")
    predictions = [(*model.predict(text[200:212]), lang) for text, lang in held_out]
    accuracy = np.mean([lang_pred == lang for lang_pred, _, lang in predictions])
    assert accuracy > 0.85
    assert np.mean([score for _, score, _ in predictions]) == pytest.approx(
        accuracy, abs=0.05
    )


def test_prediction_uses_full_text_not_just_prefix(model, corpus):
    longest_by_lang = dict(values(corpus.orderBy("n_chars"), "lang text"))
    assert (
        model.predict(f"{longest_by_lang['de'][:1000]} {longest_by_lang['fr']}")[0]
        == "fr"
    )


def test_scores_all_edge_case_rows_and_preserves_columns(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 34 = 😀")])
    result = identify_language(docs, model)
    assert sorted(result.columns) == sorted(docs.columns)
    assert (
        result.where("score BETWEEN 0 AND 1 AND old = 'extra'").count()
        == len(EDGE_CASE_ROWS) + 1
    )
    assert_rows(
        result.where("lang_pred = 'und'"),
        "doc_id score",
        (900, 0),
        (901, 0),
        (902, 0),
        (1, 0),
    )


def test_learns_rare_language_from_small_sample_with_edge_case_rows(spark):
    rows = [(doc_id, generate_text(40, doc_id), "common") for doc_id in range(300)]
    rows += [
        (300, generate_text(80, 1, "uvwxyz"), "rare"),
        (301, None, "mute"),
        (302, "no label"),
        *EDGE_CASE_ROWS,
    ]
    model = fit_language_model(documents(spark, rows), sample_rows=20)
    assert model.languages == ["common", "rare"]
    assert [
        model.predict(generate_text(30, 999, letters))[0]
        for letters in ("abcdef", "uvwxyz")
    ] == ["common", "rare"]


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert model.predict("some words") == ("und", 0)
    assert identify_language(documents(spark, []), model).isEmpty()
