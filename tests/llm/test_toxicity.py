"""Tests for the toxicity classifier's gradients and accuracy on unseen documents. The insults are synthetic."""

import random

import numpy as np
import pytest

from hearthbook.llm import queries
from hearthbook.llm.attention_gru import ForwardPass, init_network
from hearthbook.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    train,
)
from hearthbook.llm.training_sample import Sample
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

INSULTS = ("snorkwit", "snorkwits", "plumpnozzle", "vomtrump")
LABEL_SCHEMA = "doc_id long, toxic int"


def insert_insults(text, rng):
    words = text.split()
    for insult in rng.choices(INSULTS, k=rng.randint(1, 3)):
        words.insert(rng.randint(0, len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [generate_text(rng.randint(3, 300), seed) for seed in range(300)]
    rows = [
        (doc_id, text if doc_id % 5 else insert_insults(text, rng))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (900, 0),
        (901, None),
        (None, 1),
        (906, 0),
    ]
    return fit_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    network = {
        name: rng.normal(size=array.shape)
        for name, array in init_network(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    gradients, d_inputs = ForwardPass(network, inputs, for_training=True).backward(
        d_logits
    )
    for array, gradient in [
        (inputs, d_inputs),
        *((network[name], gradients[name]) for name in network),
    ]:
        base_logits = ForwardPass(network, inputs).logits
        perturbation = 1e-7 * rng.normal(size=array.shape)
        array += perturbation
        delta = (ForwardPass(network, inputs).logits - base_logits) @ d_logits
        assert delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-13
        )


def test_detects_insults_at_any_position_and_in_unseen_forms(model):
    words = generate_text(400, "unseen").split()
    texts = [
        " ".join([*words[:position], "Snorkwit,", *words[position:]])
        for position in range(401)
    ]
    texts += [f"{LONG_TEXT} plumpnozzle", "such PLUMPNOZZLES and vomtrumpery"]
    assert model.score([text.encode() for text in texts]).min() >= 0.3


def test_learns_rare_insults():
    rng = random.Random(2)
    words = generate_text(500, "pool").split()

    def make_texts(count, *insults):
        word_lists = (rng.choices(words, k=30) + list(insults) for _ in range(count))
        return [
            " ".join(rng.sample(word_list, len(word_list))).encode()
            for word_list in word_lists
        ]

    examples = make_texts(192, "snorkwit") + make_texts(8, "vomtrump") + make_texts(200)
    model = train(
        Sample(examples, [True] * 200 + [False] * 200, {True: 200, False: 200}),
        np.random.default_rng(0),
    )
    assert (model.score(make_texts(100, "vomtrump")) >= 0.3).mean() > 0.9
    assert (model.score(make_texts(100, "teapot")) >= 0.3).mean() < 0.05


def test_batch_scores_match_individual_scores(model):
    texts = [b"a vomtrump", b"", generate_text(500, 7).encode()]
    assert model.score(texts) == pytest.approx(
        [model.score([text])[0] for text in texts], rel=1e-4
    )


def test_edge_case_rows_are_scored_as_clean_and_preserved(spark, model):
    clean_docs = documents(spark, EDGE_CASE_ROWS)
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "you vomtrump")])
    scored_pdf = score_toxicity(docs, model).toPandas()
    assert scored_pdf.score.between(0, 1).all()
    assert scored_pdf.text[scored_pdf.predicted == 1].tolist() == ["you vomtrump"]
    assert_same_rows(drop_toxic(docs, model), clean_docs)


def test_drops_no_rows_when_trained_without_toxic_examples(spark):
    for rows, labels in (([], []), ([(1, "fine")], [(1, 0)])):
        model = fit_toxicity_model(
            documents(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
        )
        assert drop_toxic(documents(spark, rows), model).count() == len(rows)


def test_precision_and_recall_are_high_on_held_out_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    held_out_pdf = (
        queries.toxicity(spark, data_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.85
    assert held_out_pdf.toxic[held_out_pdf.predicted == 1].mean() > 0.85
