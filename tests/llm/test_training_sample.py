"""Tests for class balance in training samples. All texts are synthetic."""

import pytest

from hearthbook.llm.training_sample import draw_balanced_sample


def test_duplicate_texts_do_not_skew_class_balance(spark):
    rows = [(f"{label} text {i}", label) for label in "ab" for i in range(400)] + [
        ("again", "a")
    ] * 8000
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = spark.createDataFrame(
        rows_with_ids, "doc_id long, text string, label string"
    )
    sample = draw_balanced_sample(docs, docs, max_rows=300, max_bytes=1 << 20)
    assert len(set(sample.texts)) == 300
    assert sample.labels.count("a") == pytest.approx(150, abs=25)
    assert sample.label_rows == {"a": 8400, "b": 400}
