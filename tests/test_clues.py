"""Test how the models partition, shuffle and broadcast feature (clue) lookups. All data is synthetic."""

import datetime

import pytest
from pyspark.sql.functions import col, date_add, lit, spark_partition_id

from hearthbook.learning import clues, shared_flag, subcategory
from hearthbook.operators.joins import lookup_join
from hearthbook.plans import suggestions
from hearthbook.schemas import LEDGER
from hearthbook.scratch import materialize
from tests.support import assert_same_rows, session_settings, count_shuffled_rows


@pytest.fixture
def ledger(frame):
    rows = [
        (n, n % 50, n % 3 == 0, f"Label {n % 7}", "CARD PURCHASE" if n % 100 else None)
        for n in range(1000)
    ]
    return frame(
        LEDGER, "row_id household_id shared subcategory original_description", *rows
    )


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(clues, "CLUES_PER_TASK", 300, raising=False)


@pytest.mark.parametrize("learner", [shared_flag, subcategory])
def test_predict_keeps_partition_size_bounded(ledger, learner):
    predictions = learner.predict(materialize(learner.fit(ledger)), ledger)
    partition_sizes = (
        predictions.withColumn("task", spark_partition_id())
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.sum() == 1000
    assert partition_sizes.max() < 100


def test_frequent_features_skip_lookup_shuffle_even_if_missing_from_model(ledger):
    model = materialize(
        shared_flag.fit(ledger.withColumn("original_description", lit("CARD")))
    )
    extra_features = [clues.clue("own subcategory", "household_id", "subcategory")]
    expected = lookup_join(
        clues.explode_features(ledger, extra_features).select("row_id", "clue"),
        model,
        ["clue"],
        "left",
    )
    actual = clues.look_up_features(model, ledger, extra_features, ["row_id"])
    assert_same_rows(actual, expected)
    assert count_shuffled_rows(actual) == pytest.approx(
        expected.count() + 1000 + model.count(), rel=0.01
    )


@pytest.mark.parametrize(("most_common", "left_to_shuffle"), [(2, 0), (1, 990)])
def test_lookup_broadcasts_top_features_regardless_of_threshold_and_shuffles_the_rest(
    spark, monkeypatch, ledger, most_common, left_to_shuffle
):
    monkeypatch.setattr(clues, "MAX_COMMON_CLUES", most_common, raising=False)
    model = materialize(shared_flag.fit(ledger))
    expected = lookup_join(
        clues.explode_features(ledger, []).select("row_id", "clue"),
        model,
        ["clue"],
        "left",
    )
    null_description_count = 10
    expected_shuffled_rows = (
        expected.count() + null_description_count + left_to_shuffle + model.count()
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = clues.look_up_features(model, ledger, [], ["row_id"])
        assert_same_rows(actual, expected)
        assert count_shuffled_rows(actual) == pytest.approx(
            expected_shuffled_rows, rel=0.01
        )


def test_large_ledger_is_fitted_and_scored_with_more_partitions_than_default(
    spark, monkeypatch, warehouse, ledger
):
    cutoff = datetime.date(2025, 10, 1)
    dated_ledger = ledger.withColumn(
        "transaction_date", date_add(lit(cutoff), col("row_id").cast("int") - 500)
    )
    expected = suggestions.suggest_shared_flags(warehouse, dated_ledger, cutoff)
    original_ranking_quality = suggestions.ranking_quality
    partition_counts = []

    def ranking_quality_spy(scored_df, *columns):
        partition_counts.append(scored_df.rdd.getNumPartitions())
        return original_ranking_quality(scored_df, *columns)

    monkeypatch.setattr(suggestions, "ranking_quality", ranking_quality_spy)
    monkeypatch.setattr(suggestions, "ROWS_PER_TASK", 100, raising=False)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            suggestions.suggest_shared_flags(warehouse, dated_ledger, cutoff), expected
        )
    assert len(warehouse.read("models.shared_flag").inputFiles()) == 10
    assert partition_counts == [10]
    assert warehouse.read("reports.shared_flag_quality").first().scored_rows == 500
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
