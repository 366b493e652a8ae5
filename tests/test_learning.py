"""Evaluate the models on held-out data."""

import datetime
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when, xxhash64

from hearthbook.functions.money import is_spending
from hearthbook.learning import merchants
from hearthbook.learning.forecast import forecast_month
from hearthbook.learning.itemize import propose_items
from hearthbook.learning.link_candidates import SEARCH_DAYS, generate_candidate_pairs
from hearthbook.learning.linkage import link_unmatched_history
from hearthbook.learning.segments import segment_households
from hearthbook.operators.history import with_typed_dates
from hearthbook.operators.matching import SPLIT_KEY
from hearthbook.plans import suggestions
from hearthbook.queries import learned
from hearthbook.queries.defaults import TRAINING_CUTOFF
from hearthbook.queries.shared_sql import tidy
from hearthbook.schemas import IDENTITY_KEY, LEDGER, RAW_HISTORY
from hearthbook.sources import inputs
from hearthbook.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    create_duckdb_views,
    values,
)

HOLDOUT_FILTER = f"transaction_date >= '{TRAINING_CUTOFF}'"
SPENDING_FILTER = "transaction_type = 'debit' AND amount > 0 AND category IS NOT NULL"


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def ledger(spark, data_dir):
    return inputs.LEDGER.read(spark, data_dir)


def join_ground_truth(predictions, data_dir, label_expr, row_filter="true"):
    """Assert that predictions cover exactly the eligible non-training rows, then join them to the holdout labels."""
    sql = f"""
        SELECT row_id, CASE WHEN {HOLDOUT_FILTER} THEN {label_expr} END AS truth FROM ledger_transactions
        WHERE {row_filter} AND (({label_expr}) IS NOT NULL AND NOT {HOLDOUT_FILTER}) IS NOT TRUE"""
    expected = create_duckdb_views(data_dir).sql(sql).df()
    actual = predictions.toPandas()
    assert sorted(actual.row_id) == sorted(expected.row_id)
    return actual.merge(expected.dropna())


def test_subcategory_model_is_accurate_and_persisted(
    spark, frame, warehouse, data_dir, ledger
):
    taxonomy = inputs.TAXONOMY.read(spark, data_dir)
    predictions = suggestions.suggest_subcategories(
        warehouse, ledger, taxonomy, TRAINING_CUTOFF
    )
    label_expr = "CASE WHEN subcategory IN (SELECT subcategory FROM subcategories) THEN subcategory END"
    scored = join_ground_truth(predictions, data_dir, label_expr)
    is_correct = scored.predicted_subcategory == scored.truth
    assert is_correct.mean() > 0.8
    assert scored.confidence.between(0, 1).all()
    assert (
        is_correct[scored.confidence > 0.6].mean()
        > is_correct[scored.confidence <= 0.6].mean() + 0.2
    )
    assert values(warehouse.read("reports.subcategory_accuracy")) == [
        (len(scored), pytest.approx(is_correct.mean()))
    ]

    masked_df = ledger.selectExpr(
        "row_id",
        *IDENTITY_KEY,
        f"if({HOLDOUT_FILTER}, NULL, subcategory) AS subcategory",
    ).repartition(5)
    assert_same_rows(
        suggestions.suggest_subcategories(
            warehouse, masked_df, taxonomy, TRAINING_CUTOFF
        ),
        predictions,
    )

    unseen_df = frame(
        LEDGER,
        "row_id original_description",
        (1, "NEWCOMER WORKS PAYROLL 1"),
        (2, None),
    )
    new_predictions = suggestions.apply_subcategory_model(
        Warehouse(spark, warehouse.root), unseen_df
    )
    new_predictions = dict(values(new_predictions, "row_id predicted_subcategory"))
    assert new_predictions[1] == "Wages"
    assert new_predictions[2] is not None


def test_shared_flag_model_ranks_shared_rows_higher(warehouse, data_dir, ledger):
    scored = join_ground_truth(
        suggestions.suggest_shared_flags(warehouse, ledger, TRAINING_CUTOFF),
        data_dir,
        "shared",
    )
    is_shared = scored.truth.astype(bool)
    roc_auc = (
        scored.shared_probability.rank()[is_shared].mean() - (is_shared.sum() + 1) / 2
    ) / (~is_shared).sum()
    assert roc_auc > 0.85
    assert scored.shared_probability.between(0, 1).all()
    assert (scored.predicted_shared == (scored.shared_probability >= 0.5)).all()
    assert warehouse.read(
        "reports.shared_flag_quality"
    ).first().roc_auc == pytest.approx(roc_auc, abs=0.002)


def test_merchant_suggestions_mostly_match_user_labels(warehouse, data_dir, ledger):
    predictions = suggestions.suggest_merchants(warehouse, ledger, TRAINING_CUTOFF)
    scored = join_ground_truth(
        predictions, data_dir, tidy("merchant"), "original_description IS NOT NULL"
    )
    assert (scored.predicted_merchant == scored.truth).mean() > 0.85


def test_merchant_model_extracts_unseen_names_and_applies_learned_aliases(frame):
    training_rows = [
        (1, "POS 12 ASH CO, HILLTOP", "Ash Co"),
        (2, "POS 34 ELM CO, DALE", "elm co"),
    ]
    training_rows += [(row_id, "POS 56 BKSHP", "Bookshop") for row_id in (3, 4)]
    model = merchants.fit(
        frame(LEDGER, "row_id original_description merchant", *training_rows)
    )
    expected = {
        "POS 99 Dale  Farm, ASH": "dale farm",
        "POS 11 BKSHP": "bookshop",
        "POS 77": None,
        "": None,
    }
    unseen_df = frame(LEDGER, "row_id original_description", *enumerate(expected))
    assert_rows(
        merchants.predict(model, unseen_df),
        "row_id predicted_merchant",
        *enumerate(expected.values()),
    )


def assert_valid_segments(segments, spending):
    totals = (
        spending.toPandas()
        .astype({"amount": float})
        .pivot_table("amount", "household_id", "category", "sum", 0)
    )
    actual = segments.toPandas().set_index("household_id").sort_index()
    assert list(actual.index) == list(totals.index)
    assert set(actual.segment_no) == {0, 1, 2, 3}
    profiles = totals.div(totals.sum(axis=1), axis=0)
    centroids = profiles.groupby(actual.segment_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert actual.debit_total.astype(float).to_numpy() == pytest.approx(
        totals.sum(axis=1).to_numpy()
    )
    assert actual.distance.to_numpy() == pytest.approx(
        distances[range(len(actual)), actual.segment_no], abs=1e-7
    )
    assert (distances.argmin(axis=1) == actual.segment_no).mean() >= 0.95
    assert (actual.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_households_are_assigned_to_nearest_centroid(spark, data_dir, ledger):
    assert_valid_segments(
        learned.learned_spending_segments(spark, data_dir),
        ledger.where(SPENDING_FILTER),
    )


def test_segmentation_handles_few_profiles_and_many_categories(frame):
    rows = [(household, "Rent", 100) for household in range(40)] + [
        (40, "Food", 100),
        (41, "Fuel", 100),
    ]
    rows += [(42, f"Hobby {i}", 1) for i in range(300)]
    spending = frame(
        LEDGER, "household_id category amount", *rows, transaction_type="debit"
    )
    assert_valid_segments(segment_households(spending), spending)


def test_segmentation_uses_rare_categories_among_hundreds_of_common_ones(frame):
    rows = [
        (household, f"Common {i}", 1) for household in range(24) for i in range(300)
    ]
    rows += [
        (household, f"Rare {household % 4}", 5000 + household)
        for household in range(24)
    ]
    segments = segment_households(
        frame(LEDGER, "household_id category amount", *rows, transaction_type="debit")
    ).toPandas()
    assert (
        len(set(zip(segments.household_id % 4, segments.segment_no)))
        == segments.segment_no.nunique()
        == 4
    )
    assert segments.distance.max() < 0.01


@pytest.mark.parametrize("households", [0, 1, 2, 3])
def test_fewer_households_than_segments_yields_one_segment_each(frame, households):
    rows = [(household, f"Hobby {household}", 10) for household in range(households)]
    segments = segment_households(
        frame(LEDGER, "household_id category amount", *rows, transaction_type="debit")
    )
    assert_rows(
        segments,
        "segment_no distance",
        *[(segment_no, 0) for segment_no in range(households)],
    )


def test_forecast_beats_previous_month_baseline_without_data_leakage(
    spark, data_dir, ledger
):
    forecasts = learned.learned_monthly_forecast(spark, data_dir)
    month_total_sql = "coalesce(sum(amount) FILTER (strftime(transaction_date, '%Y-%m') = '{}'), 0)::DECIMAL(28,2)".format
    sql = f"""
        SELECT household_id, category, {month_total_sql("2025-09")} AS previous_amount, {month_total_sql("2025-10")} AS actual_amount
        FROM ledger_transactions WHERE {SPENDING_FILTER} GROUP BY ALL HAVING bool_or(NOT {HOLDOUT_FILTER})"""
    assert_matches_sql(forecasts.drop("forecast_amount"), sql, data_dir)
    amounts = forecasts.toPandas().filter(like="amount").astype(float)
    errors = amounts.sub(amounts.actual_amount, axis=0).abs().sum()
    assert (amounts.forecast_amount >= 0).all()
    assert errors.forecast_amount < 0.8 * errors.previous_amount
    assert_same_rows(
        forecast_month(ledger.where(f"NOT {HOLDOUT_FILTER}"), TRAINING_CUTOFF),
        forecasts.drop("actual_amount"),
    )


def test_linkage_matches_edited_rows_to_original_bank_rows(frame, ledger):
    # Synthetic history: bank rows with shifted dates, added tips, account aliases and edited descriptions.
    rng = random.Random(7)
    complete_df = ledger.dropna(
        subset=["transaction_date", "amount", "original_description"]
    )
    originals = rng.sample(complete_df.collect(), 3000)

    def perturb_row(row):
        day = row.transaction_date + datetime.timedelta(
            rng.choice([-3, -2, -1, -1, 1, 2])
        )
        amount = float(row.amount) * (1.15 if rng.random() < 0.2 else 1)
        words = " ".join(
            word for word in row.original_description.title().split() if word.isalpha()
        )
        descriptions = (
            (None, f"{words} - check")
            if rng.random() < 0.3
            else (row.original_description, None)
        )
        return (
            row.row_id,
            row.household_id,
            str(day),
            f"{amount:.2f}",
            row.transaction_type,
            "my card",
            *descriptions,
        )

    cash_rows = [
        (
            None,
            *perturb_row(row)[1:3],
            rng.randint(1, 99),
            "debit",
            "Cash",
            None,
            "stall",
        )
        for row in originals[:300]
    ]
    columns = " ".join(["serial_id", *IDENTITY_KEY, "description"])
    links = link_unmatched_history(
        frame(RAW_HISTORY, columns, *map(perturb_row, originals), *cash_rows), ledger
    ).toPandas()

    linked = links.dropna(subset="ledger_row_id")
    true_positives = (linked.ledger_row_id == linked.history_serial_id).sum()
    assert true_positives / len(linked) > 0.97
    assert true_positives / len(originals) > 0.9
    assert linked.ledger_row_id.is_unique


def test_linkage_matches_same_payee_and_duplicate_charges_one_to_one(frame):
    # Synthetic history: each charge is a day earlier and includes a tip, plus one invalid date per household.
    amounts = {
        household: [10 * 2**step for step in range((3, 6, 12)[household % 3])]
        for household in range(30)
    }
    charges = [
        (100 * household + n, household, amount + household)
        for household in amounts
        for n, amount in enumerate(amounts[household])
    ]
    charges += [(5000, 50, 20), (5001, 50, 20)]
    tipped_rows = [
        (row_id, household, "2024-03-09", f"{amount * 1.1:.2f}")
        for row_id, household, amount in charges
    ]
    boundary_rows = [
        (-1, household, day, 1)
        for household in [*amounts, 50]
        for day in ("2024-01-01", "2024-06-01")
    ]
    invalid_date_rows = [(-1, household, "2024-31-01", 1) for household in amounts]
    columns = "row_id household_id transaction_date amount"
    constants = {"original_description": "CORNER CAFE"}
    history = frame(
        RAW_HISTORY,
        columns,
        *tipped_rows[:-1],
        tipped_rows[-2],
        *boundary_rows,
        *invalid_date_rows,
        **constants,
    )
    posted_rows = [
        (row_id, household, "2024-03-10", amount)
        for row_id, household, amount in charges
    ]
    ledger = frame(LEDGER, columns, *posted_rows, *boundary_rows, **constants)

    links = link_unmatched_history(history, ledger)
    assert_rows(
        links,
        "history_row_id ledger_row_id",
        *[(min(row_id, 5000), row_id) for row_id, *_ in charges],
    )
    assert_same_rows(
        link_unmatched_history(history.repartition(7), ledger.repartition(2)), links
    )


@pytest.mark.parametrize("tiling", [{}, {"tile_rows": 10}])
def test_candidate_pairs_match_brute_force_comparison(spark, tiling):
    rng = random.Random(3)

    def make_record(record_id):
        amount = rng.choice([None, 5, *range(1000, 1030)])
        text = rng.choice([None, 1, 2, 3])
        day = rng.choice([-15, -14, -1, 0, 13, 14, 28])
        words = rng.sample(range(10, 14), rng.randint(0, 2))
        return (
            record_id,
            record_id % 2 == 0,
            rng.randint(1, 2),
            day,
            amount,
            text,
            words,
        )

    def is_candidate_pair(left, right):
        in_window = (
            left.household_id == right.household_id
            and abs(left.day - right.day) <= SEARCH_DAYS
        )
        has_equal_field = any(
            left[field] is not None and left[field] == right[field]
            for field in ("amount", "text")
        )
        return (
            left.is_history
            and not right.is_history
            and in_window
            and (has_equal_field or {*left.words} & {*right.words})
        )

    schema = "id long, is_history boolean, household_id long, day int, amount long, text long, words array<long>"
    records = spark.createDataFrame(
        [make_record(record_id) for record_id in range(400)], schema
    )
    expected = [
        (left.id, right.id)
        for left, right in product(records.collect(), repeat=2)
        if is_candidate_pair(left, right)
    ]
    assert_rows(
        generate_candidate_pairs(records, **tiling), "history_id ledger_id", *expected
    )


def test_linkage_prefers_same_account_over_closer_amounts(frame):
    # Synthetic data: the history charge includes a tip, and twelve charges on another account are closer in amount.
    households = range(20)
    columns = "row_id household_id transaction_date amount account_name"
    boundary_rows = [
        (-1, household, day, 1, "Card")
        for household in households
        for day in ("2024-01-01", "2024-06-01")
    ]
    tipped_rows = [
        (100 * household, household, "2024-03-09", "23.00", "Card")
        for household in households
    ]
    posted_rows = [
        (100 * household, household, "2024-03-10", "20.00", "Card")
        for household in households
    ]
    closer_amounts = [f"{22.45 + step / 10:.2f}" for step in range(12)]
    distractor_rows = [
        (100 * household + n, household, "2024-03-10", amount, "Joint")
        for household in households
        for n, amount in enumerate(closer_amounts, 1)
    ]
    history = frame(
        RAW_HISTORY,
        columns,
        *tipped_rows,
        *boundary_rows,
        original_description="CORNER CAFE",
    )
    ledger = frame(
        LEDGER,
        columns,
        *posted_rows,
        *distractor_rows,
        *boundary_rows,
        original_description="CORNER CAFE",
    )
    assert_rows(
        link_unmatched_history(history, ledger),
        "history_row_id ledger_row_id",
        *[(100 * household,) * 2 for household in households],
    )


def test_ambiguous_candidates_are_linked_one_to_one_with_low_probability(frame):
    columns = "row_id transaction_date original_description"
    boundary_rows = [(0, day, None) for day in ("2024-01-01", "2024-06-01")]
    history = frame(
        RAW_HISTORY,
        columns,
        *boundary_rows,
        *[(n, "2024-03-09", f"toll {n}") for n in range(1, 13)],
        amount=3,
    )
    ledger = frame(
        LEDGER,
        columns,
        *boundary_rows,
        *[(n, "2024-03-10", f"TOLL #{n + 50}") for n in range(1, 13)],
        amount=3,
    )
    links = link_unmatched_history(history, ledger).toPandas()
    assert sorted(links.ledger_row_id) == list(range(1, 13))
    assert links.match_probability.median() < 0.3


def test_itemization_uses_past_split_with_closest_amount(frame):
    history = frame(
        RAW_HISTORY,
        "transaction_date amount subcategory shared amount_owed_to_partner",
        ("2024-01-05", 10, "Snacks", True, 5),
        ("2024-01-05", 10, "Soap", True, None),
        ("2024-01-05", 10, "Toys", False, None),
        ("2024-01-20", 900, "Chairs", False, None),
        ("2024-01-20", 100, "Lamps", False, None),
        original_description="BIG SHOP #1",
        itemized=True,
        transaction_type="debit",
    )
    ledger = frame(
        LEDGER,
        "row_id household_id transaction_date original_description amount itemized",
        (1, 1, "2024-02-01", "Big Shop #22", 40, False),
        (2, 1, "2024-02-01", "Big Shop", 500, None),
        (3, 1, "2024-02-01", "Big Shop", 40, True),
        (4, 1, "2024-01-10", "Big Shop", 40, False),
        (5, 1, "2024-02-01", "Kiosk", 40, False),
        (6, 2, "2024-02-01", "Big Shop", 40, False),
        transaction_type="debit",
    )
    assert_rows(
        propose_items(history, ledger),
        "row_id subcategory amount amount_owed_to_partner",
        (1, "Snacks", "13.33", "6.67"),
        (1, "Soap", "13.34", "6.67"),
        (1, "Toys", "13.33", None),
        (2, "Chairs", "450.00", None),
        (2, "Lamps", "50.00", None),
    )


def test_proposed_items_sum_to_purchase_amount(spark, data_dir):
    purchases = learned.auto_itemize(spark, data_dir).toPandas().groupby("row_id")
    assert len(purchases) > 50
    assert (purchases.amount.sum() == purchases.purchase_amount.first()).all()
    assert (purchases.subcategory.nunique() > 1).all()


def test_split_rate_is_calibrated_on_holdout_purchases(spark, data_root):
    history = with_typed_dates(
        inputs.HISTORY.read(spark, str(data_root / "sf0.1"))
    ).where(is_spending())
    subcategory_count = count_distinct(when(col("itemized"), col("subcategory")))
    charges = history.groupBy(*SPLIT_KEY).agg(
        F.sum("amount").alias("amount"), (subcategory_count > 1).alias("was_split")
    )
    ledger_columns = {
        "row_id": xxhash64(*SPLIT_KEY),
        "transaction_type": lit("debit"),
        "itemized": lit(False),
    }
    holdout = charges.where("transaction_date >= '2024-07-01'").withColumns(
        ledger_columns
    )
    proposed = propose_items(
        history.where("transaction_date < '2024-07-01'"), holdout
    ).where("item_no = 1")
    scored = proposed.join(holdout.select("row_id", "was_split"), "row_id").toPandas()
    assert len(scored) > 300
    assert scored.split_rate.mean() == pytest.approx(scored.was_split.mean(), abs=0.025)
    assert not scored.recommended.any()


def test_proposed_splits_approximate_holdout_splits(frame):
    rng = random.Random(2)
    subcategories_by_household = {
        household: rng.sample(["Snacks", "Soap", "Toys", "Plants", "Wine"], 2)
        for household in range(20)
    }
    items, purchases = [], []
    for row_id, (household, month) in enumerate(
        product(subcategories_by_household, range(1, 13))
    ):
        day, total = f"2024-{month:02d}-10", rng.randint(20, 200)
        primary_amount = round(total * rng.uniform(0.6, 0.7))
        parts = zip(
            subcategories_by_household[household],
            (primary_amount, total - primary_amount),
            strict=True,
        )
        items += [(row_id, household, day, *part) for part in parts]
        purchases.append((row_id, household, day, total))
    constants = {"transaction_type": "debit", "original_description": "BIG SHOP"}
    columns = "row_id household_id transaction_date"
    splits = frame(
        RAW_HISTORY, f"{columns} subcategory amount", *items, itemized=True, **constants
    )
    ledger = frame(LEDGER, f"{columns} amount", *purchases, **constants)

    proposed = propose_items(
        splits.where("transaction_date < '2024-09'"), ledger
    ).toPandas()
    holdout = splits.where("transaction_date > '2024-09'").toPandas()
    matched = holdout.merge(proposed, on=["row_id", "subcategory"])
    assert len(matched) == len(holdout) == len(proposed) == proposed.recommended.sum()
    assert (
        np.minimum(matched.amount_x, matched.amount_y).sum() / holdout.amount.sum()
        > 0.9
    )
