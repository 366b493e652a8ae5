"""Tests for reconciling history with the ledger, using manually calculated expected results."""

import datetime
from collections import Counter
from functools import partial

import pytest

from hearthbook.operators import overlap
from hearthbook.operators.matching import pair_near_dates
from hearthbook.operators.quality import validate_row_ids
from hearthbook.operators.refunds import match_refunds
from hearthbook.operators.transfers import pair_transfers
from hearthbook.plans import history_flow, tables
from hearthbook.queries import reconciliation, reconciliation_sql
from hearthbook.queries.workspace import create_seeded_warehouse
from hearthbook.schemas import LEDGER, RAW_HISTORY
from hearthbook.sources import inputs
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    create_duckdb_views,
    run_with_crashes,
    values,
)


@pytest.fixture
def history(frame):
    return frame(
        RAW_HISTORY,
        "transaction_date amount itemized category",
        ("2024-03-01", 1, None, "Old"),
        ("2024-04-01", 10, True, "Pets"),
        ("2024-04-02", 20, False, "Home"),
        ("2024-04-03", 5, None, "Taxes"),
        ("2024-04-03", 5, True, "Loans"),
        ("2024-04-05", 7, False, "Home"),
    )


@pytest.fixture
def ledger(frame):
    return frame(
        LEDGER,
        "row_id transaction_date amount source_category",
        (1, "2024-04-01", 10, "Shopping"),
        (2, "2024-04-02", 20, "Travel"),
        (3, "2024-04-03", 5, None),
        (4, "2024-04-04", 8, "Income"),
        (5, "2024-05-01", 9, "New"),
        category="Own label",
        description="Own note",
    )


def test_merge_prefers_curated_then_bank_then_uncurated_history_labels(
    warehouse, history, ledger
):
    warehouse.table(tables.LEDGER).append(ledger)
    slices = history_flow.snapshot_overlap(warehouse, history)
    history_flow.merge_overlap(warehouse, slices)
    assert_rows(
        warehouse.spark.table("overlap_merged"),
        "row_id transaction_date amount category",
        (1, "2024-04-01", "10.00", "Pets"),
        (2, "2024-04-02", "20.00", "Travel"),
        (3, "2024-04-03", "5.00", "Taxes"),
        (3, "2024-04-03", "5.00", "Loans"),
        (4, "2024-04-04", "8.00", "Income"),
        (None, "2024-04-05", "7.00", "Home"),
    )
    assert values(overlap.overlap_counts(slices)) == [(1, 5, 4, 4, 1, 1, 6, 1)]
    assert_same_rows(warehouse.table(tables.LEDGER).read(), ledger)


def test_overlap_window_can_be_narrowed_but_not_widened(history, ledger):
    windows_df = overlap.overlap_windows(
        history, ledger, datetime.date(2024, 4, 2), datetime.date(2030, 1, 1)
    )
    assert values(windows_df, "window_start window_end") == [
        ("2024-04-02", "2024-04-05")
    ]


def test_invalid_date_rejects_only_affected_household(frame, warehouse, history):
    # The invalid dates are synthetic test data.
    invalid_df = frame(
        RAW_HISTORY,
        "transaction_date",
        ("2024-01-01",),
        ("2024-31-01",),
        ("",),
        ("",),
        household_id=2,
    )
    for _ in range(2):
        history_flow.promote_and_store_history(warehouse, history.union(invalid_df))
    assert values(warehouse.table(tables.HISTORY).read(), "household_id") == [(1,)] * 6
    assert_rows(
        warehouse.read("reports.rejected_history"),
        None,
        (2, "2024-31-01", 1),
        (2, "", 2),
    )


def test_stitch_ledger_assigns_unique_ids_and_preserves_manual_edits(
    warehouse, history, ledger
):
    warehouse.table(tables.LEDGER).append(ledger)
    stitched_df = history_flow.stitch_ledger(warehouse, history)
    validate_row_ids(stitched_df)
    assert_rows(
        stitched_df.groupBy("origin").count(),
        None,
        ("history", 1),
        ("merged", 6),
        ("ledger", 1),
    )
    assert_same_rows(
        stitched_df.filter("origin = 'ledger'"), ledger.filter("row_id = 5")
    )
    assert_rows(
        stitched_df.filter("ledger_row_id = 1"),
        "source_category description",
        ("Shopping", "Own note"),
    )


def test_layered_flow_recovers_from_crash_at_any_step(monkeypatch, spark, awkward_dir):
    warehouse = create_seeded_warehouse(spark, awkward_dir)
    staged_df = inputs.STAGED.read(spark, awkward_dir)
    history_df = inputs.HISTORY.read(spark, awkward_dir)
    flow = partial(
        history_flow.run_layered_flow,
        staged=staged_df,
        raw_history=history_df,
        run_id="may",
    )
    audit_df = run_with_crashes(monkeypatch, warehouse, flow)
    assert_matches_sql(
        audit_df, reconciliation_sql.LAYERED_LOAD_AND_RECONCILE, awkward_dir
    )
    assert warehouse.table(tables.SILVER).read().count() == staged_df.count()
    expected_count = sum(
        map(sum, values(audit_df, "matched_pairs history_only ledger_only"))
    )
    assert warehouse.read("snapshots.overlap_merged").count() == expected_count


def test_pair_near_dates_is_one_to_one_and_assigns_smallest_gaps_to_lowest_ids(frame):
    history_df = frame(
        RAW_HISTORY,
        "transaction_date",
        ("2024-04-11",),
        ("2024-04-10",),
        ("2024-04-09",),
        amount=5,
    )
    rows = [(row_id, "2024-04-10") for row_id in (900, 30, 4, 10**12)]
    ledger_df = frame(
        LEDGER, "row_id transaction_date", *rows, (1, "2024-04-13"), amount=5
    )
    assert_rows(
        pair_near_dates(history_df, ledger_df),
        "row_id day_gap",
        (4, 0),
        (30, 1),
        (900, -1),
    )


def test_pair_transfers_requires_mutual_best_match(frame):
    ledger_df = frame(
        LEDGER,
        "row_id transaction_type account_name transaction_date",
        (1, "debit", "Current", "2024-04-01"),
        (2, "debit", "Current", "2024-04-01"),
        (3, "credit", "Current", "2024-04-02"),
        (4, "credit", "Savings", "2024-04-02"),
        (5, "credit", "Savings", "2024-04-03"),
        amount=50,
        source_transaction_type="Transfers",
    )
    assert_rows(
        pair_transfers(ledger_df),
        "row_id partner_row_id",
        (1, 4),
        (4, 1),
        (2, None),
        (3, None),
        (5, None),
    )


def test_spot_check_samples_comparison_rows_per_household(spark, awkward_dir):
    sampled_rows = reconciliation.overlap_spot_check(
        spark, awkward_dir, count=3
    ).collect()
    comparison_rows = (
        create_duckdb_views(awkward_dir)
        .sql(reconciliation_sql.OVERLAP_SIDE_BY_SIDE)
        .fetchall()
    )
    assert not Counter(map(tuple, sampled_rows)) - Counter(comparison_rows)
    assert Counter(row[0] for row in sampled_rows) == {
        row[0]: 3 for row in comparison_rows
    }


def test_spot_check_is_uniform_deterministic_and_avoids_join_explosion_on_skewed_key(
    frame,
):
    columns = "household_id row_id amount"
    defaults = {"transaction_date": "2024-04-01"}
    skewed_rows = [(-1, row_id, 5) for row_id in range(50_000)]
    regular_rows = [
        (household, row_id, 5) for household in range(600) for row_id in (1, 2)
    ]
    history_df = frame(
        RAW_HISTORY,
        columns,
        *skewed_rows,
        *regular_rows,
        *[(household, 3, 9) for household in range(600)],
        **defaults,
    )
    ledger_df = frame(LEDGER, columns, *skewed_rows, *regular_rows, **defaults)
    sample_df, resample_df = (
        overlap.sample_comparison(
            overlap.find_overlap(history_df.repartition(n), ledger_df), 2, seed=1
        )
        for n in (1, 3)
    )
    assert_same_rows(resample_df, sample_df)
    assert sample_df.distinct().count() == 2 * 601
    pair_counts = Counter(
        values(sample_df.filter("household_id >= 0"), "row_id_enriched row_id_raw")
    )
    assert list(pair_counts.values()) == pytest.approx([240] * 5, abs=45)


def test_refunds_match_latest_unmatched_purchase(frame):
    transaction_types = [
        "credit",
        "debit",
        "debit",
        "credit",
        "debit",
        "credit",
        "credit",
        "credit",
    ]
    rows = [
        (row_id, txn_type, f"2024-04-0{row_id}")
        for row_id, txn_type in enumerate(transaction_types, 1)
    ]
    rows += [
        (10, "credit", "2024-05-01"),
        (11, "debit", "2024-05-01"),
        (12, "debit", "2024-05-01"),
    ]
    rows += [(13, "credit", None)]
    defaults = {
        "amount": 5,
        "original_description": "SHOP",
        "source_transaction_type": "Expenses",
    }
    matched_df = match_refunds(
        frame(LEDGER, "row_id transaction_type transaction_date", *rows, **defaults)
    )
    assert dict(values(matched_df, "row_id purchase_row_id")) == {
        1: None,
        4: 3,
        6: 5,
        7: 2,
        8: None,
        10: 12,
        13: None,
    }
