"""Tests for the report and snapshot tables that queries write as side outputs."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, concat, lower, raise_error, when

from hearthbook.operators import silver
from hearthbook.queries import (
    curation,
    curation_sql,
    loading,
    lookups,
    reconciliation,
    reconciliation_sql,
)
from hearthbook.sources import inputs
from tests.support import assert_matches_sql, assert_same_rows, values


def test_negative_credits_are_reported(spark, data_root, query_warehouse):
    result_df = loading.direction_from_bank_type(spark, str(data_root / "sf0.01"))
    negative_credits_df = result_df.filter("transaction_type = 'credit' AND amount < 0")
    assert not negative_credits_df.isEmpty()
    assert_same_rows(
        query_warehouse.read("reports.negative_credits"), negative_credits_df
    )


@pytest.mark.parametrize(
    ("query", "snapshot"),
    [
        (lookups.ledger_date_window, "ledger_window"),
        (reconciliation.overlap_side_by_side, "overlap_side_by_side"),
    ],
)
def test_result_snapshot_is_overwritten_on_rerun(
    spark, awkward_dir, query_warehouse, query, snapshot
):
    first_run_df = query(spark, awkward_dir)
    query(spark, awkward_dir)
    assert_same_rows(query_warehouse.read(f"snapshots.{snapshot}"), first_run_df)
    assert_same_rows(spark.table(snapshot), first_run_df)


def test_reconciliation_snapshots_history_and_ledger_overlap(
    spark, awkward_dir, query_warehouse
):
    reconciliation.overlap_reconcile(spark, awkward_dir)
    audit_counts_df = reconciliation.overlap_audit_counts(spark, awkward_dir)
    for side in ("history", "ledger"):
        snapshot_counts_df = (
            query_warehouse.read(f"snapshots.overlap_{side}")
            .groupBy("household_id")
            .count()
        )
        assert dict(values(snapshot_counts_df)) == dict(
            values(audit_counts_df, f"household_id {side}_rows")
        )


def test_stitching_reports_rejected_history(spark, awkward_dir, query_warehouse):
    reconciliation.ledger_stitch_history(spark, awkward_dir)
    rejected_df = query_warehouse.read("reports.rejected_history")
    assert_matches_sql(rejected_df, reconciliation_sql.HISTORY_BAD_DATES, awkward_dir)


def test_clean_and_enrich_commits_atomically_and_writes_reports(
    monkeypatch, spark, awkward_dir, query_warehouse
):
    before_df = inputs.LEDGER.read(spark, awkward_dir)
    with monkeypatch.context() as patch, pytest.raises(SparkRuntimeException):
        patch.setattr(
            silver,
            "bank_direction",
            lambda: when(col("row_id") > 0, raise_error("out of ink")),
        )
        curation.ledger_clean_and_enrich(spark, awkward_dir)
    assert_same_rows(query_warehouse.read("mart.transactions"), before_df)

    curation.ledger_clean_and_enrich(spark, awkward_dir)
    after_df = query_warehouse.read("mart.transactions")
    assert after_df.columns == before_df.columns
    free_text_df = after_df.select(
        "row_id", "household_id", "merchant", "labels", "tags"
    )
    assert_matches_sql(free_text_df, curation_sql.LEDGER_TEXT_CLEANUP, awkward_dir)
    assert_matches_sql(
        query_warehouse.read("mart.accounts"),
        curation_sql.ACCOUNT_DIMENSION,
        awkward_dir,
    )
    combined_type = lower(concat("source_transaction_type", "transaction_type"))
    reversed_df = before_df.filter(
        combined_type.isin("expensescredit", "incomedebit")
    ).select("row_id")
    assert_same_rows(
        query_warehouse.read("reports.direction_conflicts").filter("was_reversed"),
        reversed_df,
    )
    unmatched_df = after_df.join(
        inputs.TAXONOMY.read(spark, awkward_dir), "subcategory", "left_anti"
    ).select("row_id")
    assert_same_rows(query_warehouse.read("reports.unlabelled_rows"), unmatched_df)
