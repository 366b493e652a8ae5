"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from hearthbook.operators import corrections, rules
from hearthbook.operators.silver import staging_to_silver
from hearthbook.queries.catalog import all_queries
from hearthbook.queries.defaults import LOAN_ACCOUNT
from hearthbook.sources import inputs
from hearthbook.sources.bank_csv import read_bank_csv, write_downloads
from tests.support import get_executed_plan, session_settings

QUERIES = all_queries()


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("subcategory_drilldown", "EqualTo(subcategory,"),
        ("loan_account_rows", "In(account_name,"),
        ("loan_account_credits", "EqualTo(transaction_type,credit)"),
        ("debits_by_amount", "EqualTo(amount,37.59)"),
        ("positive_expenses", "GreaterThan(amount,0.00)"),
        ("transfer_pairs", "EqualTo(source_transaction_type,Transfers)"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(spark, awkward_dir, name, pushed):
    assert pushed in get_executed_plan(QUERIES[name](spark, awkward_dir))


def test_totals_use_column_pruning_and_partial_aggregation(spark, awkward_dir):
    plan = get_executed_plan(QUERIES["taxonomy_totals"](spark, awkward_dir))
    assert "ReadSchema: struct<amount:decimal(18,2),subcategory:string>" in plan
    assert "partial_sum" in plan


def test_cleaning_relabelling_and_csv_parsing_avoid_shuffles_and_python_udfs(
    spark, awkward_dir, tmp_path
):
    ledger_df, staged_df, rules_df, taxonomy_df, downloads_df = (
        table.read(spark, awkward_dir)
        for table in (
            inputs.LEDGER,
            inputs.STAGED,
            inputs.RULES,
            inputs.TAXONOMY,
            inputs.DOWNLOADS,
        )
    )
    write_downloads(downloads_df, str(tmp_path))
    for df in (
        staging_to_silver(staged_df),
        corrections.correct_loan_credits(ledger_df, LOAN_ACCOUNT),
        rules.apply_category_rules(ledger_df, rules_df, taxonomy_df),
        read_bank_csv(spark, str(tmp_path)),
    ):
        assert not re.search(r"\bExchange|Python", get_executed_plan(df))


@pytest.mark.parametrize(
    "name",
    ["category_preview", "next_extract_start", "unusual_amounts", "bank_only_rows"],
)
def test_queries_respect_session_broadcast_threshold(spark, awkward_dir, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition",
            get_executed_plan(QUERIES[name](spark, awkward_dir)),
        )
