"""Tests for ledger load and update jobs, covering data preservation and idempotency."""

import pytest
from pyspark.sql.functions import col, lit

from hearthbook.operators import rules
from hearthbook.operators.corrections import apply_rule
from hearthbook.operators.incremental import get_new_rows
from hearthbook.operators.quality import validate_row_ids, row_count
from hearthbook.operators.silver import staging_to_silver
from hearthbook.plans import loads, tables, updates
from hearthbook.queries import curation_sql, loading_sql, streams_sql
from hearthbook.queries.defaults import LOAN_ACCOUNT, RUN_DATE
from hearthbook.queries.workspace import create_seeded_warehouse
from hearthbook.schemas import (
    IDENTITY_KEY,
    LEDGER,
    MATCH_KEY,
    REVIEW,
    STAGED,
    SUBCATEGORY_STATS,
    TAXONOMY,
)
from hearthbook.sources import inputs
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    run_with_crashes,
    values,
)


@pytest.fixture
def books(spark, awkward_dir):
    return create_seeded_warehouse(spark, awkward_dir)


@pytest.fixture
def staged(spark, awkward_dir):
    return inputs.STAGED.read(spark, awkward_dir)


def test_reloading_batch_inserts_only_rows_with_null_keys(frame, warehouse):
    ledger_table = warehouse.table(tables.LEDGER)
    before_df = ledger_table.append(
        frame(
            LEDGER,
            "transaction_date amount",
            ("2024-01-05", 4.5),
            row_id=7,
            account_name="Card",
        )
    )
    rows = (
        ("a", "2024-01-05", "-4.50"),
        ("b", "2024-01-06", "9"),
        ("c", "2024-01-06", "9"),
        ("d", None, "1"),
    )
    batch_df = staging_to_silver(
        frame(
            STAGED, "description transaction_date amount", *rows, account_name="Current"
        )
    )

    assert get_new_rows(batch_df, before_df, [*MATCH_KEY, "account_name"]).count() == 4
    assert_rows(
        loads.load_ledger(warehouse, batch_df),
        "original_description",
        ("b",),
        ("c",),
        ("d",),
    )
    assert_rows(loads.load_ledger(warehouse, batch_df), "original_description", ("d",))
    assert_same_rows(ledger_table.read().filter("row_id <= 7"), before_df)
    assert values(row_count(ledger_table.read(), where=col("row_id") > 7)) == [(4,)]


@pytest.mark.parametrize("ids", [(1, 65, 1), (1, 2, None)])
def test_duplicate_or_null_row_id_fails_validation(frame, ids):
    with pytest.raises(ValueError, match="3 rows but 2 different"):
        validate_row_ids(frame(LEDGER, "row_id", *[(row_id,) for row_id in ids]))


def test_backlog_load_recovers_from_crash_at_any_step(
    monkeypatch, books, staged, awkward_dir
):
    run_with_crashes(
        monkeypatch,
        books,
        lambda reopened: loads.load_backlog(reopened, staged, loads=3),
    )

    assert_matches_sql(
        loads.load_log(books), loading_sql.LEDGER_LOAD_RESUME, awkward_dir
    )
    inserted_df = loads.inserted_rows(books)
    assert_matches_sql(
        inserted_df.select("extract_id", "line_no", *IDENTITY_KEY),
        streams_sql.STREAM_LEDGER_LOAD,
        awkward_dir,
    )
    ledger_table = books.table(tables.LEDGER)
    ids = [
        row_id
        for label in ledger_table.labels()
        for row_id in sorted(values(ledger_table.written(label), "row_id"))
    ]
    assert len(ledger_table.labels()) > 1
    assert ids == sorted(set(values(inserted_df, "row_id")))
    assert loads.load_backlog(books, staged, loads=3) == 0


def test_backfill_reports_inserted_count_and_is_idempotent(books, staged):
    ledger_table = books.table(tables.LEDGER)
    initial_count = ledger_table.read().count()
    added_count = sum(
        count for (count,) in values(loads.backfill(books, staged), "added_count")
    )
    assert loads.backfill(books, staged).isEmpty()
    assert ledger_table.read().count() == initial_count + added_count
    validate_row_ids(ledger_table.read())
    assert_same_rows(
        books.table(tables.SET_ASIDE).read(),
        staged.filter("transaction_date IS NULL OR amount IS NULL"),
    )


def test_upsert_preserves_ids_and_manual_edits_and_is_idempotent(books, staged):
    before_df = (
        books.table(tables.LEDGER)
        .read()
        .drop("source_transaction_type", "source_category", "source_subcategory")
    )
    first_run_df = loads.upsert_repull(books, staged)
    second_run_df = loads.upsert_repull(books, staged)
    assert_same_rows(first_run_df.filter("change_kind != 'inserted'"), before_df)
    assert_same_rows(second_run_df, first_run_df.withColumn("change_kind", lit("kept")))
    validate_row_ids(second_run_df)


def test_review_rows_are_validated_before_append(frame, warehouse):
    review_df = frame(
        REVIEW,
        "amount transaction_type",
        ("-1", "Debit"),
        ("-2", None),
        ("-3", "debit"),
        category="Snacks",
    )
    with pytest.raises(ValueError, match="Snacks"):
        loads.categorize_and_append(
            warehouse,
            review_df,
            frame(TAXONOMY, "subcategory", ("Snacks",), ("Snacks",)),
            {},
        )
    loads.categorize_and_append(
        warehouse, review_df, frame(TAXONOMY, "subcategory", ("Snacks",)), {}
    )
    assert_rows(warehouse.read("reports.sign_violations"), "amount", ("-1.00",))
    ledger_df = warehouse.table(tables.LEDGER).read()
    assert_rows(
        ledger_df,
        "row_id itemized source_category",
        *[(row_id, None, None) for row_id in (1, 2, 3)]
    )


@pytest.mark.parametrize(
    "job", ["loan credits", "loan payments", "rules", "hidden flag", "text"]
)
def test_update_preserves_other_columns_and_is_idempotent(
    spark, awkward_dir, books, job
):
    taxonomy_df = inputs.TAXONOMY.read(spark, awkward_dir)
    rules_df = inputs.RULES.read(spark, awkward_dir)
    run_job, updated_columns = {
        "loan credits": (
            lambda: updates.correct_loan_credits(books, LOAN_ACCOUNT, RUN_DATE),
            ["subcategory", "shared", "strictly_shared", "date_updated"],
        ),
        "loan payments": (
            lambda: updates.label_loan_payments(books, taxonomy_df, LOAN_ACCOUNT),
            ["subcategory", "category"],
        ),
        "rules": (
            lambda: updates.apply_category_rules(books, rules_df, taxonomy_df),
            ["subcategory", "category"],
        ),
        "hidden flag": (
            lambda: updates.migrate_hidden_flag(books),
            ["subcategory", "category"],
        ),
        "text": (
            lambda: updates.clean_typed_text(books),
            ["merchant", "labels", "tags"],
        ),
    }[job]
    before_df = books.table(tables.LEDGER).read()
    first_run_df = run_job()
    run_job()
    assert_same_rows(first_run_df, before_df.drop(*updated_columns))
    assert_same_rows(books.table(tables.LEDGER).read(), first_run_df)


def test_rules_applied_in_multiple_passes_match_reference_sql(spark, awkward_dir):
    input_dfs = [
        table.read(spark, awkward_dir)
        for table in (inputs.LEDGER, inputs.RULES, inputs.TAXONOMY)
    ]
    labelled_df = rules.apply_category_rules(*input_dfs, rules_per_pass=5)
    result_df = labelled_df.select(
        "row_id", "household_id", "rule_no", "subcategory", "category"
    )
    assert_matches_sql(result_df, curation_sql.RULE_CATEGORIZE, awkward_dir)


def test_rule_assignments_use_pre_update_values(frame):
    df = frame(TAXONOMY, "subcategory category", ("a", "b"), (None, "c"))
    updated_df = apply_rule(
        df,
        col("subcategory") == "a",
        {"subcategory": "z", "category": col("subcategory")},
    )
    assert values(updated_df) == [("z", "a"), (None, "c")]


def test_refresh_stats_nulls_unused_totals_preserves_unlisted_and_inserts_no_rows(
    frame, warehouse
):
    rows = ("A", "debit", 10), ("A", "credit", 4), ("C", "debit", 7), ("Z", "debit", 9)
    warehouse.table(tables.LEDGER).append(
        frame(LEDGER, "subcategory transaction_type amount", *rows)
    )
    columns = "subcategory total_in_subcategory_over_alltime"
    warehouse.table(tables.STATS).append(
        frame(SUBCATEGORY_STATS, columns, ("A", 1), ("B", 2), ("Z", 3))
    )
    stats_df = updates.refresh_stats(
        warehouse, frame(TAXONOMY, "subcategory", ("A",), ("B",), ("C",))
    )
    assert_rows(stats_df, columns, ("A", "14.00"), ("B", None), ("Z", "3.00"))
