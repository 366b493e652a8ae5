"""Tests for spreadsheet CSV import/export and the sheet pipeline. The corrupted cells are synthetic."""

import csv
import datetime
import random
from pathlib import Path

import pytest

from hearthbook.operators.categories import (
    categorize,
    validate_taxonomy,
    preview_categories,
    resolve_aliases,
)
from hearthbook.operators.sheets import map_owner, normalize_sheet
from hearthbook.plans import sheet_flow, tables, updates
from hearthbook.queries.sheets import sheet_normalize_export
from hearthbook.schemas import (
    ALIASES,
    BIGINT,
    REVIEW,
    SHEET,
    SUBCATEGORY_STATS,
    TAXONOMY,
    TEXT,
    layout,
)
from hearthbook.sources import spreadsheets
from tests.support import (
    REVIEW_HEADER,
    assert_rows,
    assert_same_rows,
    run_with_crashes,
    session_settings,
    values,
)


def read_csv_records(directory):
    records = []
    for path in sorted(directory.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


@pytest.mark.parametrize("keep_empty_text", [False, True])
def test_arbitrary_text_round_trips_with_spark_and_python_csv_readers(
    spark, frame, tmp_path, keep_empty_text
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('a ,"\\\n\r\t#\0é😀\ufeff ', k=rng.randint(0, 5)))
        for _ in range(2000)
    ]
    texts += [None, "null", '""', "x" * 100_000]
    schema = layout(first=TEXT, id=BIGINT, last=TEXT)
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    spreadsheets.write_csv(
        frame(schema, "first id last", *rows), str(tmp_path / "out"), keep_empty_text
    )

    actual_df = spreadsheets.read_csv(
        spark, str(tmp_path / "out"), schema, keep_empty_text=keep_empty_text
    )
    expected = (
        rows
        if keep_empty_text
        else [(text or None, row_id, text or None) for text, row_id, _ in rows]
    )
    assert values(actual_df.orderBy("id")) == expected
    assert {
        int(record["id"]): record["last"]
        for record in read_csv_records(tmp_path / "out")
    } == {row_id: text or "" for text, row_id, _ in rows}


def test_review_files_have_expected_header_and_round_trip(
    spark, awkward_dir, query_warehouse
):
    normalized_df = sheet_normalize_export(spark, awkward_dir)
    (write_entry,) = query_warehouse.files(sheet_flow.REVIEW_FILES).writes()
    files = Path(write_entry.path.removeprefix("file:")).rglob("*.csv")
    assert {file.read_text().partition("\n")[0] for file in files} == {REVIEW_HEADER}
    assert_same_rows(
        spreadsheets.read_review_csv(spark, write_entry.path),
        normalized_df.drop("row_no"),
    )


def test_large_sheet_is_split_across_files_in_row_order(frame, tmp_path):
    sheet_df = frame(
        SHEET,
        "row_no description",
        *[(row_no, str(row_no)) for row_no in range(25, 1, -1)],
        sheet_id=1,
    )
    spreadsheets.write_review_csv(
        normalize_sheet(sheet_df, {}), str(tmp_path), rows_per_file=10
    )
    assert len(list(tmp_path.rglob("*.csv"))) == 3
    assert [
        int(record["Original Description"]) for record in read_csv_records(tmp_path)
    ] == list(range(2, 26))


def test_unsplit_sheet_is_streamed_to_file_in_small_batches(
    monkeypatch, spark, frame, tmp_path
):
    sheet_lengths = {1: 3, 2: 500, 3: 3}
    rows = [
        (sheet_id, row_no, str(row_no))
        for sheet_id, length in sheet_lengths.items()
        for row_no in range(length, 1, -1)
    ]
    normalized_df = normalize_sheet(
        frame(SHEET, "sheet_id row_no description", *rows), {}
    )
    original_map_in_arrow = type(normalized_df).mapInArrow

    def map_in_arrow_with_size_check(df, func, schema):
        def check_batch_size(batch):
            if batch.nbytes > 4000:
                raise MemoryError(f"a task was handed {batch.nbytes} bytes at once")
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(normalized_df), "mapInArrow", map_in_arrow_with_size_check)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        spreadsheets.write_review_csv(normalized_df, str(tmp_path), rows_per_file=None)
    assert len(list(tmp_path.rglob("*.csv"))) == 3
    assert [
        int(record["Original Description"]) for record in read_csv_records(tmp_path)
    ] == [2, 3, *range(2, 501), 2, 3]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("subcategory,category\nSnacks,Food\nSnacks,Fun\n", "repeated"),
        ("subcategory,category\n,Food\n", "null"),
        ("category,subcategory\nFood,Snacks\n", "header"),
    ],
)
def test_invalid_taxonomy_file_leaves_table_unchanged(
    warehouse, tmp_path, content, complaint
):
    (tmp_path / "good.csv").write_bytes(
        b'subcategory,category\r\n"Beer, Wine",Food\r\nOrphan,\r\n'
    )
    (tmp_path / "bad.csv").write_text(content)
    updates.load_taxonomy(warehouse, str(tmp_path / "good.csv"))
    with pytest.raises(Exception, match=complaint):
        updates.load_taxonomy(warehouse, str(tmp_path / "bad.csv"))
    assert_rows(
        warehouse.table(tables.TAXONOMY).read(),
        None,
        ("Beer, Wine", "Food"),
        ("Orphan", None),
    )


def test_unmapped_account_keeps_existing_owner(frame):
    schema = layout(account=TEXT, transaction_owner=TEXT)
    df = frame(
        schema,
        "account transaction_owner",
        ("12", "Bo"),
        ("34", "Bo"),
        ("12 ", None),
        (None, None),
    )
    assert values(map_owner(df, {"12": "Ada"}), "transaction_owner") == [
        ("Ada",),
        ("Bo",),
        (None,),
        (None,),
    ]
    assert_same_rows(map_owner(df, {}), df)


def test_preview_differs_from_result_only_for_labels_not_in_taxonomy(frame):
    taxonomy_df = validate_taxonomy(
        frame(TAXONOMY, "subcategory category", ("Snacks", "Food"), ("Orphan", None))
    )
    aliases = {"Nibbles": "Snacks", "Bites": "Nibbles"}
    review_df = frame(
        REVIEW,
        "category",
        ("Nibbles",),
        ("Bites",),
        ("Orphan",),
        (None,),
        amount="-2",
        subcategory="x",
    )
    assert values(
        categorize(review_df, taxonomy_df, aliases), "amount subcategory category"
    ) == [
        ("2.00", "Snacks", "Food"),
        ("2.00", "Nibbles", "Bites"),
        ("2.00", "Orphan", "Orphan"),
        ("2.00", None, None),
    ]
    proposed_categories = values(
        preview_categories(review_df, taxonomy_df, aliases), "new_category"
    )
    assert proposed_categories == [("Food",), ("Nibbles",), ("Orphan",), (None,)]


def test_long_alias_chains_resolve_and_cycles_return_null(frame):
    chain = [(f"a{i}", f"a{i + 1}") for i in range(130)]
    cycle = [(f"b{i}", f"b{(i + 1) % 300}") for i in range(301)]
    assert_rows(
        resolve_aliases(frame(ALIASES, "old_name new_name", *chain, *cycle)),
        "old_name final_name hop_count",
        *[(name, "a130", 130 - i) for i, (name, _) in enumerate(chain)],
        *[(name, None, None) for name, _ in cycle],
    )


def test_export_skips_empty_input_and_raises_on_missing_column(
    frame, warehouse, tmp_path
):
    assert sheet_flow.export_for_review(warehouse, frame(SHEET), {}).isEmpty()
    assert not (tmp_path / "warehouse").exists()
    with pytest.raises(ValueError, match="is_pending"):
        sheet_flow.export_for_review(warehouse, frame(SHEET).drop("is_pending"), {})


def test_sheet_flow_appends_no_duplicates_after_crashes(monkeypatch, frame, warehouse):
    sheets_df = frame(
        SHEET,
        "sheet_id row_no date_text account category amount_text",
        (1, 2, "01/05/2024", "Card", "Nibbles", "-$4.50"),
        (1, 3, "soon", "Loan", "Snacks", "$30"),
        (2, 2, "2024-01-06", "Card", "Snacks", "n/a"),
        institution="Bank",
    )
    taxonomy_df = frame(TAXONOMY, "subcategory category", ("Snacks", "Food"))
    warehouse.table(tables.STATS).append(
        frame(SUBCATEGORY_STATS, "subcategory", ("Snacks",))
    )
    flow_args = (
        sheets_df,
        {"Card": "Ada"},
        taxonomy_df,
        {"Nibbles": "Snacks"},
        "Bank Loan",
        datetime.date(2024, 2, 1),
    )

    stats_df = run_with_crashes(
        monkeypatch,
        warehouse,
        lambda reopened: sheet_flow.run_sheet_flow(reopened, *flow_args),
    )

    assert values(stats_df) == [(1, "Snacks", "4.50")]
    assert_rows(
        warehouse.table(tables.LEDGER).read(),
        "transaction_owner transaction_date amount category subcategory date_updated",
        ("Ada", "2024-01-05", "4.50", "Food", "Snacks", None),
        (None, None, "30.00", "Food", "Transfer to Loan Account", "2024-02-01"),
    )
    assert_rows(
        warehouse.read("reports.rejected_sheets"),
        "sheet_id first_bad_amount",
        (2, "n/a"),
    )
