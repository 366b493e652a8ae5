"""Test streaming jobs with out-of-order data, small micro-batches, and mid-batch failures."""

import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from hearthbook.operators.quality import validate_row_ids
from hearthbook.plans import loads, tables
from hearthbook.queries import streams_sql
from hearthbook.queries.workspace import create_seeded_warehouse
from hearthbook.schemas import IDENTITY_KEY, STAGED
from hearthbook.sources import inputs
from hearthbook.streaming import exports, summaries, transactions
from hearthbook.streaming.replay import replay_rows
from hearthbook.streaming.runner import (
    list_batch_files,
    read_parquet_stream,
    run_stream,
)
from tests import awkward_books
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_export_text,
    run_with_crashes,
    values,
)

# Job name -> (input source, job function, output table getter, SQL for the expected result).
JOBS = {
    "repulls": (
        inputs.STAGED,
        transactions.track_repulls,
        transactions.current_transactions,
        streams_sql.STREAM_REPULL_UPSERT,
    ),
    "weeks": (
        inputs.STAGED,
        summaries.track_weekly_totals,
        summaries.weekly_totals,
        streams_sql.STREAM_WEEKLY_TOTALS,
    ),
    "freshness": (
        inputs.STAGED,
        summaries.track_account_freshness,
        summaries.account_status,
        streams_sql.STREAM_ACCOUNT_FRESHNESS,
    ),
    "totals": (
        inputs.REVIEW,
        lambda warehouse, stream_df: summaries.track_subcategory_totals(
            warehouse, stream_df, awkward_books.ALIASES
        ),
        summaries.subcategory_totals,
        streams_sql.STREAM_SUBCATEGORY_TOTALS,
    ),
    "transfers": (
        inputs.LEDGER,
        transactions.match_transfers,
        lambda warehouse: warehouse.table(transactions.TRANSFER_MATCHES),
        streams_sql.STREAM_TRANSFER_MATCHING,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_rows_and_replayed_batches_do_not_change_result(
    monkeypatch, spark, awkward_dir, name
):
    source, job, get_output_table, expected_sql = JOBS[name]
    warehouse = create_seeded_warehouse(spark, awkward_dir)
    source_df = source.read(spark, awkward_dir)

    def run_job(stream_df):
        run_with_crashes(
            monkeypatch, warehouse, lambda reopened: job(reopened, stream_df)
        )

    replay_rows(source_df, F.hash(*source_df.columns), 2, run_job)
    assert_matches_sql(get_output_table(warehouse).read(), expected_sql, awkward_dir)


def test_rows_from_same_load_are_not_deduplicated_across_batches(
    monkeypatch, spark, awkward_dir
):
    warehouse = create_seeded_warehouse(spark, awkward_dir)
    staged_df = inputs.STAGED.read(spark, awkward_dir)
    arrival_index = array_position(
        lit(awkward_books.ARRIVAL_TIMESTAMPS), col("loaded_at").cast("string")
    )

    def run_job(stream_df):
        run_with_crashes(
            monkeypatch,
            warehouse,
            lambda reopened: transactions.load_ledger(reopened, stream_df),
        )

    replay_rows(staged_df, arrival_index * 1000 + col("line_no"), 3, run_job)
    inserted_df = loads.inserted_rows(warehouse).select(
        "extract_id", "line_no", *IDENTITY_KEY
    )
    assert_matches_sql(inserted_df, streams_sql.STREAM_LEDGER_LOAD, awkward_dir)
    ledger_df = warehouse.table(tables.LEDGER).read()
    assert (
        ledger_df.count()
        == inputs.LEDGER.read(spark, awkward_dir).count() + inserted_df.count()
    )
    validate_row_ids(ledger_df)


def test_running_stream_loads_duplicate_file_once(spark, frame, warehouse, tmp_path):
    rows = (1, "2024-01-01", 5), (2, None, 5)
    staged_df = frame(
        STAGED,
        "line_no transaction_date amount",
        *rows,
        extract_id=1,
        loaded_at="2024-01-02",
    )
    staged_df.coalesce(1).write.parquet(str(tmp_path / "feed/first"))
    shutil.copytree(tmp_path / "feed/first", tmp_path / "feed/again")
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "feed"), STAGED, files_per_batch=1
    )
    query = transactions.load_ledger(warehouse, stream_df, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    ledger_table = warehouse.table(tables.LEDGER)
    assert (len(ledger_table.labels()), ledger_table.read().count()) == (2, 2)


def test_duplicate_files_are_staged_once_and_empty_files_are_rejected(
    monkeypatch, warehouse, tmp_path
):
    # The exports are synthetic test data.
    inbox = tmp_path / "inbox"
    csv_text = make_export_text("2024-01-05,Coffee,-4.50", "2024-01-06,Tea,-3.00")
    inbox.mkdir()
    for filename in ("household=1_a.csv", "household=1_b.csv", "household=2_a.csv"):
        (inbox / filename).write_text(csv_text)
    run_with_crashes(
        monkeypatch,
        warehouse,
        lambda reopened: exports.watch_exports(reopened, str(inbox)),
    )
    for filename, content in (
        ("household=1_c.csv", csv_text),
        ("household=1_d.csv", ""),
    ):
        (inbox / filename).write_text(content)
        exports.watch_exports(warehouse, str(inbox))

    summary_df = exports.intake_summary(warehouse).read()
    assert_rows(
        summary_df, None, (1, 4, 2, 1, 2, "2024-01-06"), (2, 1, 1, 0, 2, "2024-01-06")
    )
    assert sorted(values(warehouse.table(tables.STAGED).read(), "household_id")) == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]
    assert_rows(
        warehouse.table(tables.REJECTED_EXPORTS).read(),
        "path reason",
        ("household=1_d.csv", "no_date_column"),
    )


def test_lists_files_per_batch_before_and_after_log_compaction(
    spark, warehouse, tmp_path
):
    input_dir, files = tmp_path / "in box+", []
    input_dir.mkdir()
    for i in range(12):
        (input_dir / f"{i} 100%.txt").write_text("")
    stream_df = spark.readStream.option("maxFilesPerTrigger", 1).text(str(input_dir))
    run_stream(
        warehouse,
        "texts",
        stream_df,
        lambda _, label: files.extend(values(list_batch_files(warehouse, label))),
    )
    assert sorted(files) == sorted((f"file://{path}",) for path in input_dir.iterdir())
