"""Tests for reading, archiving, profiling and loading bank export directories. All file contents are synthetic."""

import pytest
from pyspark.sql.functions import to_json

from hearthbook.plans import bank_flow, tables
from hearthbook.sources.bank_csv import (
    ExportReadOptions,
    read_bank_csv,
    write_downloads,
)
from hearthbook.sources.files import list_files
from hearthbook.sources.inputs import DOWNLOADS
from tests.support import (
    assert_rows,
    assert_same_rows,
    make_export_text,
    run_with_crashes,
    values,
)

COFFEE_RECORD = "2024-01-05,Coffee,-4.50,Card,Expenses,Food,Café"
WAGES_RECORD = '01/09/2024,"Works, ""Ltd""","$1,200.00",Current,Income,Earnings,Wages'


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "in box"
    files = {
        1: make_export_text(COFFEE_RECORD, "", WAGES_RECORD, ending="\r\n"),
        2: "\ufeff"
        + make_export_text(
            "-4.50,2024-01-05",
            "--,2024-01-09",
            header="Amount,Date",
            final_ending=False,
        ),
        3: make_export_text(COFFEE_RECORD, "Processing,Tea,-3.00"),
        4: make_export_text(COFFEE_RECORD, header="Posted On,Description,Amount"),
        5: make_export_text(),
        6: "",
    }
    (inbox_dir / "household=7").mkdir(parents=True)
    for export_id, text in files.items():
        path = (
            inbox_dir
            / f"household=7/export={export_id}_downloaded=2024-02-0{export_id}T10.00.00_activity (1).csv"
        )
        path.write_bytes(text.encode())
    return inbox_dir


def test_stages_valid_files_and_records_rejected_files(warehouse, inbox):
    staged_df = bank_flow.ingest_bank_exports(warehouse, str(inbox))
    assert_rows(
        staged_df,
        "extract_id line_no household_id loaded_at transaction_date amount description",
        (1, 1, 7, "2024-02-01 10:00:00", "2024-01-05", "-4.50", "Coffee"),
        (1, 2, 7, "2024-02-01 10:00:00", "2024-01-09", "1200.00", 'Works, "Ltd"'),
        (2, 1, 7, "2024-02-02 10:00:00", "2024-01-05", "-4.50", None),
        (2, 2, 7, "2024-02-02 10:00:00", "2024-01-09", None, None),
    )
    rejected_df = warehouse.table(tables.REJECTED_EXPORTS).read()
    expected_rejections = (
        (3, "bad_date", 2),
        (4, "no_date_column", None),
        (6, "no_date_column", None),
    )
    assert_rows(rejected_df, "export_id reason first_bad_record", *expected_rejections)


def test_reads_files_without_filename_metadata_preamble_or_footer(spark, tmp_path):
    (tmp_path / "activity.csv").write_bytes(b"Date,Description\n2024-01-05,Caf\xe9\n")
    (tmp_path / "activity (1).csv").write_text("Date\n2024-01-06")
    (tmp_path / ".partial").write_text("")
    records = read_bank_csv(
        spark, str(tmp_path), ExportReadOptions(skip_head=0, skip_foot=0)
    ).collect()
    assert sorted(row.fields for row in records if row.record_no) == [
        ["2024-01-05", "Caf\ufffd"],
        ["2024-01-06"],
    ]
    assert len({row.export_id for row in records}) == 2
    assert all(row.household_id == 0 and row.downloaded_at for row in records)


@pytest.mark.parametrize("lines_around", [(1, 40), (0, 0), (0, 1)])
def test_block_reads_match_whole_file_reads(spark, awkward_dir, tmp_path, lines_around):
    export_dir = tmp_path / "a+b c"
    write_downloads(DOWNLOADS.read(spark, awkward_dir), str(export_dir))
    (export_dir / "export=900_[odd] 100%.csv").write_text(
        make_export_text(COFFEE_RECORD)
    )
    edge_case_texts = [
        "\ufeffDate\r\n2024-01-05\r",
        "\ufeff",
        "Date\n\r\r\n\ufeffa\rb\n\n",
        f"Date\n{'é' * 9000}\nend\n",
    ]
    for i, text in enumerate(edge_case_texts):
        (export_dir / f"odd-{i}.csv").write_bytes(text.encode())

    def read_for_comparison(options):
        return read_bank_csv(spark, str(export_dir), options).withColumns(
            {n: to_json(n) for n in ("header", "fields")}
        )

    block_options = ExportReadOptions(
        *lines_around, whole_file_bytes=0, block_bytes=700
    )
    assert_same_rows(
        read_for_comparison(block_options),
        read_for_comparison(ExportReadOptions(*lines_around)),
    )


def test_serial_and_parallel_listing_return_same_files(spark, tmp_path):
    names = [
        f"{'a/' * depth}{subdir}/{name}"
        for depth in range(3)
        for subdir in "xy"
        for name in ("1.csv", "_2.csv")
    ]
    for name in [*names, "x/.draft", ".hidden/1.csv", "y/_SUCCESS"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    for threshold in (1, 100):
        assert_rows(
            list_files(spark, str(tmp_path), threshold),
            "path size",
            *[(name, len(name)) for name in names],
        )


def test_loads_files_with_duplicate_export_ids_or_underscore_prefix(
    warehouse, tmp_path
):
    def write_export(name, *records):
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_text(make_export_text(*records))

    write_export("household=1/export=1.csv", COFFEE_RECORD)
    write_export("household=2/export=1.csv", "Processing,Tea,-3.00")
    bank_flow.load_bank_exports(warehouse, str(tmp_path / "inbox"))
    write_export("household=3/export=1.csv", COFFEE_RECORD)
    write_export("household=1/_again_export=1.csv", COFFEE_RECORD, WAGES_RECORD)
    log_df = bank_flow.load_bank_exports(warehouse, str(tmp_path / "inbox"))
    assert_rows(
        log_df,
        "household_id record_count inserted_count",
        (1, 1, 1),
        (2, 0, 0),
        (3, 1, 1),
        (1, 2, 1),
    )


def test_archives_valid_files_unchanged_despite_name_collisions(
    warehouse, inbox, tmp_path
):
    original_contents = [path.read_bytes() for path in sorted(inbox.rglob("*.csv"))]
    for _ in range(2):
        manifest_df = bank_flow.archive_exports(
            warehouse, str(inbox), str(tmp_path / "archive")
        )
    archived_paths = sorted(
        path for path in (tmp_path / "archive").rglob("*") if path.is_file()
    )
    assert [path.name for path in archived_paths] == [
        "transactions_2024-01-05_to_2024-01-09.csv"
    ] * 2
    assert [path.read_bytes() for path in archived_paths] == original_contents[:2]
    assert [
        path.read_bytes() for path in sorted(inbox.rglob("*.csv"))
    ] == original_contents
    assert values(
        manifest_df.filter("export_id = 5"), "status record_count archive_name"
    ) == [("no_dates", 0, None)]


def test_profile_includes_types_statistics_and_all_tied_modes(warehouse, inbox):
    reports = bank_flow.profile_exports(warehouse, str(inbox))
    profile = {name: df.filter("export_id = 1") for name, df in reports.items()}
    types = dict(values(profile["columns"], "column_name data_type"))
    assert (types["Date"], types["Amount"], types["Category"]) == (
        "date",
        "decimal(18,2)",
        "string",
    )
    assert_rows(
        profile["modes"].filter("column_name = 'Account Name'"),
        "mode_value",
        ("Card",),
        ("Current",),
    )
    statistics = dict(values(profile["statistics"], "column_name p50"))
    assert statistics == pytest.approx({"amount": 597.75, "transaction_date": 19729})


def test_preview_tail_and_sample_require_at_least_twelve_records(warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    for num_records in (11, 12):
        (tmp_path / f"inbox/export={num_records}.csv").write_text(
            make_export_text(*[COFFEE_RECORD] * num_records)
        )
    preview_df = bank_flow.preview_exports(warehouse, str(tmp_path / "inbox"))
    expected_sections = (11, "head", 10), (12, "head", 10), (12, "tail", 10)
    assert_rows(
        preview_df.groupBy("export_id", "section").count(), None, *expected_sections
    )
    assert (
        values(warehouse.read("reports.export_samples").distinct(), "export_id")
        == [(12,)] * 5
    )


def test_load_is_idempotent_across_crashes_and_reruns(monkeypatch, warehouse, inbox):
    log_df = run_with_crashes(
        monkeypatch,
        warehouse,
        lambda reopened: bank_flow.load_bank_exports(reopened, str(inbox)),
    )
    expected_inserts = (1, 2, "1204.50"), (2, 1, "0.00")
    assert_rows(
        log_df.filter("inserted_count > 0"),
        "export_id inserted_count inserted_amount",
        *expected_inserts,
    )

    (inbox / "household=7/later.csv").write_text(
        make_export_text(COFFEE_RECORD, "2024-03-01,Rent,-900")
    )
    bank_flow.load_bank_exports(warehouse, str(inbox))
    ledger_df = warehouse.table(tables.LEDGER).read()
    assert_rows(
        ledger_df,
        "amount transaction_type source_subcategory",
        ("4.50", "debit", "Café"),
        ("1200.00", "credit", "Wages"),
        (None, None, None),
        ("900.00", "debit", None),
    )
    assert len(set(values(ledger_df, "row_id"))) == 4
    assert warehouse.table(tables.SILVER).read().count() == 6
