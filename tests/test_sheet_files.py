"""Tests for ingesting directories of sheet downloads and edited ledger exports. All file contents are synthetic."""

import csv
import datetime
import io

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from hearthbook.operators import edits
from hearthbook.plans import sheet_flow, tables, updates
from hearthbook.queries import sheet_files
from hearthbook.queries.workspace import create_seeded_warehouse
from hearthbook.schemas import LEDGER
from hearthbook.scratch import materialize
from hearthbook.sources import inputs
from hearthbook.sources.sheet_files import read_ledger_uploads, write_ledger_uploads
from hearthbook.sources.spreadsheets import SHEET_HEADERS, write_ledger_csv
from tests.support import (
    REVIEW_HEADER,
    assert_rows,
    assert_same_rows,
    session_settings,
    count_shuffled_rows,
    values,
)

HEADERS = list(SHEET_HEADERS.values())
HEADER = ",".join(HEADERS)


@pytest.fixture
def inbox(tmp_path):
    def write_files(files):
        for name, text in files.items():
            (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "inbox" / name).write_bytes(text.encode())
        return str(tmp_path / "inbox")

    return write_files


def test_ingest_maps_columns_by_header_and_reports_status_per_file(warehouse, inbox):
    records = '2024-01-05," two\r\nlines ",Bank,12,Snacks,No,No,-$4.50,ignored\n\n01/06/2024\n,'
    files = {
        "a_household=3.csv": f"{HEADER},Notes\n{records}",
        "_b.csv": f'\ufeff{",".join(reversed(HEADERS))}\r\n9.00,12" Yes\r\n',
        "c.csv": ",".join(["Notes", *HEADERS]),
        "d.csv": HEADER,
        "e.csv": "",
        "f.csv": "\n\r\n",
    }
    assert_rows(
        sheet_flow.ingest_downloads(warehouse, inbox(files)),
        "household_id row_no date_text description is_pending amount_text",
        (3, 2, "2024-01-05", " two\r\nlines ", "No", "-$4.50"),
        (3, 3, "01/06/2024", None, None, None),
        (3, 4, None, None, None, None),
        (0, 2, None, None, '12" Yes', "9.00"),
    )
    report_df = warehouse.read("reports.sheet_downloads")
    assert_rows(
        report_df,
        "path status",
        *zip(files, ["ok", "ok", "missing_column", "header_only", "empty", "empty"]),
    )
    assert values(report_df.filter("path = 'c.csv'"), "missing_columns") == [
        (["Amount"],)
    ]


def test_download_parsing_matches_python_csv_reader(spark, awkward_dir):
    expected = []
    for sheet_id, household, text in values(
        inputs.SHEET_FILES.read(spark, awkward_dir)
    ):
        header, *records = list(
            filter(
                None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
            )
        ) or [[]]
        for row_no, record in enumerate(
            records if sorted(header[:8]) == sorted(HEADERS) else [], 2
        ):
            cells = dict(zip(header[:8], record))
            expected.append(
                (
                    sheet_id,
                    row_no,
                    household,
                    *(cells.get(name) or None for name in HEADERS),
                )
            )
    assert len(expected) > 50
    assert_rows(sheet_files.sheet_download_ingest(spark, awkward_dir), None, *expected)


def test_sheet_id_is_stable_across_moves_and_changes_with_content(warehouse, inbox):
    dates = {"first": "2024-01-05", "moved": "2024-01-05", "changed": "2024-02-05"}
    input_dir = inbox(
        {f"{name}/sheet.csv": f"{HEADER}\n{date}\n" for name, date in dates.items()}
    )
    assert_rows(
        sheet_flow.ingest_downloads(warehouse, input_dir).groupBy("sheet_id").count(),
        "count",
        (1,),
        (2,),
    )


def test_export_writes_only_valid_downloads_and_overwrites_on_rerun(
    warehouse, inbox, tmp_path
):
    files = {
        1: f"{HEADER}\n,old,,,,,,1\n,old",
        2: HEADER,
        3: "",
        4: f"{HEADER}\n,,,,,,,n/a",
        5: "Date\n2024-01-05",
    }
    for overrides in ({}, {1: f'{HEADER}\n,"a, b",Bank,Card,,,,-$2'}):
        input_dir = inbox(
            {
                f"sheet={sheet_id}.csv": text
                for sheet_id, text in (files | overrides).items()
            }
        )
        sheet_flow.export_downloads(
            warehouse, input_dir, {"Card": "Ada"}, str(tmp_path / "review")
        )
    file_contents = [
        path.read_text() for path in sorted(tmp_path.glob("review/*/*.csv"))
    ]
    assert file_contents == [
        f'{REVIEW_HEADER}\nAda,,,"a, b",-2.00,debit,,,Bank Card,,,,,,\n',
        f"{REVIEW_HEADER}\n",
    ]
    statuses = ["written", "written", "empty", "bad_amount", "missing_column"]
    log_df = warehouse.read("reports.review_log")
    assert_rows(
        log_df,
        "sheet_id status row_count",
        *zip(files, statuses, [1, 0, None, None, None]),
    )


def test_import_is_atomic_and_reports_rejected_input(
    monkeypatch, frame, warehouse, inbox
):
    ledger_table = warehouse.table(tables.LEDGER)
    before_df = ledger_table.append(
        frame(
            LEDGER,
            "row_id household_id",
            (1, 1),
            (2, 2),
            shared=False,
            tags="old",
            amount=5,
        )
    )
    edited_csv = "tags,row_id,shared,amount\n,1,yes,9\nx,2,true\nx,1E+0"
    input_dir = inbox(
        {
            "household=1_upload=7.csv": edited_csv,
            "household=1_upload=8.csv": "Row_Id\n1",
        }
    )
    with monkeypatch.context() as patch, pytest.raises(SparkRuntimeException):
        patch.setattr(edits, "audit_date", lambda _: raise_error("out of ink"))
        updates.import_edits(warehouse, input_dir)
    assert_same_rows(ledger_table.read(), before_df)

    after_df = updates.import_edits(warehouse, input_dir, datetime.date(2024, 5, 1))
    expected = (None, False, "5.00", "2024-05-01"), ("old", False, "5.00", None)
    assert_rows(after_df, "tags shared amount date_updated", *expected)
    unreadable_df = warehouse.read("reports.unreadable_cells")
    assert_rows(
        unreadable_df, "upload_id row_id column_name text", (7, 1, "shared", "yes")
    )
    assert_rows(
        warehouse.read("reports.stray_records"),
        "record_no row_id_text",
        (2, "2"),
        (3, "1E+0"),
    )
    assert_rows(warehouse.read("reports.uploads_without_ids"), "upload_id", (8,))


def test_import_is_noop_for_unedited_export_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    warehouse = create_seeded_warehouse(spark, awkward_dir)
    before_df = warehouse.table(tables.LEDGER).read()
    write_ledger_csv(
        before_df.filter("household_id = 1 AND row_id >= 0"),
        str(tmp_path / "unedited/household=1"),
    )
    assert_same_rows(
        updates.import_edits(warehouse, str(tmp_path / "unedited")), before_df
    )
    assert warehouse.read("reports.stray_records").isEmpty()

    write_ledger_uploads(
        inputs.LEDGER_UPLOADS.read(spark, awkward_dir), str(tmp_path / "edited")
    )
    first_run_df, second_run_df = (
        updates.import_edits(
            warehouse, str(tmp_path / "edited"), datetime.date(2030, 1, day)
        )
        for day in (1, 2)
    )
    assert first_run_df.filter("date_updated = '2030-01-01'").count() > 10
    assert_same_rows(second_run_df, first_run_df)


def test_apply_edits_preserves_unmatched_rows_without_shuffling_them(
    spark, frame, tmp_path
):
    ledger_df = materialize(
        frame(LEDGER, "row_id", *[(row_id,) for row_id in range(2000)], tags="old")
    )
    (tmp_path / "household=1.csv").write_text("row_id,tags\n7,new\n8,old\n5000,new\n")
    bound_edits_df = materialize(
        edits.bind_edits(read_ledger_uploads(spark, str(tmp_path)), ledger_df)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        updated_df = edits.apply_edits(
            ledger_df, bound_edits_df, datetime.date(2030, 1, 1)
        )
        assert 0 < count_shuffled_rows(updated_df) < 10
    unchanged_rows = [(row_id, "old", None) for row_id in range(2000) if row_id != 7]
    assert updated_df.dtypes == ledger_df.dtypes
    assert_rows(
        updated_df,
        "row_id tags date_updated",
        (7, "new", "2030-01-01"),
        *unchanged_rows,
    )


def test_bind_edits_excludes_file_header_from_joined_records(spark, frame, tmp_path):
    extra_headers = ",".join(f"note {i}" for i in range(200))
    (tmp_path / "household=1.csv").write_text(f"row_id,tags,{extra_headers}\n7,new\n")
    bound_edits_df = edits.bind_edits(
        read_ledger_uploads(spark, str(tmp_path)), frame(LEDGER, "row_id", (7,))
    )
    assert_rows(
        bound_edits_df,
        "record_no row_id tags applies",
        (0, None, "tags", False),
        (1, 7, "new", True),
    )
    assert "note 199" not in str(bound_edits_df.collect())


def test_unreadable_cells_are_counted_without_shuffling_unaffected_rows(
    spark, frame, tmp_path
):
    input_dir = str(tmp_path)
    text = "row_id,shared,itemized\n7,maybe,2\n7,yes,\n8,true,\n5000,maybe,\n"
    frame(LEDGER, "row_id", *[(row_id,) for row_id in range(2000)]).write.parquet(
        inputs.LEDGER.path(input_dir)
    )
    uploads_df = spark.createDataFrame(
        [(1, 1, datetime.datetime(2024, 1, 1), text)], inputs.LEDGER_UPLOADS.schema
    )
    uploads_df.write.parquet(inputs.LEDGER_UPLOADS.path(input_dir))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        imported_df = sheet_files.ledger_sheet_import(spark, input_dir)
        assert 0 < count_shuffled_rows(imported_df) < 10
    assert_rows(
        imported_df,
        "row_id unreadable_cells",
        *[(row_id, 3 if row_id == 7 else 0) for row_id in range(2000)],
    )
