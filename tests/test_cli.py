"""End-to-end CLI tests that load synthetic files into a persistent warehouse."""

import shlex

import pyarrow.parquet as pq
import pytest

from hearthbook.cli import main
from hearthbook.sources import inputs
from hearthbook.sources.spreadsheets import SHEET_HEADERS
from tests.support import assert_rows, make_export_text, write_input

SHEET_HEADER = ",".join(SHEET_HEADERS.values())
SHEET = f"{SHEET_HEADER}\n01/06/2024,Crisps,Bank,Card,Snacks,No,No,-$2.00\n"


@pytest.fixture
def put(tmp_path):
    def write_file(name, text):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())

    return write_file


@pytest.fixture
def run(warehouse, tmp_path, put):
    """Initialize a warehouse with a taxonomy and return a CLI runner that expands ``~`` to ``tmp_path``."""

    def run_command(command):
        main(
            [
                *shlex.split(command.replace("~", str(tmp_path))),
                "--warehouse",
                warehouse.root,
            ]
        )

    put("taxonomy.csv", "subcategory,category\nSnacks,Food\nGames,Fun\n")
    write_input(tmp_path, inputs.STATS, [{"household_id": 0, "subcategory": "Games"}])
    run_command("init --taxonomy ~/taxonomy.csv --stats ~/subcategory_stats.parquet")
    return run_command


def test_bank_exports_and_sheets_load_into_same_ledger(run, put, warehouse, tmp_path):
    put("exports/activity.csv", make_export_text("2024-01-05,Coffee,-4.50"))
    put("sheets/january.csv", SHEET)
    run("load-exports ~/exports")
    run("archive-exports ~/exports --archive ~/archive")
    run("load-sheets ~/sheets --loan-account Loan")

    ledger = warehouse.read("mart.transactions")
    assert_rows(
        ledger,
        "row_id original_description category",
        (1, "Coffee", None),
        (2, "Crisps", "Food"),
    )
    assert [path.name for path in tmp_path.glob("archive/*/*/*")] == [
        "transactions_2024-01-05_to_2024-01-05.csv"
    ]


def test_load_review_applies_edits_and_is_idempotent(run, put, warehouse, tmp_path):
    put("sheets/january.csv", SHEET)
    run("review-sheets ~/sheets --to ~/review")
    (review_file,) = tmp_path.glob("review/*/*.csv")
    put(
        "edited.csv",
        review_file.read_text().replace("Snacks", "Games").replace("\n", "\r\n"),
    )
    for _ in range(2):
        run("load-review ~/edited.csv")
    assert_rows(
        warehouse.read("mart.transactions"),
        "transaction_date category",
        ("2024-01-06", "Fun"),
    )
    assert_rows(warehouse.read("mart.subcategory_stats"), None, (0, "Games", "2.00"))


def test_review_sheets_skips_empty_file_and_exports_header_only_file(
    run, put, tmp_path
):
    put("sheets/january.csv", "")
    run("review-sheets ~/sheets --to ~/review")
    assert not (tmp_path / "review").exists()
    put("sheets/january.csv", SHEET_HEADER)
    run("review-sheets ~/sheets --to ~/review")
    (review_file,) = tmp_path.glob("review/*/*.csv")
    assert [line.split(",")[0] for line in review_file.read_text().splitlines()] == [
        "Owner"
    ]


def test_staged_rows_are_loaded_corrected_and_reported(run, tmp_path, capsys):
    extract = {
        "household_id": 0,
        "extract_id": 1,
        "loaded_at": "2024-02-01",
        "transaction_date": "2024-01-05",
    }
    lines = [
        {"line_no": 1, "amount": -3, "description": "ARCADE"},
        {"line_no": 2, "amount": 9, "account_name": "Loan"},
    ]
    rule = {
        "rule_no": 1,
        "match_field": "original_description",
        "match_kind": "equals",
        "match_text": "arcade",
    }
    write_input(tmp_path, inputs.STAGED, [extract | line for line in lines])
    write_input(tmp_path, inputs.RULES, [rule | {"subcategory": "Games"}])
    run("load-staged --staged ~/staged_transactions.parquet")
    run("apply-rules --rules ~/category_rules.parquet")
    run("correct-loans --loan-account Loan")
    run("refresh-stats")
    run("clean-ledger --rules ~/category_rules.parquet")
    run("export-ledger --to ~/ledger")
    run("import-ledger ~/ledger")
    run("old-versions mart.transactions --output ~/old")
    assert len(pq.read_table(tmp_path / "old")) == 2
    run("report totals --output ~/totals")
    assert pq.read_table(tmp_path / "totals")["subcategory"].to_pylist() == [
        "Transfer to Loan Account",
        "Games",
    ]

    run("profile mart.subcategories --order-by subcategory")
    assert "non_null_count" in capsys.readouterr().out
    run("show mart.subcategory_stats --where \"subcategory = 'Games'\"")
    assert "3.00" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_runs_query_by_name(awkward_dir, tmp_path):
    main(
        [
            "query",
            "taxonomy_totals",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert len(pq.read_table(tmp_path / "out")) == len(
        pq.read_table(inputs.TAXONOMY.path(awkward_dir))
    )
