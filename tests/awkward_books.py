"""Small synthetic input tables covering edge cases: nulls, ties, duplicates and deliberately malformed text.

Values are sampled from low-cardinality pools so that keys collide far more often than in real data.
"""

import csv
import datetime
import io
import random

from hearthbook.operators.corrections import HIDE_LABEL
from hearthbook.operators.edits import EDITABLE
from hearthbook.queries.defaults import LOAN_ACCOUNT
from hearthbook.sources import inputs
from hearthbook.sources.spreadsheets import SHEET_HEADERS
from tests.support import DEFAULT_EXPORT_HEADER, make_export_text, write_input

FIRST_DAY = datetime.date(2024, 3, 20)

TAXONOMY = {
    "Snacks": "Food",
    "Food": "Food",
    "Café, Tea": "Food",
    '12" Records': "Fun\nand games",
    " Padded ": "",
    "Orphan": None,
    "Gifts & Donations": "Giving",
    "Student Loan": "Learning",
    "Transfer to Loan Account": "Moves",
}
ALIASES = {
    "Nibbles": "Snacks",
    "Bites": "Nibbles",
    "Crumbs": "Bites",
    "Gone": "Nowhere",
    "Ping": "Pong",
    "Pong": "Ping",
    "Serve": "Ping",
    "Self": "Self",
    "": "Food",
}
LABELS = [*TAXONOMY, *ALIASES, *["Snacks"] * 12, None, None]
LABELS += ["snacks", "Cafe\u0301, Tea", HIDE_LABEL, HIDE_LABEL.upper()]
ACCOUNTS = [LOAN_ACCOUNT, LOAN_ACCOUNT.replace("  ", " "), "STDY LN"]
ACCOUNTS += ["Épargne", "ÉPARGNE ", "Card", "Card", " ", "", None]
DIRECTIONS = [*["debit"] * 5, *["credit"] * 3, "Debit", "debit ", None]
BANK_TYPES = [
    "Expenses",
    "EXPENSES",
    "Expenses ",
    "Income",
    "Transfers",
    "Transfers",
    "Transfers",
    "",
    None,
]
AMOUNTS = ["5.00", "5.00", "5.00", "7.25", "7.25", "37.59", "0.00", "1234.50", None]
PAYEES = [
    *["CORNER SHOP #12", "corner  shop 7"] * 3,
    "ÉCLAIR 100% (a+b).*",
    'say "hi", \\ bye\\',
    "two\nlines\r\nand\rmore",
    " 麺屋麺 😀 ",
    "#42",
    "",
    None,
]
MERCHANTS = [
    *[
        "Baker Street",
        "baker  street ",
        "Bakr Street",
        "Bakr Stret",
        "Baker Streat",
        "Bakre Street",
        "xbaker street",
    ],
    *[
        "abcde",
        "abcdef",
        "abcdeg",
        "Café 😀 bar",
        "Cafe 😀 bar",
        "Café 😁 bar",
        "aaaaaa",
        "aaaaaaa",
        " ",
        None,
    ],
]
LIST_TEXTS = ["b, A;a", " ; ,", "É;z , é", "one  two", "\ttab", "", None]
FLAGS = [True, False, None]
ARRIVAL_TIMESTAMPS = [
    "2024-04-01 00:00:00",
    "2024-04-01 00:00:00.000001",
    "2024-05-25 23:59:59.5",
    "2024-06-01 08:00:00",
]
BAD_DATES = [
    "",
    "0000-00-00",
    "0000-01-01",
    "2024-02-30",
    "2024-3-5",
    "2024-03-25\n",
    " 2024-03-25",
    "٢٠٢٤-٠٣-٢٥",
]
AMOUNT_TEXTS = [
    "-$1,234.50",
    "$5.00",
    "-5",
    "+7.25",
    "7.245",
    "-0.004",
    "$-37.59",
    None,
]
BAD_AMOUNTS = ["(12.00)", "--", "5.", ".5", "1e3", " 5", "5\n", "−5.00", "$"]


def write(output_dir, seed):
    """Generate all ledger input tables and write them to ``output_dir``."""
    rng = random.Random(seed)
    tables = {
        inputs.LEDGER: _generate_ledger(rng),
        inputs.HISTORY: _generate_history(rng),
        inputs.STAGED: _generate_staged(rng),
        inputs.REVIEW: _with_duplicates(
            rng,
            [
                _generate_transaction(rng) | {"amount": _random_signed_amount(rng)}
                for _ in range(80)
            ],
        ),
        inputs.SHEETS: _generate_sheet_rows(rng),
        inputs.DOWNLOADS: _generate_downloads(rng),
        inputs.OWNERS: [
            {
                "household_id": household,
                "account": account,
                "transaction_owner": f"Owner {household}",
            }
            for household, account in ((1, "Card"), (2, "Card"), (2, "card "))
        ],
        inputs.STATS: [
            _generate_transaction(rng)
            | {"total_in_subcategory_over_alltime": rng.choice(AMOUNTS)}
            for _ in range(120)
        ],
        inputs.TAXONOMY: [
            {"subcategory": name, "category": parent}
            for name, parent in TAXONOMY.items()
        ],
        inputs.ALIASES: [
            {"old_name": old, "new_name": new} for old, new in ALIASES.items()
        ],
        inputs.RULES: _generate_rules(rng),
    }
    for table, records in tables.items():
        write_input(output_dir, table, rng.sample(records, len(records)))
    write_input(output_dir, inputs.SHEET_FILES, _generate_sheet_files(rng))
    write_input(
        output_dir, inputs.LEDGER_UPLOADS, _generate_uploads(rng, tables[inputs.LEDGER])
    )


def _day(rng, min_offset=0, max_offset=14):
    return (
        None
        if rng.random() < 0.06
        else FIRST_DAY + datetime.timedelta(rng.randint(min_offset, max_offset))
    )


def _random_date_text(rng):
    day = _day(rng)
    return day and day.strftime(rng.choice(["%Y-%m-%d", "%m/%d/%Y"]))


def _random_signed_amount(rng):
    amount = rng.choice(AMOUNTS)
    return amount and rng.choice(["", "-", "-"]) + amount


def _with_duplicates(rng, records):
    return records + rng.choices(records, k=len(records) // 5)


def _generate_transaction(rng):
    value_pools = {
        "household_id": [1, 1, 1, 2, 3, 4, -5],
        "transaction_owner": ["Ada", "ada", "Bo", "", None],
        "amount": AMOUNTS,
        "source_transaction_type": BANK_TYPES,
        "transaction_type": DIRECTIONS,
        "account_name": ACCOUNTS,
        "amount_owed_to_partner": AMOUNTS,
        "merchant": MERCHANTS,
        **dict.fromkeys(
            ["source_category", "category", "source_subcategory", "subcategory"], LABELS
        ),
        **dict.fromkeys(["original_description", "description"], PAYEES),
        **dict.fromkeys(["itemized", "shared", "strictly_shared"], FLAGS),
        **dict.fromkeys(["labels", "tags"], LIST_TEXTS),
    }
    record = {name: rng.choice(pool) for name, pool in value_pools.items()}
    return record | {"transaction_date": _day(rng), "date_updated": _day(rng)}


def _generate_account_chain(offset):
    """Generate rows that match one-to-one between ledger and history, linking their account names into a chain."""
    return [
        {
            "household_id": 6,
            "transaction_date": FIRST_DAY,
            "amount": i,
            "account_name": f"n{i // 2 + offset}",
        }
        for i in range(1, 24)
    ]


def _generate_ledger(rng):
    recurring = [
        _generate_transaction(rng)
        | {
            "household_id": interval % 3 + 1,
            "original_description": f"RENT {i}",
            "transaction_type": "debit",
        }
        | {
            "subcategory": "Food",
            "transaction_date": FIRST_DAY
            + datetime.timedelta(i * interval + rng.randint(0, 2)),
        }
        for interval in (7, 14, 30)
        for i in range(9)
    ]
    singletons = [
        {"household_id": 7},
        {"household_id": 8, "transaction_date": "2020-02-29", "amount": "999999999.99"},
    ]
    singletons += [{"household_id": 10, "transaction_date": "2030-01-01"}]
    records = (
        _with_duplicates(rng, [_generate_transaction(rng) for _ in range(450)])
        + recurring
        + singletons
        + _generate_account_chain(0)
    )
    row_ids = rng.sample(range(-50, 10**12, 10**9 + 7), len(records))
    return [
        record | {"row_id": row_id}
        for record, row_id in zip(records, row_ids, strict=True)
    ]


def _generate_history(rng):
    records = [
        _generate_transaction(rng)
        | {
            "transaction_date": _day(rng, -4, 9),
            "row_id": rng.choice([1, 2, -64, None]),
            "serial_id": serial_id,
        }
        for serial_id in range(320)
    ]
    records += _generate_account_chain(1) + [
        {"household_id": 8, "transaction_date": "2021-01-01"},
        {"household_id": 9},
    ]
    records += [
        _generate_transaction(rng) | {"household_id": 4, "transaction_date": text}
        for text in BAD_DATES
    ]
    split = {
        "household_id": 1,
        "transaction_date": FIRST_DAY,
        "original_description": "split",
        "itemized": True,
    }
    records += [split | {"amount": amount} for amount in ("8.00", "-3.00")]
    dates = (record.get("transaction_date") for record in records)
    raw_rows = [
        record | {"transaction_date": date and str(date)}
        for record, date in zip(records, dates, strict=True)
    ]
    return _with_duplicates(rng, raw_rows[:320]) + raw_rows[320:]


def _generate_staged(rng):
    records = [
        _generate_transaction(rng)
        | {
            "household_id": rng.choice([1, 1, 2, 10]),
            "amount": _random_signed_amount(rng),
            "transaction_date": _day(rng, 8, 20),
        }
        | {
            "account_name": rng.choice(["Card", None]),
            "description": rng.choice(["CORNER SHOP #12", "", None]),
        }
        for _ in range(240)
    ]
    # Give one household extracts whose date ranges are nested, adjacent, separated by gaps or null.
    date_ranges = [(0, 9), (2, 3), (10, 10), (12, 13), (12, 20), (40, 41), (None, None)]
    boundary_records = [
        {
            "extract_id": 10 + i,
            "line_no": line_no,
            "household_id": 11,
            "loaded_at": ARRIVAL_TIMESTAMPS[0],
        }
        | {
            "transaction_date": (
                None if offset is None else FIRST_DAY + datetime.timedelta(offset)
            )
        }
        for i, date_range in enumerate(date_ranges)
        for line_no, offset in enumerate(date_range, 1)
    ]
    return boundary_records + [
        record
        | {
            "extract_id": rng.randint(1, 4),
            "line_no": line_no,
            "loaded_at": rng.choice(ARRIVAL_TIMESTAMPS),
        }
        | {"transaction_type": rng.choice(BANK_TYPES)}
        for line_no, record in enumerate(_with_duplicates(rng, records), 1)
    ]


def _generate_sheet_rows(rng):
    institution, _, account = LOAN_ACCOUNT.partition(" ")
    records = [
        {
            "sheet_id": rng.randint(1, 5),
            "row_no": row_no,
            "household_id": rng.choice([1, 1, 1, 2]),
            "date_text": (
                rng.choice(BAD_DATES) if rng.random() < 0.1 else _random_date_text(rng)
            ),
            "description": rng.choice(["shop", "shop", "shop", rng.choice(PAYEES)]),
            "institution": rng.choice([institution, institution, institution, None]),
            "account": rng.choice([account, "Card", "Card", "card ", None]),
            "category": rng.choice(LABELS),
            "is_hidden": rng.choice(["Yes", "No", None]),
            "is_pending": rng.choice(["Yes", "No", "No", "yes", None]),
            "amount_text": rng.choice(AMOUNT_TEXTS),
        }
        for row_no in range(2, 300)
    ]
    malformed = [
        {"sheet_id": sheet, "row_no": 1000, "amount_text": text}
        for sheet, text in enumerate(BAD_AMOUNTS, 5)
    ]
    return records + [records[0] | overrides for overrides in malformed]


def _format_csv_line(rng, fields):
    buffer = io.StringIO()
    csv.writer(
        buffer,
        lineterminator="",
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    ).writerow(fields)
    return buffer.getvalue()


def _generate_export(rng, num_rows):
    header = DEFAULT_EXPORT_HEADER.split(",") + rng.choice(
        [[], ["Extra, column"], ["Amount"], ["Date"]]
    )
    header = rng.sample(header, len(header) - rng.choice([0, 0, 1]))
    single_line_payees = [text for text in PAYEES if "\n" not in (text or "")]

    def generate_field(name):
        if name == "Date":
            return _random_date_text(rng)
        return rng.choice(
            [*AMOUNT_TEXTS, "--", " 5"] if name == "Amount" else single_line_payees
        )

    def generate_line():
        fields = [*map(generate_field, header), "surplus"][
            : len(header) + rng.choice([0, 0, 0, 1, -2])
        ]
        return "" if rng.random() < 0.05 else _format_csv_line(rng, fields)

    lines = [generate_line() for _ in range(num_rows)]
    newline = rng.choice(["\n", "\r\n"])
    return make_export_text(
        *lines,
        header=_format_csv_line(rng, header),
        ending=newline,
        final_ending=rng.random() < 0.5,
    )


def _generate_downloads(rng):
    texts = [
        _generate_export(rng, num_rows)
        for num_rows in (0, 1, 2, 5, 10, 11, 12, 12, 13, 13, 14, 25, 40)
    ]
    texts += [
        "",
        "",
        "\n",
        "\ufeff" + texts[4],
        "Title\nDate\n2024-03-20\n",
        make_export_text(",no date,1"),
    ]
    texts += [
        make_export_text("2024-03-20", header="date"),
        make_export_text(header=""),
        make_export_text(DEFAULT_EXPORT_HEADER, header=""),
    ]
    texts += [
        make_export_text("2024-03-20,ok,1", f"{text},bad,1")
        for text in ("02/30/2024", "2024-3-5", " 2024-03-25")
    ]
    return [
        {
            "export_id": i - 3,
            "household_id": rng.choice([1, 1, 2, -5]),
            "file_name": "activity.csv",
            "downloaded_at": rng.choice(ARRIVAL_TIMESTAMPS),
            "file_text": text,
        }
        for i, text in enumerate(texts + rng.choices(texts, k=12))
    ]


def _generate_spreadsheet_csv(rng, header, records):
    """Generate CSV text with shuffled columns and occasional truncated records, blank lines or a byte-order mark."""
    header, buffer = (
        rng.sample(header, len(header)) + rng.choice([[], ["Notes", "Amount"]]),
        io.StringIO(),
    )
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(header)
    writer.writerows(
        [record.get(name) for name in header][: rng.choice([0, 1, 5, *[99] * 9])]
        for record in records
    )
    csv_text = rng.choice(["", "\ufeff", "\r\n"]) + buffer.getvalue()
    return rng.choice([csv_text, csv_text.rstrip("\r\n")])


def _generate_sheet_files(rng):
    headers = list(SHEET_HEADERS.values())

    def generate_records(count):
        rows = [
            {name: rng.choice([*PAYEES, "null", "a\n\nb"]) for name in headers}
            for _ in range(count)
        ]
        return [
            row | {"Account": rng.choice(ACCOUNTS), "Amount": rng.choice(AMOUNT_TEXTS)}
            for row in rows
        ]

    texts = [
        _generate_spreadsheet_csv(
            rng, headers, _with_duplicates(rng, generate_records(count))
        )
        for count in (0, 0, 1, 9, 30, 30)
    ]
    texts += [
        _generate_spreadsheet_csv(rng, bad_header, generate_records(2))
        for bad_header in (headers[1:], ["date", *headers[1:]])
    ]
    texts += [
        "",
        "\ufeff",
        "\n\r\n",
        f"Notes,{','.join(headers)}",
        f"{','.join(headers)}\n,,,,,,,n/a\n,,,,,,,1",
    ]
    return [
        {"sheet_id": i - 2, "household_id": rng.choice([1, 2, -5]), "file_text": x}
        for i, x in enumerate(texts)
    ]


def _generate_uploads(rng, ledger):
    def apply_random_edits(row):
        edits = {
            name: rng.choice([*PAYEES, "TRUE", "false", "yes", "$1,234.505", "#VALUE!"])
            for name in EDITABLE
        }
        row_id = rng.choice(
            [
                *[row["row_id"]] * 8,
                f"00{row['row_id']}",
                f"+{row['row_id']}",
                None,
                "9" * 20,
                "1E+3",
            ]
        )
        return (
            row
            | dict(rng.sample(list(edits.items()), rng.choice([0, 0, 1, 4])))
            | {"row_id": row_id}
        )

    uploads = [
        list(map(apply_random_edits, rng.choices(ledger[:90], k=60))) for _ in range(12)
    ]
    texts = [
        _generate_spreadsheet_csv(rng, ["row_id", *rng.sample(EDITABLE, 7)], records)
        for records in uploads
    ]
    texts += [
        "",
        "row_id",
        _generate_spreadsheet_csv(rng, [" row_id", *EDITABLE], ledger[:5]),
    ]
    return [
        {
            "upload_id": upload_id,
            "household_id": rng.choice([1, 1, 2]),
            "uploaded_at": rng.choice(ARRIVAL_TIMESTAMPS),
        }
        | {"file_text": text}
        for upload_id, text in enumerate(texts)
    ]


def _generate_rules(rng):
    conditions = [
        ("original_description", "contains", "100% (A+B).*"),
        ("original_description", "contains", "éclair"),
        ("original_description", "contains", "corner  shop"),
        ("original_description", "contains", "c_rner"),
        ("original_description", "contains", '", \\'),
        ("original_description", "contains", "' ${x} --"),
        ("original_description", "equals", "corner shop #12"),
        ("original_description", "equals", ""),
        ("original_description", "starts", "corner"),
        ("account_name", "equals", "épargne"),
        ("account_name", "contains", "LOAN"),
        ("merchant", "contains", "baker"),
    ]
    return [
        {
            "rule_no": i * 10 - 20,
            "match_field": field,
            "match_kind": kind,
            "match_text": text,
            "transaction_type": rng.choice(["debit", "credit", None, None]),
            "subcategory": rng.choice([*TAXONOMY, "Unlisted"]),
        }
        for i, (field, kind, text) in enumerate(rng.sample(conditions, len(conditions)))
    ]
