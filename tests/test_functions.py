"""Test column expressions on deliberately malformed strings."""

import csv
import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array_join, current_date, lit

from hearthbook.functions import dates, money, text
from hearthbook.functions.columns import weighted_mode, coalesce_by_flag
from hearthbook.functions.csv_fields import split_fields
from hearthbook.schemas import BIGINT, BOOLEAN, TEXT, layout
from tests.support import values

TEXT_SCHEMA = layout(x=TEXT)

CASES = {
    "currency": (
        money.try_parse_currency,
        {
            "-$1,234.50": "-1234.50",
            "$0.00": "0.00",
            "+7": "7.00",
            "1.005": "1.01",
            "-1.005": "-1.01",
            "-0.004": "0.00",
        }
        | dict.fromkeys(
            [
                None,
                "",
                "$",
                "(12.00)",
                "5.",
                ".5",
                "1e3",
                " 5",
                "5\n",
                "−5",
                "٥",
                "1" * 17,
            ]
        ),
    ),
    "direction": (
        lambda x: money.direction(money.to_money(x)),
        {"-12.50": "debit", "0.00": None, "3.00": "credit", None: None},
    ),
    "sheet direction": (
        lambda x: money.infer_sheet_transaction_type(money.to_money(x)),
        {"-12.50": "debit", "0.00": "credit", "3.00": "credit", None: "debit"},
    ),
    "iso shape": (
        dates.is_iso_date,
        {
            "2024-02-30": True,
            "0000-00-00": True,
            "2024-02-29\n": False,
            "2024": False,
            "": False,
            None: None,
        },
    ),
    "iso date": (
        dates.try_iso_date,
        {"2024-02-29": "2024-02-29"}
        | dict.fromkeys(
            [
                None,
                "2023-02-29",
                "2024-31-01",
                "0000-01-01",
                "2024-3-5",
                "2024-03-05 late",
                "03/05/2024",
            ]
        ),
    ),
    "export date": (
        dates.try_parse_date,
        {"03/05/2024": "2024-03-05", "2024-03-05": "2024-03-05"}
        | dict.fromkeys(
            [
                "3/5/2024",
                "13/05/2024",
                "02/30/2024",
                "01/01/0000",
                "03/05/24",
                "03/05/2024 ",
            ]
        ),
    ),
    "tidy": (
        text.tidy,
        {
            "  CAFÉ   au  lait ": "café au lait",
            "a\t\tb": "a\t\tb",
            "  ": None,
            "": None,
            None: None,
        },
    ),
    "tidy list": (
        text.tidy_list,
        {"b; A ,a;;É": "a,b,é", " ; , ": None, "x": "x", None: None},
    ),
    "payee": (
        text.payee,
        {"SHOP #12  TOWN 0042": "shop town", "7-Day": "-day", "#42 ": None, None: None},
    ),
    "keywords": (
        lambda x: array_join(text.keywords(x), " "),
        {"Café-BAR 2go to café": "café bar", "12": ""},
    ),
    "account name": (
        lambda x: text.account_name(lit("Bank"), x),
        {" 12": "Bank  12", None: None},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(frame, case):
    function, expected = CASES[case]
    input_df = frame(TEXT_SCHEMA, "x", *[(input_text,) for input_text in expected])
    assert dict(values(input_df.select("x", function("x")))) == expected


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (money.parse_currency, "$1", "(12.00)"),
        (money.parse_currency, "$1", ""),
        (dates.parse_date, "03/05/2024", "pending"),
        (dates.strict_date, "2024-03-05", "03/05/2024"),
    ],
)
def test_strict_parsers_raise_on_invalid_input_but_allow_null(frame, parse, good, bad):
    parsed = values(frame(TEXT_SCHEMA, "x", (good,), (None,)).select(parse("x")))
    assert [value is None for (value,) in parsed] == [False, True]
    with pytest.raises(SparkRuntimeException, match="not a"):
        frame(TEXT_SCHEMA, "x", (bad,)).select(parse("x")).collect()


def test_coalesce_by_flag_prefers_column_selected_by_flag(frame):
    cases = [(flag, "a", "b") for flag in (True, False, None)] + [
        (True, None, "b"),
        (None, "a", None),
        (True, "", "b"),
    ]
    df = frame(layout(flag=BOOLEAN, one=TEXT, other=TEXT), "flag one other", *cases)
    assert [
        row[0] for row in values(df.select(coalesce_by_flag("flag", "one", "other")))
    ] == ["a", "b", "b", "b", "a", ""]


def test_weighted_mode_ignores_nulls_and_breaks_ties_by_code_point(frame):
    df = frame(
        layout(name=TEXT, uses=BIGINT),
        "name uses",
        (None, 9),
        ("a", 2),
        ("Z", 2),
        ("A", 1),
    )
    assert values(df.agg(weighted_mode("name", "uses"))) == [("Z",)]


def test_audit_date_defaults_to_today(spark):
    audit_df = spark.range(1).select(
        dates.audit_date() == current_date(),
        dates.audit_date(datetime.date(2020, 1, 2)),
    )
    assert values(audit_df) == [(True, "2020-01-02")]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text('ab ,"\\é😀', min_size=1, max_size=12), min_size=50, max_size=100)
)
def test_split_fields_matches_stdlib_csv_reader(frame, lines):
    fields_df = frame(TEXT_SCHEMA, "x", *[(line,) for line in lines]).select(
        split_fields("x")
    )
    assert [row[0] for row in fields_df.collect()] == [
        next(csv.reader([line])) for line in lines
    ]


def test_split_fields_handles_very_long_quoted_field(frame):
    line = '"' + 'a"",' * 100_000 + '",end'
    assert frame(TEXT_SCHEMA, "x", (line,)).select(split_fields("x")).first()[0] == [
        'a",' * 100_000,
        "end",
    ]
