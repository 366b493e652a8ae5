"""Helpers for building inputs and comparing results."""

import datetime
import io
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from hearthbook.sources.warehouse import Warehouse, WriteSeries

_PARSERS_BY_TYPE = {
    DateType: datetime.date.fromisoformat,
    TimestampNTZType: datetime.datetime.fromisoformat,
    DecimalType: Decimal,
}

DEFAULT_EXPORT_HEADER = (
    "Date,Description,Amount,Account Name,Transaction Type,Category,Subcategory"
)
REVIEW_HEADER = (
    "Owner,Date,Description,Original Description,Amount,Type,Category,Subcategory,Account Name,"
    "Itemized?,Labels,Merchant,Shared?,Tags,Automatic Actions"
)

# Synthetic footer containing blank lines and lines that look like records.
FOOTER = [
    "",
    "01/01/2020,Sample entry,0.00,Sample account,Expenses,None,None",
    ",,,,,,",
    "Small print",
] * 10


def make_arrow_table(schema, records):
    """Build an Arrow table from dicts, parsing dates, timestamps and decimals given as strings or numbers."""

    def coerce_value(field, value):
        parser = _PARSERS_BY_TYPE.get(type(field.dataType))
        return parser(str(value)) if parser and value is not None else value

    records = [
        {field.name: coerce_value(field, record.get(field.name)) for field in schema}
        for record in records
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_frame(spark, schema, columns, rows, defaults):
    records = [
        {"household_id": 1, **defaults, **dict(zip(columns.split(), row, strict=True))}
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_input(data_dir, table, records):
    pq.write_table(make_arrow_table(table.schema, records), table.path(str(data_dir)))


def values(df, columns=None):
    """Collect the given columns as tuples in row order, converting dates, timestamps and decimals to strings."""
    selected_df = df.select(*columns.split()) if columns else df
    return [
        tuple(
            str(value) if isinstance(value, Decimal | datetime.date) else value
            for value in row
        )
        for row in selected_df.collect()
    ]


def assert_rows(df, columns, *expected):
    assert Counter(values(df, columns)) == Counter(expected)


def assert_same_rows(actual, expected):
    assert_rows(actual, " ".join(expected.columns), *values(expected))


def make_export_text(
    *records, header=DEFAULT_EXPORT_HEADER, ending="\n", final_ending=True
):
    return ending.join(["Account activity", header, *records, *FOOTER]) + (
        ending if final_ending else ""
    )


def create_duckdb_views(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that columns, types and rows match the DuckDB query result, with a small tolerance for floats."""
    actual, expected = (
        result_df.toArrow(),
        create_duckdb_views(data_dir).sql(sql).to_arrow_table(),
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.schema.names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.drop_columns(float_columns).to_pylist()
        == expected.drop_columns(float_columns).to_pylist()
    )
    for name in float_columns:
        assert_allclose(actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9)


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_executed_plan(df, mode="simple"):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().partition("== Initial Plan ==")[0]


def count_shuffled_rows(df):
    """Return the total row count across all shuffle stages of the executed plan."""
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_executed_plan(df, "formatted")
    )
    return sum(map(float, counts))


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


def run_with_crashes(monkeypatch, warehouse, job):
    """Crash ``job`` after its first write to each table, restart it until it completes, and return its result."""
    original_add = WriteSeries.add
    crashed_uris = set()

    def add_and_crash(series, *args):
        write = original_add(series, *args)
        if series.location.uri not in crashed_uris:
            crashed_uris.add(series.location.uri)
            raise SimulatedCrash
        return write

    with monkeypatch.context() as patch:
        patch.setattr(WriteSeries, "add", add_and_crash)
        while True:
            previous_crash_count = len(crashed_uris)
            try:
                return job(Warehouse(warehouse.spark, warehouse.root))
            except (SimulatedCrash, StreamingQueryException):
                if len(crashed_uris) == previous_crash_count:
                    raise
