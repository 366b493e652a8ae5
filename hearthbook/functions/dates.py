"""Strict date parsing.

A plain cast would accept ``2024``, ``2024-3-5`` and ``2024-03-05 late``. In manually maintained ledgers
these are data entry errors, so a string must match a format exactly before it is parsed.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    current_date,
    lit,
    raise_error,
    trunc,
    try_to_date,
    when,
)

from hearthbook.functions.columns import ColumnOrName, as_column

ISO_FORMAT = "yyyy-MM-dd"
US_FORMAT = "MM/dd/yyyy"
EXPORT_FORMATS = (ISO_FORMAT, US_FORMAT)

ISO_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Validation regex per format. Excludes year 0000, which Spark accepts but is not a valid calendar year.
_PARSABLE = {
    ISO_FORMAT: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    US_FORMAT: r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z",
}


def is_iso_date(text: ColumnOrName) -> Column:
    """Check whether a string matches the ISO date pattern. Invalid dates such as ``2024-02-30`` also match."""
    return as_column(text).rlike(ISO_SHAPE)


def try_parse_date(
    text: ColumnOrName, formats: Sequence[str] = EXPORT_FORMATS
) -> Column:
    """Parse a date using the first matching format, or return null if none match."""
    return coalesce(
        *[_parse_with_format(as_column(text), date_format) for date_format in formats]
    )


def try_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in exact ``yyyy-MM-dd`` format, or return null."""
    return _parse_with_format(as_column(text), ISO_FORMAT)


def parse_date(text: ColumnOrName, formats: Sequence[str] = EXPORT_FORMATS) -> Column:
    """Like :func:`try_parse_date`, but fail the job on unparseable input. Nulls are preserved."""
    parse_error = raise_error(concat(lit("not a date: "), text))
    return when(
        as_column(text).isNotNull(),
        coalesce(try_parse_date(text, formats), parse_error),
    )


def strict_date(text: ColumnOrName) -> Column:
    """Parse an ISO date string, failing the job on any other non-null input."""
    return parse_date(text, [ISO_FORMAT])


def audit_date(as_of: datetime.date | None = None) -> Column:
    """Return the audit date for corrected rows: ``as_of`` if given, otherwise the current date."""
    return current_date() if as_of is None else lit(as_of)


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def week_start(date: ColumnOrName) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return trunc(date, "week")


def build_archive_name(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Build an export's archive filename from its date range, or return null if either date is null."""
    return concat(
        lit("transactions_"),
        as_column(start_date).cast("string"),
        lit("_to_"),
        as_column(end_date).cast("string"),
        lit(".csv"),
    )


def _parse_with_format(text: Column, date_format: str) -> Column:
    parsed = (
        text.try_cast("date")
        if date_format == ISO_FORMAT
        else try_to_date(text, date_format)
    )
    pattern = _PARSABLE.get(date_format)
    return when(text.rlike(pattern), parsed) if pattern else parsed
