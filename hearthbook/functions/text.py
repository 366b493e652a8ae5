"""Text normalization for user-entered names and bank descriptions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from hearthbook.functions.columns import ColumnOrName, as_column

# Characters in branch and receipt numbers, which vary between charges from the same payee.
PAYEE_NOISE = "0123456789#"


def account_name(institution: ColumnOrName, account: ColumnOrName) -> Column:
    """Concatenate institution and account with a space, or return null if either is null."""
    return concat(institution, lit(" "), account)


def tidy(text: ColumnOrName) -> Column:
    """Lowercase, trim and collapse repeated spaces. Return null if the result is empty."""
    return when(as_column(text).rlike("[^ ]"), _collapse_spaces(lower(text)))


def tidy_list(text: ColumnOrName) -> Column:
    """Normalize, deduplicate and sort a comma- or semicolon-delimited list, then join it with commas."""
    items = array_compact(transform(split(text, "[,;]"), tidy))
    return when(
        as_column(text).rlike("[^ ,;]"),
        array_join(sort_array(array_distinct(items)), ","),
    )


def has_payee(description: ColumnOrName) -> Column:
    """Check whether :func:`payee` would be non-null. As a filter, this is much cheaper than extracting the payee."""
    return as_column(description).rlike(f"[^ {PAYEE_NOISE}]")


def payee(description: ColumnOrName) -> Column:
    """Extract a normalized payee from a bank description by stripping digits and ``#``. Return null if empty."""
    return when(
        has_payee(description),
        _collapse_spaces(regexp_replace(lower(description), f"[{PAYEE_NOISE}]+", "")),
    )


def keywords(text: ColumnOrName, min_length: int = 3) -> Column:
    """Extract distinct lowercase alphabetic tokens of at least ``min_length`` characters."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(rf"\p{{L}}{{{min_length},}}"), 0)
    )


def _collapse_spaces(text: Column) -> Column:
    return trim(regexp_replace(text, " {2,}", " "))
