"""Parse and build paths that encode metadata as ``key=value`` segments in folder or file names::

household=417/export=12_downloaded=2026-01-08T15.52.49.csv
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    expr,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_millis,
    translate,
    zeroifnull,
)

HOUSEHOLDS_PER_FOLDER = 100


def extract_path_int(key: str) -> Column:
    """Extract the integer after ``key=`` in the ``path`` column, or null if there is none."""
    return _extract_path_value(key, r"-?\d+").try_cast("bigint")


def extract_household_id() -> Column:
    """Extract the household ID from the path, defaulting to 0."""
    return zeroifnull(extract_path_int("household"))


def extract_path_timestamp(key: str) -> Column:
    """Extract the timestamp after ``key=`` in the path, falling back to the ``modified_millis`` column."""
    raw_ts = _extract_path_value(key, r"\d{4}-\d\d-\d\dT\d\d\.\d\d\.\d\d(?:\.\d+)?")
    path_ts = regexp_replace(raw_ts, r"T(\d\d)\.(\d\d)\.", " $1:$2:").try_cast(
        "timestamp_ntz"
    )
    modified_ts = convert_timezone(
        None, lit("UTC"), timestamp_millis("modified_millis").cast("timestamp_ntz")
    )
    return coalesce(path_ts, modified_ts)


def format_path_timestamp(column: str) -> Column:
    """Format a timestamp for :func:`extract_path_timestamp`. Hadoop paths cannot contain colons."""
    return translate(col(column).cast("string"), " :", "T.")


def build_household_path(suffix_format: str, *values: Column | str) -> Column:
    """Build a household's CSV path with a formatted suffix, grouping households into subfolders by ID range."""
    group_id = expr(f"household_id DIV {HOUSEHOLDS_PER_FOLDER}")
    return format_string(
        f"group-%d/household=%d_{suffix_format}.csv", group_id, "household_id", *values
    )


def _extract_path_value(key: str, pattern: str) -> Column:
    return regexp_extract("path", f"(?:^|[/_]){key}=({pattern})", 1)
