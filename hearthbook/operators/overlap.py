"""Reconcile manually edited history with the bank ledger over their overlapping date range.

Rows are joined on household, date and amount, and duplicate keys match many-to-many. In a comparison,
history columns end in ``_enriched``, ledger columns in ``_raw`` and merged values in ``_final``.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from hearthbook.functions.columns import coalesce_pair, coalesce_by_flag
from hearthbook.operators.frames import add_default_columns, sort_rows, union_by_name
from hearthbook.operators.history import has_bad_date, history_date, with_typed_dates
from hearthbook.operators.joins import (
    TILE_ROWS,
    semi_join,
    key_counts,
    lookup_join,
    anti_join,
    many_to_many_join,
)
from hearthbook.operators.numbering import number_duplicates, with_position
from hearthbook.operators.sampling import (
    sample_distinct_indices,
    sample_rows_by_frequency,
)
from hearthbook.schemas import (
    BIGINT,
    HISTORY,
    HOUSEHOLD_KEY,
    LEDGER,
    MATCH_KEY,
    TEXT,
    layout,
)
from hearthbook.scratch import materialize

# Comparison fields, in display order.
COMPARED_FIELDS = (
    "row_id",
    "transaction_owner",
    "source_transaction_type",
    "transaction_type",
    "account_name",
    "category",
    "subcategory",
    "original_description",
    "description",
    "itemized",
    "shared",
    "amount_owed_to_partner",
    "merchant",
    "labels",
    "tags",
)

# Fields sourced from only one side.
ONE_SIDED_FIELDS = {
    "source_transaction_type": "source_transaction_type_raw",
    "description": "description_enriched",
}

STITCHED = layout(LEDGER, origin=TEXT, ledger_row_id=BIGINT)


@dataclass(frozen=True)
class Overlap:
    """Each household's overlap window and the history and ledger rows dated within it."""

    windows: DataFrame
    history: DataFrame
    ledger: DataFrame


def overlap_windows(
    history: DataFrame,
    ledger: DataFrame,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Return each side's date range per household, plus the overlap window clipped to ``start`` and ``end``.

    History may be raw or typed. A household with an invalid history date is treated as having no history.
    """
    return _windows_and_sizes(history, ledger, start, end).drop("row_count")


def find_overlap(
    history: DataFrame,
    ledger: DataFrame,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> Overlap:
    """Filter history and ledger to each household's overlap window."""
    windows = _shared_windows(history, ledger, start, end)
    history, ledger = (
        _with_window_flag(df, windows).filter("in_window").drop("in_window")
        for df in (with_typed_dates(history), ledger)
    )
    return Overlap(windows, history, ledger)


def compare_overlap(overlap: Overlap) -> DataFrame:
    """Return the history, ledger and merged values of every field for each matched pair and unmatched row."""
    return _project_comparison(_join_sides(overlap))


def sample_comparison(overlap: Overlap, sample_size: int, seed: int) -> DataFrame:
    """Return a reproducible uniform sample of ``sample_size`` :func:`compare_overlap` rows per household.

    Sampling runs on per-key counts, so only the rows of the sampled pairs are joined.
    """
    history_count = col("left_rows")
    ledger_count = col("right_rows")
    index = col("number")
    key = struct(*MATCH_KEY).alias("key")
    sizes = key_counts(overlap.history, overlap.ledger, MATCH_KEY).withColumn(
        "size",
        when(col("matched"), history_count * ledger_count).otherwise(
            history_count + ledger_count
        ),
    )
    sampled_keys = (
        sample_rows_by_frequency(sizes, "size", sample_size, seed, HOUSEHOLD_KEY)
        .groupBy(*sizes.columns)
        .count()
    )
    indices = sample_distinct_indices(
        col("count"), col("size"), xxhash64(lit(seed), *MATCH_KEY)
    )
    samples = materialize(
        sampled_keys.select("*", key, explode(indices).alias("number"))
    )
    # Unmatched keys index history rows first, then ledger rows. An out-of-range row number joins to nothing.
    row_numbers = (
        when(col("matched"), index % history_count).otherwise(index) + 1,
        when(col("matched"), F.expr("number DIV left_rows")).otherwise(
            index - history_count
        )
        + 1,
    )
    pairs = samples
    for side, row_number in zip(_suffixed_sides(overlap), row_numbers):
        row_hash = xxhash64(to_json(struct(*side.columns))).alias("content")
        df = materialize(
            semi_join(side, samples, MATCH_KEY, null_safe=True)
            .select("*", key, row_hash)
            .drop(*MATCH_KEY)
        )
        pairs = pairs.withColumn("place", row_number).join(
            number_duplicates(df, ["key"], "content"), ["key", "place"], "left"
        )
    return _project_comparison(_with_merged_values(pairs))


def project_merged(comparison: DataFrame) -> DataFrame:
    """Select the merged values from a comparison, aliased to the ledger's column names."""
    row_id, owner, *other_cols = (
        col(_comparison_columns(field)[-1]).alias(field) for field in COMPARED_FIELDS
    )
    return comparison.select(
        "household_id", row_id, owner, "transaction_date", "amount", *other_cols
    )


def reconcile_overlap(overlap: Overlap) -> DataFrame:
    """Return the merged rows for the overlap window."""
    return project_merged(compare_overlap(overlap))


def overlap_counts(overlap: Overlap) -> DataFrame:
    """Count matched and unmatched rows per household from per-key counts, without running the join."""
    matched = col("matched")
    history_count = col("left_rows")
    ledger_count = col("right_rows")

    def sum_where(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    pair_count = sum_where(matched, history_count * ledger_count)
    history_only = sum_where(~matched, history_count)
    ledger_only = sum_where(~matched, ledger_count)
    return (
        key_counts(overlap.history, overlap.ledger, MATCH_KEY)
        .groupBy(*HOUSEHOLD_KEY)
        .agg(
            F.sum(history_count).alias("history_rows"),
            F.sum(ledger_count).alias("ledger_rows"),
            pair_count.alias("matched_pairs"),
            history_only.alias("history_only"),
            ledger_only.alias("ledger_only"),
            (pair_count + history_only + ledger_only).alias("joined_rows"),
            count_if(matched & (history_count + ledger_count > 2)).alias(
                "ambiguous_keys"
            ),
        )
    )


def unmatched_history(overlap: Overlap) -> DataFrame:
    """Return history rows in the overlap window with no ledger match, oldest first."""
    unmatched = with_position(anti_join(overlap.history, overlap.ledger, MATCH_KEY))
    return sort_rows(unmatched, "transaction_date", tiebreak=["position"]).drop(
        "position"
    )


def bank_only_rows(overlap: Overlap) -> DataFrame:
    """Return ledger rows in the overlap window with no history match.

    A small ``days_before_history_end`` suggests that the transaction posted after history was closed.
    """
    unmatched = anti_join(overlap.ledger, overlap.history, MATCH_KEY)
    return (
        lookup_join(
            unmatched,
            overlap.windows.select(*HOUSEHOLD_KEY, "history_last"),
            HOUSEHOLD_KEY,
        )
        .withColumn(
            "days_before_history_end", datediff("history_last", "transaction_date")
        )
        .drop("history_last")
    )


def stitch(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Combine promoted ``history``, the merged overlap and the remaining bank rows into one ledger.

    ``origin`` identifies each row's source, and ``row_id`` is left null. Merged rows also keep ledger
    values for columns missing from history, and fall back to the ledger description if history has none.
    """
    windows = _shared_windows(history, ledger)
    history, ledger = (_with_window_flag(df, windows) for df in (history, ledger))
    overlap = Overlap(windows, history.filter("in_window"), ledger.filter("in_window"))
    merged_cols = {
        name: col(f"{name}_raw") for name in LEDGER.names if name not in MATCH_KEY
    }
    merged_cols |= {
        field: col(_comparison_columns(field)[-1]) for field in COMPARED_FIELDS
    }
    merged_cols["description"] = coalesce_pair(
        "description_enriched", "description_raw"
    )
    dfs_by_origin = {
        "history": history.filter("in_window IS NOT TRUE").drop("row_id"),
        "merged": _join_sides(overlap).select(
            *MATCH_KEY, *[expr.alias(name) for name, expr in merged_cols.items()]
        ),
        "ledger": ledger.filter("in_window IS NOT TRUE"),
    }
    return union_by_name(
        *[
            add_default_columns(
                df.withColumnRenamed("row_id", "ledger_row_id"),
                STITCHED,
                {"origin": origin},
            )
            for origin, df in dfs_by_origin.items()
        ]
    )


def _windows_and_sizes(
    history: DataFrame,
    ledger: DataFrame,
    start: datetime.date | None,
    end: datetime.date | None,
) -> DataFrame:
    dates = union_by_name(
        ledger.select(*HOUSEHOLD_KEY, col("transaction_date").alias("ledger_date")),
        history.select(
            *HOUSEHOLD_KEY,
            history_date(history).alias("history_date"),
            has_bad_date(history).alias("is_bad"),
        ),
    )
    all_dates_valid = count_if("is_bad") == 0
    coverage = dates.groupBy(*HOUSEHOLD_KEY).agg(
        F.min("ledger_date").alias("ledger_first"),
        F.max("ledger_date").alias("ledger_last"),
        when(all_dates_valid, F.min("history_date")).alias("history_first"),
        when(all_dates_valid, F.max("history_date")).alias("history_last"),
        count("*").alias("row_count"),
    )
    first_date = greatest("ledger_first", "history_first", lit(start))
    last_date = least("ledger_last", "history_last", lit(end))
    overlaps = (
        isnotnull("ledger_first")
        & isnotnull("history_first")
        & (first_date <= last_date)
    )
    return coverage.withColumns(
        {
            "window_start": when(overlaps, first_date),
            "window_end": when(overlaps, last_date),
        }
    )


def _shared_windows(
    history: DataFrame,
    ledger: DataFrame,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    return materialize(
        _windows_and_sizes(history, ledger, start, end).filter(
            "window_start IS NOT NULL"
        )
    )


def _with_window_flag(df: DataFrame, windows: DataFrame) -> DataFrame:
    bounds = ["window_start", "window_end"]
    return (
        lookup_join(df, windows.select(*HOUSEHOLD_KEY, *bounds), HOUSEHOLD_KEY, "left")
        .withColumn("in_window", col("transaction_date").between(*map(col, bounds)))
        .drop(*bounds)
    )


def _comparison_columns(field: str) -> list[str]:
    """Return the comparison column names for a field. The last one holds the merged value."""
    if field in ONE_SIDED_FIELDS:
        return [ONE_SIDED_FIELDS[field]]
    raw_field = f"source_{field}" if field in ("category", "subcategory") else field
    return [f"{field}_enriched", f"{raw_field}_raw", f"{field}_final"]


def _merged_value(field: str) -> Column:
    enriched_col, raw_col, _ = _comparison_columns(field)
    if field == "row_id":
        return col(raw_col)
    if field in ("category", "subcategory"):
        # Only manually curated labels take precedence over the bank's; other history labels are older guesses.
        return coalesce_by_flag("itemized_enriched", enriched_col, raw_col)
    return coalesce_pair(enriched_col, raw_col)


def _project_comparison(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        *MATCH_KEY,
        *[name for field in COMPARED_FIELDS for name in _comparison_columns(field)],
    )


def _join_sides(overlap: Overlap) -> DataFrame:
    large_households = overlap.windows.filter(col("row_count") > TILE_ROWS).select(
        *HOUSEHOLD_KEY
    )
    return _with_merged_values(
        many_to_many_join(
            *_suffixed_sides(overlap), MATCH_KEY, "full", suspects=large_households
        )
    )


def _suffixed_sides(overlap: Overlap) -> tuple[DataFrame, DataFrame]:
    def add_suffix(df: DataFrame, columns: list[str], suffix: str) -> DataFrame:
        return df.selectExpr(
            *[
                name if name in MATCH_KEY else f"{name} AS {name}_{suffix}"
                for name in columns
            ]
        )

    return add_suffix(overlap.history, HISTORY.names, "enriched"), add_suffix(
        overlap.ledger, LEDGER.names, "raw"
    )


def _with_merged_values(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {
            f"{field}_final": _merged_value(field)
            for field in COMPARED_FIELDS
            if field not in ONE_SIDED_FIELDS
        }
    )
