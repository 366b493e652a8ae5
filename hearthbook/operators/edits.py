"""Merge user edits from an exported ledger back into the ledger."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    col,
    count,
    inline,
    isnotnull,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from hearthbook.functions.csv_fields import get_field_by_name
from hearthbook.functions.dates import audit_date
from hearthbook.functions.money import try_parse_currency
from hearthbook.operators.frames import union_by_name
from hearthbook.operators.joins import lookup_join, split_by_bloom_filter

UPLOAD = ["upload_id", "household_id", "path"]

TEXT_COLUMNS = (
    "transaction_owner",
    "description",
    "category",
    "subcategory",
    "labels",
    "merchant",
    "tags",
)
FLAG_COLUMNS = ("itemized", "shared")
EDITABLE = (*TEXT_COLUMNS, *FLAG_COLUMNS, "amount_owed_to_partner")


def bind_edits(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Extract the editable fields of uploaded records as strings and flag ledger matches in ``applies``.

    A record matches if its row id is all digits and identifies a ledger row of the uploading household.
    Only ``missing_columns`` is kept from the file header, since the header can be larger than the row data.
    """
    raw_id = get_field_by_name(lit("row_id"))
    edits = records.select(
        *UPLOAD,
        "uploaded_at",
        "record_no",
        array_except(lit(["row_id", *EDITABLE]), "header").alias("missing_columns"),
        raw_id.alias("row_id_text"),
        when(raw_id.rlike(r"\A[0-9]+\z"), raw_id.try_cast("bigint")).alias("row_id"),
        *[get_field_by_name(lit(name)).alias(name) for name in EDITABLE],
    )
    ledger_keys = ledger.select("row_id", "household_id", lit(True).alias("applies"))
    # Use a sort-merge join: sequential ids compress so well that file size underestimates broadcast size.
    return lookup_join(
        edits, ledger_keys.hint("merge"), ["row_id", "household_id"], "left"
    ).fillna(False, ["applies"])


def files_without_ids(edits: DataFrame) -> DataFrame:
    """Return the uploads that have no ``row_id`` header, including empty files."""
    return edits.filter((col("record_no") == 0) & ~_has_column("row_id")).select(
        *UPLOAD
    )


def stray_records(edits: DataFrame) -> DataFrame:
    """Return the records that match no ledger row, excluding uploads without a ``row_id`` header."""
    unmatched = edits.filter(
        (col("record_no") > 0) & _has_column("row_id") & ~col("applies")
    )
    return unmatched.select(*UPLOAD, "record_no", "row_id_text")


def unreadable_cells(edits: DataFrame) -> DataFrame:
    """Return the cells of matched records that cannot be parsed as their column's type."""
    invalid_cells = [
        when(
            _is_invalid_cell(name),
            struct(lit(name).alias("column_name"), col(name).alias("text")),
        )
        for name in EDITABLE
    ]
    return edits.filter("applies").select(
        *UPLOAD, "record_no", "row_id", inline(array_compact(array(*invalid_cells)))
    )


def with_invalid_cell_counts(ledger: DataFrame, invalid_cells: DataFrame) -> DataFrame:
    """Add an ``unreadable_cells`` count to each row. Few rows have any, so the rest bypass the shuffle."""
    candidates, unaffected = split_by_bloom_filter(ledger, invalid_cells, ["row_id"])
    counts = invalid_cells.groupBy("row_id").agg(count("*").alias("unreadable_cells"))
    return union_by_name(candidates.join(counts, "row_id", "left"), unaffected).fillna(
        0, ["unreadable_cells"]
    )


def apply_edits(
    ledger: DataFrame, edits: DataFrame, as_of: datetime.date | None = None
) -> DataFrame:
    """Apply the latest valid edit for each ledger row and column, and set ``date_updated`` on changed rows.

    An empty cell sets a value to null but preserves an existing empty string, since CSV cannot distinguish the two.
    A Bloom filter splits off rows without edits before the join, to avoid shuffling the whole ledger.
    """
    edit_order = struct("uploaded_at", "upload_id", "record_no")

    def get_latest_valid_edit(name: str) -> Column:
        is_valid = _has_column(name) & ~_is_invalid_cell(name)
        return max_by(
            struct(_parse_cell(name).alias("value")), when(is_valid, edit_order)
        ).alias(name)

    def merge_value(name: str) -> Column:
        edit = col("_edit")[name]
        keep_existing = edit.isNull() | (
            edit["value"].isNull() & (col(name).cast("string") == "")
        )
        return when(keep_existing, col(name)).otherwise(edit["value"]).alias(name)

    matched_edits = edits.filter("applies")
    candidates, unaffected = split_by_bloom_filter(ledger, matched_edits, ["row_id"])
    latest = matched_edits.groupBy("row_id").agg(
        struct(*map(get_latest_valid_edit, EDITABLE)).alias("_edit")
    )
    # Use a sort-merge join: edits compress so well that file size underestimates broadcast size.
    edited = candidates.join(latest.hint("merge"), "row_id", "left").withColumn(
        "_edit", struct(*map(merge_value, EDITABLE))
    )
    date_updated = when(
        col("_edit") == struct(*EDITABLE), col("date_updated")
    ).otherwise(audit_date(as_of))
    edited = edited.withColumns(
        {name: col("_edit")[name] for name in EDITABLE} | {"date_updated": date_updated}
    )
    return edited.drop("_edit").unionByName(unaffected)


def _has_column(name: str) -> Column:
    return array_contains("missing_columns", name).eqNullSafe(False)


def _parse_cell(name: str) -> Column:
    if name in FLAG_COLUMNS:
        return when(lower(name) == "true", True).when(lower(name) == "false", False)
    return col(name) if name in TEXT_COLUMNS else try_parse_currency(name)


def _is_invalid_cell(name: str) -> Column:
    return isnotnull(name) & _parse_cell(name).isNull()
