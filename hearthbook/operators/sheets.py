"""Validate and normalize raw spreadsheet rows for review."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    create_map,
    isnotnull,
    lit,
    size,
    struct,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from hearthbook.functions.columns import coalesce_pair
from hearthbook.functions.dates import try_parse_date
from hearthbook.functions.money import (
    is_credit,
    infer_sheet_transaction_type,
    to_money,
    total,
    try_parse_currency,
)
from hearthbook.functions.text import account_name
from hearthbook.operators.frames import (
    add_default_columns,
    rename_columns,
    select_columns,
    drop_null_rows,
)
from hearthbook.operators.joins import lookup_join
from hearthbook.schemas import NORMALIZED_SHEET, REVIEW, SHEET

Owners = DataFrame | Mapping[str, str]


def map_owner(df: DataFrame, owners: Owners) -> DataFrame:
    """Set ``transaction_owner`` by exact match on ``account``. Unmatched rows keep their existing owner, if any.

    ``owners`` is either a lookup table with one row per household and account, or a mapping for all households.
    """
    if isinstance(owners, DataFrame):
        owner_lookup = owners.select(
            "household_id", "account", col("transaction_owner").alias("_owner")
        )
        df = lookup_join(df, owner_lookup, ["household_id", "account"], "left")
    else:
        owner_lookup = create_map(
            *[lit(text) for entry in owners.items() for text in entry]
        ).cast("map<string,string>")
        df = df.withColumn("_owner", try_element_at(owner_lookup, "account"))
    owner = (
        coalesce_pair("_owner", "transaction_owner")
        if "transaction_owner" in df.columns
        else col("_owner")
    )
    return df.withColumn("transaction_owner", owner).drop("_owner")


def download_status(records: DataFrame) -> DataFrame:
    """Return one row per downloaded file, with a ``status`` of 'empty', 'missing_column', 'header_only' or 'ok'."""
    status = (
        when(col("record_count") == 0, "empty")
        .when(size("missing_columns") > 0, "missing_column")
        .when(col("record_count") == 1, "header_only")
        .otherwise("ok")
    )
    files = records.filter("row_no = 1")
    return files.select(
        "sheet_id", "household_id", "path", status.alias("status"), "missing_columns"
    )


def downloaded_rows(records: DataFrame) -> DataFrame:
    """Return the data rows of the downloaded files that have all required columns."""
    return records.filter("row_no > 1 AND size(missing_columns) = 0").select(
        *SHEET.names
    )


def review_log(
    files: DataFrame, rejected: DataFrame, normalized: DataFrame
) -> DataFrame:
    """Return each file's :func:`download_status`, marking well-formed files 'bad_amount' or 'written' (with totals)."""
    sheet_stats = normalized.groupBy("sheet_id").agg(
        count("*").alias("row_count"),
        count("transaction_owner").alias("owned_rows"),
        count_if(is_credit()).alias("credit_rows"),
        total("amount").alias("net_amount"),
    )
    status = (
        when(~col("status").isin("ok", "header_only"), col("status"))
        .when(isnotnull("bad_rows"), "bad_amount")
        .otherwise("written")
    )
    log = files.join(rejected.select("sheet_id", "bad_rows"), "sheet_id", "left").join(
        sheet_stats, "sheet_id", "left"
    )
    metrics = [
        when(col("status") == "written", zeroifnull(name)).alias(name)
        for name in sheet_stats.columns[1:]
    ]
    return log.withColumn("status", status).select(*files.columns, *metrics)


def rejected_sheets(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet that has an unparseable amount, including the first invalid cell."""
    is_invalid_amount = (
        col("amount_text").isNotNull() & try_parse_currency("amount_text").isNull()
    )
    first_invalid = F.min(struct("row_no", "amount_text", "household_id"))
    return (
        select_columns(sheets, SHEET.names)
        .filter(is_invalid_amount)
        .groupBy("sheet_id")
        .agg(
            first_invalid["household_id"].alias("household_id"),
            count("*").alias("bad_rows"),
            first_invalid["row_no"].alias("first_bad_row_no"),
            first_invalid["amount_text"].alias("first_bad_amount"),
        )
    )


def normalize_sheet(
    sheets: DataFrame, owners: Owners, rejected: DataFrame | None = None
) -> DataFrame:
    """Map the eight sheet columns to the fifteen review columns. Amounts stay signed and dates stay strings.

    Sheets with an unparseable amount are excluded entirely; pass ``rejected`` if it has already been
    computed. Hidden and pending rows are kept, but their flags are dropped.
    """
    rejected = rejected_sheets(sheets) if rejected is None else rejected
    accepted = lookup_join(
        select_columns(sheets, SHEET.names),
        rejected.select("sheet_id"),
        ["sheet_id"],
        "left_anti",
    )
    normalized = (
        rename_columns(
            map_owner(accepted, owners), {"description": "original_description"}
        )
        .withColumn("amount", try_parse_currency("amount_text"))
        .withColumns(
            {
                "transaction_type": infer_sheet_transaction_type("amount"),
                "account_name": account_name("institution", "account"),
            }
        )
    )
    return add_default_columns(normalized, NORMALIZED_SHEET)


def to_review_buffer(normalized: DataFrame) -> DataFrame:
    """Convert normalized sheet rows to the review buffer schema. Unparseable dates become null."""
    return select_columns(
        normalized.withColumn("transaction_date", try_parse_date("date_text")),
        REVIEW.names,
    )


def settle_pending(sheets: DataFrame, max_days: int = 5) -> DataFrame:
    """Match each pending row to the earliest posted row for the same charge within ``max_days``.

    Posted rows are first deduplicated to one per charge and day, so the look-ahead window scans at most
    one row per calendar day and no candidate pairs are generated.
    """
    charge_key = ["household_id", "institution", "account", "description"]
    parsed = sheets.withColumns(
        {
            "day": unix_date(try_parse_date("date_text")),
            "amount": try_parse_currency("amount_text"),
        }
    )
    valid_rows = drop_null_rows(parsed, ["day", "amount"])
    posted = when(
        col("is_pending") == "No", struct("day", "sheet_id", "row_no", "amount")
    )
    lookahead_window = (
        Window.partitionBy(*charge_key).orderBy("day").rangeBetween(0, max_days)
    )
    settlements = (
        drop_null_rows(valid_rows, charge_key)
        .groupBy(*charge_key, "day")
        .agg(
            F.min(posted).alias("posted"),
            bool_or(col("is_pending") == "Yes").alias("awaited"),
        )
        .withColumn("posted", F.min("posted").over(lookahead_window))
        .filter("awaited")
    )
    return lookup_join(
        valid_rows.filter(col("is_pending") == "Yes"),
        settlements,
        [*charge_key, "day"],
        "left",
    ).select(
        "sheet_id",
        "row_no",
        "household_id",
        col("posted.sheet_id").alias("posted_sheet_id"),
        col("posted.row_no").alias("posted_row_no"),
        (col("posted.day") - col("day")).alias("days_to_post"),
        to_money(col("posted.amount") - col("amount")).alias("amount_change"),
    )
