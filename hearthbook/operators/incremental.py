"""Incremental loading: deduplicate new bank rows against the ledger and determine what to extract next.

Incoming rows use the silver schema. There are four strategies, from least to most precise:

* :func:`flag_new_rows` flags the rows whose date and amount are not in the ledger.
* :func:`flag_first_arrivals` does the same for overlapping extracts, as if they were loaded sequentially.
* :func:`find_missing_occurrences` compares whole transactions and their counts, preserving real double charges.
* :func:`repull_changes` computes an upsert that also refreshes the bank's labels on existing transactions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from hearthbook.functions.money import abs_amount, sum_or_zero
from hearthbook.operators.corrections import apply_rule
from hearthbook.operators.filters import batch_months_predicate
from hearthbook.operators.frames import union_by_name, drop_null_rows
from hearthbook.operators.joins import semi_join, lookup_join, anti_join
from hearthbook.operators.quality import date_coverage
from hearthbook.schemas import (
    ARRIVAL_ORDER,
    BANK_LABEL_COLUMNS,
    HOUSEHOLD_KEY,
    IDENTITY_KEY,
    MATCH_KEY,
)
from hearthbook.scratch import materialize


def get_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``, including in-batch duplicates and keys with a null."""
    return flag_new_rows(incoming, existing, keys).filter("is_new").drop("is_new")


def flag_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Add an ``is_new`` flag that is true for the incoming rows that :func:`get_new_rows` returns."""
    candidates = (
        existing.filter(batch_months_predicate(incoming))
        if "transaction_date" in keys
        else existing
    )
    existing_keys = candidates.select(*keys).distinct().withColumn("is_new", lit(False))
    return lookup_join(incoming, existing_keys, keys, "left").fillna(True, ["is_new"])


def flag_first_arrivals(
    incoming: DataFrame, ledger: DataFrame, prior_inserts: DataFrame
) -> DataFrame:
    """Set ``is_new`` on the earliest-arriving rows for each key that is not in the initial ledger.

    Rows with the same ``loaded_at`` are never deduplicated against each other, even across loads:
    ``prior_inserts`` provides the key and ``loaded_at`` of the rows that earlier loads inserted.
    """
    existing = union_by_name(
        ledger.select(*MATCH_KEY),
        prior_inserts.select(*MATCH_KEY, col("loaded_at").alias("stored_at")),
    )
    matched = semi_join(
        existing.filter(batch_months_predicate(incoming)), incoming, MATCH_KEY
    )
    occurrences = union_by_name(
        matched.withColumn("is_stored", lit(True)),
        incoming.select(*MATCH_KEY, "loaded_at"),
    )
    first_seen_at = when(bool_or("is_stored"), F.min("stored_at")).otherwise(
        F.min("loaded_at")
    )
    first_arrivals = occurrences.groupBy(*MATCH_KEY).agg(
        first_seen_at.alias("_first_at"), lit(True).alias("_keyed")
    )
    is_new = isnull("_keyed") | col("loaded_at").eqNullSafe(col("_first_at"))
    return (
        lookup_join(incoming, first_arrivals, MATCH_KEY, "left")
        .withColumn("is_new", is_new)
        .drop("_first_at", "_keyed")
    )


def load_counts(load_results: DataFrame) -> DataFrame:
    """Compute load metrics per extract and arrival time. Rows with a ``row_id`` count as inserted."""
    is_inserted = col("row_id").isNotNull()
    return load_results.groupBy("extract_id", "household_id", "loaded_at").agg(
        count("*").alias("offered_rows"),
        count_if(is_inserted).alias("inserted_rows"),
        count_if(~is_inserted).alias("skipped_rows"),
        sum_or_zero("amount", is_inserted).alias("inserted_amount"),
    )


def get_latest_dates(ledger: DataFrame) -> DataFrame:
    """Return each household's latest transaction date as ``most_recent_date``."""
    return ledger.groupBy(*HOUSEHOLD_KEY).agg(
        F.max("transaction_date").alias("most_recent_date")
    )


def latest_day(ledger: DataFrame) -> DataFrame:
    """Return all rows on each household's latest date, the high-water mark where its next extract should start."""
    latest_dates = materialize(get_latest_dates(ledger)).withColumn(
        "transaction_date", col("most_recent_date")
    )
    return lookup_join(ledger, latest_dates, [*HOUSEHOLD_KEY, "transaction_date"])


def find_missing_occurrences(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return transactions that occur more often in an extract than in the ledger, with the difference as ``added_count``.

    Duplicates within one extract are real double charges; duplicates across extracts are the same
    charge extracted twice. ``is_late`` marks transactions older than the household's latest ledger date.
    """
    incoming, ledger = (
        drop_null_rows(df, ["transaction_date", "amount"]) for df in (incoming, ledger)
    )
    extract_counts = incoming.groupBy(*IDENTITY_KEY, "extract_id").agg(
        count("*").alias("copies"),
        F.max(struct(*ARRIVAL_ORDER, *BANK_LABEL_COLUMNS)).alias("latest"),
    )
    missing = (
        union_by_name(
            extract_counts,
            ledger.filter(batch_months_predicate(incoming)).select(*IDENTITY_KEY),
        )
        .groupBy(*IDENTITY_KEY)
        .agg(
            F.max("copies").alias("bank_count"),
            count_if(isnull("copies")).alias("ledger_count"),
            F.max("latest").alias("latest"),
        )
        .filter("bank_count > ledger_count")
    )
    return lookup_join(missing, get_latest_dates(ledger), HOUSEHOLD_KEY, "left").select(
        *IDENTITY_KEY,
        *[f"latest.{name}" for name in BANK_LABEL_COLUMNS],
        "bank_count",
        "ledger_count",
        (col("bank_count") - col("ledger_count")).alias("added_count"),
        (col("transaction_date") < col("most_recent_date"))
        .eqNullSafe(True)
        .alias("is_late"),
    )


def repull_changes(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the changes needed to upsert the latest version of each incoming transaction into the ledger.

    Rows with ``change_kind`` 'updated' have a ``row_id`` and its new bank labels. Rows with
    'inserted' are transactions missing from the ledger, and have no id yet.
    """
    latest = materialize(
        incoming.groupBy(*IDENTITY_KEY).agg(
            max_by(struct(*BANK_LABEL_COLUMNS), struct(*ARRIVAL_ORDER)).alias("pulled")
        )
    )
    candidates = ledger.filter(batch_months_predicate(latest, undated=True)).select(
        "row_id", *IDENTITY_KEY, *BANK_LABEL_COLUMNS
    )
    matched = materialize(lookup_join(candidates, latest, IDENTITY_KEY, null_safe=True))
    updates = matched.filter(~struct(*BANK_LABEL_COLUMNS).eqNullSafe(col("pulled")))
    inserts = anti_join(latest, matched, IDENTITY_KEY, null_safe=True)
    return union_by_name(
        updates.select(
            "row_id", *IDENTITY_KEY, "pulled.*", lit("updated").alias("change_kind")
        ),
        inserts.select(*IDENTITY_KEY, "pulled.*", lit("inserted").alias("change_kind")),
    )


def apply_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the output of :func:`repull_changes` into the ledger and add ``change_kind``. All changes must have ids.

    Manual edits are preserved. Rows in months without updates bypass the join.
    """
    updates = changes.filter("change_kind = 'updated'")
    is_candidate = batch_months_predicate(updates, undated=True)
    ledger = ledger.withColumn("change_kind", lit("kept"))
    new_values = updates.select(
        "row_id", struct(*BANK_LABEL_COLUMNS, "change_kind").alias("_pulled")
    )
    merged = apply_rule(
        ledger.filter(is_candidate).join(new_values, "row_id", "left"),
        col("_pulled").isNotNull(),
        {name: col("_pulled")[name] for name in (*BANK_LABEL_COLUMNS, "change_kind")},
    )
    inserts = changes.filter("change_kind = 'inserted'").withColumn(
        "itemized", lit(False)
    )
    return union_by_name(ledger.filter(~is_candidate), merged.drop("_pulled"), inserts)


def key_collisions(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find staged rows that would be skipped because their date-and-amount key matches a different ledger transaction."""
    incoming = staged.withColumns(
        {"signed_amount": col("amount"), "amount": abs_amount("amount")}
    )
    detail_cols = ["account_name", "description"]
    existing = ledger.select(
        "row_id",
        *MATCH_KEY,
        "account_name",
        col("original_description").alias("description"),
    )
    matched = materialize(
        semi_join(
            existing.filter(batch_months_predicate(incoming)), incoming, MATCH_KEY
        )
    )
    key_stats = matched.groupBy(*MATCH_KEY).agg(
        count("*").alias("blocking_count"), F.min("row_id").alias("blocking_row_id")
    )
    return anti_join(
        lookup_join(incoming, key_stats, MATCH_KEY),
        matched,
        [*MATCH_KEY, *detail_cols],
        null_safe=True,
    ).select(
        "extract_id",
        "line_no",
        "household_id",
        "transaction_date",
        col("signed_amount").alias("amount"),
        *detail_cols,
        "blocking_count",
        "blocking_row_id",
    )


def coverage_gaps(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find gaps between the date ranges covered by each household's extracts and ledger.

    Ranges with the same start date are merged first, so each window partition has at most one row per date.
    """
    date_ranges = union_by_name(
        date_coverage(staged, [*HOUSEHOLD_KEY, "extract_id"]),
        date_coverage(ledger, HOUSEHOLD_KEY),
    )
    preceding_window = (
        Window.partitionBy(*HOUSEHOLD_KEY)
        .orderBy("first_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        date_ranges.filter("first_date IS NOT NULL")
        .groupBy(*HOUSEHOLD_KEY, "first_date")
        .agg(F.max("last_date").alias("last_date"))
        .withColumn("covered_through", F.max("last_date").over(preceding_window))
        .select(
            *HOUSEHOLD_KEY,
            date_add("covered_through", 1).alias("gap_start"),
            date_sub("first_date", 1).alias("gap_end"),
            (datediff("first_date", "covered_through") - 1).alias("gap_days"),
        )
        .filter("gap_days > 0")
    )
