"""Streaming jobs that incrementally update totals and account status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnull,
    lit,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from hearthbook.functions.dates import week_start
from hearthbook.functions.money import abs_amount, total
from hearthbook.operators.categories import (
    Aliases,
    category_to_subcategory,
    recode_values,
)
from hearthbook.operators.filters import batch_months_predicate
from hearthbook.operators.frames import union_by_name, drop_null_rows
from hearthbook.operators.joins import semi_join, lookup_join
from hearthbook.operators.totals import ALL_TIME, gross_volume
from hearthbook.plans import tables
from hearthbook.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    HOUSEHOLD_KEY,
    INT,
    MATCH_KEY,
    MONEY_TOTAL,
    STAGED_KEY,
    TEXT,
    TIMESTAMP,
    layout,
)
from hearthbook.sources.warehouse import TableSpec, Warehouse
from hearthbook.streaming.keyed_table import KeyedTable
from hearthbook.streaming.runner import read_parquet_stream, run_stream

LATE_AFTER_DAYS = 60
STALE_AFTER_DAYS = 45

_TOTALS_SCHEMA = layout(
    household_id=BIGINT, subcategory=TEXT, **{ALL_TIME: MONEY_TOTAL}
)

OPENING_TOTALS = TableSpec("audit.opening_totals", _TOTALS_SCHEMA)
LIVE_TOTALS = TableSpec(
    "mart.subcategory_totals", layout(_TOTALS_SCHEMA, streamed_rows=BIGINT)
)
FIRST_SEEN = TableSpec(
    "audit.first_sightings",
    layout(STAGED_KEY, seen_at=TIMESTAMP, instead_of=TIMESTAMP),
    by_month=True,
)
WEEKLY_TOTALS = TableSpec(
    "mart.weekly_totals",
    layout(
        household_id=BIGINT,
        week_start=DATE,
        transaction_count=BIGINT,
        money_in=MONEY_TOTAL,
        money_out=MONEY_TOTAL,
        late_count=BIGINT,
    ),
)
ACCOUNT_STATUS = TableSpec(
    "mart.account_status",
    layout(
        household_id=BIGINT,
        account_name=TEXT,
        most_recent_date=DATE,
        days_behind=INT,
        is_stale=BOOLEAN,
    ),
)


def subcategory_totals(warehouse: Warehouse) -> KeyedTable:
    """Return the table of all-time gross volume per household and subcategory."""
    return KeyedTable(warehouse, LIVE_TOTALS, [*HOUSEHOLD_KEY, "subcategory"])


def track_subcategory_totals(
    warehouse: Warehouse,
    review: DataFrame,
    aliases: Aliases,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain :func:`subcategory_totals`, seeding the stream once with a first-run snapshot of ledger totals."""
    totals = subcategory_totals(warehouse)
    snapshot = warehouse.table(OPENING_TOTALS)
    snapshot.append(
        gross_volume(warehouse.table(tables.LEDGER).read(), HOUSEHOLD_KEY), "opening"
    )
    snapshot_stream = read_parquet_stream(
        warehouse.spark, snapshot.live_paths()[0], snapshot.schema
    )
    review_stream = recode_values(
        category_to_subcategory(review), "subcategory", aliases
    ).select(
        *totals.keys, abs_amount("amount").alias(ALL_TIME), lit(True).alias("streamed")
    )
    updates = (
        union_by_name(review_stream, snapshot_stream)
        .groupBy(*totals.keys)
        .agg(total(ALL_TIME).alias(ALL_TIME), count("streamed").alias("streamed_rows"))
    )
    return run_stream(
        warehouse,
        "subcategory_totals",
        updates,
        lambda batch, _: totals.upsert(batch),
        interval,
    )


def weekly_totals(warehouse: Warehouse) -> KeyedTable:
    """Return the table of weekly inflows, outflows and late-arriving transaction counts per household."""
    return KeyedTable(warehouse, WEEKLY_TOTALS, [*HOUSEHOLD_KEY, "week_start"])


def track_weekly_totals(
    warehouse: Warehouse, staged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain :func:`weekly_totals`, deduplicating transactions across extracts.

    Each batch first records transactions that are new or have an earlier arrival time than the stored one.
    Only these affect the weekly totals; an earlier arrival time can decrement ``late_count``.
    """
    first_seen = warehouse.table(FIRST_SEEN)
    totals = weekly_totals(warehouse)

    def write_batch(batch: DataFrame, label: str) -> None:
        deltas = _compute_weekly_deltas(
            first_seen.append(_get_first_seen_updates(batch, first_seen.read()), label)
        )
        sum_exprs = [
            zeroifnull(F.sum(name)).alias(name)
            for name in deltas.columns
            if name not in totals.keys
        ]
        totals.upsert(
            union_by_name(deltas, totals.touched_by(deltas))
            .groupBy(*totals.keys)
            .agg(*sum_exprs),
            label,
        )

    return run_stream(
        warehouse,
        "weekly_totals",
        drop_null_rows(staged, ["transaction_date", "amount"]),
        write_batch,
        interval,
    )


def account_status(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each account's latest transaction date and its lag behind the household's latest."""
    return KeyedTable(warehouse, ACCOUNT_STATUS, [*HOUSEHOLD_KEY, "account_name"])


def track_account_freshness(
    warehouse: Warehouse, staged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain :func:`account_status`, seeded from the ledger. Each batch updates only the households it contains."""
    status = account_status(warehouse)

    def write_batch(batch: DataFrame, label: str) -> None:
        dates = drop_null_rows(batch, ["account_name", "transaction_date"]).selectExpr(
            *status.keys, "transaction_date AS most_recent_date"
        )
        account_latest = (
            union_by_name(dates, status.touched_by(dates, HOUSEHOLD_KEY))
            .groupBy(*status.keys)
            .agg(F.max("most_recent_date").alias("most_recent_date"))
        )
        household_latest = account_latest.groupBy(*HOUSEHOLD_KEY).agg(
            F.max("most_recent_date").alias("leading_date")
        )
        days_behind = datediff("leading_date", "most_recent_date")
        freshness_cols = {
            "days_behind": days_behind,
            "is_stale": days_behind > STALE_AFTER_DAYS,
        }
        status.upsert(
            lookup_join(account_latest, household_latest, HOUSEHOLD_KEY).withColumns(
                freshness_cols
            ),
            label,
        )

    write_batch(warehouse.table(tables.LEDGER).read(), "opening")
    return run_stream(warehouse, "account_freshness", staged, write_batch, interval)


def _get_first_seen_updates(batch: DataFrame, existing: DataFrame) -> DataFrame:
    key_cols = STAGED_KEY.names
    existing = semi_join(
        existing.filter(batch_months_predicate(batch)), batch, MATCH_KEY
    )
    return (
        union_by_name(
            batch.select(*key_cols, "loaded_at"), existing.select(*key_cols, "seen_at")
        )
        .groupBy(*key_cols)
        .agg(F.min("loaded_at").alias("seen_at"), F.min("seen_at").alias("instead_of"))
        .filter("instead_of IS NULL OR seen_at < instead_of")
    )


def _compute_weekly_deltas(first_seen_updates: DataFrame) -> DataFrame:
    def flag_late(arrival_col: str) -> Column:
        return zeroifnull(
            (datediff(to_date(arrival_col), "transaction_date") > LATE_AFTER_DAYS).cast(
                "int"
            )
        )

    is_new = isnull("instead_of")
    amount = col("amount")
    return first_seen_updates.select(
        *HOUSEHOLD_KEY,
        week_start("transaction_date").alias("week_start"),
        is_new.cast("int").alias("transaction_count"),
        when(is_new & (amount > 0), amount).alias("money_in"),
        when(is_new & (amount < 0), -amount).alias("money_out"),
        (flag_late("seen_at") - flag_late("instead_of")).alias("late_count"),
    )
