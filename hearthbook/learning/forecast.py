"""Forecast next month's spending per household and category.

Spending is spiky and the median minimises absolute error, so the forecast is a trailing median over
the household's active period. The lookback window is selected by backtesting each candidate on the
months immediately before the target.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    get,
    isnotnull,
    least,
    lit,
    map_from_entries,
    map_keys,
    months_between,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from hearthbook.functions.dates import month_start
from hearthbook.functions.money import is_spending, total, sum_or_zero
from hearthbook.operators.joins import lookup_join
from hearthbook.schemas import HOUSEHOLD_KEY
from hearthbook.scratch import checkpoint

LOOKBACK_MONTHS = (3, 6, 12, 24)
BACKTEST_MONTHS = 3


def forecast_month(ledger: DataFrame, target_date: datetime.date) -> DataFrame:
    """Return ``forecast_amount`` and actual spending for the target month. The forecast uses only earlier months."""
    series = checkpoint(_build_monthly_series(ledger, target_date.replace(day=1)))

    def compute_backtest_error(lookback_months: int) -> Column:
        return zeroifnull(
            F.sum(
                F.abs(
                    _trailing_median(col("trial"), lookback_months)
                    - _spending_at_lag(col("trial"))
                )
            )
        )

    backtests = series.withColumn(
        "trial", explode(sequence(lit(1), lit(BACKTEST_MONTHS)))
    )
    errors = backtests.agg(*map(compute_backtest_error, LOOKBACK_MONTHS)).first()
    _, best_lookback = min(zip(errors, LOOKBACK_MONTHS, strict=True))
    forecast = _trailing_median(lit(0), best_lookback).alias("forecast_amount")
    return series.select(
        *HOUSEHOLD_KEY, "category", "previous_amount", "actual_amount", forecast
    )


def _build_monthly_series(ledger: DataFrame, target_month: datetime.date) -> DataFrame:
    """Build a ``monthly`` spending array per household and category, ordered by lag (1 is the month before the target)."""
    lag = col("age")
    months_before = months_between(
        lit(target_month), month_start("transaction_date")
    ).cast("int")
    # Months outside every lookback window share one bucket, which bounds the series length.
    max_lag = max(LOOKBACK_MONTHS) + BACKTEST_MONTHS + 1
    lag_entry = when(lag > 0, struct(lag, col("amount").cast("double")))
    series = checkpoint(
        ledger.filter(is_spending() & isnotnull("category") & (months_before >= 0))
        .groupBy(
            *HOUSEHOLD_KEY, "category", least(months_before, lit(max_lag)).alias("age")
        )
        .agg(total("amount").alias("amount"))
        .groupBy(*HOUSEHOLD_KEY, "category")
        .agg(
            sum_or_zero("amount", lag == 1).alias("previous_amount"),
            sum_or_zero("amount", lag == 0).alias("actual_amount"),
            map_from_entries(collect_list(lag_entry)).alias("by_age"),
        )
        .filter(size("by_age") > 0)
    )
    lags = map_keys("by_age")
    active_periods = series.groupBy(*HOUSEHOLD_KEY).agg(
        F.max(array_max(lags)).alias("opened_age"),
        F.min(array_min(lags)).alias("closed_age"),
    )
    lag_range = sequence(lit(1), col("opened_age"))
    monthly = transform(
        lag_range, lambda month_lag: zeroifnull(try_element_at("by_age", month_lag))
    )
    return (
        lookup_join(series, active_periods, HOUSEHOLD_KEY)
        .withColumn("monthly", monthly)
        .drop("by_age")
    )


def _spending_at_lag(lag: Column) -> Column:
    return zeroifnull(try_element_at("monthly", lag))


def _trailing_median(lag: Column, lookback_months: int) -> Column:
    """Return the trailing median forecast for the month at ``lag``, or zero if the prior month is outside the active period."""
    amounts = sort_array(F.slice("monthly", lag + 1, lookback_months))
    mid_index = (least(col("opened_age") - lag, lit(lookback_months)) - 1) / 2
    median = (
        get(amounts, floor(mid_index).cast("int"))
        + get(amounts, ceil(mid_index).cast("int"))
    ) / 2
    return when(
        (lag + 1).between(col("closed_age"), col("opened_age")), median
    ).otherwise(0.0)
