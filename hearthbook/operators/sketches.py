"""Single-pass estimates for ledgers too large to profile exactly. Only fixed-size sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from hearthbook.functions.columns import quoted
from hearthbook.functions.money import to_money
from hearthbook.functions.text import has_payee, payee
from hearthbook.operators.frames import union_by_name, drop_null_rows
from hearthbook.operators.history import with_typed_dates
from hearthbook.operators.profiling import QUARTILES
from hearthbook.schemas import MATCH_KEY

# Each group's final sketch merges one partial sketch per task, so cap the number of partitions.
MAX_PARTIAL_SKETCHES = 8_192


def approx_quartiles(
    ledger: DataFrame, per: Sequence[str], rank_error: float = 0.0002
) -> DataFrame:
    """Estimate each group's amount quartiles to within ``rank_error``, alongside the exact count, min and max."""
    cents = (col("amount") * 100).cast("bigint")
    summary = (
        drop_null_rows(ledger, ["amount"])
        .coalesce(MAX_PARTIAL_SKETCHES)
        .groupBy(*per)
        .agg(
            count("*").alias("value_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            percentile_approx(
                cents, list(QUARTILES.values()), math.ceil(1 / rank_error)
            ).alias("cents"),
        )
    )

    def get_quartile(index: int) -> Column:
        amount = col("cents")[index].cast("decimal(19,0)") / 100
        return to_money(least(greatest(amount, "min_amount"), "max_amount"))

    quartiles = [
        get_quartile(index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    return summary.select(*per, "value_count", "min_amount", *quartiles, "max_amount")


def approx_cardinality(df: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count.

    The default precision has a standard error of 0.6 percent.
    """

    def summarize_column(name: str) -> Column:
        column = col(quoted(name))
        hashed = when(column.isNotNull(), xxhash64(column))
        return struct(
            lit(name).alias("column_name"),
            count(column).alias("non_null_count"),
            least(
                hll_sketch_estimate(hll_sketch_agg(hashed, precision_bits)),
                count(column),
            ).alias("distinct_estimate"),
        )

    summaries = df.coalesce(MAX_PARTIAL_SKETCHES).agg(
        array(*map(summarize_column, df.columns)).alias("summaries")
    )
    return summaries.select(inline("summaries"))


def approx_frequent_payees(ledger: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every payee with at least ``min_share`` of the rows, and none with less than half that share.

    A frequent-items sketch with m slots has a count error of at most 3.5 / m of the rows. The sketch is sized
    to keep the error below a quarter of ``min_share``, and the threshold is midway between the two bounds.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    top_payees = call_function(
        "approx_top_k", payee("original_description"), lit(k), lit(max_items_tracked)
    )
    return (
        ledger.filter(has_payee("original_description"))
        .coalesce(MAX_PARTIAL_SKETCHES)
        .agg(count("*").alias("all_rows"), top_payees.alias("leaders"))
        .select("all_rows", inline("leaders").alias("payee", "count_estimate"))
        .filter(col("count_estimate") >= col("all_rows") * (0.75 * min_share))
        .drop("all_rows")
    )


def approx_overlap_size(
    history: DataFrame, ledger: DataFrame, precision_bits: int = 16
) -> DataFrame:
    """Estimate the number of distinct match keys in history, the ledger and both, per month and for 'all'.

    The intersection is derived from the union by inclusion-exclusion. Each key belongs to exactly one
    month, so the monthly counts are additive.
    """

    def hash_keys(df: DataFrame, output_col: str) -> DataFrame:
        month = trunc("transaction_date", "month").alias("month")
        return drop_null_rows(df, MATCH_KEY).select(
            month, xxhash64(*MATCH_KEY).alias(output_col)
        )

    sketches = (
        union_by_name(
            hash_keys(with_typed_dates(history), "history"), hash_keys(ledger, "ledger")
        )
        .coalesce(MAX_PARTIAL_SKETCHES)
        .groupBy("month")
        .agg(
            *[
                hll_sketch_agg(side, precision_bits).alias(side)
                for side in ("history", "ledger")
            ]
        )
    )
    history_count = hll_sketch_estimate("history")
    ledger_count = hll_sketch_estimate("ledger")
    intersection_count = (
        history_count
        + ledger_count
        - hll_sketch_estimate(hll_union("history", "ledger"))
    )
    estimates = {
        "history_keys": history_count,
        "ledger_keys": ledger_count,
        "common_keys": greatest(
            least(intersection_count, history_count, ledger_count), lit(0)
        ),
    }
    return (
        sketches.withColumns(estimates)
        .withColumn(
            "period_name", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("period_name")
        .agg(*[F.sum(name).alias(name) for name in estimates])
    )
