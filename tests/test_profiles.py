"""Tests that compare exact profiles with pandas and approximate statistics with exact results."""

import bisect
from collections import Counter

import pytest

from hearthbook.operators.profiling import describe_columns, profile_table
from hearthbook.queries import inspection, sheets
from hearthbook.queries.shared_sql import PAYEE, parse_iso_date_sql
from hearthbook.schemas import BIGINT, DATE, MONEY, TEXT, layout
from hearthbook.sources.inputs import REVIEW
from tests.support import assert_rows, create_duckdb_views, values


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_profile_matches_pandas(frame):
    schema = layout(line=BIGINT, day=DATE, note=TEXT, unused=BIGINT, amount=MONEY)
    records = [
        (line, f"2024-01-{line * 2 + 1:02d}", "ab"[line % 2], [1, 4, None][line % 3])
        for line in range(12)
    ]
    df = frame(schema, "line day note amount", *records).withColumnRenamed(
        "amount", "net. amount"
    )
    profile = profile_table(df, order_by=["line"])

    expected = df.toPandas()[["line", "net. amount"]].astype(float).describe()
    statistics = {row[0]: row[1:] for row in profile["statistics"].collect()}
    for column in expected:
        assert statistics[column] == pytest.approx(tuple(expected[column]))
    assert statistics["day"] == (12, 19734, None, 19723, 19728.5, 19734, 19739.5, 19745)
    assert statistics["unused"] == (0, *[None] * 7)
    modes_df = profile["modes"].where("occurrences > 1")
    assert_rows(
        modes_df,
        None,
        ("note", "a", 6),
        ("note", "b", 6),
        ("net. amount", "1.00", 4),
        ("net. amount", "4.00", 4),
    )
    assert values(profile["columns"], "non_null_count") == [
        (12,),
        (12,),
        (12,),
        (0,),
        (8,),
    ]
    assert values(profile["head"], "line") == [(line,) for line in range(10)]
    assert values(profile["tail"], "line") == [(line,) for line in range(2, 12)]
    assert profile["sample"].distinct().count() == 5
    assert (
        not {"tail", "sample"}
        & profile_table(df.where("line > 0"), order_by=["line"]).keys()
    )


def test_describe_columns_returns_zero_count_for_empty_table(frame):
    assert values(describe_columns(frame(layout(amount=MONEY)))) == [
        ("amount", 0, *[None] * 7)
    ]


def test_spot_check_samples_up_to_ten_rows_per_household(spark, data_dir):
    sampled_rows = values(sheets.review_spot_check(spark, data_dir))
    review_rows = values(REVIEW.read(spark, data_dir))
    assert not Counter(sampled_rows) - Counter(review_rows)
    row_counts = Counter(row[0] for row in review_rows)
    assert Counter(row[0] for row in sampled_rows) == {
        household: min(count, 10) for household, count in row_counts.items()
    }


def test_approx_quartiles_are_input_values_within_rank_tolerance(spark, data_dir):
    sql = "SELECT subcategory, list(amount ORDER BY amount) FROM ledger_transactions WHERE amount NOTNULL GROUP BY ALL"
    amounts_by_subcategory = dict(create_duckdb_views(data_dir).sql(sql).fetchall())
    estimates = inspection.approx_amount_quartiles(spark, data_dir).collect()
    assert {row.subcategory for row in estimates} == amounts_by_subcategory.keys()
    for row in estimates:
        amounts = amounts_by_subcategory[row.subcategory]
        assert (row.value_count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        tolerance = 0.001 * len(amounts) + 1
        for quantile, amount in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            min_rank = bisect.bisect_left(amounts, amount) + 1
            max_rank = bisect.bisect_right(amounts, amount)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_approx_cardinalities_are_within_five_percent(spark, data_dir):
    connection = create_duckdb_views(data_dir)
    estimates = inspection.approx_column_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == connection.sql(
        "FROM ledger_transactions"
    ).columns
    for column, non_null_count, estimate in estimates:
        sql = (
            f"SELECT count({column}), count(DISTINCT {column}) FROM ledger_transactions"
        )
        [(expected_count, distinct_count)] = connection.sql(sql).fetchall()
        assert non_null_count == expected_count
        assert estimate == pytest.approx(distinct_count, rel=0.05, abs=2)


def test_approx_frequent_payees_includes_frequent_and_excludes_rare(spark, data_dir):
    sql = f"SELECT {PAYEE} AS payee, count(*) FROM ledger_transactions WHERE payee NOTNULL GROUP BY ALL"
    exact_counts = dict(create_duckdb_views(data_dir).sql(sql).fetchall())
    threshold = sum(exact_counts.values()) / 1000
    estimates = dict(inspection.approx_frequent_payees(spark, data_dir).collect())
    assert {
        payee for payee, count in exact_counts.items() if count >= 2 * threshold
    } <= estimates.keys()
    assert all(
        exact_counts[payee] >= threshold >= abs(exact_counts[payee] - count)
        for payee, count in estimates.items()
    )


def test_approx_overlap_size_is_within_tolerance(spark, data_dir):
    sql = f"""
        WITH keys AS (
            SELECT household_id, day, amount, bool_or(in_history) AS h, bool_or(NOT in_history) AS l
            FROM (SELECT household_id, {parse_iso_date_sql("transaction_date")} AS day, amount, true AS in_history
                  FROM historical_transactions
                  UNION ALL SELECT household_id, transaction_date, amount, false FROM ledger_transactions)
            WHERE day NOTNULL AND amount NOTNULL GROUP BY ALL)
        SELECT coalesce(month, 'all'), [count_if(h), count_if(l), count_if(h AND l), count(*)]
        FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM keys) GROUP BY ROLLUP (month)"""
    exact_counts = dict(create_duckdb_views(data_dir).sql(sql).fetchall())
    estimates = inspection.approx_overlap_size(spark, data_dir).collect()
    assert {row.period_name for row in estimates} == exact_counts.keys()
    for period, history_keys, ledger_keys, common_keys in estimates:
        history_count, ledger_count, intersection_count, union_count = exact_counts[
            period
        ]
        assert (history_keys, ledger_keys) == pytest.approx(
            (history_count, ledger_count), rel=0.03, abs=2
        )
        assert abs(common_keys - intersection_count) <= max(0.05 * union_count, 2)
        assert 0 <= common_keys <= min(history_keys, ledger_keys)
