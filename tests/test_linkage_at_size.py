"""Test record linkage shuffle and storage volume when candidate pairs far outnumber rows. All data is synthetic."""

import datetime
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullif

from hearthbook.learning import linkage
from hearthbook.learning.link_candidates import generate_candidate_pairs
from hearthbook.learning.linkage import link_unmatched_history
from hearthbook.operators import joins
from hearthbook.schemas import LEDGER, RAW_HISTORY
from hearthbook.scratch import get_scratch_dir
from tests.support import assert_rows, session_settings, count_shuffled_rows, values


@pytest.mark.parametrize("tiling", [{}, {"tile_rows": 150}])
def test_candidate_generation_shuffles_records_but_not_pairs(spark, tiling):
    column_exprs = (
        "id % 2 = 0 AS is_history",
        "1L AS household_id",
        "0 AS day",
        "id AS amount",
        "id + 9 AS text",
    )
    records = spark.range(400).selectExpr("id", *column_exprs, "array(1L, 2L) AS words")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pair_count_df = generate_candidate_pairs(records, **tiling).groupBy().count()
        assert 0 < count_shuffled_rows(pair_count_df) < 200 * 200 / 2
        assert values(pair_count_df) == [(200 * 200,)]


def test_spurious_candidate_pairs_are_not_materialized(spark, frame):
    rng = random.Random(5)
    start_date = datetime.date(2024, 1, 1)

    def make_charges(schema, row_ids):
        rows = [
            (
                n,
                str(start_date + datetime.timedelta(rng.randrange(90))),
                n,
                f"CARD PURCHASE {n}",
            )
            for n in row_ids
        ]
        return frame(
            schema, "row_id transaction_date amount original_description", *rows
        )

    scratch_dir = Path(get_scratch_dir(spark))
    existing_paths = set(scratch_dir.glob("rows-*"))
    links = link_unmatched_history(
        make_charges(RAW_HISTORY, range(1, 800, 2)),
        make_charges(LEDGER, range(2, 801, 2)),
    )
    assert links.count() == 400
    assert (
        max(
            spark.read.parquet(str(path)).count()
            for path in set(scratch_dir.glob("rows-*")) - existing_paths
        )
        <= 800
    )


def test_linkage_uses_one_to_many_and_many_to_one_account_aliases(frame):
    columns = "row_id household_id transaction_date amount account_name"
    aliases = [
        ("mine", "Card A"),
        ("mine", "Card B"),
        ("ours", "Joint"),
        ("both", "Joint"),
    ]
    history, ledger = [], []
    for household in range(20):
        for i, (alias, account_name) in enumerate(aliases):
            for day in ("2024-01-01", "2024-06-01"):
                history.append((-1, household, day, i + 1, alias))
                ledger.append((-1, household, day, i + 1, account_name))
        alias, account_name = aliases[household % 4]
        history.append((100 * household, household, "2024-03-09", 20, alias))
        ledger += [
            (100 * household + n, household, "2024-03-10", 20, name)
            for n, name in enumerate([account_name, "X", "Y", None])
        ]
    links = link_unmatched_history(
        frame(RAW_HISTORY, columns, *history), frame(LEDGER, columns, *ledger)
    )
    assert_rows(
        links,
        "history_row_id ledger_row_id",
        *[(100 * household,) * 2 for household in range(20)],
    )


@pytest.mark.parametrize(("size", "most_likely"), [({}, 110), ({"words": 1}, 1000)])
def test_bloom_filter_split_preserves_all_rows_even_when_saturated(
    spark, size, most_likely
):
    df = spark.range(-500, 500).withColumn("key", nullif("id", lit(0)))
    candidates, non_matches = (
        values(split_df, "id")
        for split_df in joins.split_by_bloom_filter(
            df, df.filter("id % 10 = 0"), ["key"], **size
        )
    )
    assert sorted(candidates + non_matches) == values(df, "id")
    assert all(row_id % 10 for (row_id,) in non_matches)
    assert len(candidates) <= most_likely


def test_many_to_many_join_replicates_hot_key_linearly_and_preserves_all_pairs(spark):
    def measure_join_shuffle(num_rows):
        left, right = (
            spark.range(num_rows).selectExpr("id DIV 1000 AS key", f"id AS {name}")
            for name in "ab"
        )
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            totals_df = joins.many_to_many_join(left, right, ["key"], tile_rows=10).agg(
                F.count("*"), expr("sum(a * b)")
            )
            assert values(totals_df) == [
                (num_rows * num_rows, sum(range(num_rows)) ** 2)
            ]
            return count_shuffled_rows(totals_df)

    assert 0 < measure_join_shuffle(800) <= 4 * measure_join_shuffle(200)


def test_bloom_filter_has_low_false_positive_rate_at_four_keys_per_word(spark):
    false_positives, _ = joins.split_by_bloom_filter(
        spark.range(4_000, 104_000), spark.range(4_000), ["id"], words=1_000
    )
    assert false_positives.count() < 1_000


@pytest.mark.parametrize("size", [{}, {"words": 8}, {"words": 1}])
def test_filter_by_keys_is_exact_with_nulls_duplicates_and_saturated_bloom_filter(
    spark, size
):
    tables = [
        spark.range(count).selectExpr("id", "nullif(id % 1000, 0) AS key")
        for count in (2_000, 500)
    ]
    keys_df = tables[0].filter("id % 10 = 0").select("key").distinct()
    for df, filtered_df in zip(
        tables,
        joins.filter_tables_by_keys(tables, keys_df, ["key"], **size),
        strict=True,
    ):
        assert values(filtered_df, "id") == values(df.filter("id % 10 = 0"), "id")


def test_unmatched_rows_are_selected_without_shuffle_when_keys_exceed_broadcast_threshold(
    spark, frame, monkeypatch
):
    shuffled_row_counts = []
    original_with_entry = linkage._with_entry

    def with_entry_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_with_entry(df)

    monkeypatch.setattr(linkage, "_with_entry", with_entry_spy)
    history, ledger = (
        frame(
            schema,
            "row_id transaction_date amount",
            *[(n, "2024-01-01", n) for n in range(start_id, 2_000, 2)],
        )
        for start_id, schema in enumerate((RAW_HISTORY, LEDGER))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert link_unmatched_history(history, ledger).count() == 1_000
    assert shuffled_row_counts == [0]
