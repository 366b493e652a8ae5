"""Test the generic operators against plain Spark or brute-force equivalents, and under data skew."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, lit, spark_partition_id

from hearthbook.operators import frames, numbering
from hearthbook.operators.components import with_connected_component
from hearthbook.operators.joins import lookup_join, anti_join, many_to_many_join
from hearthbook.operators.quantiles import values_at_ranks
from hearthbook.operators.sampling import sample_rows, top_per_group
from hearthbook.schemas import BIGINT, BOOLEAN, MONEY, TEXT, layout
from tests.support import (
    assert_rows,
    assert_same_rows,
    get_executed_plan,
    session_settings,
    values,
)

KEYED_SCHEMA = layout(key=BIGINT, text=TEXT)

# Make a few thousand rows behave like a table that is too large to broadcast and has a skewed partition.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def largest_task_share(df):
    rows_per_task = Counter(values(df.withColumn("task", spark_partition_id()), "task"))
    return max(rows_per_task.values()) / rows_per_task.total()


def test_columns_are_validated_renamed_and_defaulted_by_name(frame):
    df = frame(KEYED_SCHEMA, "key text", (1, "a"))
    assert frames.rename_columns(df, {"key": "text", "text": "key"}).columns == [
        "text",
        "key",
    ]
    filled_df = frames.add_default_columns(
        df, layout(flag=BOOLEAN, key=TEXT, note=TEXT), {"flag": False, "key": "x"}
    )
    assert values(filled_df) == [(False, "1", None)]
    with pytest.raises(ValueError, match="Date, Amount"):
        frames.select_columns(df, ["Date", "key", "Amount"])


def test_anti_join_matches_null_keys_only_when_null_safe(frame):
    left = frame(KEYED_SCHEMA, "key", (1,), (2,), (None,))
    right = frame(KEYED_SCHEMA, "key", (1,), (1,), (None,))
    assert_rows(anti_join(left, right, ["key"]), "key", (2,), (None,))
    assert_rows(anti_join(left, right, ["key"], null_safe=True), "key", (2,))


def test_lookup_join_splits_hot_key_across_tasks(spark):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "md5(string(id)) AS text"
    )
    key_counts = df.groupBy("key").count()
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert (
            largest_task_share(
                df.join(key_counts, "key").filter("length(text) != count + 100000")
            )
            > 0.33
        )
        assert (
            largest_task_share(
                lookup_join(df, key_counts, ["key"]).filter(
                    "length(text) != count + 100000"
                )
            )
            < 0.1
        )


@pytest.mark.parametrize("how", ["inner", "full"])
def test_many_to_many_join_matches_plain_join_and_distributes_duplicates(
    spark, frame, how
):
    def make_join_input(name, key_counts):
        rows = [
            (key, f"{name}{key}")
            for key, count in key_counts.items()
            for _ in range(count)
        ]
        return frame(KEYED_SCHEMA, "key text", *rows).withColumnRenamed("text", name)

    left = make_join_input("left", {1: 60, 2: 30, 3: 1, 4: 30, 6: 2, 7: 1, None: 30})
    right = make_join_input("right", {1: 50, 2: 1, 3: 30, 5: 30, 6: 2, 8: 1, None: 2})
    with session_settings(spark, LARGE_DATA_SETTINGS):
        joined_df = many_to_many_join(left, right, ["key"], how, tile_rows=5)
        assert_same_rows(joined_df, left.join(right, "key", how))
        assert largest_task_share(joined_df) < 0.25


def test_row_ids_are_consecutive_across_uneven_and_empty_partitions(spark):
    df = spark.range(0, 100, 1, 10).filter("id < 13 OR id > 57")
    numbered_df = numbering.assign_row_ids(df, start_after=1000, order_by=[desc("id")])
    assert values(numbered_df.orderBy(desc("id")), "row_id") == [
        (row_id,) for row_id in range(1001, 1056)
    ]
    assert sorted(values(numbering.assign_row_ids(df), "row_id")) == [
        (row_id,) for row_id in range(1, 56)
    ]
    assert numbering.assign_row_ids(df.limit(0)).count() == 0


def test_row_number_by_key_matches_single_window(spark):
    df = spark.range(-300, 300).selectExpr(
        "id * id * id AS id", "if(id % 3 = 0, 0, id % 5) AS key"
    )
    window = Window.partitionBy("key")
    row_number = F.row_number().over(window.orderBy("id"))
    expected = df.withColumns(
        {"place": row_number, "group_rows": F.count("*").over(window)}
    )
    assert_same_rows(
        numbering.row_number_by_key(df, ["key"], numbering.id_block("id"), "id"),
        expected,
    )


def test_repeat_rows_distributes_large_counts_across_tasks(spark, frame):
    counts = {"none": 0, "one": 1, "chunk": 10, "more": 11, "many": 995}
    with session_settings(spark, LARGE_DATA_SETTINGS):
        repeated_df = numbering.repeat_rows(
            frame(KEYED_SCHEMA, "text key", *counts.items()), "key", chunk=10
        )
        assert Counter(text for (text,) in values(repeated_df, "text")) == Counter(
            counts
        )
        assert largest_task_share(repeated_df) < 0.2


def test_range_buckets_preserve_order_and_keep_ties_together(spark):
    df = spark.range(90).selectExpr("id DIV 30 AS arrival")
    bucket_id, num_buckets = numbering.range_bucket_id(df, "arrival", 7)
    assert num_buckets == 3
    assert set(values(df.select("arrival", bucket_id))) == {(0, 0), (1, 1), (2, 2)}
    assert numbering.range_bucket_id(df.limit(0), "arrival", 7)[1] == 0


def test_values_at_ranks_matches_sorted_list(frame):
    rng = random.Random(3)
    groups = {
        1: [rng.randint(-(10**9), 10**9) for _ in range(301)],
        2: [10**12 + rng.randint(0, 50) for _ in range(200)],
        3: [0] * 40 + [5] * 3,
        None: [7, 8],
        4: [1],
    }
    records = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ]
    ranks = {
        "low": lit(1),
        "middle": ceil(col("value_count") / 2),
        "high": col("value_count"),
    }
    actual = values_at_ranks(
        frame(layout(key=BIGINT, amount=MONEY), "key amount", *records),
        ["key"],
        "amount",
        ranks,
        2,
    )
    expected = [
        (
            key,
            *[
                f"{sorted(group)[index]}.00"
                for index in (0, math.ceil(len(group) / 2) - 1, -1)
            ],
        )
        for key, group in groups.items()
        if len(group) >= 2
    ]
    assert_rows(actual, "key low middle high", *expected)


def test_connected_components_match_brute_force_set_merging(frame):
    rng = random.Random(5)
    chain = rng.sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *[(rng.randrange(90), rng.randrange(90)) for _ in range(60)],
        (3, 3),
    ]
    components = {node: {node} for node in range(160)}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    nodes_df = frame(KEYED_SCHEMA, "key", *[(node,) for node in components])
    actual = with_connected_component(
        nodes_df, "key", frame(layout(one=BIGINT, other=BIGINT), "one other", *edges)
    )
    assert_rows(
        actual,
        "key group_name",
        *[(node, min(component)) for node, component in components.items()],
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(0, 1000, 1, 4).selectExpr("id", "id % 2 AS key"),
        ["key"],
        [desc("id")],
        2,
    )
    assert_rows(top_df, "id rank", (999, 1), (997, 2), (998, 1), (996, 2))
    assert "2, Partial" in get_executed_plan(top_df)


def test_sampling_is_uniform_over_rows_including_duplicates(frame):
    texts = ["copy"] * 15 + ["a", "b", "c", "", None]
    df = frame(
        KEYED_SCHEMA,
        "key text",
        *[(key, text) for key in range(1000) for text in texts],
        (-1, "few"),
        (-1, "few"),
    )
    sampled_rows = values(sample_rows(df, 4, seed=1, per=["key"]))
    assert Counter(key for key, _ in sampled_rows) == dict.fromkeys(range(1000), 4) | {
        -1: 2
    }
    assert not Counter(sampled_rows) - Counter(values(df))
    frequency = Counter(text for _, text in sampled_rows)
    assert [frequency[text] for text in texts[15:]] == pytest.approx([200] * 5, abs=45)


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(200).selectExpr("id % 50 AS key")
    sampled_df = sample_rows(df, 10, seed=1)
    assert sampled_df.count() == 10
    assert_same_rows(
        sample_rows(df.orderBy(desc("key")).repartition(7), 10, seed=1), sampled_df
    )
    assert values(sample_rows(df, 10, seed=2)) != values(sampled_df)
