"""Tests for assigning numbered groups to Spark tasks."""

import pytest
from pyspark import TaskContext

from hearthbook.llm import tasks
from tests.support import assert_rows


def get_partition_sizes(df, num_groups):
    def describe_group(group):
        yield {
            "part": [group["part"][0].as_py()],
            "size": [len(group)],
            "in_task": [TaskContext.get().partitionId()],
        }

    return tasks.map_numbered_groups(
        df, "part", num_groups, describe_group, "part long, size long, in_task int"
    )


@pytest.mark.parametrize(("max_tasks", "parts_per_task"), [(10, 1), (3, 4)])
def test_groups_are_shuffled_once_without_splitting(
    spark, monkeypatch, max_tasks, parts_per_task
):
    monkeypatch.setattr(tasks, "MAX_TASKS", max_tasks)
    result_df = get_partition_sizes(spark.range(70).selectExpr("id % 10 AS part"), 10)
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert_rows(
        result_df,
        None,
        *[(group_id, 7, group_id // parts_per_task) for group_id in range(10)],
    )


def test_group_count_can_exceed_spark_partition_limit(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_TASKS", 2)
    df = spark.range(2).selectExpr(f"id * {2**40 - 1} AS part")
    assert_rows(get_partition_sizes(df, 2**40), None, (0, 1, 0), (2**40 - 1, 1, 1))
