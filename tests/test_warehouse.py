"""Test warehouse tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from hearthbook import scratch
from hearthbook.schemas import BIGINT, BOOLEAN, TEXT, layout
from hearthbook.sources.warehouse import TableSpec, Warehouse
from hearthbook.streaming.keyed_table import KeyedTable
from tests.support import assert_rows, assert_same_rows

NOTES = TableSpec("mart.notes", layout(id=BIGINT, note=TEXT))


def test_new_table_is_typed_and_empty_and_appends_by_column_name(spark, warehouse):
    table = warehouse.table(NOTES)
    assert table.read().dtypes == [("id", "bigint"), ("note", "string")]
    assert table.read().isEmpty()
    table.append(spark.sql("SELECT 'a' AS note, 1 AS id"))
    table.append(spark.sql("SELECT 2 AS id"))
    assert_rows(
        Warehouse(spark, warehouse.root).table(NOTES).read(),
        "id note",
        (1, "a"),
        (2, None),
    )


def test_labeled_writes_are_idempotent_and_support_time_travel(spark, warehouse):
    table = warehouse.table(NOTES)
    table.append(spark.range(2), table.next_label("load"))
    table.append(
        lambda: pytest.fail("a finished write must not be worked out again"), "load-1"
    )
    table.update(lambda df: df.withColumn("note", lit("changed")), "fix")
    assert (table.labels(), table.next_label("load")) == (["load-1", "fix"], "load-2")
    assert_rows(table.read(), "id note", (0, "changed"), (1, "changed"))
    assert_rows(table.read(before="fix"), "id note", (0, None), (1, None))
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_failed_writes_leave_table_unchanged(spark, warehouse):
    table = warehouse.table(NOTES)
    original_df = table.append(spark.range(0, 8, 1, 4))
    failing_expr = when(col("id") == 7, raise_error("out of paper")).otherwise(
        "changed"
    )
    with pytest.raises(SparkRuntimeException):
        table.update(lambda df: df.withColumn("note", failing_expr))
    with pytest.raises(SparkRuntimeException):
        table.append(original_df.withColumn("note", failing_expr), "load-1")
    with pytest.raises(ValueError, match="note"):
        table.replace(spark.range(3))
    assert_same_rows(table.read(), original_df)
    assert table.labels() == []


def test_seed_data_is_read_in_place_and_never_modified(spark, warehouse, tmp_path):
    seed_dir = tmp_path / "opening"
    spark.sql("VALUES (1L, 'a'), (2L, 'b') AS t(id, note)").write.partitionBy(
        "id"
    ).parquet(str(seed_dir))
    seed_files = sorted(seed_dir.rglob("*"))
    warehouse.table(NOTES, opening=str(seed_dir)).append(spark.range(3, 4))
    table = Warehouse(spark, warehouse.root).table(NOTES)
    assert_rows(table.read(), "id note", (1, "a"), (2, "b"), (3, None))
    assert_rows(table.update(lambda df: df.filter("id > 1")), "id", (2,), (3,))
    assert sorted(seed_dir.rglob("*")) == seed_files


def test_seed_path_must_exist_and_cannot_change_after_table_creation(
    spark, warehouse, tmp_path
):
    with pytest.raises(AnalysisException):
        warehouse.table(NOTES, opening=str(tmp_path / "mistyped"))
    warehouse.table(NOTES).append(spark.range(1))
    with pytest.raises(ValueError, match="exists already"):
        warehouse.table(NOTES, opening=str(tmp_path))


def test_compaction_preserves_rows_labels_and_last_id(spark, warehouse):
    table = warehouse.table(NOTES)
    for start in (10, 0):
        table.append(spark.range(start, start + 2), table.next_label("load"))
        assert table.last_id("id") == 11
    original_df = table.read()
    Warehouse(spark, warehouse.root).table(NOTES).compact()
    assert_same_rows(table.read(), original_df)
    assert (len(table.live_paths()), table.next_label("load"), table.last_id("id")) == (
        1,
        "load-3",
        11,
    )


def test_catalog_table_reflects_writes_and_added_columns(spark, tmp_path):
    table = Warehouse(
        spark, str(tmp_path / "our books"), catalog_prefix="published"
    ).table(NOTES)
    assert spark.table("published_mart.notes").isEmpty()
    table.append(spark.range(1))
    table.add_columns(seen=BOOLEAN)
    table.append(spark.sql("SELECT 1 AS id, true AS seen"))
    assert_rows(spark.table("published_mart.notes"), "id seen", (0, None), (1, True))


def test_snapshot_is_replaced_by_name(spark, warehouse):
    first_snapshot_df = warehouse.snapshot("slice", spark.range(2))
    warehouse.snapshot("slice", spark.range(5))
    assert (first_snapshot_df.count(), spark.table("slice").count()) == (2, 5)


def test_keyed_table_keeps_latest_row_per_key_after_compaction(frame, warehouse):
    table = KeyedTable(warehouse, NOTES, ["id"], max_revisions=2)
    for batch_id in (0, 1, 2, 3, 1):
        table.upsert(
            frame(NOTES.schema, "id note", (None, str(batch_id)), (batch_id, "once")),
            f"batch-{batch_id}",
        )
    assert_rows(
        table.read(),
        "id note",
        (None, "3"),
        *[(batch_id, "once") for batch_id in range(4)],
    )
    assert_rows(
        table.touched_by(frame(NOTES.schema, "id", (None,), (9,))),
        "id note",
        (None, "3"),
    )
    assert len(table.table.live_paths()) == 2


def test_materialize_writes_to_checkpoint_dir(spark):
    (materialized_file,) = scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert materialized_file.startswith(
        Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    )


def test_get_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
