"""Test that incremental jobs scan and shuffle only the data a batch can affect, not the full table."""

from hearthbook.operators import incremental
from hearthbook.operators.silver import staging_to_silver
from hearthbook.plans import tables
from hearthbook.schemas import LEDGER, STAGED
from hearthbook.sources import warehouse as warehouses
from tests.support import assert_rows, session_settings


def collect_operator_metrics(df, operator_prefix, metric):
    """Execute ``df`` and return the sorted ``metric`` values of plan nodes whose name starts with ``operator_prefix``."""
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(df.sparkSession, spark_conf):
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    metric_values = []
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName().startswith(operator_prefix):
            metric_values.append(node.metrics().apply(metric).value())
    return sorted(metric_values)


def make_year_ledger(frame, warehouse):
    """Write and return a ledger with ten rows for each month of 2024."""
    rows = [
        (100 * month + day, f"2024-{month:02d}-{day:02d}")
        for day in range(1, 11)
        for month in range(1, 13)
    ]
    ledger = frame(
        LEDGER, "row_id transaction_date", *rows, amount=5, transaction_type="credit"
    )
    return warehouse.table(tables.LEDGER).append(ledger)


def make_silver_batch(frame, *dates):
    constants = {"amount": 5, "loaded_at": "2025-01-01", "category": "New"}
    return staging_to_silver(
        frame(STAGED, "line_no transaction_date", *enumerate(dates), **constants)
    )


def test_late_arriving_row_adds_only_its_month_to_scan(frame, warehouse):
    ledger = make_year_ledger(frame, warehouse)
    for dates, expected_scanned_rows in (
        (["2024-12-30"], 10),
        (["2024-12-30", "2024-02-03"], 20),
    ):
        flagged_df = incremental.flag_new_rows(make_silver_batch(frame, *dates), ledger)
        assert collect_operator_metrics(
            flagged_df, "Scan parquet", "numOutputRows"
        ) == [expected_scanned_rows]


def test_upsert_shuffles_only_affected_months(frame, warehouse):
    ledger = make_year_ledger(frame, warehouse)
    changes = warehouse.report(
        "changes",
        incremental.repull_changes(make_silver_batch(frame, "2024-02-03"), ledger),
    )
    updated_df = incremental.apply_changes(ledger, changes)
    assert collect_operator_metrics(
        updated_df, "Exchange", "shuffleRecordsWritten"
    ) == [1, 10]
    assert_rows(
        updated_df.groupBy("change_kind").count(), None, ("kept", 119), ("updated", 1)
    )


def test_appends_are_compacted_and_earlier_versions_remain_readable(
    monkeypatch, frame, warehouse
):
    monkeypatch.setattr(warehouses, "FOLDERS_PER_MERGE", 2)
    ledger = warehouse.table(tables.LEDGER)
    for i in range(11):
        ledger.append(frame(LEDGER, "row_id", (i,)), f"batch-{i}")
        assert len(ledger.live_paths()) <= 5
    assert_rows(ledger.read(), "row_id", *[(i,) for i in range(11)])
    assert ledger.read(before="batch-7").count() == 7
