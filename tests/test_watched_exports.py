"""Test file discovery and tracking in a watched directory. All exports are synthetic test data."""

import os
import re

from hearthbook.plans import tables
from hearthbook.sources.warehouse import Table
from hearthbook.streaming import exports
from tests.support import assert_rows, make_export_text, get_executed_plan, values


def deliver_export(inbox, filename, seconds=1):
    """Atomically write an export to the inbox with its modification time set to `seconds` since the epoch."""
    (inbox / filename).parent.mkdir(parents=True, exist_ok=True)
    (inbox / ".draft").write_text(make_export_text(f"2024-01-05,{filename},-4.50"))
    os.utime(inbox / ".draft", (seconds, seconds))
    (inbox / ".draft").rename(inbox / filename)


def test_ingests_oldest_files_first_without_per_file_checkpoint_log_entries(
    warehouse, tmp_path
):
    inbox = tmp_path / "in box+"
    for i in range(3):
        deliver_export(inbox, f"statement-{i}.csv", seconds=9 - i)
    for temp_file in ("_temporary/0/part.csv", "upload.csv._COPYING_"):
        deliver_export(inbox, temp_file)
    exports.watch_exports(warehouse, str(inbox), files_per_batch=2)

    manifest_table = warehouse.table(tables.EXPORTS)
    batches = [
        sorted(values(manifest_table.written(label), "path"))
        for label in manifest_table.labels()
    ]
    assert batches == [
        [("statement-1.csv",), ("statement-2.csv",)],
        [("statement-0.csv",)],
    ]
    checkpoint_paths = (tmp_path / "warehouse/checkpoints").rglob("*")
    logs = [
        path.read_bytes()
        for path in checkpoint_paths
        if path.is_file() and path.suffix != ".parquet"
    ]
    assert logs
    assert not any(b"statement-" in log for log in logs)


def test_running_stream_ingests_new_files_and_skips_writes_when_idle(
    warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    deliver_export(inbox, "first.csv")
    query = exports.watch_exports(warehouse, str(inbox), interval="100 milliseconds")

    def wait_for_two_triggers():
        target_progress_count = len(query.recentProgress) + 2
        for _ in range(600):
            if len(
                query.recentProgress
            ) >= target_progress_count or query.awaitTermination(0.1):
                return

    try:
        wait_for_two_triggers()
        deliver_export(inbox, "later/second.csv")
        wait_for_two_triggers()
        assert query.isActive
    finally:
        query.stop()
    assert_rows(
        exports.intake_summary(warehouse).read(), None, (0, 2, 2, 0, 2, "2024-01-05")
    )
    assert len(warehouse.table(tables.EXPORTS).labels()) == 2


def test_only_redelivered_file_is_broadcast(monkeypatch, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    original_append = Table.append
    broadcast_row_counts = []

    def count_broadcasts_and_append(table, df, label=""):
        counts = re.findall(
            r"BroadcastQueryStage .*rowCount=([\d.E+]+)",
            get_executed_plan(df, "formatted"),
        )
        broadcast_row_counts.extend(map(float, counts))
        return original_append(table, df, label)

    for household_id in range(5):
        deliver_export(inbox, f"household={household_id}_export=1.csv")
    exports.watch_exports(warehouse, str(inbox))
    for household_id in range(5):
        deliver_export(inbox, f"household={household_id}_export=2.csv")
    (inbox / "household=0_export=1_again.csv").write_bytes(
        (inbox / "household=0_export=1.csv").read_bytes()
    )
    deliver_export(inbox, "household=0_export=1_with_other_records.csv")
    monkeypatch.setattr(Table, "append", count_broadcasts_and_append)
    exports.watch_exports(warehouse, str(inbox))

    summary_df = exports.intake_summary(warehouse).read()
    assert_rows(
        summary_df,
        "household_id distinct_files record_count",
        (0, 3, 3),
        *[(n, 2, 2) for n in range(1, 5)],
    )
    assert warehouse.table(tables.STAGED).read().count() == 11
    assert sum(broadcast_row_counts) == 1
