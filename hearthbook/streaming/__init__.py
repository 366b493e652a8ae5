"""Structured Streaming jobs that incrementally update warehouse tables.

Bank records can arrive months late, so no job sets a watermark. State is kept in either Spark's state
store or a warehouse table. Every write is tagged with its batch label, so replaying a batch after a
restart is idempotent.

By default, each job processes the available data and returns, which suits scheduled runs. If
``interval`` is set, it keeps running and returns the active query.
"""
