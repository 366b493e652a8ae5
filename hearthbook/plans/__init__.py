"""Batch jobs that write to a warehouse.

Multi-stage jobs can be interrupted at any point and safely rerun. Each stage persists its output under the
run's label and the next stage reads that output, so a rerun skips completed stages and resumes from there.
"""
