"""Structured Streaming jobs that incrementally update tables.

Each job is a lightweight object configured with a directory for its tables and checkpoints. `watching(...)`
returns its streaming queries, configured but not started, so that the caller can choose the trigger. `read()`
returns its result. All writes are idempotent, so a job can be stopped at any point and restarted without
data loss or duplicates.
"""
