"""Structured Streaming jobs: incremental ingestion, stateful de-duplication and windows, routing,
change-feed streams, row sinks and progress tracking.

Every stream has its own checkpoint folder; jobs run with ``availableNow`` (or ``once``) so a run
drains what has landed and stops, and a rerun resumes from the checkpoint.
"""
