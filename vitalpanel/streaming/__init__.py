"""Structured Streaming jobs that update tables with exactly-once semantics across restarts.

The jobs use no watermarks, so late-arriving records and revisions are never dropped.
"""
