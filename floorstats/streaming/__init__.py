"""Structured Streaming jobs that incrementally update stored tables.

Scans can arrive months late and must still be counted, so these jobs use no watermarks. State is
persisted in the stored tables and every micro-batch is idempotent. Combined with stream
checkpoints, this provides exactly-once semantics.
"""
