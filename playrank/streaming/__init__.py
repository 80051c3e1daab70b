"""Micro-batch handlers for the Structured Streaming jobs.

Late-arriving rows are always processed, so no stream has a watermark. Tracking every request in executor state
would therefore cause unbounded state growth. Instead, the streams deduplicate redelivered rows against the log
they already write, scanning only the range that overlaps the batch.
"""
