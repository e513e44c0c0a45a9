"""Structured Streaming jobs: activity ingest, running tag scores, document and cell upserts.

Each job keeps its progress (and any state) in a checkpoint folder, writes
through an exactly-once or idempotent sink, and can run continuously
(``processingTime``) or drain what has arrived and stop (``availableNow``).
"""
