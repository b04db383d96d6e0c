"""Structured Streaming jobs: topic ingest, archiving, lateness routing, de-duplication,
windowed volumes and incremental silver upserts. Every job is restartable from its
checkpoint; sinks written from ``foreachBatch`` are keyed by batch id so that a replayed
micro-batch replaces, never repeats, its output.
"""
