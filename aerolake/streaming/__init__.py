"""Structured Streaming versions of the ingest, the join and the monitors.

Raw answers land in the lake's landing table; the streaming jobs read it as a
file stream and upsert their tables in ``foreachBatch``.  Every batch handler
is idempotent, so a batch replayed after a restart changes nothing, and the
final tables do not depend on where micro-batches begin and end.
"""
