"""Structured Streaming jobs that update a lake as files arrive.

Spark may replay a micro-batch after a restart. Every sink here is idempotent, so resuming from the
checkpoint causes no data loss or duplicates.
"""
