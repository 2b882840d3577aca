"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output folder, and returns a writer that only needs a
trigger. No job sets a watermark: polls and corrections arrive days late, and results must not depend
on arrival order or micro-batch boundaries. State therefore grows with the number of distinct keys, so
the jobs keep it on disk in RocksDB unless the session configures another state store.
"""
