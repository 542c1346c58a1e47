"""Structured Streaming jobs that incrementally update output tables.

No job uses a watermark, because corrections can arrive for any date. Micro-batch merges are
idempotent, so the resulting tables are independent of arrival order, batch sizes and restarts.
"""
