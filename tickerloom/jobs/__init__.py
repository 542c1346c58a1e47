"""Batch jobs that combine operators with persisted outputs, run records and restart handling."""
