"""Readers and writers for input tables, landed files, their formats, and persisted outputs."""
