"""Structured Streaming jobs over arriving sale records and sale export lines.

Every job reads a landing folder as a file stream, keeps its progress in a
checkpoint folder and writes through a sink that is exactly-once across
restarts (the file sink's commit log, or idempotent overwrites per batch).
"""
