"""Structured Streaming jobs over export files arriving in a landing folder.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (a batch that is replayed after a restart replaces
its own output), so the results hold each input row exactly once across
stops and restarts.
"""
