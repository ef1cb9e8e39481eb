"""Structured Streaming versions of the marketplace reports.

New order lines, orders or reviews land as files in a folder; the other
tables are fixed lookups joined to each micro-batch (stream-static joins).
Running aggregates live in Spark's checkpointed state store, and every
micro-batch writes the current result table as a new committed version
keyed by its batch id, so a restart resumes from the checkpoint and neither
loses nor double-counts rows. No watermark is used: late rows still count.
"""
