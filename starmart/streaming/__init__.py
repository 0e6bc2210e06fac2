"""Structured Streaming ingestion that keeps keyed tables current.

Landed files are read with ``readStream`` and each micro-batch is merged into
its target with ``foreachBatch``.  The stream's checkpoint records which files
were processed, so a stopped job restarts where it left off.
"""
