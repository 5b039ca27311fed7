"""Structured Streaming ingestion and continuously updated reports.

Every streaming query here is checkpointed.  Sinks written from
``foreachBatch`` are append-only: each attempt at a micro-batch writes a
fresh folder and then records itself in a commit log, readers keep only
committed attempts, and a replayed batch that was already committed writes
nothing, so a restart neither loses nor repeats rows.
"""
