"""Incremental Structured Streaming jobs. Each run processes the available input and then stops.

Readings can arrive days late or with timestamps years in the future, and none may be dropped, so
no watermark could safely evict state. To avoid an unbounded state store, each job keeps its state
in lake tables and reads only the partitions affected by a micro-batch.
"""
