"""Structured Streaming jobs that incrementally update stored tables.

By default no job sets a watermark, so late data is not dropped. State store size is bounded by
tenants times hours. State that grows with event volume is kept in tables partitioned by day, and
each micro-batch reads only the partitions it affects.
"""
