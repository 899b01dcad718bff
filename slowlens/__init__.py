"""Slow-command log analytics for cache fleets, on Spark.

Turns overlapping poll snapshots from many clusters and shards into one
deduplicated log table (batch or Structured Streaming), and serves filterable
dashboard reports over that table.
"""

__version__ = "0.1.0"
