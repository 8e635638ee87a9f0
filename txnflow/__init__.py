"""txnflow: keyed transaction-stream processing on Spark.

Batch and Structured Streaming jobs over a keyed topic of transaction
records: validation with reasons, re-keying, field edits, timestamp
normalization, lookup enrichment, event-time window statistics with a
per-partition late-data rule, and sinks with size checks.
"""

from txnflow.session import configure, materialize, work_dir

__all__ = ["configure", "materialize", "work_dir"]
