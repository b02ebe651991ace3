"""Structured Streaming versions of the feed jobs.

Each ``start_*`` function reads a landing folder of Parquet feed files as a stream and
starts a query whose progress lives in ``checkpoint_dir``; stopping and restarting with
the same folder neither loses nor double counts a row.  Aggregates keep their state in
Spark's state store; results are published to tables after each micro-batch through
``foreachBatch`` writers that skip a batch id they have already committed.
"""
