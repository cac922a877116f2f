"""Structured Streaming versions of the session jobs.

Every job reads a landing folder of Parquet files as a stream, keeps its
progress and aggregation state in a checkpoint folder, and writes through
`foreachBatch` into a keyed table stored as one folder per micro-batch id.
A batch that is replayed after a failure overwrites its own folder with the
same rows, so the table reads as if every batch ran exactly once; readers
take, per key, the row of the latest batch.
"""
