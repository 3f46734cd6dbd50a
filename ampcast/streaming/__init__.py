"""Structured Streaming jobs.

Readings can arrive days late, out of order or as corrections, and results must not depend on
micro-batch boundaries. Watermarks and per-key state cannot guarantee that, and would send a
high-frequency device's entire buffer to one task. Instead, each micro-batch is written to persisted
tables and only the affected rows are recomputed, using the same operators as the batch jobs. Every
step is idempotent, so Spark's replay after a failure produces exactly-once results.

All jobs take these arguments:

    source: A fleet directory, or the landing directory of the streamed table.
    output: The directory for tables, quarantined records and checkpoints. Reuse it to resume.
    files_per_batch: The maximum number of files per micro-batch. Defaults to all pending files.
    every: A trigger interval such as ``"5 minutes"``, to run until stopped. If omitted, the job
        processes all available input and returns its result table.
"""
