"""Batch jobs: each reads its input tables, composes operators and returns a DataFrame.

All jobs take a SparkSession and a ``source`` (see ``ampcast.sources.tables``). Jobs that write also
take an ``output`` folder, which defaults to a scratch folder under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with DuckDB reference queries for its jobs. The tests
validate the job results against those queries.
"""
