"""The named jobs. Each is a function of ``(spark, tables_dir)`` that reads the raw
tables in ``tables_dir``, runs on Spark, writes its outputs under the workspace
(see ``churnlens.sources.workspace``) where the job has any, and returns its
result as a ``DataFrame``."""
