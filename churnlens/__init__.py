"""churnlens: churn and activity analytics for a local-business review site, on Spark.

The package turns raw review, reviewer, business, check-in and tip exports into
validated tables, user churn labels and features, business quiet and rating-drop
flags, a gradient-boosted churn model and dashboard summary tables. Every
operator is a ``DataFrame -> DataFrame`` function (or a ``Column`` expression),
so Catalyst plans the work and it scales with the cluster.

Layout:

* ``churnlens.sources``   declared schemas, table readers, writers, workspace folders
* ``churnlens.functions`` column expressions (time parsing, state cleaning, bins ...)
* ``churnlens.operators`` reusable DataFrame operators (features, flags, reports, metrics, model)
* ``churnlens.plans``     the named jobs, each a function of ``(spark, tables_dir)``
* ``churnlens.streaming`` Structured Streaming versions of the ingest and activity jobs
"""

__version__ = "0.3.0"
