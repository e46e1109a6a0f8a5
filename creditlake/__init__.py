"""creditlake: Spark-native analytics for yes/no credit decision data.

The package turns a raw feed of credit applications into validated fact and
feature tables, repeatable splits and folds, tuned MLlib classifiers, exact
evaluation metrics, business KPIs and dashboard tables.  Every row-level step
is a DataFrame transformation that runs on executors; only fitted model state
and small metric tables ever reach the Spark driver.

Layout:

* ``spec``        column roles, missing-value markers, payoffs, run context
* ``functions``   column expressions (parsing, labels, hashes, buckets)
* ``sources``     readers and writers (declared schemas, fallbacks, sinks)
* ``operators``   DataFrame -> DataFrame operators
* ``plans``       whole jobs over a folder of tables, ``(spark, data_dir)``
* ``streaming``   Structured Streaming ingest and running summaries, merges
"""

__version__ = "0.1.0"
