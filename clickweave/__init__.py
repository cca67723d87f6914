"""clickweave: clickstream analytics for web shops, built on Spark.

The package turns a nested web-event export into a flat clickstream and
derives funnels, revenue KPIs, item rankings, transition graphs, Markov
matrices, session clusters, a conversion model, revenue series and
forecasts from it.  Every operator is a function from DataFrames to
DataFrames, so the work stays on the cluster as the data grows.

Layout:

* ``clickweave.functions``  column expressions (parameter lookup, dates,
  state codes, flag parsing).
* ``clickweave.sources``    declared schemas, readers, the table store
  and the delimited-text export.
* ``clickweave.operators``  the analytical operators.
* ``clickweave.plans``      end-to-end jobs that read a folder of tables
  and return a result DataFrame.
* ``clickweave.streaming``  incremental maintenance from a stream of
  export batches.
"""

__version__ = "0.1.0"
