"""tessera: tabular analytics and predictive modelling as Spark jobs.

The package expresses loading, shaping, profiling, model training, scoring
and evaluation as DataFrame jobs that run unchanged from a laptop to a
cluster:

* ``sources``   -- readers and writers (CSV, JSON lines, JDBC, Parquet tables)
* ``functions`` -- column expressions (cleaning, dates, keyed hashing)
* ``operators`` -- reusable DataFrame operators (ordering, sampling, features,
  profiling, chart statistics, request decoding, evaluation, boosting,
  the model store)
* ``plans``     -- the named jobs, one function per job taking
  ``(spark, data_dir)`` and returning a DataFrame
* ``streaming`` -- Structured Streaming versions of the scoring jobs
"""

__version__ = "0.1.0"
