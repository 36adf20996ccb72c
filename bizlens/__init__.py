"""bizlens: product and business analytics as Spark DataFrame jobs.

Layers:

* ``bizlens.functions`` - ``Column -> Column`` helpers (time, rounding, text,
  probability tails) that stay inside Spark's generated code.
* ``bizlens.sources`` - readers and writers (Parquet, delimited text, JDBC,
  HTML tables held in a column, partition-replacing sinks).
* ``bizlens.operators`` - generic ``DataFrame -> DataFrame`` operators:
  cleaning, profiling, aggregation, distributed ranking, statistical tests,
  machine learning.
* ``bizlens.plans`` - the analyses themselves, one function per job, grouped
  by business domain.  Each job takes ``(spark, tables_dir, ...)`` and returns
  a DataFrame.
* ``bizlens.streaming`` - Structured Streaming versions of the feed rollups.
"""

__version__ = "0.1.0"
