"""pantry: customer, location, clickstream and order analytics on Spark.

The package is layered:

* ``pantry.functions`` -- Column expressions (text cleaning, geodesy, JSON
  extraction, time arithmetic).  Pure JVM-side expressions, no Python UDFs.
* ``pantry.operators`` -- reusable ``DataFrame -> DataFrame`` building blocks
  (ranking, pivots, nearest-site search, event de-duplication, sketches).
* ``pantry.plans`` -- the reports, each a function of input DataFrames.
* ``pantry.sources`` -- table readers with declared schemas and the shared
  work folder used for written tables and checkpoints.
* ``pantry.streaming`` -- Structured Streaming jobs over the event log.
* ``pantry.jobs`` -- entry points ``f(spark, data_dir) -> DataFrame`` that bind
  the reports to a folder of Parquet tables.
"""

__version__ = "0.1.0"
