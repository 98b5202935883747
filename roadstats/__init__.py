"""roadstats: road-collision analytics on Apache Spark.

The library answers questions about crash records delivered as six extracts
(units, primary persons, charges, damaged property, licence endorsements and
licence restrictions).  Every analysis is a lazy DataFrame transformation built
from Spark's own functions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans the shuffles; nothing runs until a caller acts on the
result.

Layout:

* ``sources``    -- declared schemas, readers bound by column name, sinks, ingest
* ``functions``  -- reusable Column expressions (placeholder sets, text tests, parsers)
* ``operators``  -- reusable relational building blocks (ranking, latest version
  per key, theta semi join, connected components, profiling, data quality)
* ``plans``      -- the analyses themselves, from DataFrames to a DataFrame
* ``streaming``  -- incremental feeds: de-duplicating ingest, keyed upserts,
  streaming crash summary and daily hit-and-run counts
* ``jobs``       -- one function per registered query, taking (spark, folder)
"""

__version__ = "0.1.0"
