"""indicata: Spark-native jobs that turn health reports, market price payloads
and report-style economic tables into aligned weekly and monthly indicator
series, quality checks and an outcome model.

Layers:

* ``functions``  -- Column expressions (calendar, codes, CSV fields, payload fields).
* ``operators``  -- DataFrame -> DataFrame building blocks (cleaning, reshaping,
  aggregation, joins, calendar padding, version resolution).
* ``sources`` / ``sinks`` -- readers and writers for the raw inputs and results.
* ``plans``      -- the jobs themselves: each takes a SparkSession and a folder of
  input tables and returns a DataFrame.
* ``streaming``  -- Structured Streaming variants of the landing and weekly jobs.
* ``models``     -- the gradient-boosted outcome model.
"""

__version__ = "0.1.0"
