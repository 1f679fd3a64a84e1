"""obsmart: an hourly-observation warehouse built on Spark DataFrames.

Observations arrive as JSON responses, are validated and flattened, land as
immutable snapshots, and are modelled into an idempotent hourly fact with
location and calendar dimensions, seasonal z-score anomalies, a daily summary,
data-quality checks and report queries.

Layout:

* ``functions`` -- column expressions (daylight, z-score, calendar, display).
* ``operators`` -- generic DataFrame operators (newest-wins, trailing seasonal
  baselines, melt, keyed upsert, date spine, checks).
* ``sources`` -- table readers with fixed schemas, request planning, fetching
  and the snapshot / partitioned-table sinks.
* ``plans`` -- the warehouse models, checks, reports and pipelines composed
  from the operators.
* ``streaming`` -- Structured Streaming jobs (refresh on arrival, streaming
  response ingest).
* ``jobs`` -- ready-to-run jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
