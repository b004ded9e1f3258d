"""runcast: Spark jobs that turn wide sensor runs, model scores, claims, loans,
shopping baskets and pixel tables into features, models and calibrated
class probabilities.

Sub-packages:

* ``sources``   -- table readers with declared schemas, run-file scans, sinks
* ``functions`` -- column expressions (parsing, cleaning, formatting)
* ``operators`` -- reusable DataFrame -> DataFrame building blocks
* ``plans``     -- the jobs, one function per job taking (spark, root)
* ``streaming`` -- restartable streaming versions of the ingest jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
