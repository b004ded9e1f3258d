"""The jobs.  Each public job is a function ``job(spark, root)`` that reads
the tables it needs from ``root`` and returns a DataFrame."""
