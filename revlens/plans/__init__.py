"""Query plans: each report is a pure ``DataFrame -> DataFrame`` function,
paired with a ``*_job(spark, source, ...)`` function that loads the tables
it reads from a source location and runs it."""
