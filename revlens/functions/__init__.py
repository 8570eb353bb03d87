"""Column expressions used by the reports.

Every function takes and returns :class:`pyspark.sql.Column` objects, so the
work stays inside the JVM and whole-stage code generation.
"""
