"""revlens: review-platform analytics on Spark.

Reports, data landing, quality checks, streaming counters and models over
four datasets of a local-business review platform: businesses, users,
reviews and packed check-in lists.  Everything is expressed with the
DataFrame API so that Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
