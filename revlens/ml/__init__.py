"""Models: review sentiment classifier and business recommender
(``pyspark.ml``), with batch scoring and hold-out evaluation."""
