"""Movie recommendations on Spark, from raw rating logs to ranked lists and evaluation metrics."""
