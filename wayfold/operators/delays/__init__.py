"""Features, models and evaluation for predicting arrival delays, built on `pyspark.ml`."""
