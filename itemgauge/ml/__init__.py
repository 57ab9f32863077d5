"""Data splitting, model training and evaluation built on ``pyspark.ml``."""
