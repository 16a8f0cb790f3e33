"""churnscope: subscriber-retention analytics on Apache Spark.

Cleans raw account exports, builds features, trains and compares MLlib
classifiers, scores account tables and message streams with one saved
pipeline, and reports who is predicted to leave as counts and rates.
Every job is a DataFrame or Structured Streaming plan run by Spark.
"""

__version__ = "0.1.0"
