"""credrisk: customer credit-risk analytics on Spark.

The library turns a raw payments transaction feed into per-customer features,
derives proxy high-risk labels by clustering recency, frequency and monetary
value, trains and evaluates class-balanced classifiers, and scores customers
in batch or as a stream.  Every step is a Spark DataFrame transformation, an
MLlib estimator, or a Structured Streaming query.
"""

__all__ = ["schemas", "session"]
