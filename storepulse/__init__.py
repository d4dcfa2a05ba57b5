"""storepulse: retail sales and in-store device analytics on Spark.

The package lands raw sale messages, device exports and a device registry
(bronze), cleans, deduplicates and joins them (silver), and computes store
and region KPIs (gold). Every operator is a DataFrame-to-DataFrame function
built on Spark's DataFrame, SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"
