"""plantwatch: a Spark-native telemetry pipeline for industrial sensor feeds.

Landed CSV feeds are validated into bronze tables with quarantine, conformed
into a component dimension and a long measurement fact, aligned per minute,
scored against per-component baselines and summarised into maintenance
recommendations, all with Spark DataFrames and Structured Streaming.
"""

__version__ = "0.1.0"
