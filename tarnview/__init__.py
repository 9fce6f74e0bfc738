"""Real-time views in a data lake, built on Spark DataFrames, Structured Streaming and plain Parquet."""

__version__ = "0.1.0"
