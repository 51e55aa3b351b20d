"""Trip-graph analytics and flight-delay prediction on Spark DataFrames."""

__version__ = "0.1.0"
