"""A retail chain's data lake, warehouse and analytics on Apache Spark."""

__version__ = "0.1.0"
