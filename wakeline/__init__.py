"""Data quality and analytics for vessel position reports, on Apache Spark."""

__version__ = "0.1.0"
