"""Clean, link and publish civic open data with Apache Spark."""

__version__ = "0.1.0"
