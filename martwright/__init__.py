"""Martwright: a retail order data warehouse built on PySpark.

It ingests CSV files from a landing area, builds and incrementally updates a star schema, runs data
quality tests, and reports on job cost and health.
"""

__version__ = "0.1.0"
