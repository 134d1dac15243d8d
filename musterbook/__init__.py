"""Yearly workforce census tables, built on Spark from effective-dated personnel extracts."""

__version__ = "0.1.0"
