"""Scoresheet: load, check and analyse large archives of chess games with Apache Spark."""

__version__ = "0.1.0"
