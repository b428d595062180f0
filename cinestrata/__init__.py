"""Cinestrata: a bronze, silver and gold warehouse of ranked films and series on PySpark."""

__version__ = "0.1.0"
