"""Spark runtime utilities for all jobs: configuration, shared storage and concurrent actions."""
