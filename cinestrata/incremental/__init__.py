"""Incremental warehouse updates between full refreshes. Every job is idempotent."""
