"""Data quality: profiling, validation and integrity checks."""
