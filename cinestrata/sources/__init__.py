"""Data sources and sinks: input directories, API responses and the warehouse."""
