"""Structured Streaming jobs that incrementally update tables as files arrive.

The jobs never drop late-arriving rows and can be stopped and resumed at any point.
"""
