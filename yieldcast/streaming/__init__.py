"""Structured Streaming: scoring field readings into console and Parquet sinks."""
