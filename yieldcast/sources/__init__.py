"""Readers and writers: headed CSV files, Parquet tables and message topics."""

from yieldcast.sources.csv import read_csv, write_csv
from yieldcast.sources.tables import read_table, write_table
from yieldcast.sources.topic import (
    TOPIC_SCHEMA,
    Topic,
    publish_json,
    read_topic,
    read_topic_stream,
)

__all__ = [
    "TOPIC_SCHEMA",
    "Topic",
    "publish_json",
    "read_csv",
    "read_table",
    "read_topic",
    "read_topic_stream",
    "write_csv",
    "write_table",
]
