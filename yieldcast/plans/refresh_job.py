"""Command-line entry of the daily refresh, for spark-submit.

    spark-submit yieldcast/plans/refresh_job.py \\
        --crop-file /data/crops/crop_stats.parquet \\
        --rainfall-file /data/crops/rainfall_monthly.parquet \\
        --root hdfs:///shared/yieldcast/refresh \\
        --readings-kafka broker:9092 --readings-topic field_readings

The crop file is published to a new topic folder under the root. To add it to a
topic that holds earlier runs and rebuild from all of them, name that topic with
``--history-kafka`` and ``--history-topic``, or with ``--history-folder``.

CSV inputs (``*.csv`` paths or folders with ``--csv``) are read with every
column as text. The scoring stream then runs until stopped, or with
``--drain`` only until the readings present at start are scored.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from yieldcast.plans.jobs import RefreshLayout, full_refresh
from yieldcast.sources.csv import plain_headers, read_csv
from yieldcast.sources.tables import read_table
from yieldcast.sources.topic import Topic


def _read(spark: SparkSession, path: str, csv: bool) -> DataFrame:
    return plain_headers(read_csv(spark, path)) if csv or path.endswith(".csv") else read_table(spark, path)


def _topic(servers: str | None, name: str, folder: str | None) -> Topic | None:
    if servers:
        return Topic.kafka(name, servers)
    return Topic.folder(folder) if folder else None


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Publish, rebuild, retrain and restart scoring.")
    ap.add_argument("--crop-file", required=True, help="wide crop file (Parquet, or CSV with --csv)")
    ap.add_argument("--rainfall-file", required=True, help="monthly rainfall file")
    ap.add_argument("--csv", action="store_true", help="read both files as headed CSV")
    ap.add_argument("--root", help="folder for the topic, tables, model and stream outputs")
    ap.add_argument("--history-kafka", help="Kafka bootstrap servers of the history topic to add to")
    ap.add_argument("--history-topic", default="crop_history", help="Kafka topic of history messages")
    ap.add_argument("--history-folder", help="folder topic of history messages to add to, instead of Kafka")
    ap.add_argument("--readings-kafka", help="Kafka bootstrap servers of the readings topic")
    ap.add_argument("--readings-topic", default="field_readings", help="Kafka topic of readings")
    ap.add_argument("--readings-folder", help="folder topic of readings instead of Kafka")
    ap.add_argument("--starting", choices=["latest", "earliest"], help="default: latest, with --drain earliest")
    ap.add_argument("--max-per-trigger", type=int, help="Kafka offsets or topic files in one micro-batch")
    ap.add_argument("--trigger-seconds", type=int, default=5, help="micro-batch interval")
    ap.add_argument("--drain", action="store_true", help="score what is there, then stop")
    ap.add_argument("--no-console", action="store_true", help="skip the console sink")
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName("yieldcast-refresh").getOrCreate()
    readings = _topic(args.readings_kafka, args.readings_topic, args.readings_folder)
    history = _topic(args.history_kafka, args.history_topic, args.history_folder)
    trigger = {"availableNow": True} if args.drain else {"processingTime": f"{args.trigger_seconds} seconds"}
    done = full_refresh(
        spark,
        _read(spark, args.crop_file, args.csv),
        _read(spark, args.rainfall_file, args.csv),
        readings,
        layout=RefreshLayout(args.root) if args.root else None,
        trigger=trigger,
        starting=args.starting or ("earliest" if args.drain else "latest"),
        max_per_trigger=args.max_per_trigger,
        console=not args.no_console,
        history=history,
        append=history is not None,
    )
    metrics = done.metrics.first()
    print(f"held-out rmse={metrics['rmse']} mae={metrics['mae']} r2={metrics['r2']}")
    if done.scoring is not None:
        done.scoring.wait()


if __name__ == "__main__":
    main()
