"""Run the real-time job until it is stopped.

    spark-submit --py-files changemart.zip --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2 \\
        changemart/streaming/realtime.py --kafka HOST:9092 --out /warehouse/shop/stream
    python -m changemart.streaming.realtime --files /data/shop --out /warehouse/shop/stream --catch-up
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from changemart.streaming.jobs import run_fanout, run_topic_fanout
from changemart.streaming.queries import CATCH_UP_TRIGGER, PRODUCTION_TRIGGER


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="servers of the Kafka cluster that holds the topics")
    source.add_argument("--files", help="data folder in which records land")
    parser.add_argument("--out", required=True, help="folder of the written tables and their checkpoints")
    parser.add_argument("--catch-up", action="store_true", help="end once all records so far are written")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("changemart-realtime").getOrCreate()
    run, origin = (run_topic_fanout, args.kafka) if args.kafka else (run_fanout, args.files)
    run(spark, origin, args.out, CATCH_UP_TRIGGER if args.catch_up else PRODUCTION_TRIGGER)


if __name__ == "__main__":
    main()
