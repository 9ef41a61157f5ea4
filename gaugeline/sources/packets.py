"""Packet tables: reading, replay removal and unpacking into readings.

A packet is one consumed telemetry record: a header (sensor, location, data
type, receive ``time``), its record coordinates (``topic``,
``kafka_partition``, ``kafka_offset``), the consumer wall clock
``ingest_ms`` and an ordered array of ``entries`` (sample ``time``,
``level``, ``values``).  A reading is one entry with its packet's header.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.columns import domain_of

COORDINATES = ["topic", "kafka_partition", "kafka_offset"]
HEADER = ["location", "terminal", "sensor", "sensor_type", "data_type", "monitoring"]
ENTRY_TYPE = "array<struct<time:bigint,level:int,values:array<float>>>"
PACKET_SCHEMA = (
    "sensor_id string, topic string, kafka_partition int, kafka_offset bigint, ingest_ms bigint, "
    "location string, terminal string, sensor string, sensor_type string, data_type string, "
    f"monitoring string, time bigint, entries {ENTRY_TYPE}"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_packets(spark: SparkSession, data_dir: str, topic_prefix: str | None = None) -> DataFrame:
    """Packets, optionally only those whose topic starts with ``topic_prefix`` (pushed to the scan)."""
    df = read_table(spark, data_dir, "packets")
    if topic_prefix:
        df = df.filter(F.col("topic").startswith(topic_prefix))
    return df


def distinct_packets(packets: DataFrame, by_sensor: bool = False) -> DataFrame:
    """One row per record coordinate: replayed deliveries are identical rows and count once.

    With ``by_sensor`` the sensor id joins the key.  Copies share it, so the
    result is the same, and a frame already hash-partitioned by sensor is
    de-duplicated without another shuffle.
    """
    keys = (["sensor_id"] if by_sensor else []) + COORDINATES
    return packets.dropDuplicates(keys)


def unpack(packets: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One reading per entry with the packet's columns; ``pos`` is the 0-based entry position.

    ``rtime`` is the packet's receive time.  Packets without entries give no readings.
    """
    keep = [c for c in (keep if keep is not None else packets.columns) if c not in ("entries", "time")]
    extra = [f for f in packets.schema["entries"].dataType.elementType.fieldNames()
             if f not in ("time", "level", "values")]
    return (packets.select(*keep, F.col("time").alias("rtime"), F.posexplode("entries").alias("pos", "e"))
            .select(*keep, "rtime", "pos", F.col("e.time").alias("time"), F.col("e.level").alias("level"),
                    F.col("e.values").alias("values"), *[F.col(f"e.{f}").alias(f) for f in extra]))


def with_domain(df: DataFrame) -> DataFrame:
    return df.withColumn("domain", domain_of("topic"))
