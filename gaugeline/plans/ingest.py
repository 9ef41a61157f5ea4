"""Ingest of raw telemetry records into the packet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.messages import DECODED_COLUMNS, PAYLOAD_SCHEMA, ingest
from gaugeline.sources.packets import read_table


def ingest_messages(spark: SparkSession, data_dir: str, packet_table: str | None = None,
                    quarantine_table: str | None = None, payload_schema: str = PAYLOAD_SCHEMA) -> DataFrame:
    """Decoded packets of the raw records; undecodable records go to the quarantine table."""
    return ingest(read_table(spark, data_dir, "raw_messages"), packet_table, quarantine_table,
                  payload_schema).select(*DECODED_COLUMNS)
