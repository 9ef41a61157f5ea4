"""Cleaned readings of all domains together: the processed output, the series
that dashboards read and the hourly rollup for long-range charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.columns import domain_of, first_value
from gaugeline.operators import config as cfg
from gaugeline.operators import sequential as seq
from gaugeline.plans import bridge, water
from gaugeline.plans.domains import run_stateless
from gaugeline.plans.outputs import published
from gaugeline.plans.readings import KEY, latest_n, recent_members
from gaugeline.sources.packets import distinct_packets, read_packets, read_table, unpack

PROCESSED_COLUMNS = ["out_topic", *KEY, "pos", "rtime", "time", "level", "values"]
HOUR_MS = 3_600_000


def _all(parts: list[DataFrame]) -> DataFrame:
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def _water_emitted(packets: DataFrame, changes: DataFrame) -> DataFrame:
    """Water readings after the three-point test, graded, with their packet's ``status``."""
    steps = water.graded_steps(water.three_point(water.water_readings(packets.where(F.col("topic").startswith(water.WATER_PREFIX)), changes)))
    return steps.where("case is not null").select(*KEY, "pos", "ingest_ms", "rtime", "status", F.col("out_time").alias("time"),
                                                  F.col("out_level").alias("level"), F.col("out_values").alias("values"))


def processed(packets: DataFrame, changes: DataFrame, suffix: str = "-PRO") -> DataFrame:
    """Every domain's cleaned and graded readings, addressed to ``<topic><suffix>`` of the packet that publishes them.

    A bridge reading released from a spike hold is published by the packet that
    ended the hold, any other by its own.  Only sensors in normal status are published.
    """
    of_bridge = packets.where(F.col("topic").startswith(bridge.BRIDGE_PREFIX))
    despiked = bridge.processed(bridge.despike(of_bridge, changes), changes)
    parts = [despiked.withColumn("values", seq.all_channels()).withColumn("rtime", F.col("emit_rtime")),
             bridge.other_types(of_bridge, changes),
             _water_emitted(packets, changes).where("status is null or status = '3'").withColumn("emit_topic", F.col("topic")),
             *[run_stateless(packets.where(F.col("topic").startswith(f"tlm.{domain}")), changes, domain)["processed"]
               .withColumn("emit_topic", F.col("topic")) for domain in ("gas", "heat", "drain")]]
    return _all([p.withColumn("out_topic", F.concat("emit_topic", F.lit(suffix))).select(*PROCESSED_COLUMNS) for p in parts])


def processed_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned readings of all domains, addressed to their outputs, and return them."""
    rows = processed(read_packets(spark, data_dir), read_table(spark, data_dir, "config_changes"))
    return published(spark, {"processed": rows}, "processed-outputs", out_dir)["processed"]


def processed_series(packets: DataFrame, changes: DataFrame, n: int = 1000) -> DataFrame:
    """Each sensor's newest ``n`` series members of cleaned values, for sensors in normal or commissioning status."""
    of_bridge = packets.where(F.col("topic").startswith(bridge.BRIDGE_PREFIX))
    graded = bridge.zero_and_grade(bridge.despike(of_bridge, changes), changes).select(
        "sensor_id", "topic", F.col("emit_ingest_ms").alias("ingest_ms"), "time", F.array("value").alias("values"), "status")
    as_sent = distinct_packets(packets.where(domain_of("topic").isin("gas", "heat", "drain")))
    as_sent = unpack(cfg.attach_status(as_sent, changes), ["sensor_id", "topic", "ingest_ms", "status"])
    columns = ["sensor_id", "topic", "ingest_ms", "time", "values", "status"]
    rows = _all([r.select(*columns) for r in (graded, _water_emitted(packets, changes), as_sent)])
    heard = rows.where("status is null or status in ('3', '2')").withColumn("domain", domain_of("topic"))
    return latest_n(recent_members(heard), n)


def processed_recent_series(spark: SparkSession, data_dir: str, n: int = 1000, out_dir: str | None = None) -> DataFrame:
    """Write the serving table of each sensor's newest cleaned values and return it."""
    rows = processed_series(read_packets(spark, data_dir), read_table(spark, data_dir, "config_changes"), n)
    return published(spark, {"recent": rows}, "processed-series", out_dir)["recent"]


def hourly(readings: DataFrame) -> DataFrame:
    """Counts and value statistics of each sensor and hour of sample time; NaN and missing values count as readings only."""
    v = first_value()
    valid = F.when(v.isNotNull() & ~F.isnan(v), v)
    hour = F.col("time") - F.pmod(F.col("time"), F.lit(HOUR_MS))
    return (readings.select("sensor_id", hour.alias("hour_start"), valid.alias("v"), "level").groupBy("sensor_id", "hour_start")
            .agg(F.count(F.lit(1)).alias("readings"), F.count("v").alias("valid"), F.min("v").alias("min_value"), F.max("v").alias("max_value"),
                 F.avg("v").alias("mean_value"), F.count(F.when(F.col("level") > 0, 1)).alias("raised")))


def processed_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly statistics of each sensor's cleaned readings."""
    return hourly(processed(read_packets(spark, data_dir), read_table(spark, data_dir, "config_changes")))
