"""What operators act on: alarms grouped into incidents, and sensors that cannot raise any."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.columns import domain_of
from gaugeline.operators import config as cfg
from gaugeline.plans.configuration import routes
from gaugeline.plans.domains import alarm_outputs_of
from gaugeline.sources.packets import COORDINATES, distinct_packets, read_packets, read_table

SENSOR = ["domain", "sensor_id"]


def incidents(alarms: DataFrame, gap_ms: int = 600_000, slice_ms: int = 86_400_000) -> DataFrame:
    """Longest runs of a sensor's alarms in which each is at most ``gap_ms`` of sample time after the one before.

    Runs are first found within slices of time, then runs that meet across
    slices are joined, so that a sensor with very many alarms is shared by
    several tasks and only its runs come together.
    """
    def runs(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        """Adds ``run``, which numbers runs in time order."""
        w = Window.partitionBy(*keys).orderBy(start, end)
        begins = F.coalesce(F.col(start) - F.lag(end).over(w) > gap_ms, F.lit(True))
        return rows.withColumn("_begins", begins.cast("long")).withColumn("run", F.sum("_begins").over(w)).drop("_begins")

    one = alarms.groupBy(*SENSOR, "time").agg(F.count(F.lit(1)).alias("alarms"), F.collect_set("kind").alias("kinds"),
                                             F.collect_set("level").alias("levels"))
    one = one.withColumn("slice", F.floor(F.col("time") / slice_ms))
    every = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
    near = runs(one, [*SENSOR, "slice"], "time", "time").groupBy(*SENSOR, "slice", "run").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.sum("alarms").alias("alarms"), every("kinds"), every("levels"))
    return runs(near.drop("run"), SENSOR, "first_time", "last_time").groupBy(*SENSOR, "run").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("alarms").alias("alarms"),
        every("kinds"), every("levels")).drop("run")


def alarm_incidents(spark: SparkSession, data_dir: str, gap_ms: int = 600_000) -> DataFrame:
    """Alarms of all domains as incidents per sensor: start, end, size, kinds and levels."""
    return incidents(alarm_outputs_of(read_packets(spark, data_dir), read_table(spark, data_dir, "config_changes")), gap_ms)


def coverage(packets: DataFrame, changes: DataFrame) -> DataFrame:
    """Packets per sensor that were muted, came without thresholds in force, or could raise a threshold alarm.

    Bridge packets count only where they are graded, which is data type ``PV``.
    """
    domain = F.col("domain")
    p = packets.select("sensor_id", *COORDINATES, "ingest_ms", "data_type", domain_of("topic").alias("domain"))
    p = routes(cfg.attach_status(distinct_packets(p.where((domain != "bridge") | (F.col("data_type") == "PV"))), changes))
    # One join for all kinds of thresholds: nodes are told apart by the kind that their domain uses.
    kind = F.when(domain.isin("bridge", "gas"), domain).otherwise("schedule")
    events = None
    for name, found in (("bridge", cfg.bridge_events(changes)), ("gas", cfg.gas_events(changes)), ("schedule", cfg.schedule_events(changes))):
        found = found.select(F.concat(F.lit(f"{name} "), "node").alias("node"), "change_id", "changed_ms", "is_set")
        events = found if events is None else events.unionByName(found)
    p = cfg.attach_asof(p.withColumn("_node", F.concat(kind, F.lit(" "), "sensor_id")), cfg.validity(events), "_node", "ingest_ms", [])
    state = F.when(~F.col("alarms"), "muted").when(F.col("config_change_id").isNull(), "unconfigured").otherwise("covered")
    p = p.select(*SENSOR, "ingest_ms", state.alias("state"))
    return p.groupBy(*SENSOR).agg(
        F.count(F.lit(1)).alias("packets"), *[F.count(F.when(F.col("state") == s, 1)).alias(s) for s in ("muted", "unconfigured", "covered")],
        F.max(F.when(F.col("state") != "covered", F.col("ingest_ms"))).alias("last_uncovered_ms"))


def alarm_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that send data, with how many of their packets could not raise threshold alarms and why."""
    return coverage(read_packets(spark, data_dir), read_table(spark, data_dir, "config_changes"))
