"""Bridge job: status and data-type routing, hold-and-repair despiking, zero
offset, shifted-band grading, throttled alarms and the recent series.

Packets are joined to the configuration intervals, de-duplicated and divided
into stretches of each sensor's series across which no spike hold can reach;
every stretch is unpacked and walked in arrival order, so a busy sensor's
readings are shared by several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.columns import first_value, gt, lt
from gaugeline.operators import config as cfg
from gaugeline.operators import grading as gr
from gaugeline.operators import sequential as seq
from gaugeline.operators.series import partitions_for
from gaugeline.plans.configuration import BRIDGE_FIELDS, bridge_readings_asof
from gaugeline.plans.outputs import published
from gaugeline.plans.readings import (KEY, raw_output, recent_members, latest_n, threshold_breach_readings,
                                      zero_by_data_type)
from gaugeline.sources.packets import read_packets, read_table, unpack

BRIDGE_PREFIX = "tlm.bridge"
ARRIVAL = ["ingest_ms", "topic", "kafka_partition", "kafka_offset", "pos"]


def despike(packets: DataFrame, changes: DataFrame, slice_ms: int = seq.STRETCH_MS, **options) -> DataFrame:
    """Hold-and-repair despiking of bridge ``PV`` readings under the configuration in force at ingest."""
    pv = packets.filter(F.col("data_type") == "PV")
    iv = cfg.validity(cfg.bridge_events(changes))
    p = cfg.attach_asof(pv, iv, "sensor_id", "ingest_ms", ["burr_min", "burr_max"])
    p = p.select(*KEY, "ingest_ms", "burr_min", "burr_max", F.col("time"),
                 "entries")
    usable = F.filter("entries", lambda e: F.size(e["values"]) > 0)
    lo, hi = F.col("burr_min"), F.col("burr_max")

    def passes(e):
        v = F.get(e["values"], 0)
        return F.coalesce(F.isnan(lo) | F.isnan(hi) | (gt(v, lo) & lt(v, hi)), F.lit(True))

    held = F.array_max(F.transform(F.filter(usable, lambda e: ~passes(e)), lambda e: e["time"])) + seq.HOLD_MS
    last = F.element_at(F.when(F.size(usable) > 0, usable), -1)
    p = seq.in_stretches(p, ARRIVAL[:-1], held, F.when(passes(last), last["time"]), cut_after=True, slice_ms=slice_ms, copies=True,
                         partitions=partitions_for(pv))
    # Packets are sorted, and unpacking keeps their order.
    r = (unpack(p, [*KEY, "ingest_ms", "burr_min", "burr_max"]).filter(F.size("values") > 0)
         .withColumn("v", first_value()).withColumn("channels", seq.further_channels()))
    return seq.walked_holds(r.select(*seq.HOLD_INPUT), **options)


DESPIKE_COLUMNS = [*KEY, "pos", "time", "value", "repaired", "emit_topic", "emit_partition", "emit_offset",
                   "emit_rtime"]


def bridge_despike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge PV readings after hold-and-repair despiking, with the packet that released each."""
    d = despike(read_packets(spark, data_dir, BRIDGE_PREFIX), read_table(spark, data_dir, "config_changes"))
    return d.select(*DESPIKE_COLUMNS)


def processed(despiked: DataFrame, changes: DataFrame) -> DataFrame:
    """Despiked readings whose emitting packet routes processed output, zeroed and graded."""
    return zero_and_grade(despiked, changes).filter(F.col("status").isNull() | (F.col("status") == "3"))


def zero_and_grade(despiked: DataFrame, changes: DataFrame) -> DataFrame:
    """Despiked readings with ``status``, zeroed ``value``, ``graded`` and ``level``.

    Status and configuration are those in force at the emitting packet's
    ingest time.  Unconfigured readings keep their arrival level and are not graded.
    """
    return graded_by_emitter(cfg.attach_status(despiked, changes, at="emit_ingest_ms"), changes)


def graded_by_emitter(despiked: DataFrame, changes: DataFrame) -> DataFrame:
    """Despiked readings zeroed and graded under the configuration in force for their emitting packet."""
    iv = cfg.validity(cfg.bridge_events(changes))
    d = cfg.attach_asof(despiked, iv, "sensor_id", "emit_ingest_ms", BRIDGE_FIELDS)
    graded = F.col("config_change_id").isNotNull()
    value = gr.zeroed_value(F.col("value"), F.col("zero"))
    return (d.withColumn("graded", graded)
            .withColumn("value", F.when(graded, value).otherwise(F.col("value")))
            .withColumn("level", F.when(graded, gr.shifted_bands(F.col("value"), F.col("zero")))
                        .otherwise(F.col("level"))))


PROCESSED_COLUMNS = [*KEY, "pos", "time", "value", "graded", "level", "emit_topic", "emit_partition", "emit_offset"]


def bridge_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge processed output: PV readings despiked, zero-corrected and graded."""
    changes = read_table(spark, data_dir, "config_changes")
    return processed(despike(read_packets(spark, data_dir, BRIDGE_PREFIX), changes), changes).select(
        *PROCESSED_COLUMNS)


BREACH_COLUMNS = [*KEY, "pos", "rtime", "time", "value", "level"]


def throttled(packets: DataFrame, changes: DataFrame) -> DataFrame:
    """Threshold breaches throttled per sensor in arrival order."""
    b = threshold_breach_readings(packets, changes).select(*BREACH_COLUMNS, "ingest_ms")
    return seq.throttle_alarms(b, ARRIVAL, partitions=partitions_for(packets)).select(*BREACH_COLUMNS)


def throttled_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge threshold alarms with each sensor's further alarms suppressed for ten seconds."""
    return throttled(read_packets(spark, data_dir, BRIDGE_PREFIX), read_table(spark, data_dir, "config_changes"))


EMISSION = ["emit_ingest_ms", "emit_topic", "emit_partition", "emit_offset", "pos", "kafka_offset"]
ALARM_INPUT = [*KEY, "pos", "time", "graded", "level", "emit_ingest_ms", "emit_topic", "emit_partition", "emit_offset", "emit_rtime"]


def raised(processed_rows: DataFrame) -> DataFrame:
    """Graded processed readings above level 0, received with their emitting packets."""
    return processed_rows.filter(F.col("graded") & (F.col("level") > 0)).withColumn("rtime", F.col("emit_rtime"))


def alarm_feed(processed_rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Graded processed readings above level 0, throttled in order of their emitting packets."""
    return seq.throttle_alarms(raised(processed_rows), EMISSION, slice_ms=None, partitions=partitions)


MARKED_COLUMNS = [*KEY, "pos", "rtime", "time", "value", "graded", "level", "alarm"]


def marked_alarms(packets: DataFrame, changes: DataFrame, slice_ms: int = seq.STRETCH_MS) -> DataFrame:
    """All despiked and graded readings whatever the device status; ``alarm`` marks those that throttling lets through."""
    g = graded_by_emitter(despike(packets, changes, slice_ms), changes).select(
        *KEY, "pos", "ingest_ms", F.col("emit_rtime").alias("rtime"), "time", "value", "graded", "level",
        (F.col("graded") & (F.col("level") > 0)).alias("alarm"))
    # Throttling divides the series anew, which reads them several times.
    g = published(packets.sparkSession, {"graded": g}, "marked-alarms")["graded"]
    return seq.throttle_alarms(g, ARRIVAL, mark="alarm", slice_ms=slice_ms, partitions=partitions_for(g)).select(*MARKED_COLUMNS)


def bridge_hot_sensor_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge readings of traffic in which one sensor dominates, despiked, graded and throttled by several tasks."""
    return marked_alarms(read_table(spark, data_dir, "skewed_packets"), read_table(spark, data_dir, "config_changes"))


def _routed(status):
    return status.isNull() | status.isin("3", "2")


def other_types(packets: DataFrame, changes: DataFrame, dedup: bool = True) -> DataFrame:
    """Processed readings of packets other than ``PV``: zeroed by their data type, never despiked or graded."""
    p = cfg.attach_status(packets.filter(F.col("data_type") != "PV"), changes)
    p = p.filter(F.col("status").isNull() | (F.col("status") == "3"))
    r = bridge_readings_asof(p, changes, [*KEY, "data_type"], dedup)
    values = zero_by_data_type(F.col("values"), F.col("zero"), F.col("data_type"), F.col("pos"))
    return r.withColumn("values", values).select(
        *KEY, "pos", "rtime", "time", first_value().alias("value"), "values", F.lit(False).alias("graded"), "level",
        F.col("topic").alias("emit_topic"), F.col("kafka_partition").alias("emit_partition"),
        F.col("kafka_offset").alias("emit_offset"))


JOB_COLUMNS = [*KEY, "pos", "time", "value", "values", "graded", "level", "emit_topic", "emit_partition", "emit_offset"]
GRADED_COLUMNS = [*JOB_COLUMNS, "emit_rtime", "emit_ingest_ms", "status"]


def run(packets: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """All bridge outputs: raw, processed, alarms and the recent series.

    Packets of muted sensors go to the raw output only and never enter a spike hold.
    """
    packets = packets.filter(F.col("topic").startswith(BRIDGE_PREFIX))
    heard = cfg.attach_status(packets, changes).filter(_routed(F.col("status"))).select(*packets.columns)
    graded = zero_and_grade(despike(heard, changes), changes).withColumn("values", seq.all_channels())
    # Three outputs are made of these readings, so they are despiked and written once.
    graded = published(packets.sparkSession, {"graded": graded.select(*GRADED_COLUMNS)}, "bridge-graded")["graded"]
    proc = graded.filter(F.col("status").isNull() | (F.col("status") == "3"))
    # Despiked PV readings reach the recent series under normal and commissioning status.
    recent_rows = (graded.filter(_routed(F.col("status")))
                   .select("sensor_id", "time", "values", F.col("emit_ingest_ms").alias("ingest_ms"),
                           F.lit("bridge").alias("domain")))
    return {"raw": raw_output(packets),
            "processed": proc.select(*JOB_COLUMNS).unionByName(other_types(packets, changes).select(*JOB_COLUMNS)),
            "alarms": alarm_feed(proc).select(*JOB_COLUMNS), "recent": latest_n(recent_members(recent_rows))}


def bridge_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the bridge job's outputs and return processed and alarm rows as one table."""
    out = published(spark, run(read_packets(spark, data_dir, BRIDGE_PREFIX), read_table(spark, data_dir, "config_changes")),
                    "bridge-job", out_dir)
    return (out["processed"].select(F.lit("processed").alias("output"), *JOB_COLUMNS)
            .unionByName(out["alarms"].select(F.lit("alarm").alias("output"), *JOB_COLUMNS)))
