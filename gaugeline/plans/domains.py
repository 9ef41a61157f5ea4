"""Gas, heat, drain and legacy jobs, and the cross-domain alarm output.

Gas grades by fixed inner alarm bands; heat and drain by the time-of-day rule
in force (drain falls back to upper limits when lower ones are missing).
These jobs are stateless per reading: one de-duplicating exchange, broadcast
as-of joins to configuration and status, and projections.  The legacy job
adds last-good despiking, a sequential per-sensor step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.columns import domain_of, first_value, DEFAULT_UTC_OFFSET_MS
from gaugeline.operators import config as cfg
from gaugeline.operators import grading as gr
from gaugeline.operators import sequential as seq
from gaugeline.operators.series import SLICE, SLICE_MS, partitioned, partitions_for, slice_of
from gaugeline.plans import bridge, water
from gaugeline.plans.outputs import published
from gaugeline.plans.readings import (KEY, graded_by_schedule, latest_n, legacy_packets, legacy_rule, raw_output,
                                      recent_members, scalar_zeroed, scheduled_packets)
from gaugeline.sources.packets import COORDINATES, distinct_packets, read_packets, read_table, unpack

JOB_COLUMNS = ["output", *KEY, "pos", "location", "rtime", "time", "level", "values", "graded"]


def _status(st):
    return F.coalesce(st, F.lit("3"))


def _outputs(r: DataFrame, alarm_statuses: tuple[str, ...]) -> DataFrame:
    """``processed`` rows for normal status, ``alarm`` rows for graded levels above 0 under ``alarm_statuses``."""
    st = _status(F.col("status"))
    proc = r.filter(st == "3").withColumn("output", F.lit("processed"))
    alarm = (r.filter(st.isin(*alarm_statuses) & F.col("graded") & (F.col("level") > 0))
             .withColumn("output", F.lit("alarm")))
    return proc.select(*JOB_COLUMNS).unionByName(alarm.select(*JOB_COLUMNS))


def gas_rows(packets: DataFrame, changes: DataFrame, dedup: bool = True) -> DataFrame:
    """Gas readings graded by the fixed inner bands in force, with the status in force."""
    p = distinct_packets(packets) if dedup else packets
    p = cfg.attach_asof(p, cfg.validity(cfg.gas_events(changes)), "sensor_id", "ingest_ms", cfg.THRESHOLDS)
    p = cfg.attach_status(p, changes, exclude_section="gas_fixation", domains=None)
    r = unpack(p, [*KEY, "ingest_ms", "location", "status", "config_change_id", *cfg.THRESHOLDS])
    graded = F.col("config_change_id").isNotNull()
    t = [F.col(k) for k in cfg.THRESHOLDS]
    return (r.withColumn("graded", graded)
            .withColumn("level", F.when(graded, gr.inner_bands(first_value(), *t)).otherwise(F.col("level"))))


def _job(spark: SparkSession, data_dir: str, domain: str, out_dir: str | None) -> DataFrame:
    """Run a stateless domain job, write its outputs and return the processed and alarm rows."""
    packets = read_packets(spark, data_dir, f"tlm.{domain}")
    out = published(spark, run_stateless(packets, read_table(spark, data_dir, "config_changes"), domain), f"{domain}-job", out_dir)
    return out["processed"].select(*JOB_COLUMNS).unionByName(out["alarms"].select(*JOB_COLUMNS))


def gas_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gas processed readings and alarms (alarms also under commissioning status)."""
    return _job(spark, data_dir, "gas", out_dir)


def scheduled_rows(packets: DataFrame, changes: DataFrame, grader: str,
                   utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Heat or drain readings graded by the time-of-day rule in force, with the status in force."""
    p = scheduled_packets(packets, changes, utc_offset_ms)
    p = cfg.attach_status(p, changes, exclude_section="statics", domains=None)
    return graded_by_schedule(p, grader, [*KEY, "ingest_ms", "location", "status"], utc_offset_ms)


def heat_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Heat processed readings and alarms graded by inner bands of the rule in force."""
    return _job(spark, data_dir, "heat", out_dir)


def drain_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drain processed readings and alarms; upper limits alone when lower limits are missing."""
    return _job(spark, data_dir, "drain", out_dir)


def run_stateless(packets: DataFrame, changes: DataFrame, domain: str) -> dict[str, DataFrame]:
    """Raw, processed, alarm and recent-series outputs of the gas, heat or drain job."""
    packets = packets.filter(domain_of("topic") == domain)
    if domain == "gas":
        r, alarm_statuses = gas_rows(packets, changes), ("3", "2")
    else:
        r, alarm_statuses = scheduled_rows(packets, changes, "inner" if domain == "heat" else "drain"), ("3",)
    rows = _outputs(r, alarm_statuses)
    recent = (r.filter(_status(F.col("status")).isin("3", "2"))
              .select("sensor_id", "time", "values", "ingest_ms", F.lit(domain).alias("domain")))
    return {"raw": raw_output(packets), "processed": rows.filter(F.col("output") == "processed"),
            "alarms": rows.filter(F.col("output") == "alarm"), "recent": latest_n(recent_members(recent))}


# ------------------------------------------------------------------ legacy

def legacy_readings(packets: DataFrame, changes: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Readings with non-empty values of sensors with a legacy document in force, partitioned by sensor and slice."""
    p = partitioned(packets.withColumn(SLICE, slice_of("ingest_ms", slice_ms)), partitions_for(packets), "sensor_id", SLICE)
    p = legacy_packets(p.dropDuplicates(["sensor_id", SLICE, *COORDINATES]), changes, dedup=False)
    return unpack(p, [*KEY, SLICE, "ingest_ms", "burr_min", "burr_max", "zero", "rules", "dynamic"]).filter(
        F.size("values") > 0)


def legacy_despike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy despiking: the first reading of a jump is replaced by the last good reading."""
    r = legacy_readings(read_packets(spark, data_dir), read_table(spark, data_dir, "config_changes"))
    return seq.despike_last_good(r)


LEGACY_COLUMNS = [*KEY, "pos", "time", "level", "values", "graded", "repeated_ref"]


def run_legacy(packets: DataFrame, changes: DataFrame, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> dict[str, DataFrame]:
    """Raw, processed, alarm and recent-series outputs of the legacy job.

    Last-good despiking, scalar zero offset, rule choice and shifted-band grading; alarms are graded levels above 0.
    """
    r = legacy_readings(packets, changes)
    d = seq.despike_last_good(r).join(r.select(*KEY, "pos", "ingest_ms", "zero", "rules", "dynamic"), [*KEY, "pos"])
    z = F.coalesce(F.col("zero"), F.lit(0.0))
    rule = legacy_rule(F.col("rules"), F.col("dynamic"), F.col("out_time"), utc_offset_ms)
    g = d.withColumn("values", scalar_zeroed(F.col("out_values"), F.col("zero"))).withColumn("_rule", rule)
    ts = [gr.shifted(F.col("_rule")[t], z) for t in cfg.THRESHOLDS]
    # From a packet's first reading without a rule on, its readings stay ungraded.
    cutoff = F.min(F.when(F.col("_rule").isNull(), F.col("pos"))).over(Window.partitionBy(*KEY))
    g = (g.withColumn("_cutoff", cutoff).withColumn("graded", F.col("_cutoff").isNull() | (F.col("pos") < F.col("_cutoff")))
         .withColumn("level", F.when(F.col("graded"), gr.outer_bands_inner_first(first_value(), *ts))
                     .otherwise(F.col("out_level"))).withColumnRenamed("out_time", "time"))
    # Three outputs are made of these readings, so they are despiked and written once.
    g = published(packets.sparkSession, {"graded": g.select(*LEGACY_COLUMNS, "ingest_ms")}, "legacy-graded")["graded"]
    recent = g.select("sensor_id", "time", "values", "ingest_ms", domain_of("topic").alias("domain"))
    heard = legacy_packets(packets, changes, dedup=False).select(*packets.columns)
    return {"raw": raw_output(heard), "processed": g.select(*LEGACY_COLUMNS),
            "alarms": g.filter(F.col("graded") & (F.col("level") > 0)).select(*LEGACY_COLUMNS),
            "recent": latest_n(recent_members(recent))}


def legacy_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the legacy job's outputs and return its processed and alarm rows."""
    out = published(spark, run_legacy(read_packets(spark, data_dir), read_table(spark, data_dir, "config_changes")), "legacy-job", out_dir)
    return (out["processed"].select(F.lit("processed").alias("output"), *LEGACY_COLUMNS)
            .unionByName(out["alarms"].select(F.lit("alarm").alias("output"), *LEGACY_COLUMNS)))


# ------------------------------------------------------------------ all alarm outputs

ALARM_OUTPUT_COLUMNS = ["alarm_topic", "domain", "kind", *KEY, "pos", "trigger_pos", "time", "level"]


def alarm_outputs_of(packets: DataFrame, changes: DataFrame, alarm_prefix: str = "alarm.") -> DataFrame:
    """Every domain's alarm output, each addressed to ``<alarm_prefix><domain>``."""
    of_bridge = packets.filter(F.col("topic").startswith("tlm.bridge"))
    graded = bridge.processed(bridge.despike(of_bridge, changes), changes)
    # Only what the output and the order of alarms need is sorted.
    b = bridge.alarm_feed(graded.select(*bridge.ALARM_INPUT), partitions_for(of_bridge))
    parts = [b.select(F.lit("threshold").alias("kind"), *KEY, "pos", F.col("pos").alias("trigger_pos"), "time",
                      "level"),
             water.alarm_feed(packets.filter(F.col("topic").startswith("tlm.water")), changes)
             .select("kind", *KEY, "pos", "trigger_pos", "time", "level")]
    for dom in ("gas", "heat", "drain"):
        a = run_stateless(packets, changes, dom)["alarms"]
        parts.append(a.select(F.lit("threshold").alias("kind"), *KEY, "pos", F.col("pos").alias("trigger_pos"),
                              "time", "level"))
    u = parts[0]
    for x in parts[1:]:
        u = u.unionByName(x)
    return (u.withColumn("domain", domain_of("topic"))
            .withColumn("alarm_topic", F.concat(F.lit(alarm_prefix), F.col("domain")))
            .select(*ALARM_OUTPUT_COLUMNS))


def alarm_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All domain alarm outputs in one place, each routed to its domain's alarm topic."""
    return alarm_outputs_of(read_packets(spark, data_dir), read_table(spark, data_dir, "config_changes"))
