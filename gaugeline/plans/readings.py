"""Reading-level reports: unpacking, replay removal, encoding, zero offsets,
threshold grading, range rejects, clock filters, the recent series and
delivery statistics.  All of them are stateless per packet or per reading,
so they run as narrow projections after one de-duplicating shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.columns import (domain_of, first_value, floor_div, gt, java_float_text, local_day, lt,
                                         DEFAULT_UTC_OFFSET_MS)
from gaugeline.operators import config as cfg
from gaugeline.operators import grading as gr
from gaugeline.plans.configuration import bridge_readings_asof
from gaugeline.sources.packets import COORDINATES, HEADER, distinct_packets, read_packets, read_table, unpack

RAW_COLUMNS = ["out_topic", "sensor_id", *COORDINATES, "pos", *HEADER, "rtime", "time", "level", "values"]
KEY = ["sensor_id", *COORDINATES]

# Clock rules of the recent series: bridge and water drop readings more than
# ten minutes from the consumer clock, heat and drain drop readings stamped
# after it, gas keeps everything.
SKEW_TOLERANCE_MS = 600_000


def raw_output(packets: DataFrame, suffix: str = "-DR") -> DataFrame:
    """Every reading of every distinct packet, unchanged, addressed to ``<topic><suffix>``."""
    r = unpack(distinct_packets(packets), ["sensor_id", *COORDINATES, *HEADER])
    return r.withColumn("out_topic", F.concat("topic", F.lit(suffix))).select(*RAW_COLUMNS)


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw output: every reading of every distinct packet, regardless of status or configuration."""
    return raw_output(read_packets(spark, data_dir))


def dedup_summary(packets: DataFrame) -> DataFrame:
    """One row per record coordinate with the number of copies delivered."""
    return packets.groupBy(*COORDINATES).agg(
        F.any_value("sensor_id").alias("sensor_id"), F.any_value("ingest_ms").alias("ingest_ms"),
        F.any_value("time").alias("time"), F.any_value(F.size("entries")).alias("n_entries"),
        F.count(F.lit(1)).alias("copies"))


def dedup_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay removal report: one row per record with its copy count."""
    return dedup_summary(read_packets(spark, data_dir).select(*COORDINATES, "sensor_id", "ingest_ms", "time",
                                                              "entries"))


def encode(readings: DataFrame) -> DataFrame:
    """Readings as keyed messages: JSON value with the reading's header and entry; NaN written as null."""
    clean = F.transform("values", lambda x: F.when(~F.isnan(x), x))
    body = F.struct(F.col("location"), F.col("terminal"), F.col("sensor"), F.col("sensor_type").alias("sensorType"),
                    F.col("data_type").alias("dataType"), F.col("monitoring"), F.col("rtime"), F.col("time"),
                    F.col("level"), clean.alias("values"))
    return readings.select(*COORDINATES, "pos", F.concat("topic", F.lit("-DR")).alias("out_topic"),
                           F.col("sensor_id").alias("msg_key"), F.to_json(body).cast("binary").alias("value"))


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings encoded as keyed JSON messages for the raw output."""
    return encode(raw_output(read_packets(spark, data_dir)))


# ------------------------------------------------------------------ zero offsets

def zero_by_data_type(values: Column, zero: Column, data_type: Column, pos: Column) -> Column:
    """``PV``: shift ``values[0]``; ``S10M``: shift elements 0 to 2 of the packet's first entry only."""
    z = zero.cast("float")
    pv = F.transform(values, lambda x, i: F.when(i == 0, (x - z).cast("float")).otherwise(x))
    s10m = F.transform(values, lambda x, i: F.when(i < 3, (x - z).cast("float")).otherwise(x))
    return (F.when(zero.isNull(), values)
            .when(data_type == "PV", pv)
            .when((data_type == "S10M") & (pos == 0), s10m)
            .otherwise(values))


def bridge_zeroed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge readings with the calibration zero offset in force subtracted, by data type."""
    r = bridge_readings_asof(read_packets(spark, data_dir, "tlm.bridge"), read_table(spark, data_dir, "config_changes"),
                             [*KEY, "data_type"])
    return r.select(*KEY, "pos", "data_type", "zero",
                    zero_by_data_type(F.col("values"), F.col("zero"), F.col("data_type"), F.col("pos"))
                    .alias("values"))


def breaches(readings: DataFrame) -> DataFrame:
    """Bridge ``PV`` readings with configuration graded by shifted bands; adds ``value`` and ``level``."""
    value = gr.zeroed_value(first_value(), F.col("zero"))
    return (readings.filter(F.col("config_change_id").isNotNull())
            .withColumn("value", value)
            .withColumn("level", gr.shifted_bands(F.col("value"), F.col("zero"))))


def threshold_breach_readings(packets: DataFrame, changes: DataFrame, dedup: bool = True) -> DataFrame:
    """Bridge PV readings above level 0 under the configuration in force at ingest."""
    pv = packets.filter(F.col("data_type") == "PV")
    r = bridge_readings_asof(pv, changes, [*KEY, "ingest_ms", "location"], dedup)
    return breaches(r).filter(F.col("level") > 0)


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge readings whose zero-corrected value breaches the calibrated alarm bands."""
    b = threshold_breach_readings(read_packets(spark, data_dir, "tlm.bridge"),
                                  read_table(spark, data_dir, "config_changes"))
    return b.select(*KEY, "pos", "location", "rtime", "time", "value", "level")


# ------------------------------------------------------------------ legacy documents

LEGACY_FIELDS = ["dynamic", "burr_min", "burr_max", "zero", "rules"]


def legacy_packets(packets: DataFrame, changes: DataFrame, node_prefix: str = "legacy-",
                   dedup: bool = True) -> DataFrame:
    """Distinct packets of sensors with a legacy document in force at ``ingest_ms`` (node ``legacy-<id>``).

    With ``dedup`` off the packets must be distinct already; they then stay in their partitions.
    """
    iv = cfg.validity(cfg.legacy_events(changes))
    p = (distinct_packets(packets) if dedup else packets).withColumn("_node", F.concat(F.lit(node_prefix), F.col("sensor_id")))
    p = cfg.attach_asof(p, iv, "_node", "ingest_ms", LEGACY_FIELDS, prefix="", change_id_as="legacy_change_id")
    return p.filter(F.col("legacy_change_id").isNotNull()).drop("_node")


def scalar_zeroed(values: Column, zero: Column) -> Column:
    """Subtract the zero offset only from single-channel values."""
    return F.when((F.size(values) == 1) & zero.isNotNull(),
                  F.array((F.get(values, 0).cast("float") - zero.cast("float")).cast("float"))).otherwise(values)


def legacy_zeroed_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of legacy-configured sensors with the zero offset taken from single-channel values."""
    p = legacy_packets(read_packets(spark, data_dir), read_table(spark, data_dir, "config_changes"))
    r = unpack(p, [*KEY, "zero"])
    return r.select(*KEY, "pos", scalar_zeroed(F.col("values"), F.col("zero")).alias("values"))


def legacy_rule(rules: Column, dynamic: Column, time: Column, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> Column:
    """No rule if the list is empty or its first upper-1 threshold is null; the first if dynamic; else by time of day."""
    first = F.get(rules, 0)
    return (F.when(first.isNull() | first["u1"].isNull(), F.lit(None))
            .when(F.coalesce(dynamic, F.lit(False)), first)
            .otherwise(gr.rule_for_time(rules, time, utc_offset_ms)))


def legacy_graded(p: DataFrame, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Legacy packets unpacked and graded: rule choice, then shifted bands tested from level 3 to 1."""
    missing = F.transform("entries", lambda e: legacy_rule(F.col("rules"), F.col("dynamic"), e["time"],
                                                           utc_offset_ms).isNull())
    p = p.withColumn("rule_cutoff", gr.packet_rule_cutoff(missing))
    r = unpack(p, [*KEY, "ingest_ms", "zero", "rules", "dynamic", "rule_cutoff", "burr_min", "burr_max",
                   "legacy_change_id", *HEADER])
    rule = legacy_rule(F.col("rules"), F.col("dynamic"), F.col("time"), utc_offset_ms)
    z = F.coalesce(F.col("zero"), F.lit(0.0))
    v = first_value()
    value = F.when(F.size("values") == 1, gr.zeroed_value(v, z)).otherwise(v)
    graded = F.col("rule_cutoff").isNull() | (F.col("pos") < F.col("rule_cutoff"))
    r = r.withColumn("_rule", rule).withColumn("graded", graded)
    ts = [gr.shifted(F.col("_rule")[t], z) for t in cfg.THRESHOLDS]
    level = gr.outer_bands_inner_first(value, *ts)
    return r.withColumn("level", F.when(F.col("graded"), level).otherwise(F.col("level"))).drop("_rule")


def legacy_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades of legacy-configured sensors' readings under the dynamic or time-of-day rule."""
    p = legacy_packets(read_packets(spark, data_dir), read_table(spark, data_dir, "config_changes"))
    return legacy_graded(p).select(*KEY, "pos", "time", "graded", "level")


# ------------------------------------------------------------------ schedules (water, heat, drain)

def scheduled_packets(packets: DataFrame, changes: DataFrame,
                      utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Distinct packets with the rule list in force at ``ingest_ms`` and the packet's rule cutoff."""
    iv = cfg.validity(cfg.schedule_events(changes))
    p = cfg.attach_asof(distinct_packets(packets), iv, "sensor_id", "ingest_ms", ["rules"],
                        change_id_as="rules_change_id")
    return gr.with_schedule_rule(p, "rules", utc_offset_ms)


def graded_by_schedule(packets: DataFrame, grader: str, keep: list[str],
                       utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Readings graded by the time-of-day rule; ``grader`` is ``outer``, ``inner`` or ``drain``.

    From a packet's first reading without a rule on, readings are ungraded and keep their level.
    """
    r = unpack(packets, keep + ["rule_cutoff", "rules"])
    rule = gr.rule_for_time(F.col("rules"), F.col("time"), utc_offset_ms)
    graded = F.col("rule_cutoff").isNull() | (F.col("pos") < F.col("rule_cutoff"))
    v = first_value()
    t = {k: F.col("_rule")[k] for k in cfg.THRESHOLDS}
    if grader == "outer":
        level = gr.outer_bands(v, t["u1"], t["d1"], t["u2"], t["d2"], t["u3"], t["d3"])
    elif grader == "inner":
        level = gr.inner_bands(v, t["u1"], t["d1"], t["u2"], t["d2"], t["u3"], t["d3"])
    else:
        any_lower_missing = t["d1"].isNull() | t["d2"].isNull() | t["d3"].isNull()
        level = F.when(any_lower_missing, gr.upper_only(v, t["u1"], t["u2"], t["u3"])).otherwise(
            gr.inner_bands(v, t["u1"], t["d1"], t["u2"], t["d2"], t["u3"], t["d3"]))
    return (r.withColumn("_rule", rule).withColumn("graded", graded)
            .withColumn("level", F.when(F.col("graded"), level).otherwise(F.col("level")))
            .drop("_rule", "rules", "rule_cutoff"))


def water_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water readings graded by the outer bands of the time-of-day rule in force."""
    p = scheduled_packets(read_packets(spark, data_dir, "tlm.water"), read_table(spark, data_dir, "config_changes"))
    return graded_by_schedule(p, "outer", KEY).select(*KEY, "pos", "time", "graded", "level")


# ------------------------------------------------------------------ water range rejects

WATER_FIELDS = ["burr_min", "burr_max", "range_min", "range_max"]


def water_packets(packets: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct water packets with the spike limits and instrument range in force at ``ingest_ms``."""
    iv = cfg.validity(cfg.water_events(changes))
    return cfg.attach_asof(distinct_packets(packets), iv, "sensor_id", "ingest_ms", WATER_FIELDS,
                           change_id_as="water_change_id")


def out_of_range(v: Column) -> Column:
    """Outside the instrument range; needs both range and both spike limits.  NaN never is."""
    limits = (F.col("burr_min").isNotNull() & F.col("burr_max").isNotNull()
              & F.col("range_min").isNotNull() & F.col("range_max").isNotNull())
    return limits & (gt(v, F.col("range_max")) | lt(v, F.col("range_min")))


def range_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water readings outside their instrument range: removed from the stream, raised at level 9."""
    p = water_packets(read_packets(spark, data_dir, "tlm.water"), read_table(spark, data_dir, "config_changes"))
    r = unpack(p, [*KEY, *WATER_FIELDS]).withColumn("v", first_value())
    return r.filter(out_of_range(F.col("v"))).select(
        *KEY, "pos", "rtime", "time", "v", "range_min", "range_max", F.lit(9).alias("level"))


# ------------------------------------------------------------------ clock filters and the recent series

def clock_reason(domain: Column, time: Column, now: Column, tolerance_ms: int = SKEW_TOLERANCE_MS) -> Column:
    """Why a reading is kept out of the recent series, or null when it is kept."""
    return (F.when(domain.isin("bridge", "water") & (F.abs(time - now) > tolerance_ms), F.lit("skew"))
            .when(domain.isin("heat", "drain") & (time > now), F.lit("future")))


def clock_skew_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings dropped from the recent series because their sample time is too far from the consumer clock."""
    r = unpack(distinct_packets(read_packets(spark, data_dir)), [*KEY, "ingest_ms"]).withColumn(
        "domain", domain_of("topic"))
    return (r.withColumn("reason", clock_reason(F.col("domain"), F.col("time"), F.col("ingest_ms")))
            .filter(F.col("reason").isNotNull())
            .select(*KEY, "pos", "domain", "time", "ingest_ms", "reason"))


def member_text(domain: Column, time: Column, values: Column) -> Column:
    """Recent-series member: ``time_v0`` for bridge and water, ``time_v0_v1...`` for the others."""
    first_only = F.concat_ws("_", time.cast("string"), java_float_text(F.get(values, 0)))
    every = F.concat_ws("_", time.cast("string"), F.array_join(F.transform(values, java_float_text), "_"))
    return F.when(domain.isin("bridge", "water"), first_only).otherwise(every)


def recent_members(readings: DataFrame) -> DataFrame:
    """Readings with non-empty values that pass the domain's clock filter, as distinct members."""
    return (readings.filter(F.size("values") > 0)
            .filter(clock_reason(F.col("domain"), F.col("time"), F.col("ingest_ms")).isNull())
            .select("sensor_id", "time", member_text(F.col("domain"), F.col("time"), F.col("values")).alias("member"))
            .dropDuplicates(["sensor_id", "member"]))


def latest_n(members: DataFrame, n: int = 1000) -> DataFrame:
    """Newest ``n`` members per sensor by time, ties by member text descending; rank 1 is the newest.

    Spark plans this as a window group limit, which keeps only ``n`` rows per
    sensor in each map task before the shuffle, so a hot sensor ships at most
    ``n`` rows per task.
    """
    w = Window.partitionBy("sensor_id").orderBy(F.col("time").desc(), F.col("member").desc())
    return (members.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("sensor_id", "member", "rank", "time"))


def latest_readings_of(packets: DataFrame, n: int = 1000) -> DataFrame:
    r = unpack(distinct_packets(packets), ["sensor_id", "topic", "kafka_partition", "kafka_offset", "ingest_ms"])
    return latest_n(recent_members(r.withColumn("domain", domain_of("topic"))), n)


def latest_readings(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Per sensor, the newest ``n`` distinct recent-series members after the clock filter."""
    return latest_readings_of(read_packets(spark, data_dir), n)


def series_of(latest: DataFrame) -> DataFrame:
    """Each sensor's series as one list, oldest first (reverse rank order); at most ``n`` pairs."""
    s = latest.groupBy("sensor_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), F.col("time"), F.col("member"))), asc=False)
        .alias("s"))
    return s.select("sensor_id", F.transform("s", lambda x: F.struct(x["time"].alias("time"),
                                                                     x["member"].alias("member"))).alias("series"),
                    F.size("s").alias("size"))


def recent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's recent series as one ordered list, as a dashboard reads it."""
    return series_of(latest_readings(spark, data_dir, 1000))


# ------------------------------------------------------------------ delivery statistics

def latency_by_window(packets: DataFrame, window_ms: int = 10_000, accuracy: int = 10_000) -> DataFrame:
    """Latency (``ingest_ms - time``) distribution per domain and consumption-time window."""
    lat = (F.col("ingest_ms") - F.col("time"))
    p = packets.select(domain_of("topic").alias("domain"),
                       (F.col("ingest_ms") - F.pmod("ingest_ms", F.lit(window_ms))).alias("window_start"),
                       lat.alias("latency"))
    pct = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return (p.groupBy("domain", "window_start")
            .agg(F.count(F.lit(1)).alias("packets"), F.min("latency").alias("min_ms"),
                 F.max("latency").alias("max_ms"), F.avg("latency").alias("mean_ms"),
                 F.stddev_samp("latency").alias("stddev_ms"), pct.alias("p"))
            .select("domain", "window_start", "packets", "min_ms", "max_ms", "mean_ms", "stddev_ms",
                    F.col("p")[0].cast("double").alias("p50_ms"), F.col("p")[1].cast("double").alias("p95_ms"),
                    F.col("p")[2].cast("double").alias("p99_ms")))


def latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery latency per domain and ten-second window of consumption time."""
    p = read_packets(spark, data_dir).select(*COORDINATES, "ingest_ms", "time")
    return latency_by_window(distinct_packets(p))


def daily_health(packets: DataFrame, utc_offset_ms: int = DEFAULT_UTC_OFFSET_MS) -> DataFrame:
    """Data-health counts per sensor and local day of packet time."""
    per_record = packets.groupBy("sensor_id", *COORDINATES).agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("time").alias("time"),
        F.any_value("ingest_ms").alias("ingest_ms"), F.any_value("entries").alias("entries"))
    t = F.col("entries.time")
    last = F.array_max(t)
    skewed = F.size(F.filter("entries", lambda e: F.abs(e["time"] - F.col("ingest_ms")) > SKEW_TOLERANCE_MS))
    nan = F.size(F.filter("entries", lambda e: F.exists(e["values"], lambda x: F.isnan(x))))
    return (per_record.select("sensor_id", local_day("time", utc_offset_ms).alias("day"), "copies",
                              F.size("entries").alias("n"),
                              F.coalesce((F.col("time") - last) > 10_000, F.lit(False)).alias("late"),
                              F.coalesce((F.col("time") - last) < -5_000, F.lit(False)).alias("early"),
                              skewed.alias("skewed"), nan.alias("nan"))
            .groupBy("sensor_id", "day")
            .agg(F.count(F.lit(1)).alias("packets"), (F.sum("copies") - F.count(F.lit(1))).alias("replays"),
                 F.sum("n").cast("bigint").alias("readings"),
                 F.count(F.when(F.col("n") == 0, 1)).alias("empty_packets"),
                 F.count(F.when(F.col("late"), 1)).alias("late_packets"),
                 F.count(F.when(F.col("early"), 1)).alias("early_packets"),
                 F.sum("skewed").cast("bigint").alias("skewed_readings"),
                 F.sum("nan").cast("bigint").alias("nan_readings")))


def sensor_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-health counts per sensor: packets, replays, readings, empty, late, early, skewed, NaN."""
    return daily_health(read_packets(spark, data_dir))


# ------------------------------------------------------------------ reference SQL (DuckDB) for tests

DEDUP_PACKETS_SQL = """
SELECT topic, kafka_partition, kafka_offset, any_value(sensor_id) AS sensor_id, any_value(ingest_ms) AS ingest_ms,
       any_value(time) AS time, CAST(any_value(len(entries)) AS INTEGER) AS n_entries, count(*) AS copies
FROM packets GROUP BY topic, kafka_partition, kafka_offset
"""

RAW_READINGS_SQL = """
WITH p AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM packets),
r AS (SELECT p.*, unnest(generate_series(1, len(entries))) AS i FROM p WHERE len(entries) > 0)
SELECT topic || '-DR' AS out_topic, sensor_id, topic, kafka_partition, kafka_offset, CAST(i - 1 AS INTEGER) AS pos,
       location, terminal, sensor, sensor_type, data_type, monitoring, time AS rtime, entries[i].time AS time,
       entries[i].level AS level, entries[i]."values" AS "values"
FROM r
"""

CLOCK_SKEW_READINGS_SQL = """
WITH p AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM packets),
r AS (SELECT p.*, split_part(topic, '.', 2) AS domain, unnest(generate_series(1, len(entries))) AS i
      FROM p WHERE len(entries) > 0),
e AS (SELECT sensor_id, topic, kafka_partition, kafka_offset, CAST(i - 1 AS INTEGER) AS pos, domain,
             entries[i].time AS time, ingest_ms FROM r)
SELECT *, CASE WHEN domain IN ('bridge', 'water') THEN 'skew' ELSE 'future' END AS reason FROM e
WHERE (domain IN ('bridge', 'water') AND abs(time - ingest_ms) > 600000)
   OR (domain IN ('heat', 'drain') AND time > ingest_ms)
"""

THRESHOLD_BREACHES_SQL = """
WITH ev AS (
  SELECT change_id, node, changed_ms, op,
         op IN ('added', 'updated') AND json_valid(json) AND json_type(json) = 'OBJECT'
           AND json_type(json, '$.bridge_dynamic') = 'OBJECT' AS is_set,
         json_extract(json, '$.bridge_dynamic') AS bd
  FROM config_changes WHERE domain = 'bridge' AND node IS NOT NULL),
rel AS (SELECT * FROM ev WHERE is_set OR op = 'removed'),
iv AS (
  SELECT node, change_id, is_set, changed_ms AS valid_from,
         lead(changed_ms) OVER (PARTITION BY node ORDER BY change_id) AS valid_to,
         CASE WHEN regexp_full_match(trim(json_extract_string(bd, '$.zero')), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
              THEN TRY_CAST(trim(json_extract_string(bd, '$.zero')) AS DOUBLE) END AS zero,
         CASE WHEN regexp_full_match(trim(json_extract_string(bd, '$.alarmFirstLevelUp')), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
              THEN TRY_CAST(trim(json_extract_string(bd, '$.alarmFirstLevelUp')) AS DOUBLE) END AS u1,
         CASE WHEN regexp_full_match(trim(json_extract_string(bd, '$.alarmFirstLevelDown')), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
              THEN TRY_CAST(trim(json_extract_string(bd, '$.alarmFirstLevelDown')) AS DOUBLE) END AS d1,
         CASE WHEN regexp_full_match(trim(json_extract_string(bd, '$.alarmSecondLevelUp')), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
              THEN TRY_CAST(trim(json_extract_string(bd, '$.alarmSecondLevelUp')) AS DOUBLE) END AS u2,
         CASE WHEN regexp_full_match(trim(json_extract_string(bd, '$.alarmSecondLevelDown')), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
              THEN TRY_CAST(trim(json_extract_string(bd, '$.alarmSecondLevelDown')) AS DOUBLE) END AS d2,
         CASE WHEN regexp_full_match(trim(json_extract_string(bd, '$.alarmThirdLevelUp')), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
              THEN TRY_CAST(trim(json_extract_string(bd, '$.alarmThirdLevelUp')) AS DOUBLE) END AS u3,
         CASE WHEN regexp_full_match(trim(json_extract_string(bd, '$.alarmThirdLevelDown')), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
              THEN TRY_CAST(trim(json_extract_string(bd, '$.alarmThirdLevelDown')) AS DOUBLE) END AS d3
  FROM rel),
p AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM packets
      WHERE starts_with(topic, 'tlm.bridge') AND data_type = 'PV'),
pc AS (SELECT p.*, iv.zero, iv.u1, iv.d1, iv.u2, iv.d2, iv.u3, iv.d3 FROM p JOIN iv
       ON iv.node = p.sensor_id AND iv.is_set AND iv.valid_from <= p.ingest_ms
      AND (iv.valid_to IS NULL OR p.ingest_ms < iv.valid_to)),
r AS (SELECT pc.*, unnest(generate_series(1, len(entries))) AS i FROM pc WHERE len(entries) > 0),
v AS (SELECT sensor_id, topic, kafka_partition, kafka_offset, CAST(i - 1 AS INTEGER) AS pos, location,
             time AS rtime, entries[i].time AS t, coalesce(zero, 0) AS z,
             CAST(CAST(entries[i]."values"[1] AS FLOAT) - CAST(coalesce(zero, 0) AS FLOAT) AS FLOAT) AS value,
             u1, d1, u2, d2, u3, d3 FROM r),
g AS (SELECT *, CASE
    WHEN NOT isnan(value) AND (value > u1 - z OR value < d1 - z) THEN 1
    WHEN NOT isnan(value) AND ((value > u2 - z AND value < u1 - z) OR (value > d1 - z AND value < d2 - z)) THEN 2
    WHEN NOT isnan(value) AND ((value > u3 - z AND value < u2 - z) OR (value > d2 - z AND value < d3 - z)) THEN 3
    ELSE 0 END AS level FROM v)
SELECT sensor_id, topic, kafka_partition, kafka_offset, pos, location, rtime, t AS time, value, level
FROM g WHERE level > 0
"""

SENSOR_DAILY_HEALTH_SQL = """
WITH c AS (SELECT sensor_id, topic, kafka_partition, kafka_offset, count(*) AS copies, any_value(time) AS time,
                  any_value(ingest_ms) AS ingest_ms, any_value(entries) AS entries
           FROM packets GROUP BY ALL),
x AS (SELECT *, CAST(to_timestamp(floor((time + 28800000) / 1000)) AS DATE) AS day, len(entries) AS n,
             list_max(list_transform(entries, lambda e: e.time)) AS last,
             len(list_filter(entries, lambda e: abs(e.time - ingest_ms) > 600000)) AS skewed,
             len(list_filter(entries, lambda e: list_bool_or(list_transform(e."values", lambda v: isnan(v))))) AS nans
      FROM c)
SELECT sensor_id, day, count(*) AS packets, sum(copies) - count(*) AS replays, sum(n) AS readings,
       count(*) FILTER (WHERE n = 0) AS empty_packets,
       count(*) FILTER (WHERE time - last > 10000) AS late_packets,
       count(*) FILTER (WHERE time - last < -5000) AS early_packets,
       sum(skewed) AS skewed_readings, sum(nans) AS nan_readings
FROM x GROUP BY sensor_id, day
"""
