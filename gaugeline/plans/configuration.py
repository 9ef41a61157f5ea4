"""Configuration reports: current settings per node, validity intervals, as-of
attachment to readings, legacy document validation, device status and the
output routes that status gives each packet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.columns import domain_of
from gaugeline.operators import config as cfg
from gaugeline.sources.packets import distinct_packets, read_packets, read_table, unpack

BRIDGE_FIELDS = ["burr_min", "burr_max", "zero", *cfg.THRESHOLDS]


def bridge_config_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bridge spike band, zero offset and six thresholds per node."""
    cur = cfg.current(cfg.bridge_events(read_table(spark, data_dir, "config_changes")))
    return cur.select("node", *BRIDGE_FIELDS, "change_id", "changed_ms")


def gas_config_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fixed gas thresholds per node."""
    cur = cfg.current(cfg.gas_events(read_table(spark, data_dir, "config_changes")))
    return cur.select("node", *cfg.THRESHOLDS, "change_id", "changed_ms")


def water_config_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current water spike limits and instrument range per node."""
    cur = cfg.current(cfg.water_events(read_table(spark, data_dir, "config_changes")))
    return cur.select("node", "burr_min", "burr_max", "range_min", "range_max", "change_id", "changed_ms")


def schedule_config_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current time-of-day rules of water, heat and drain nodes, one row per rule in list order."""
    cur = cfg.current(cfg.schedule_events(read_table(spark, data_dir, "config_changes")))
    return cur.select("node", "domain", "change_id", F.posexplode("rules").alias("rule_pos", "r")).select(
        "node", F.col("rule_pos").cast("int"), "domain", F.col("r.start_time").alias("sta_time"),
        F.col("r.end_time").alias("end_time"), *[F.col(f"r.{t}").alias(t) for t in cfg.THRESHOLDS], "change_id")


def legacy_config_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current legacy documents per node: dynamic flag, spike band, zero offset and ordered rules."""
    cur = cfg.current(cfg.legacy_events(read_table(spark, data_dir, "config_changes")))
    return cur.select("node", "dynamic", "burr_min", "burr_max", "zero", "alarm_interval", "rules", "change_id")


def config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks each current legacy document against the completeness rule and lists why it fails."""
    cur = cfg.current(cfg.legacy_events(read_table(spark, data_dir, "config_changes")))
    first = F.get(F.col("rules"), 0)
    n = F.size("rules")
    checks = [
        ("zero_missing", F.col("zero").isNull()),
        ("burr_min_missing", F.col("burr_min").isNull()),
        ("dynamic_missing", ~F.col("dynamic_is_bool")),
        ("no_rule", n == 0),
        ("several_rules", n > 1),
        ("threshold_missing", (n > 0) & F.exists(F.array(*[first[t] for t in cfg.THRESHOLDS]),
                                                  lambda x: x.isNull())),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]), lambda x: x.isNotNull())
    return cur.select("node", reasons.alias("reasons")).select(
        "node", (F.size("reasons") == 0).alias("valid"), "reasons")


def device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status code per sensor; the latest status event naming the sensor wins."""
    return cfg.device_status(read_table(spark, data_dir, "config_changes"))


def config_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity interval of each bridge configuration version."""
    iv = cfg.validity(cfg.bridge_events(read_table(spark, data_dir, "config_changes")))
    return iv.filter(F.col("is_set")).select("change_id", "node", "valid_from", "valid_to")


def bridge_readings_asof(packets: DataFrame, changes: DataFrame, keep: list[str], dedup: bool = True) -> DataFrame:
    """Distinct bridge packets with the configuration in force at ``ingest_ms``, unpacked to readings.

    The as-of join runs on packets, before unpacking, so it joins one row per
    packet rather than one per reading.
    """
    iv = cfg.validity(cfg.bridge_events(changes))
    p = cfg.attach_asof(distinct_packets(packets) if dedup else packets, iv, "sensor_id", "ingest_ms", BRIDGE_FIELDS)
    return unpack(p, keep + ["config_change_id", *BRIDGE_FIELDS])


def config_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bridge reading with the sensor's configuration in force when its packet was read."""
    r = bridge_readings_asof(read_packets(spark, data_dir, "tlm.bridge"), read_table(spark, data_dir, "config_changes"),
                             ["sensor_id", "topic", "kafka_partition", "kafka_offset", "ingest_ms"])
    return r.select("sensor_id", "topic", "kafka_partition", "kafka_offset", "pos", "ingest_ms", "time",
                    "config_change_id", *BRIDGE_FIELDS)


def routes(packets: DataFrame) -> DataFrame:
    """Output routes of packets with ``status`` and ``domain`` set.

    Normal or absent status: processed, alarms and recent series, except that
    bridge packets other than ``PV`` go to processed only.  Commissioning
    (``2``): recent series for bridge ``PV`` and every other domain, alarms
    for water and gas.  Any other code: raw output only.
    """
    st, dom = F.col("status"), F.col("domain")
    normal = st.isNull() | (st == "3")
    commissioning = st == "2"
    bridge_pv = (dom == "bridge") & (F.col("data_type") == "PV")
    non_bridge = dom.isin("water", "gas", "heat", "drain")
    return (packets.withColumn("raw", F.lit(True))
            .withColumn("processed", F.coalesce(normal, F.lit(False)))
            .withColumn("alarms", F.coalesce((normal & (bridge_pv | (dom != "bridge")))
                                             | (commissioning & dom.isin("water", "gas")), F.lit(False)))
            .withColumn("recent", F.coalesce((normal & (bridge_pv | (dom != "bridge")))
                                             | (commissioning & (bridge_pv | non_bridge)), F.lit(False))))


def status_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct packet: the device status in force and the outputs it is routed to."""
    p = distinct_packets(read_packets(spark, data_dir)).select(
        "topic", "kafka_partition", "kafka_offset", "sensor_id", "ingest_ms", "data_type",
        domain_of("topic").alias("domain"))
    p = cfg.attach_status(p, read_table(spark, data_dir, "config_changes"))
    return routes(p).select("topic", "kafka_partition", "kafka_offset", "sensor_id", "domain", "status",
                            "raw", "processed", "alarms", "recent")


# ------------------------------------------------------------------ reference SQL (DuckDB) for tests

_NUM = "'[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?'"


def _num_sql(path: str) -> str:
    t = f"trim(json_extract_string(json, '{path}'))"
    return f"CASE WHEN regexp_full_match({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) END"


BRIDGE_EVENTS_SQL = f"""
SELECT change_id, node, changed_ms, op,
       op IN ('added', 'updated') AND json_valid(json) AND json_type(json) = 'OBJECT'
         AND json_type(json, '$.bridge_dynamic') = 'OBJECT' AS is_set,
       {_num_sql('$.bridge_dynamic.burrMin')} AS burr_min, {_num_sql('$.bridge_dynamic.burrMax')} AS burr_max,
       {_num_sql('$.bridge_dynamic.zero')} AS zero,
       {_num_sql('$.bridge_dynamic.alarmFirstLevelUp')} AS u1, {_num_sql('$.bridge_dynamic.alarmFirstLevelDown')} AS d1,
       {_num_sql('$.bridge_dynamic.alarmSecondLevelUp')} AS u2, {_num_sql('$.bridge_dynamic.alarmSecondLevelDown')} AS d2,
       {_num_sql('$.bridge_dynamic.alarmThirdLevelUp')} AS u3, {_num_sql('$.bridge_dynamic.alarmThirdLevelDown')} AS d3
FROM config_changes WHERE domain = 'bridge'
"""

BRIDGE_CONFIG_CURRENT_SQL = f"""
WITH ev AS ({BRIDGE_EVENTS_SQL}),
rel AS (SELECT * FROM ev WHERE is_set OR op = 'removed'),
last AS (SELECT *, row_number() OVER (PARTITION BY node ORDER BY change_id DESC) AS rn FROM rel)
SELECT node, burr_min, burr_max, zero, u1, d1, u2, d2, u3, d3, change_id, changed_ms
FROM last WHERE rn = 1 AND is_set AND node IS NOT NULL
"""

CONFIG_VALIDITY_SQL = f"""
WITH ev AS ({BRIDGE_EVENTS_SQL}),
rel AS (SELECT * FROM ev WHERE is_set OR op = 'removed'),
iv AS (SELECT change_id, node, is_set, changed_ms AS valid_from,
              lead(changed_ms) OVER (PARTITION BY node ORDER BY change_id) AS valid_to FROM rel)
SELECT change_id, node, valid_from, valid_to FROM iv WHERE is_set
"""
