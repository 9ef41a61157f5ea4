"""Decoding raw telemetry records into packets.

A record is ``(topic, kafka_partition, kafka_offset, msg_key, payload,
ingest_ms)`` with a UTF-8 JSON payload.  Decoding is one ``from_json`` with
the payload schema given as a parameter, after a test of the types in the text; a record that does not decode goes to
a quarantine table with its coordinates and a reason instead of failing the
job.  Replayed records (same coordinates) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.sources.packets import COORDINATES

# JSON payload of a packet as sent by the devices.
PAYLOAD_SCHEMA = (
    "struct<location:string,terminal:string,sensor:string,sensorType:string,dataType:string,monitoring:string,"
    "time:bigint,entries:array<struct<time:bigint,level:int,values:array<float>>>,_corrupt_record:string>"
)
HEADER_FIELDS = {"location": "location", "terminal": "terminal", "sensor": "sensor", "sensorType": "sensor_type",
                 "dataType": "data_type", "monitoring": "monitoring"}
DECODED_COLUMNS = [*COORDINATES, "sensor_id", "ingest_ms", "location", "terminal", "sensor", "sensor_type",
                   "data_type", "monitoring", "time", "entries"]
QUARANTINE_COLUMNS = [*COORDINATES, "msg_key", "ingest_ms", "reason"]


INTEGER, NUMBERS = "BIGINT", r"ARRAY<(VOID|BIGINT|DOUBLE|FLOAT|DECIMAL\(.*\))>"


def _kind(value: Column, path: str) -> Column:
    """The type that a JSON value has in the text, such as STRING, BIGINT or ARRAY<DOUBLE>; null where it is missing."""
    return F.schema_of_variant(F.variant_get(value, path, "variant"))


def _parsed(text: Column) -> Column:
    """The JSON value that makes up the whole text, else null.

    The parser stops behind the first value; inside brackets and inside braces nothing else can follow it.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    alone = F.variant_get(listed, "$[1]", "variant").isNull() & named.isNotNull()
    return F.when(F.is_valid_utf8(text) & alone, F.variant_get(listed, "$[0]", "variant"))


def _proper_entry(entry: Column) -> Column:
    return F.coalesce((_kind(entry, "$.time") == INTEGER) & (_kind(entry, "$.level") == INTEGER)
                      & _kind(entry, "$.values").rlike(f"^{NUMBERS}$"), F.lit(False))


def decode(records: DataFrame, payload_schema: str = PAYLOAD_SCHEMA, dedup: bool = True) -> tuple[DataFrame, DataFrame]:
    """Splits distinct records into decoded packets and quarantined records with a reason.

    The types of the values in the text count, not what they could be converted
    to: a number is no location and a quoted number no time.
    """
    r = records.dropDuplicates(COORDINATES) if dedup else records
    text = F.col("payload").cast("string")
    p = F.from_json(text, payload_schema, {"columnNameOfCorruptRecord": "_corrupt_record"})
    r = r.withColumn("_p", p).withColumn("_v", _parsed(text))
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    header_ok = F.lit(True)
    for field in HEADER_FIELDS:
        header_ok = header_ok & F.coalesce(_kind(v, f"$.{field}") == "STRING", F.lit(False))
    # What has the right type but does not fit, such as a level beyond 32 bits, is null after parsing.
    entry_ok = (F.coalesce(F.forall(F.try_variant_get(v, "$.entries", "array<variant>"), _proper_entry), F.lit(False))
                & F.forall(F.col("_p.entries"), lambda e: e["time"].isNotNull() & e["level"].isNotNull() & e["values"].isNotNull()))
    reason = (F.when(F.col("msg_key").isNull(), F.lit("missing_key"))
              .when(~F.is_valid_utf8(text), F.lit("invalid_utf8"))
              .when(~is_object | F.col("_p").isNull() | F.col("_p._corrupt_record").isNotNull(), F.lit("malformed_json"))
              .when(~header_ok, F.lit("bad_header"))
              .when(F.col("_p.time").isNull() | ~F.coalesce(_kind(v, "$.time") == INTEGER, F.lit(False)), F.lit("bad_time"))
              .when(F.col("_p.entries").isNull() | ~entry_ok, F.lit("bad_entries")))
    r = r.withColumn("reason", reason)
    nan_for_null = F.transform(F.col("_p.entries"), lambda e: F.struct(
        e["time"].alias("time"), e["level"].alias("level"),
        F.transform(e["values"], lambda x: F.coalesce(x, F.lit(float("nan")).cast("float"))).alias("values")))
    decoded = r.filter(F.col("reason").isNull()).select(
        *COORDINATES, F.col("msg_key").alias("sensor_id"), "ingest_ms",
        *[F.col(f"_p.{src}").alias(dst) for src, dst in HEADER_FIELDS.items()],
        F.col("_p.time").alias("time"), nan_for_null.alias("entries"))
    quarantined = r.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return decoded, quarantined


def ingest(records: DataFrame, packet_table: str | None = None, quarantine_table: str | None = None,
           payload_schema: str = PAYLOAD_SCHEMA) -> DataFrame:
    """Decodes records; appends packets and quarantined records to their tables when paths are given."""
    decoded, quarantined = decode(records, payload_schema)
    if packet_table:
        decoded.write.mode("append").parquet(packet_table)
    if quarantine_table:
        quarantined.write.mode("append").parquet(quarantine_table)
    return decoded
