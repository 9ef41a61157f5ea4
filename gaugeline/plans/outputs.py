"""Writing the outputs of a domain job: raw, processed and alarm readings and the recent series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.columns import domain_of
from gaugeline.session import work_dir


def addressed(outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Outputs with the column ``out_topic``: ``<topic>-PRO`` for processed readings, ``alarm.<domain>`` for alarms.

    Rows that carry an address already keep it.
    """
    to = {"processed": lambda: F.concat("topic", F.lit("-PRO")), "alarms": lambda: F.concat(F.lit("alarm."), domain_of("topic"))}
    return {kind: rows.withColumn("out_topic", to[kind]()) if kind in to and "out_topic" not in rows.columns else rows
            for kind, rows in outputs.items()}


def published(spark: SparkSession, outputs: dict[str, DataFrame], name: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write each output, with its address, to a table of its own and return the tables as written.

    Without ``out_dir`` the tables go to a new folder in the session's shared
    storage; an existing table is never replaced.
    """
    base = out_dir or work_dir(spark, name)
    written = {}
    for kind, rows in addressed(outputs).items():
        rows.write.parquet(f"{base}/{kind}")
        written[kind] = spark.read.schema(rows.schema).parquet(f"{base}/{kind}")
    return written
