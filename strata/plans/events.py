"""Jobs over ``events``, whose ``props`` column carries JSON text."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType

from strata.plans.common import default_store
from strata.sources.collections import write_collection
from strata.sources.tables import read_table


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


@F.udf(MapType(StringType(), DoubleType()), useArrow=True)
def object_numbers(text):
    """The names at the top level of a JSON object, each with its value if that is a number; NULL for other text.

    Strict, unlike Spark's own JSON functions, which let single quotes and trailing text pass.
    """
    try:
        found = json.loads(text, parse_int=float, parse_constant=_no_constant)
    except (TypeError, ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    return {name.encode("utf-8", "replace").decode(): value if isinstance(value, float) else None
            for name, value in found.items()}


def event_payload_profile(events: DataFrame) -> DataFrame:
    """Per event type and JSON property: events that carry it, their share of the type, and the range of its numbers."""
    valid = events.select("event_type", object_numbers("props").alias("found")).where(F.col("found").isNotNull())
    # The row without a property counts the type's valid events.
    names = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("double").alias("value"))),
                     F.map_entries("found"))
    value = F.col("value")
    counts = (valid.select("event_type", F.inline(names)).groupBy("event_type", F.col("key").alias("property"))
              .agg(F.count(F.lit(1)).alias("events"), F.count(value).alias("numbers"), F.min(value).alias("min_number"),
                   F.avg(value).alias("mean_number"), F.max(value).alias("max_number")))
    total = F.max(F.when(F.col("property").isNull(), F.col("events"))).over(Window.partitionBy("event_type"))
    return (counts.withColumn("share", F.col("events") / total).where(F.col("property").isNotNull())
            .select("event_type", "property", "events", "share", "numbers", "min_number", "mean_number", "max_number"))


def malformed_events(events: DataFrame) -> DataFrame:
    """Events whose payload is missing or isn't one JSON object."""
    return events.select("event_id", "props").where(object_numbers("props").isNull())


def event_payload_profile_job(spark, data_dir):
    events = read_table(spark, data_dir, "events")
    write_collection(malformed_events(events), default_store(spark, data_dir), "malformed_events")
    return event_payload_profile(events)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

EVENT_PAYLOAD_PROFILE_SQL = """
WITH v AS (SELECT event_type, props::JSON AS j FROM events WHERE json_valid(props) AND json_type(props) = 'OBJECT'),
     t AS (SELECT event_type, count(*) AS total FROM v GROUP BY event_type),
     p AS (SELECT event_type, j, unnest(list_distinct(json_keys(j))) AS property FROM v),
     n AS (SELECT event_type, property,
                  CASE WHEN json_type(j -> property) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                       THEN CAST(j ->> property AS DOUBLE) END AS x FROM p)
SELECT n.event_type, property, count(*) AS events, count(*) / any_value(total) AS share, count(x) AS numbers,
       min(x) AS min_number, avg(x) AS mean_number, max(x) AS max_number
FROM n JOIN t ON n.event_type IS NOT DISTINCT FROM t.event_type GROUP BY n.event_type, property
"""
