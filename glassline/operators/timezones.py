"""Time zones for queue rows, looked up once per coordinate pair.

Rows lacking a zone are matched to a zone table keyed by (latitude, longitude), built
from the time-zone service's replies. There are far fewer coordinate pairs than rows
(one per branch site); the service is never called once per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassline.operators import queueing as Q
from glassline.session import fresh_work_path
from glassline.sources import sinks

_REPLY_SCHEMA = "timezone array<struct<timezoneId: string>>, _corrupt_record string"


def parse_timezone_replies(replies: DataFrame) -> DataFrame:
    """``latitude, longitude, time_zone`` from ``latitude, longitude, reply``.

    The first ``timezoneId`` under the reply's ``timezone`` element, at most 50
    characters; NULL when the reply is missing, malformed, or has no (or an empty) id.
    """
    parsed = F.from_xml(F.col("reply"), _REPLY_SCHEMA, {"mode": "PERMISSIVE"})
    ids = F.filter(F.transform(parsed["timezone"], lambda t: t["timezoneId"]),
                   lambda v: v.isNotNull() & (F.trim(v) != ""))
    zone = F.when(parsed["_corrupt_record"].isNull(), F.left(F.trim(F.get(ids, 0)), F.lit(50)))
    return replies.select("latitude", "longitude", F.when(F.col("reply").isNotNull(), zone)
                          .alias("time_zone"))


def coordinates_to_look_up(queue: DataFrame) -> DataFrame:
    """Distinct coordinate pairs of rows that need a zone (combined map-side)."""
    return Q.filter_needs_timezone(queue).select("latitude", "longitude").distinct()


def lookup_zones(coordinates: DataFrame, service) -> DataFrame:
    """Ask ``service.lookup(latitude, longitude) -> reply text or None`` once per pair,
    in parallel on the executors; returns ``latitude, longitude, reply``.

    The replies are stored before anything reads them, so later steps ask nothing again."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies = []
            for lat, lon in zip(pdf["latitude"], pdf["longitude"]):
                try:
                    replies.append(service.lookup(lat, lon))
                except Exception:  # an unanswered lookup leaves the zone unresolved
                    replies.append(None)
            yield pdf.assign(reply=replies)
    schema = "latitude decimal(18,8), longitude decimal(18,8), reply string"
    asked = coordinates.select("latitude", "longitude").mapInPandas(ask, schema)
    return sinks.materialize(asked, fresh_work_path(coordinates.sparkSession, "zone_replies"))


def enrich_timezone(queue: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(queue after the lookup, coordinate pairs still unresolved).

    Rows that need a zone take the zone of their coordinates (NULL when none) and are
    released to pending (status 0) whether or not a zone was found; other rows are
    unchanged. ``zones`` is made unique per pair before the join.
    """
    table = (zones.filter(F.col("time_zone").isNotNull())
             .groupBy("latitude", "longitude").agg(F.min("time_zone").alias("_zone")))
    cols = queue.columns
    after = (queue.withColumn("_needs", Q.needs_timezone())
             .join(table, ["latitude", "longitude"], "left")
             .withColumn("time_zone", F.when(F.col("_needs"), F.col("_zone"))
                         .otherwise(F.col("time_zone")))
             .withColumn("submission_result", F.when(F.col("_needs"), F.lit(Q.UNSENT))
                         .otherwise(F.col("submission_result")))
             .select(*cols))
    unresolved = coordinates_to_look_up(queue).join(table, ["latitude", "longitude"],
                                                    "left_anti")
    return after, unresolved
