"""Compare messages sent to the partner with the jobs as they are, and choose which failed
messages to send again.

Messages are typed elements with ``body_id``, ``position`` and ``sent_at``. The last message
about a document is the latest by ``sent_at``, then ``body_id``, then ``position``. All steps
are aggregates that combine before the shuffle, so one job may hold most messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glassline import schemas
from glassline.operators import messages as M
from glassline.operators import queueing as Q

FAILED = 3
COMPARED = [c for c in schemas.SNAPSHOT_COLUMNS if c in {*Q.AMENDABLE, "delete_flag"}]


def last_messages(messages: DataFrame) -> DataFrame:
    """The last message about each document (guid in upper case); messages that name no
    document are left out."""
    cols = [c for c in messages.columns if c != "document_guid"]
    named = messages.where("document_guid <> ''")
    return (named.groupBy(F.upper("document_guid").alias("document_guid"))
            .agg(F.max_by(F.struct(*cols), F.struct("sent_at", "body_id", "position")).alias("_m"))
            .select("document_guid", "_m.*"))


def _comparable(name: str) -> Column:
    """Text without surrounding white space (empty as NULL), times cut to the second."""
    kind = dict(schemas.SNAPSHOT_FIELDS)[name].simpleString()
    if kind == "string":
        return F.nullif(F.regexp_replace(name, r"^\s+|\s+$", ""), F.lit(""))
    if kind == "timestamp_ntz":
        return F.date_trunc("second", name).cast("timestamp_ntz")
    return F.col(name)


def reconcile_sent_jobs(messages: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row per document that was sent or exists: its state, last message and differences.

    ``state``: 'unsent' (no message), 'unknown' (no snapshot row), 'stale' (``differs`` names
    columns whose sent value no snapshot row of the document has), else 'current'.
    """
    place = ["sent_at", "body_id", "position", "queue_id"]
    sent = last_messages(messages).select(
        "document_guid", F.struct(*place).alias("_last"),
        F.struct(*[_comparable(c).alias(c) for c in COMPARED]).alias("_sent"))
    now = snapshot.select(F.upper("document_guid").alias("document_guid"),
                          F.struct(*[_comparable(c).alias(c) for c in COMPARED]).alias("_now"))
    same = [F.bool_or(F.col("_sent")[c].eqNullSafe(F.col("_now")[c])).alias(c) for c in COMPARED]
    found = (now.join(sent, "document_guid", "full_outer").groupBy("document_guid")
             .agg(F.max("_last").alias("_last"), F.count("_now").alias("_rows"), *same))
    both = F.col("_last").isNotNull() & (F.col("_rows") > 0)
    names = F.array_compact(F.array(*[F.when(both & ~F.col(c), F.lit(c)) for c in COMPARED]))
    state = (F.when(F.col("_last").isNull(), "unsent").when(F.col("_rows") == 0, "unknown")
             .when(F.size("differs") > 0, "stale").otherwise("current"))
    return (found.withColumn("differs", names)
            .select("document_guid", state.alias("state"), "_last.*", "differs"))


def failed_messages(messages: DataFrame, outcomes: DataFrame,
                    max_elements: int = M.DEFAULT_MAX_ELEMENTS) -> DataFrame:
    """Messages whose request failed and that no newer message about the document replaces.

    ``outcomes``: ``body_id, chunk, request_status`` of each request. A body and chunk that was
    sent again has several; it counts as failed only if all of them did. A failed message that
    names no document is always included.
    """
    chunk = F.floor(F.col("position") / F.lit(max_elements)).cast("int")
    # Failed is the largest status.
    outcomes = outcomes.groupBy("body_id", "chunk").agg(F.min("request_status").alias("request_status"))
    settled = messages.withColumn("chunk", chunk).join(outcomes, ["body_id", "chunk"])
    nameless = settled.where("coalesce(document_guid, '') = ''")
    cols = messages.columns
    last = last_messages(settled.withColumn("_guid", F.col("document_guid")))
    last = last.withColumn("document_guid", F.col("_guid"))
    return (last.select(*cols, "request_status")
            .unionByName(nameless.select(*cols, "request_status"))
            .where(F.col("request_status") == FAILED).select(*cols))
