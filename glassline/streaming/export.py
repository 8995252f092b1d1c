"""Export of the message queue on the dispatch schedule, while changes stream in.

A change that adds or amends a queue row makes the row pending. The next dispatch run, by the
time of the change, sends every pending row once, in flat XML batches, and settles it from the
batch's acknowledgement. A row that got no answer is pending again and goes out with the run
after that.

Each version of the captured queue writes one partition of every table here: ``messages`` (the
rows in process, written before anything is sent), ``batches`` (element counts), ``bodies`` (as
posted to the message endpoint, where the ingest stream can read them), ``replies`` and
``status``. A version that is replayed after a restart finds its replies and sends nothing
again. If it was cut off while sending, its batches go out again under the same body ids, which
the ingest stream ignores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as TT
from pyspark.sql.streaming import StreamingQuery

from glassline import schemas
from glassline.functions import columns as C
from glassline.operators import messages as M
from glassline.operators import queueing as Q
from glassline.sources import sinks
from glassline.streaming import jobs as S

_RUN = TT.StructField("dispatch_at", TT.TimestampNTZType())
MESSAGE_SCHEMA = TT.StructType(schemas.QUEUE_SCHEMA.fields + [
    _RUN, TT.StructField("change_id", TT.LongType()), TT.StructField("is_update", TT.BooleanType()),
    TT.StructField("batch_key", TT.StringType())])
REPLY_SCHEMA = TT.StructType([TT.StructField("batch_key", TT.StringType()),
                              TT.StructField("reply", TT.StringType())])
STATUS_SCHEMA = TT.StructType([TT.StructField("queue_id", TT.LongType()), _RUN,
                               TT.StructField("submission_result", TT.IntegerType())])


def _changed_rows(spark: SparkSession, out: str, version: int, due: DataFrame,
                  rows: DataFrame) -> DataFrame:
    """What due changes did to queue rows: ``queue_id, dispatch_at, change_ts, change_id, opens``.

    An insert opens all rows of its generation, an amendment changes the last of them.
    """
    routed = sinks.read_partition(spark, f"{out}/routed", version)
    runs = due.groupBy("change_id").agg(F.max("dispatch_at").alias("dispatch_at"))
    opened = ["document_guid", "opened_by"]
    last = rows.groupBy(*opened).agg(F.max("queue_id").alias("last_id"))
    targets = (rows.select(*opened, "queue_id").join(last, opened)
               .join(sinks.read_partition(spark, f"{out}/generations", version).drop("opened_at"),
                     opened))
    opens = F.col("action") == "insert"
    return (routed.join(runs, "change_id").join(targets, ["document_guid", "generation"])
            .where(opens | (F.col("queue_id") == F.col("last_id")))
            .select("queue_id", "dispatch_at", "change_ts", "change_id", opens.alias("opens")))


def _unanswered_rows(spark: SparkSession, out: str, version: int) -> DataFrame:
    """Rows whose last message got no answer and whose next run has come, like ``_changed_rows``."""
    clock = sinks.read_partition(spark, f"{out}/clock", version)
    messages, status = (S.versions_before(sinks.read_table_or_empty(spark, f"{out}/{name}", schema), version)
                        for name, schema in (("messages", MESSAGE_SCHEMA), ("status", STATUS_SCHEMA)))
    last = (status.groupBy("queue_id")
            .agg(F.max_by(F.struct("dispatch_at", "submission_result"), "dispatch_at").alias("_s"))
            .select("queue_id", "_s.*").where(F.col("submission_result") == Q.UNSENT))
    after = F.col("dispatch_at") + F.expr("INTERVAL 1 MICROSECOND")
    return (last.join(messages.select("queue_id", "dispatch_at", "last_updated", "change_id"),
                      ["queue_id", "dispatch_at"])
            .select("queue_id", Q.dispatch_slot(after).alias("dispatch_at"),
                    F.col("last_updated").alias("change_ts"), "change_id", F.lit(False).alias("opens"))
            .join(clock, F.col("dispatch_at") <= F.col("horizon"), "left_semi"))


def dispatch_runs(spark: SparkSession, out: str, version: int, due: DataFrame, rows: DataFrame,
                  acks_for=None, max_elements: int = M.DEFAULT_MAX_ELEMENTS) -> None:
    """Send what became pending with version ``version`` of the queue under ``out``.

    ``due`` are the change images with their run, ``rows`` the queue rows written with them.
    ``acks_for(batches)`` sends ``batch_key, element_count, body`` and gives ``batch_key,
    reply``; by default our own message endpoint answers.
    """
    from glassline.plans import jobs as J
    latest = F.struct("change_ts", "change_id")
    pending = (_changed_rows(spark, out, version, due, rows)
               .unionByName(_unanswered_rows(spark, out, version))
               .groupBy("queue_id", "dispatch_at")
               .agg(F.max(latest).alias("_c"), (~F.bool_or("opens")).alias("is_update"))
               .select("queue_id", "dispatch_at", "_c.*", "is_update"))
    queue = S.captured_rows(spark, out, version).select(*schemas.QUEUE_COLUMNS)
    claimed = (queue.join(pending, "queue_id")
               .withColumn("last_updated", F.col("change_ts"))
               .withColumn("submission_result", F.lit(Q.IN_PROCESS)))
    keyed = Q.dispatch_batch_keys(claimed, max_elements, "dispatch_at")
    sinks.write_partition(keyed.select(*MESSAGE_SCHEMA.names), f"{out}/messages", version)
    messages = sinks.read_partition(spark, f"{out}/messages", version)
    sinks.write_partition(M.count_batches(messages, "batch_key"), f"{out}/batches", version)

    unsent = messages.withColumn("submission_result", F.lit(Q.UNSENT))
    sinks.write_partition(M.export_flat_xml(unsent, "batch_key").select(
        "batch_key", "element_count", *M.posted_batch("batch_key")), f"{out}/bodies", version)
    replies = sinks.read_table_or_empty(spark, f"{out}/replies", REPLY_SCHEMA).where(
        F.col(sinks.PARTITION_COLUMN) == str(version))
    if replies.isEmpty():
        bodies = sinks.read_partition(spark, f"{out}/bodies", version)
        acks = (acks_for or J.receive_batches)(bodies.select("batch_key", "element_count", "body"))
        sinks.write_partition(acks.select(*REPLY_SCHEMA.names), f"{out}/replies", version)
    replies = sinks.read_partition(spark, f"{out}/replies", version, REPLY_SCHEMA)
    settled = Q.settle_queue(messages, messages, replies)
    sinks.write_partition(settled.select(*STATUS_SCHEMA.names), f"{out}/status", version)


def stream_export(spark: SparkSession, location: str, changes_source: str, touches_path: str,
                  out: str, checkpoint: str, lateness: str = "0 seconds", acks_for=None,
                  max_elements: int = M.DEFAULT_MAX_ELEMENTS, **capture) -> StreamingQuery:
    """Capture the change feed into the queue under ``out`` and send pending rows on schedule.

    Runs go by the times of changes. A run is held once the feed has arrived up to ``lateness``
    behind it. With ``0 seconds`` messages go out at once, and a change that arrives late joins
    the next run; with more, late changes still reach their own run. Other arguments are those
    of ``stream_capture``.
    """
    def dispatch(version: int, due: DataFrame, rows: DataFrame) -> None:
        dispatch_runs(spark, out, version, due, rows, acks_for, max_elements)
    return S.stream_capture(spark, location, changes_source, touches_path, out, checkpoint,
                            lateness=lateness, after_capture=dispatch, **capture)


def finish_export(spark: SparkSession, location: str, touches_path: str, out: str, acks_for=None,
                  max_elements: int = M.DEFAULT_MAX_ELEMENTS, **capture) -> None:
    """Hold all runs that a stopped export stream still waits for (see ``finish_capture``)."""
    def dispatch(version: int, due: DataFrame, rows: DataFrame) -> None:
        dispatch_runs(spark, out, version, due, rows, acks_for, max_elements)
    S.finish_capture(spark, location, touches_path, out, after_capture=dispatch, **capture)


def sent_messages(spark: SparkSession, out: str) -> DataFrame:
    """One row per message that was acknowledged: its run, row, values as sent and last change."""
    status = sinks.read_table_or_empty(spark, f"{out}/status", STATUS_SCHEMA)
    sent = status.where(F.col("submission_result") == Q.SENT)
    return (sinks.read_table_or_empty(spark, f"{out}/messages", MESSAGE_SCHEMA)
            .join(sent, ["queue_id", "dispatch_at"], "left_semi")
            .select("dispatch_at", "queue_id", "document_guid", "promise_id", "employee_id",
                    "date_completed", "change_id", "is_update"))


def exported_queue(spark: SparkSession, out: str) -> DataFrame:
    """The current queue with the status of each row's last message."""
    status = (sinks.read_table_or_empty(spark, f"{out}/status", STATUS_SCHEMA).groupBy("queue_id")
              .agg(F.max_by("submission_result", "dispatch_at").alias("_status")))
    return (S.current_queue(spark, out).join(status, "queue_id", "left")
            .withColumn("submission_result", F.coalesce("_status", "submission_result"))
            .select(*schemas.QUEUE_COLUMNS))
