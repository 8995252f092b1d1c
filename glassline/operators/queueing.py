"""The message queue: validation, numbering, status filters and status transitions.

The queue is a table of snapshot rows plus ``queue_id``, ``time_zone``, ``promise_id``
and ``last_updated``. Every operator here is a pure function from one table state to
the next; ``now`` is a parameter so that results repeat.

Statuses (``submission_result``): 0 unsent, 1 in process, 2 sent, 3 failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glassline import schemas
from glassline.functions import columns as C
from glassline.session import fresh_work_path

UNSENT, IN_PROCESS, SENT, FAILED = 0, 1, 2, 3


def violation_list(columns: list[str]) -> Column:
    """Names of the queue rules a row breaks, in column order, each name once.

    A required column that is NULL, or a text longer than its limit (in characters,
    white space included).
    """
    checks = []
    for name in columns:
        conds = []
        if name in schemas.REQUIRED_COLUMNS:
            conds.append(F.col(name).isNull())
        if name in schemas.LENGTH_LIMITS:
            conds.append(F.coalesce(F.length(name) > schemas.LENGTH_LIMITS[name], F.lit(False)))
        if conds:
            cond = conds[0]
            for extra in conds[1:]:
                cond = cond | extra
            checks.append(F.when(cond, F.lit(name)))
    return F.array_compact(F.array(*checks))


def validate_rows(rows: DataFrame) -> DataFrame:
    """All columns plus ``violations`` (empty when the row is accepted)."""
    return rows.withColumn("violations", violation_list(
        [c for c in schemas.SNAPSHOT_COLUMNS if c in rows.columns]))


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without ``violations``, rejected rows with them)."""
    ok = F.size("violations") == 0
    return validated.filter(ok).drop("violations"), validated.filter(~ok)


def quarantine_reason_counts(validated: DataFrame) -> DataFrame:
    """Per violated column: rejected rows listing it and their distinct documents."""
    return (validated.select("document_guid", F.explode("violations").alias("column_name"))
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("document_guid").alias("documents")))


def assign_sequential_ids(rows: DataFrame, order_by: list[Column], after: int = 0,
                          id_col: str = "queue_id",
                          num_partitions: int | None = None) -> DataFrame:
    """Number rows ``after + 1, after + 2, ...`` in the given total order.

    Distributed, with no single-task global window: rows are range-partitioned on the
    sort key (Spark samples the full key, so even a hot leading value is split), sorted
    within each partition and tagged with their in-partition position. That tagged
    table is written once to the shared checkpoint folder, so the per-partition counts
    and the rows cannot disagree if a task or executor is lost and recomputed. Only the
    per-partition count table (one row per partition) has a global window, and it is
    broadcast back with a known bound.
    """
    spark = rows.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = fresh_work_path(spark, "numbering")
    (rows.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
     .withColumn("_pid", F.spark_partition_id().cast("long"))
     .withColumn("_pos", F.monotonically_increasing_id())
     .write.mode("errorifexists").parquet(staged))
    tagged = spark.read.parquet(staged)
    tagged = tagged.withColumn("_local", F.col("_pos") - F.shiftleft(F.col("_pid"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    cols = [c for c in rows.columns]
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, (F.lit(after) + F.col("_offset") + F.col("_local") + 1)
                        .cast("long"))
            .select(*cols, id_col))


def queue_order(columns: list[str]) -> list[Column]:
    """Numbering order of new queue rows: date quoted, document, then the other
    columns in order, NULLs first."""
    lead = ["date_quoted", "document_guid"]
    rest = [c for c in columns if c not in lead]
    return [F.col(c).asc_nulls_first() for c in lead + rest]


def finish_queue_rows(numbered: DataFrame, last_updated: Column,
                      time_zone: Column | None = None, carry: list[str] | None = None) -> DataFrame:
    """Add ``time_zone``, ``promise_id`` and ``last_updated``; queue columns in order, then
    the columns to ``carry`` along."""
    tz = time_zone if time_zone is not None else F.lit(None).cast("string")
    out = (numbered.withColumn("time_zone", tz)
           .withColumn("promise_id", C.promise_id("location_id", "document_number", "queue_id"))
           .withColumn("last_updated", last_updated.cast("timestamp_ntz")))
    types = dict(schemas.QUEUE_FIELDS)
    return out.select(*[F.col(c).cast(types[c]).alias(c) for c in schemas.QUEUE_COLUMNS],
                      *(carry or []))


def assign_queue_ids(rows: DataFrame, after: int = 0) -> DataFrame:
    """Queue ids ``after + 1, ...`` for snapshot rows in the queue's numbering order."""
    return assign_sequential_ids(rows.select(*schemas.SNAPSHOT_COLUMNS),
                                 queue_order(schemas.SNAPSHOT_COLUMNS), after)


def number_new_rows(accepted: DataFrame, now: str, after: int = 0) -> DataFrame:
    """Queue rows for accepted snapshot rows: ids, promise ids, no zone, ``now``."""
    return finish_queue_rows(assign_queue_ids(accepted, after),
                             F.lit(now).cast("timestamp_ntz"))


def filter_pending(queue: DataFrame, status_col: str = "submission_result") -> DataFrame:
    """Rows waiting to be sent (status 0). Failed rows are not retried."""
    return queue.filter(F.col(status_col) == UNSENT)


def needs_timezone() -> Column:
    """True for a row with no usable zone, not in process or sent, and both coordinates."""
    blank = F.coalesce(F.rtrim(F.col("time_zone")), F.lit("")) == ""
    return (blank & ~F.coalesce(F.col("submission_result").isin(IN_PROCESS, SENT), F.lit(False))
            & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def filter_needs_timezone(queue: DataFrame) -> DataFrame:
    """Rows that still need a time zone looked up."""
    return queue.filter(needs_timezone())


def latest_per_document(queue: DataFrame) -> DataFrame:
    """Each document's most recently updated row (ties: larger queue id), any status.

    An aggregate (``max_by``) rather than a window: partial aggregation combines
    map-side, so a document with very many rows never lands whole on one task.
    """
    cols = queue.columns
    latest = (queue.groupBy("document_guid")
              .agg(F.max_by(F.struct(*cols), F.struct("last_updated", "queue_id"))
                   .alias("_row")))
    return latest.select(*[F.col("_row")[c].alias(c) for c in cols])


def claim_pending(queue: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Pending rows (optionally only those in ``keys``) become in process; every row is
    returned and ``last_updated`` is left alone."""
    if keys is None:
        claimed = F.col("submission_result") == UNSENT
        return queue.withColumn("submission_result",
                                F.when(claimed, F.lit(IN_PROCESS))
                                .otherwise(F.col("submission_result")))
    cols = queue.columns
    marked = keys.select("queue_id").distinct().withColumn("_claim", F.lit(True))
    return (queue.join(marked, "queue_id", "left")
            .withColumn("submission_result",
                        F.when(F.col("_claim") & (F.col("submission_result") == UNSENT),
                               F.lit(IN_PROCESS)).otherwise(F.col("submission_result")))
            .select(*cols))


def settle_queue(queue: DataFrame, claims: DataFrame, acks: DataFrame) -> DataFrame:
    """Give every claimed row of a batch the status its batch's acknowledgement implies.

    ``claims``: ``queue_id, batch_key`` of the rows exported in each batch;
    ``acks``: ``batch_key, reply``. 'true' gives sent, 'false' failed, anything else
    (or no reply) returns the row to pending. Of several replies about a row, one that
    says sent counts before one that says failed.
    """
    cols = queue.columns
    status = C.ack_status("reply")
    weight = F.when(status == SENT, 2).when(status == FAILED, 1).otherwise(0)
    verdict = (claims.select("queue_id", "batch_key").distinct()
               .join(acks.select("batch_key", "reply"), "batch_key", "left")
               .groupBy("queue_id").agg(F.max_by(status, weight).alias("_status")))
    return (queue.join(verdict, "queue_id", "left")
            .withColumn("submission_result",
                        F.coalesce(F.col("_status"), F.col("submission_result")))
            .select(*cols))


def queue_status_counts(queue: DataFrame) -> DataFrame:
    """Backlog by status: rows and distinct documents per ``submission_result``."""
    return (queue.groupBy("submission_result")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("document_guid").alias("documents")))


AMENDABLE = ["employee_id", "employee_first_name", "employee_last_name", "employee_email",
             "employee_phone", "date_appointment", "is_issue_with_part",
             "is_unable_to_complete_install", "date_completed"]


def amend_queue(queue: DataFrame, amendments: DataFrame, now: Column | None = None,
                legacy: bool = False) -> DataFrame:
    """Overwrite the nine amendable columns of target rows, NULLs included.

    ``amendments``: ``queue_id`` (the target), an ordering column ``amend_order`` and
    the nine columns. Several amendments of one target: the last in order wins (a
    ``max_by`` aggregate). The row's ``last_updated`` becomes ``now`` (default: the
    winning amendment's ``amend_ts``). The status is reset to pending, unless
    ``legacy``, which keeps it as the original trigger did.
    """
    cols = queue.columns
    win = (amendments.groupBy("queue_id")
           .agg(F.max_by(F.struct(*AMENDABLE, "amend_ts"), F.col("amend_order")).alias("_a")))
    joined = queue.join(win, "queue_id", "left")
    hit = F.col("_a").isNotNull()
    out = joined
    for c in AMENDABLE:
        out = out.withColumn(c, F.when(hit, F.col("_a")[c]).otherwise(F.col(c)))
    stamp = now if now is not None else F.col("_a")["amend_ts"]
    out = out.withColumn("last_updated", F.when(hit, stamp).otherwise(F.col("last_updated")))
    if not legacy:
        out = out.withColumn("submission_result",
                             F.when(hit, F.lit(UNSENT)).otherwise(F.col("submission_result")))
    return out.select(*cols)


# Dispatch schedule: weekdays every 30 seconds from 00:07:00 to 17:59:30, weekends at
# 00:00, 06:00, 12:00 and 18:00.
WEEKDAY_FIRST_SECOND = 7 * 60
WEEKDAY_LAST_SECOND = 17 * 3600 + 59 * 60 + 30
WEEKDAY_STEP = 30
WEEKEND_STEP = 6 * 3600
WEEKEND_LAST_SECOND = 18 * 3600


def dispatch_slot(ts: Column | str, weekday_first_second: int = WEEKDAY_FIRST_SECOND) -> Column:
    """The first scheduled dispatch tick at or after ``ts`` (zone-less wall clock)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    day_us = 86_400_000_000
    micros = C.epoch_micros(t)
    tod = F.pmod(micros, F.lit(day_us))
    day_start = micros - tod
    dow = F.dayofweek(t.cast("date"))  # 1 = Sunday ... 7 = Saturday
    weekend = dow.isin(1, 7)

    def ceil_to(step_s: int) -> Column:
        step = step_s * 1_000_000
        return (tod + F.lit(step - 1) - F.pmod(tod + F.lit(step - 1), F.lit(step)))

    first_wd = weekday_first_second * 1_000_000
    wd_tick = F.greatest(ceil_to(WEEKDAY_STEP), F.lit(first_wd))
    we_tick = ceil_to(WEEKEND_STEP)
    today = F.when(weekend, F.when(we_tick <= WEEKEND_LAST_SECOND * 1_000_000, we_tick))\
        .otherwise(F.when(wd_tick <= WEEKDAY_LAST_SECOND * 1_000_000, wd_tick))
    # Next day's first tick: Saturday follows Friday, Monday follows Sunday.
    next_first = F.when(dow.isin(6, 7), F.lit(0)).otherwise(F.lit(first_wd))
    slot = F.when(today.isNotNull(), day_start + today)\
        .otherwise(day_start + F.lit(day_us) + next_first)
    return F.timestamp_add("MICROSECOND", slot, F.expr(C.EPOCH_NTZ))


def assign_dispatch_slots(changes: DataFrame) -> DataFrame:
    """``change_id, change_ts, dispatch_at`` for every distinct change."""
    keys = changes.groupBy("change_id").agg(F.min("change_ts").alias("change_ts"))
    return keys.withColumn("dispatch_at", dispatch_slot("change_ts"))


def dispatch_batches(resolved: DataFrame) -> DataFrame:
    """Changes and documents per dispatch run, for runs that receive any."""
    return (resolved.withColumn("dispatch_at", dispatch_slot("change_ts"))
            .groupBy("dispatch_at")
            .agg(F.countDistinct("change_id").alias("changes"),
                 F.countDistinct("document_guid").alias("documents")))


def dispatch_batch_keys(pending: DataFrame, max_elements: int = 1000,
                        run_col: str | None = None) -> DataFrame:
    """Add ``batch_key``: the dispatch run that picks a row up (``run_col``, or by its update time)
    plus a queue-id range of ``max_elements`` ids, so no batch holds more than
    ``max_elements`` rows. No window is needed, so a run with very many rows still
    spreads over many tasks."""
    run = F.col(run_col) if run_col else dispatch_slot("last_updated")
    slot = F.date_format(run, "yyyy-MM-dd'T'HH:mm:ss")
    chunk = F.floor((F.col("queue_id") - 1) / F.lit(max_elements)).cast("long")
    return pending.withColumn("batch_key", F.concat_ws("#", slot, chunk.cast("string")))
