"""Structured Streaming jobs that keep the installation, change, outbox and queue tables
current from their feeds.

Common rules:

* Sources are file streams read with declared schemas; each micro-batch is handled by
  ``foreachBatch`` and written to partitions named by the micro-batch id with dynamic
  overwrite, so a batch replayed after a restart replaces its own output and never
  doubles it.
* No watermark is set: late rows (days late) are never dropped.
* A replayed batch reads earlier state only from partitions before its own id.
* Current state is a view over the logs: the latest version per key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as TT
from pyspark.sql.streaming import StreamingQuery

from glassline import schemas
from glassline.operators import changes as CH
from glassline.operators import messages as M
from glassline.operators import queueing as Q
from glassline.operators import timezones as TZ
from glassline.session import fresh_work_path
from glassline.sources import sinks
from glassline.sources import tables as T

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def versions_before(df: DataFrame, batch_id: int) -> DataFrame:
    """The rows of a log that were written before a batch."""
    return df.filter(F.col(sinks.PARTITION_COLUMN).cast("long") < batch_id)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None, name: str) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# ---------------------------------------------------------------- installation touches

def stream_touch_installations(spark: SparkSession, touches_source: str, out: str,
                               checkpoint: str, available_now: bool = True,
                               processing_time: str | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the latest save time per installation from the touch feed.

    A streaming aggregate (``max`` per installation, update mode, state in RocksDB)
    emits the installations whose latest save moved; each micro-batch appends them to
    ``out/latest`` under its batch id. Repeated or replayed touches cannot change a max.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(schemas.INSTALLATION_TOUCHES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    latest = (reader.parquet(touches_source).groupBy("installation_guid")
              .agg(F.max("touched_at").alias("touched_at")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_partition(batch, f"{out}/latest", batch_id)

    stream = latest.writeStream.outputMode("update")
    stream = (stream.queryName("touch_installations").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if available_now:
        stream = stream.trigger(availableNow=True)
    elif processing_time:
        stream = stream.trigger(processingTime=processing_time)
    return stream.start()


def stream_touch_index(spark: SparkSession, touches_source: str, out: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Lay out the touch feed by installation as it arrives, for the capture stream.

    ``out/touches`` is a log in hash buckets of the installation, so a capture batch reads the
    saves of its own installations and not the whole feed.
    """
    reader = spark.readStream.schema(schemas.INSTALLATION_TOUCHES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_bucketed(batch.dropDuplicates(), f"{out}/touches", batch_id, "installation_guid")

    return _start(reader.parquet(touches_source), handle, checkpoint, available_now, processing_time,
                  "touch_index")


def indexed_touches(spark: SparkSession, out: str, installations: DataFrame) -> DataFrame:
    """The saves of some installations (``installation_guid``) from the index under ``out``.

    A save that arrived several times is there several times."""
    return sinks.read_buckets(spark, f"{out}/touches", schemas.INSTALLATION_TOUCHES, installations,
                              "installation_guid", 2 ** 62)


def current_installations(spark: SparkSession, installations: DataFrame, out: str) -> DataFrame:
    """Installations with ``last_updated`` raised to the latest streamed save."""
    latest_schema = TT.StructType([schemas.INSTALLATION_TOUCHES["installation_guid"],
                                   schemas.INSTALLATION_TOUCHES["touched_at"]])
    log = sinks.read_table_or_empty(spark, f"{out}/latest", latest_schema)
    return CH.touch_installations(installations, log.select("installation_guid", "touched_at"))


# ---------------------------------------------------------------- change detection

def stream_detect_changes(spark: SparkSession, changes_source: str, out: str,
                          checkpoint: str, available_now: bool = True,
                          processing_time: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Detect primary-installer changes as images arrive, in any order and any delay.

    Each micro-batch appends its images to ``out/images`` (laid out by hash bucket of
    the change id, so a batch reads back only the buckets it touched); for every
    (change, installation) it touched it re-pairs all images seen so far and writes that key's
    full set of detected pairs (possibly none) as a new version to ``out/detected`` and
    the key itself to ``out/keys``. The current result keeps, per key, the latest
    version, so a pair judged before its before-image arrived is replaced, not kept.
    """
    reader = spark.readStream.schema(schemas.INSTALLER_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(changes_source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        images = T.split_change_images(batch)[0]
        sinks.write_bucketed(images, f"{out}/images", batch_id, "change_id")
        keys = images.select("change_id", "installation_guid").distinct()
        history = (sinks.read_buckets(spark, f"{out}/images", schemas.INSTALLER_CHANGES,
                                      keys.select("change_id").distinct(), "change_id",
                                      batch_id)
                   .join(keys, ["change_id", "installation_guid"], "left_semi")
                   .dropDuplicates())
        detected = CH.detect_changes(CH.pair_change_images(history))
        sinks.write_partition(detected, f"{out}/detected", batch_id)
        sinks.write_partition(keys, f"{out}/keys", batch_id)

    return _start(feed, handle, checkpoint, available_now, processing_time, "detect_changes")


def current_detected_changes(spark: SparkSession, out: str) -> DataFrame:
    """Detected pairs from the latest version of every (change, installation) key."""
    key_schema = TT.StructType([TT.StructField("change_id", TT.LongType()),
                                TT.StructField("installation_guid", TT.StringType())])
    keys = sinks.read_table_or_empty(spark, f"{out}/keys", key_schema)
    latest = (keys.groupBy("change_id", "installation_guid")
              .agg(F.max(F.col(sinks.PARTITION_COLUMN).cast("long")).alias("_v")))
    pair_schema = CH.pair_change_images(
        spark.createDataFrame([], schemas.INSTALLER_CHANGES)).schema
    detected = sinks.read_table_or_empty(spark, f"{out}/detected", pair_schema)
    return (detected.withColumn("_v", F.col(sinks.PARTITION_COLUMN).cast("long"))
            .join(latest, ["change_id", "installation_guid", "_v"], "left_semi")
            .select(*CH.PAIR_COLUMNS))


# ---------------------------------------------------------------- posted bodies

def stream_ingest(spark: SparkSession, bodies_source: str, out: str, checkpoint: str,
                  max_elements: int = M.DEFAULT_MAX_ELEMENTS, legacy: bool = False,
                  available_now: bool = True, processing_time: str | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Turn posted bodies into pending outbox requests.

    Per micro-batch: drop body ids already handled by an earlier batch (retries and
    repeats add nothing), screen and parse the rest, write rejected bodies with their
    reason to ``out/quarantine``, and write one pending request per body chunk, with
    its nested elements, to ``out/requests``. Handled body ids go to ``out/seen``,
    laid out by hash bucket so a batch looks up only the buckets of its own ids.
    """
    reader = spark.readStream.schema(schemas.POSTED_BODIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(bodies_source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen_schema = TT.StructType([TT.StructField("body_id", TT.LongType()),
                                     TT.StructField("outcome", TT.StringType())])
        ids = batch.select("body_id").distinct()
        seen = sinks.read_buckets(spark, f"{out}/seen", seen_schema, ids, "body_id",
                                  batch_id - 1)
        fresh = batch.join(seen.select("body_id"), "body_id", "left_anti")
        parsed = M.parse_bodies(fresh).persist()
        try:
            sinks.write_partition(M.rejection_reason(parsed), f"{out}/quarantine", batch_id)
            elements = M.nest_elements(M.conform_types(M.flatten_elements(parsed)), legacy)
            requests = M.assemble_requests(elements, "body_id", max_elements)
            sinks.append_outbox(requests, f"{out}/requests", batch_id)
            sinks.write_bucketed(parsed.select("body_id", "outcome"), f"{out}/seen", batch_id,
                                 "body_id")
        finally:
            parsed.unpersist()

    return _start(feed, handle, checkpoint, available_now, processing_time, "ingest_bodies")


REQUEST_COLUMNS = ["request_id", "body_id", "chunk", "element_count", "first_queue_id",
                   "last_queue_id", "request_status"]


def stored_requests(spark: SparkSession, out: str) -> DataFrame:
    """Every request the ingest stream stored (with its nested elements)."""
    none = M.outbox_requests(spark.createDataFrame([], schemas.POSTED_BODIES))
    return sinks.read_stored(spark, f"{out}/requests", none.schema)


def run_to_completion(query: StreamingQuery, timeout_seconds: int = 1800) -> None:
    """Wait for an ``availableNow`` stream to finish; raise its error if it failed."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name} did not finish in {timeout_seconds} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- queue capture

CLOCK_SCHEMA = TT.StructType([TT.StructField("horizon", TT.TimestampNTZType())])
DUE_SCHEMA = TT.StructType(schemas.INSTALLER_CHANGES.fields
                           + [TT.StructField("dispatch_at", TT.TimestampNTZType())])


def release_changes(spark: SparkSession, images: DataFrame | None, out: str, version: int,
                    lateness: str) -> DataFrame:
    """The change images whose dispatch run has come, with that run (``dispatch_at``).

    The clock stands at the latest arrival less ``lateness`` (an interval such as
    ``14 days``). Images wait in ``out/waiting`` until it reaches their run, so changes that
    arrive out of order, but no later than that, are released in the order of their times. One
    that is later still joins the next run. Without ``images`` the clock goes on to the last run
    that anything waits for. Images released before are left out; repeated ones count once.
    """
    version_of = F.col(sinks.PARTITION_COLUMN).cast("long")
    clock = versions_before(sinks.read_table_or_empty(spark, f"{out}/clock", CLOCK_SCHEMA), version)
    before, last = clock.agg(F.max("horizon"), F.max(version_of)).first()
    waiting = (sinks.read_table_or_empty(spark, f"{out}/waiting", DUE_SCHEMA)
               .where(version_of == F.lit(last)).drop(sinks.PARTITION_COLUMN))
    if images is not None:
        run = Q.dispatch_slot("change_ts")
        if before is not None:
            run = F.greatest(run, Q.dispatch_slot(F.lit(before).cast("timestamp_ntz")
                                                  + F.expr("INTERVAL 1 MICROSECOND")))
        known = sinks.read_buckets(spark, f"{out}/changes", schemas.INSTALLER_CHANGES,
                                   images, "installation_guid", version - 1, exact=False)
        copy = ["change_id", "image", "installer_guid"]
        # Few images come again. Stored, their small size is known before the images are joined.
        again = sinks.materialize(known.select(*copy).join(images.select(*copy), copy, "left_semi"),
                                  fresh_work_path(spark, "again"))
        waiting = waiting.unionByName(images.withColumn("dispatch_at", run)
                                      .join(again, copy, "left_anti"))
        waiting = waiting.groupBy(*schemas.INSTALLER_CHANGES.names).agg(
            F.min("dispatch_at").alias("dispatch_at"))
        now = F.max("captured_at") - F.expr(f"INTERVAL {lateness}")
    else:
        now = F.max("dispatch_at")
    waiting = sinks.materialize(waiting, fresh_work_path(spark, "waiting"))
    horizon = max(filter(None, [before, waiting.agg(now).first()[0]]), default=None)
    due = F.coalesce(F.col("dispatch_at") <= F.lit(horizon).cast("timestamp_ntz"), F.lit(False))
    sinks.write_partition(waiting.where(~due), f"{out}/waiting", version)
    sinks.write_partition(spark.createDataFrame([(horizon,)], CLOCK_SCHEMA), f"{out}/clock", version)
    return waiting.where(due)


STATE_SCHEMA = TT.StructType([
    TT.StructField("installation_guid", TT.StringType()), TT.StructField("document_guid", TT.StringType()),
    TT.StructField("generation", TT.IntegerType()), TT.StructField("opened_by", TT.LongType()),
    TT.StructField("opened_at", TT.TimestampNTZType()),
    TT.StructField("last_change", TT.StructType([TT.StructField("change_ts", TT.TimestampNTZType()),
                                                 TT.StructField("change_id", TT.LongType())])),
    TT.StructField("version", TT.LongType())])


def document_state(spark: SparkSession, out: str, installations: DataFrame, version: int) -> DataFrame:
    """What the capture stream knew as of a version about the documents of some installations.

    One row per installation and document (NULL if it has none): the document's latest
    ``generation`` (0 before its first row) with the change that opened it, and the
    ``last_change`` of the installation.
    """
    log = sinks.read_buckets(spark, f"{out}/state", STATE_SCHEMA, installations,
                             "installation_guid", version)
    latest = log.groupBy("installation_guid").agg(F.max("version").alias("version"))
    return log.join(latest, ["installation_guid", "version"], "left_semi")


def _continued(images: DataFrame, state: DataFrame, documents: DataFrame) -> DataFrame:
    """The state of installations that can go on from it: all their new images are later than
    the last change, and none of their documents is new."""
    first = images.groupBy("installation_guid").agg(
        F.min(F.struct("change_ts", "change_id")).alias("_first"))
    new = documents.join(state, ["installation_guid", "document_guid"], "left_anti")
    return (state.join(first, "installation_guid").where(F.col("_first") > F.col("last_change"))
            .drop("_first").join(new, "installation_guid", "left_anti"))


def _store_state(spark: SparkSession, out: str, version: int, images: DataFrame, state: DataFrame,
                 documents: DataFrame) -> None:
    """Write the state of the installations in ``images`` after a version."""
    last = (images.select("installation_guid", F.struct("change_ts", "change_id").alias("c"))
            .unionByName(state.select("installation_guid", F.col("last_change").alias("c")))
            .groupBy("installation_guid").agg(F.max("c").alias("last_change")))
    opened = F.struct("generation", "opened_by", "opened_at")
    latest = (sinks.read_partition(spark, f"{out}/generations", version).groupBy("document_guid")
              .agg(F.max_by(opened, "generation").alias("_g")).select("document_guid", "_g.*"))
    rows = (last.join(documents, "installation_guid", "left").join(latest, "document_guid", "left")
            .fillna(0, ["generation"]).withColumn("version", F.lit(version).cast("long")))
    sinks.write_bucketed(rows.select(*STATE_SCHEMA.names), f"{out}/state", version, "installation_guid")


def capture_images(spark: SparkSession, location: str, images: DataFrame, touches_path: str,
                   out: str, version: int, threshold: int = 1, zones=None,
                   touch_index: str | None = None) -> DataFrame:
    """Bring the queue under ``out`` up to date with some change images, as version ``version``.

    See ``stream_capture``. Returns the rows that it wrote.
    """
    from glassline.plans import jobs as J
    ids_schema = TT.StructType([TT.StructField("max_id", TT.LongType())])
    sinks.write_bucketed(images, f"{out}/changes", version, "installation_guid")
    touched = images.select("installation_guid").distinct()
    documents = sinks.materialize(
        CH.document_map(touched, *(T.read_table(spark, location, name) for name in
                                   ("job_documents", "installations", "installers"))),
        fresh_work_path(spark, "mapped"))
    state = sinks.materialize(document_state(spark, out, touched, version - 1),
                              fresh_work_path(spark, "state"))
    carried = sinks.materialize(_continued(images, state, documents), fresh_work_path(spark, "carried"))
    others = touched.join(carried, "installation_guid", "left_anti")
    # Stored once, as several steps below read it.
    history = sinks.materialize(
        sinks.read_buckets(spark, f"{out}/changes", schemas.INSTALLER_CHANGES, others,
                           "installation_guid", version)
        .unionByName(images.join(carried, "installation_guid", "left_semi")).drop("captured_at"),
        fresh_work_path(spark, "history"))
    prior = captured_rows(spark, out, version - 1)
    ids = versions_before(sinks.read_table_or_empty(spark, f"{out}/ids", ids_schema), version)
    after = ids.agg(F.max("max_id")).first()[0] or 0
    touches = (indexed_touches(spark, touch_index, touched) if touch_index
               else T.read_installation_touches(spark, touches_path, dedupe=False))
    written = J.capture_from_changes(spark, location, history, touches, out, version,
                                     threshold, after=after, prior=prior, zones=zones,
                                     carried=carried.where("document_guid IS NOT NULL"),
                                     mapping=documents)
    _store_state(spark, out, version, images, state, documents)
    top = written.agg(F.max("queue_id").alias("m")).first()["m"]
    sinks.write_partition(spark.createDataFrame([(max(top or 0, after),)], ids_schema),
                          f"{out}/ids", version)
    return written


def stream_capture(spark: SparkSession, location: str, changes_source: str,
                   touches_path: str, out: str, checkpoint: str, threshold: int = 1,
                   available_now: bool = True, processing_time: str | None = None,
                   max_files_per_trigger: int | None = None, zones=None,
                   lateness: str | None = None, after_capture=None,
                   touch_index: str | None = None) -> StreamingQuery:
    """Keep the queue current from the installer change feed, one increment per batch.

    Each micro-batch handles only the documents whose installations it touched (detect,
    debounce, snapshot, validate, number, amend). They go on from the last change and generation
    in ``out/state``, so a job with a long history costs no more than others. Only when a
    change comes late or again, or a document is new, are the installation's earlier images read
    back from ``out/changes`` and its documents worked out anew; saves that arrive after a change
    was routed count from then on only. Both logs are laid out by hash bucket of the
    installation, so a batch reads only the buckets it touched. Generations already
    in the queue keep their rows; new ones are numbered after the largest id so far
    (kept in the small ``out/ids`` log). Rows without a time zone take it from ``zones``
    when given: a table (``latitude, longitude, time_zone``), or a function that gives it for the
    rows (see ``growing_zones``). New and amended rows are written as a version of their own;
    the current queue holds the latest version of each row, and of a document worked out anew
    only what was written since. A replayed
    batch reads only versions before its own and rewrites its own, so a restart
    changes nothing.

    With ``lateness``, changes are held back until their dispatch run is that far behind the
    latest arrival (see ``release_changes``), so ids follow the order of change times whatever
    the order of arrival; ``finish_capture`` takes in the rest. Saves are read from the table
    ``touches_path``, or from the folder that ``stream_touch_index`` keeps, if ``touch_index``
    names one. ``after_capture(version, due,
    rows)`` is called with each version that is written.
    """
    reader = spark.readStream.schema(schemas.INSTALLER_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(changes_source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = 2 * batch_id
        if lateness is None:
            due = sinks.materialize(T.split_change_images(batch)[0], fresh_work_path(spark, "arrived"))
        else:
            due = release_changes(spark, T.known_images(batch), out, version, lateness)
        rows = capture_images(spark, location, due.select(*schemas.INSTALLER_CHANGES.names),
                              touches_path, out, version, threshold, zones, touch_index)
        if after_capture is not None:
            after_capture(version, due, rows)

    return _start(feed, handle, checkpoint, available_now, processing_time, "capture_queue")


def finish_capture(spark: SparkSession, location: str, touches_path: str, out: str,
                   threshold: int = 1, zones=None, after_capture=None,
                   touch_index: str | None = None) -> None:
    """Take in all changes that a stopped capture stream with ``lateness`` still holds back.

    The stream can go on afterwards. Versions of the stream are even, this one is the odd number
    behind its last, so that running it again after a failure replaces what it wrote.
    """
    clock = sinks.read_table_or_empty(spark, f"{out}/clock", CLOCK_SCHEMA)
    last = clock.agg(F.max(F.col(sinks.PARTITION_COLUMN).cast("long"))).first()[0]
    if last is None:
        return
    version = last | 1
    due = release_changes(spark, None, out, version, "0 seconds")
    rows = capture_images(spark, location, due.select(*schemas.INSTALLER_CHANGES.names),
                          touches_path, out, version, threshold, zones, touch_index)
    if after_capture is not None:
        after_capture(version, due, rows)


ROW_SCHEMA = TT.StructType(schemas.QUEUE_SCHEMA.fields + [
    TT.StructField("opened_by", TT.LongType()), TT.StructField("opened_at", TT.TimestampNTZType()),
    TT.StructField("gen_rank", TT.IntegerType())])
COMPACTED_SCHEMA = TT.StructType([TT.StructField("folder", TT.StringType())])


def _log(spark: SparkSession, out: str, before: int | None = None
         ) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """The queue log as its last compaction left it, and since then: compacted rows, documents
    and row versions written later, and the last version in the compacted rows (-1 if none)."""
    document = TT.StructType([TT.StructField("document_guid", TT.StringType())])
    docs = sinks.read_table_or_empty(spark, f"{out}/documents", document)
    rows = sinks.read_table_or_empty(spark, f"{out}/queue", ROW_SCHEMA)
    pointers = sinks.read_table_or_empty(spark, f"{out}/compacted", COMPACTED_SCHEMA)
    if before is not None:
        docs, rows, pointers = (versions_before(df, before) for df in (docs, rows, pointers))
    version = F.col(sinks.PARTITION_COLUMN).cast("long")
    upto, folder = pointers.agg(F.max(version), F.max_by("folder", version)).first()
    if upto is None:
        return spark.createDataFrame([], ROW_SCHEMA), docs, rows, -1
    base = spark.read.schema(ROW_SCHEMA).parquet(f"{out}/{folder}")
    return base, docs.where(version > upto), rows.where(version > upto), upto


def captured_rows(spark: SparkSession, out: str, version: int | None = None) -> DataFrame:
    """The queue as of a version (by default the last) with the change that opened each row."""
    base, docs, rows, _ = _log(spark, out, None if version is None else version + 1)
    version = F.col(sinks.PARTITION_COLUMN).cast("long")
    anew = docs.groupBy("document_guid").agg(F.max(version).alias("_since"))
    last = rows.groupBy("queue_id").agg(F.max(version).alias("_v"))
    newer = (rows.withColumn("_v", version).join(last, ["queue_id", "_v"], "left_semi")
             .join(anew, "document_guid", "left")
             .where(F.col("_since").isNull() | (F.col("_v") >= F.col("_since")))
             .drop("_v", "_since", sinks.PARTITION_COLUMN))
    return (base.join(anew, "document_guid", "left_anti").join(last, "queue_id", "left_anti")
            .unionByName(newer.select(*base.columns)))


def current_queue(spark: SparkSession, out: str) -> DataFrame:
    """The queue the capture stream leaves: each document's latest version."""
    return captured_rows(spark, out).select(*schemas.QUEUE_COLUMNS)


def queue_log(spark: SparkSession, out: str) -> DataFrame:
    """All versions of queue rows that readers of the log have to go through."""
    base, _, rows, _ = _log(spark, out)
    return base.unionByName(rows.drop(sinks.PARTITION_COLUMN)).select(*schemas.QUEUE_COLUMNS)


def compact_queue_log(spark: SparkSession, out: str) -> None:
    """Store the current queue as one table, so that readers skip the versions behind it.

    The new table lies in a folder of its own. Only when it is complete does an entry in
    ``out/compacted`` point to it, so the queue can be read at any time and a compaction that
    was cut off has no effect. The stream must not be running. Older versions stay on disk for a
    replayed batch; partitions up to the entry's number are no longer read once another batch
    has followed. Compacting a log without newer versions does nothing.
    """
    _, docs, rows, _ = _log(spark, out)
    versions = docs.select(sinks.PARTITION_COLUMN).union(rows.select(sinks.PARTITION_COLUMN))
    last = versions.agg(F.max(F.col(sinks.PARTITION_COLUMN).cast("long"))).first()[0]
    if last is None:
        return
    folder = f"queue_upto_{last}_{uuid.uuid4().hex}"
    captured_rows(spark, out).hint("rebalance").write.parquet(f"{out}/{folder}")
    sinks.write_partition(spark.createDataFrame([(folder,)], COMPACTED_SCHEMA),
                          f"{out}/compacted", last)


# ---------------------------------------------------------------- time zones

ZONE_SCHEMA = TT.StructType([TT.StructField("latitude", schemas.DEC),
                             TT.StructField("longitude", schemas.DEC),
                             TT.StructField("time_zone", TT.StringType())])


def growing_zones(spark: SparkSession, out: str, ask):
    """A ``zones`` function for ``stream_capture`` that looks up coordinates as rows need them.

    ``ask(coordinates)`` gives ``latitude, longitude, reply`` for the pairs it is given, for
    example ``lookup_zones`` with a service. Answers go to ``out/zones``, one partition per
    version. Coordinates with a zone are never asked for again; those without are, each time a
    later change needs them.
    """
    def zones(queue: DataFrame, version: str | int) -> DataFrame:
        known = known_zones(spark, out)
        missing = TZ.coordinates_to_look_up(queue).join(known, ["latitude", "longitude"], "left_anti")
        found = TZ.parse_timezone_replies(ask(missing))
        # A replayed version keeps what it had found and adds the rest.
        mine = (sinks.read_table_or_empty(spark, f"{out}/zones", ZONE_SCHEMA)
                .where(F.col(sinks.PARTITION_COLUMN) == str(version)).drop(sinks.PARTITION_COLUMN))
        both = sinks.materialize(mine.unionByName(found), fresh_work_path(spark, "zones"))
        sinks.write_partition(both, f"{out}/zones", version)
        return known_zones(spark, out)
    return zones


def known_zones(spark: SparkSession, out: str) -> DataFrame:
    """The zone of every pair of coordinates that has one so far."""
    log = sinks.read_table_or_empty(spark, f"{out}/zones", ZONE_SCHEMA)
    return (log.where("time_zone IS NOT NULL").groupBy("latitude", "longitude")
            .agg(F.min("time_zone").alias("time_zone")))


def branch_zones(spark: SparkSession, out: str) -> DataFrame:
    """The coordinates in the current queue: zone, first change that queued a row with them,
    and number of rows."""
    return (captured_rows(spark, out).groupBy("latitude", "longitude")
            .agg(F.max("time_zone").alias("time_zone"), F.min("opened_at").alias("first_change_ts"),
                 F.count("*").alias("queue_rows")))


# ---------------------------------------------------------------- outbox delivery

STATUS_SCHEMA = TT.StructType([TT.StructField("request_id", TT.StringType()),
                               TT.StructField("request_status", TT.IntegerType())])


def current_outbox(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Stored requests with their latest status (pending when never settled), or with the
    status they had before delivery round ``before``."""
    requests = stored_requests(spark, out)
    log = sinks.read_table_or_empty(spark, f"{out}/status", STATUS_SCHEMA)
    if before is not None:
        log = versions_before(log, before)
    version = F.col(sinks.PARTITION_COLUMN).cast("long")
    latest = (log.groupBy("request_id")
              .agg(F.max_by("request_status", version).alias("_status")))
    return (requests.join(latest, "request_id", "left")
            .withColumn("request_status", F.coalesce("_status", "request_status"))
            .drop("_status"))


def pending_requests(spark: SparkSession, out: str, before: int) -> DataFrame:
    """The requests that wait for delivery round ``before``, with their elements.

    Narrow columns tell which requests wait; only the partitions that hold any are read whole.
    """
    none = M.outbox_requests(spark.createDataFrame([], schemas.POSTED_BODIES)).schema
    requests = sinks.read_table_or_empty(spark, f"{out}/requests", none)
    settled = versions_before(sinks.read_table_or_empty(spark, f"{out}/status", STATUS_SCHEMA), before)
    waiting = sinks.materialize(
        requests.where("request_status = 0").select("request_id", sinks.PARTITION_COLUMN)
        .join(settled.where("request_status <> 0").select("request_id"), "request_id", "left_anti"),
        fresh_work_path(spark, "pending"))
    parts = [r[0] for r in waiting.select(sinks.PARTITION_COLUMN).distinct().collect()]
    return (requests.where(F.col(sinks.PARTITION_COLUMN).isin(parts)).drop(sinks.PARTITION_COLUMN)
            .join(waiting.select("request_id"), "request_id", "left_semi"))


def deliver_round(spark: SparkSession, out: str, transport, attempt_id: int,
                  access_key: str, namespace: str | None = None) -> DataFrame:
    """One delivery round over the current outbox: send every pending request, write
    the replies (``out/replies``) and then the statuses that changed (``out/status``) under
    ``attempt_id``. Run it at start-up and on a schedule (every 30 seconds); an
    unanswered request stays pending and is sent again next round. Rerunning an
    attempt id replaces its own output."""
    from glassline.plans import jobs as J
    pending = pending_requests(spark, out, attempt_id)
    settled = J.deliver_pending(spark, pending, transport, out, attempt_id, access_key,
                                namespace)
    sinks.write_partition(settled.where("request_status <> 0")
                          .select("request_id", "request_status"), f"{out}/status", attempt_id)
    return current_outbox(spark, out).drop("elements")


def stream_deliver(spark: SparkSession, out: str, transport, checkpoint: str,
                   access_key: str, namespace: str | None = None,
                   processing_time: str = "30 seconds") -> StreamingQuery:
    """Run a delivery round at start-up and then on every trigger (default 30 s).

    A rate source supplies the ticks; its checkpoint numbers the rounds, so after a
    restart a round that was cut off is rerun under the same id and replaces its own
    replies and statuses.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def handle(batch: DataFrame, batch_id: int) -> None:
        deliver_round(spark, out, transport, batch_id, access_key, namespace)

    return (ticks.writeStream.queryName("deliver_outbox").foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=processing_time).start())
