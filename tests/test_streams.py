"""Streams equal their batch results across a stop and restart; replays change nothing."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from glassline import schemas
from glassline.plans import jobs
from glassline.sources import tables as T
from glassline.streaming import export as X
from glassline.streaming import jobs as S
from helpers import rows_of_spark


def _stage(df, arrival, stage, parts=4):
    """Write ``df`` as ``parts`` files in arrival order; return writers per part."""
    # The test tables are small; one ordered window over them is fine here.
    ranked = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(arrival)))
    return [lambda k=k: ranked.filter(F.col("_p") == k).drop("_p").coalesce(1)
            .write.mode("append").parquet(stage) for k in range(1, parts + 1)]


def _same(a, b):
    return sorted(map(str, rows_of_spark(a))) == sorted(map(str, rows_of_spark(b)))


def test_touch_stream_equals_batch(spark, sf_small):
    raw = spark.read.schema(schemas.INSTALLATION_TOUCHES).parquet(
        T.table_path(sf_small, "installation_touches"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stage, out, ckpt = (os.path.join(base, n) for n in ("stage", "out", "ckpt"))
    writers = _stage(raw, "captured_at", stage)
    for w in writers[:2]:
        w()
    S.run_to_completion(S.stream_touch_installations(spark, stage, out, ckpt,
                                                     max_files_per_trigger=1))
    for w in writers[2:]:
        w()
    # Restart from the same checkpoint after more files arrived.
    S.run_to_completion(S.stream_touch_installations(spark, stage, out, ckpt,
                                                     max_files_per_trigger=1))
    installations = T.read_table(spark, sf_small, "installations")
    assert _same(S.current_installations(spark, installations, out),
                 jobs.touch_installations(spark, sf_small))


def test_detect_stream_equals_batch_and_replay_is_harmless(spark, sf_small):
    raw = spark.read.schema(schemas.INSTALLER_CHANGES).parquet(
        T.table_path(sf_small, "installer_changes"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stage, out, ckpt = (os.path.join(base, n) for n in ("stage", "out", "ckpt"))
    writers = _stage(raw, "captured_at", stage)
    for w in writers[:2]:
        w()
    S.run_to_completion(S.stream_detect_changes(spark, stage, out, ckpt,
                                                max_files_per_trigger=1))
    for w in writers[2:]:
        w()
    S.run_to_completion(S.stream_detect_changes(spark, stage, out, ckpt,
                                                max_files_per_trigger=1))
    expected = jobs.detect_installer_changes(spark, sf_small)
    assert _same(S.current_detected_changes(spark, out), expected)
    # Replaying the last micro-batch rewrites its own partition and changes nothing.
    log = spark.read.parquet(f"{out}/images")
    last = log.agg(F.max(F.col("batch_id").cast("long"))).first()[0]
    from glassline.sources import sinks
    replayed = (log.filter(F.col("batch_id").cast("long") == last)
                .drop("batch_id", sinks.BUCKET_COLUMN))
    sinks.write_bucketed(replayed, f"{out}/images", last, "change_id")
    assert _same(S.current_detected_changes(spark, out), expected)


def test_ingest_stream_equals_one_batch_run(spark, sf_small):
    raw = spark.read.schema(schemas.POSTED_BODIES).parquet(
        T.table_path(sf_small, "posted_bodies"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stage, out, ckpt = (os.path.join(base, n) for n in ("stage", "out", "ckpt"))
    writers = _stage(raw, "received_at", stage, parts=3)
    writers[0]()
    S.run_to_completion(S.stream_ingest(spark, stage, out, ckpt, max_files_per_trigger=1))
    for w in writers[1:]:
        w()
    # The same rows again: retries and repeats must add nothing.
    writers[0]()
    S.run_to_completion(S.stream_ingest(spark, stage, out, ckpt, max_files_per_trigger=1))
    got = S.stored_requests(spark, out).select(*S.REQUEST_COLUMNS)
    expected = jobs.outbox_requests(spark, sf_small).select(*S.REQUEST_COLUMNS)
    assert _same(got, expected)
    from glassline.sources import sinks
    from pyspark.sql import types as TT
    quarantined = sinks.read_table_or_empty(spark, f"{out}/quarantine", TT.StructType(
        [TT.StructField("body_id", TT.LongType()), TT.StructField("reason", TT.StringType())]))
    rejected = jobs.screen_posted_bodies(spark, sf_small).filter("outcome = 'rejected'")
    assert sorted(r.body_id for r in quarantined.collect()) == \
        sorted(r.body_id for r in rejected.collect())


def test_capture_stream_equals_history_replay(spark, sf_small):
    raw = spark.read.schema(schemas.INSTALLER_CHANGES).parquet(
        T.table_path(sf_small, "installer_changes"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stage, out, ckpt = (os.path.join(base, n) for n in ("stage", "out", "ckpt"))
    writers = _stage(raw, "captured_at", stage, parts=3)
    touches = T.table_path(sf_small, "installation_touches")
    writers[0]()
    S.run_to_completion(S.stream_capture(spark, sf_small, stage, touches, out, ckpt,
                                         max_files_per_trigger=1))
    for w in writers[1:]:
        w()
    S.run_to_completion(S.stream_capture(spark, sf_small, stage, touches, out, ckpt,
                                         max_files_per_trigger=1))
    streamed = S.current_queue(spark, out)
    replayed = jobs.capture_from_changes(
        spark, sf_small, T.read_installer_changes(spark, T.table_path(sf_small,
                                                                      "installer_changes")),
        T.read_installation_touches(spark, touches), os.path.join(base, "replay"), "all")
    cols = [c for c in schemas.QUEUE_COLUMNS if c not in ("queue_id", "promise_id")]
    assert _same(streamed.select(*cols), replayed.select(*cols))
    ids = [r.queue_id for r in streamed.select("queue_id").collect()]
    assert len(ids) == len(set(ids))


def test_queued_rows_keep_their_values(spark, sf_small):
    changes = T.read_installer_changes(spark, T.table_path(sf_small, "installer_changes"))
    touches = T.read_installation_touches(spark, T.table_path(sf_small, "installation_touches"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    half = changes.where("change_ts < '2025-01-01'")
    zones = jobs.parse_timezone_replies(spark, sf_small)
    first = jobs.capture_from_changes(spark, sf_small, half, touches, base, 0, zones=zones)
    assert first.where("time_zone IS NOT NULL").count() > 0
    # Since then every customer was renamed and every other job became invalid (made up).
    later = os.path.join(base, "later")
    os.mkdir(later)
    for name in schemas.SOURCE_TABLES:
        if name != "parties":
            os.symlink(T.table_path(sf_small, name), T.table_path(later, name))
    renamed = F.when(F.crc32("party_guid") % 2 == 0, F.lit("New Name"))
    (T.read_table(spark, sf_small, "parties").withColumn("name", renamed)
     .write.parquet(T.table_path(later, "parties")))
    top = first.agg(F.max("queue_id")).first()[0]
    second = jobs.capture_from_changes(spark, later, changes, touches, base, 1, after=top,
                                       prior=first, zones=zones)
    fixed = ["queue_id", "document_guid", "promise_id", "customer_first_name",
             "customer_last_name", "time_zone"]
    assert _same(first.select(*fixed), second.where(F.col("queue_id") <= top).select(*fixed))
    new = second.where(F.col("queue_id") > top).select("customer_last_name").distinct()
    assert [r[0] for r in new.collect()] == ["Name"]


def test_delivery_rounds_retry_only_pending(spark, sf_small):
    class _Answers:
        """A made-up partner for the test: accepts some requests, silent otherwise."""

        def send(self, request_id, body):
            return ("<ResultCode>1</ResultCode>", None) if int(request_id[-1], 16) % 2 \
                else (None, None)

    raw = spark.read.schema(schemas.POSTED_BODIES).parquet(
        T.table_path(sf_small, "posted_bodies"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stage, out, ckpt = (os.path.join(base, n) for n in ("stage", "out", "ckpt"))
    raw.write.parquet(stage)
    S.run_to_completion(S.stream_ingest(spark, stage, out, ckpt))
    # "k" is a made-up access key for the test.
    first = {r.request_id: r.request_status
             for r in S.deliver_round(spark, out, _Answers(), 0, "k").collect()}
    assert set(first.values()) <= {0, 2}
    second = {r.request_id: r.request_status
              for r in S.deliver_round(spark, out, _Answers(), 1, "k").collect()}
    assert second == first
    sent_again = spark.read.parquet(f"{out}/replies").filter("batch_id = '1'").count()
    assert sent_again == sum(1 for v in first.values() if v == 0)


def test_stream_deliver_runs_rounds_on_a_timer(spark, sf_small):
    import time

    class _Partner:
        """A made-up partner for the test that accepts everything."""

        def send(self, request_id, body):
            return "<ResultCode>1</ResultCode>", None

    raw = spark.read.schema(schemas.POSTED_BODIES).parquet(
        T.table_path(sf_small, "posted_bodies"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stage, out = os.path.join(base, "stage"), os.path.join(base, "out")
    raw.write.parquet(stage)
    S.run_to_completion(S.stream_ingest(spark, stage, out, os.path.join(base, "ckpt1")))
    # "k" is a made-up access key for the test.
    query = S.stream_deliver(spark, out, _Partner(), os.path.join(base, "ckpt2"), "k",
                             processing_time="1 second")
    try:
        deadline = time.time() + 120
        while time.time() < deadline and len(query.recentProgress) < 2:
            time.sleep(1)
    finally:
        query.stop()
    assert len(query.recentProgress) >= 2
    statuses = {r.request_status for r in S.current_outbox(spark, out).collect()}
    assert statuses == {2}


def _expected_messages(spark, location):
    """Messages by run, worked out row by row from the routed changes and the replayed queue."""
    rows = jobs.capture_from_changes(
        spark, location, jobs.read_installer_changes(spark, location),
        jobs.read_installation_touches(spark, location), tempfile.mkdtemp(prefix="run-", dir="/tmp"),
        "all").collect()
    by_opener = defaultdict(list)
    for row in sorted(rows, key=lambda r: r.queue_id):
        by_opener[row.document_guid, row.opened_by].append(row)
    runs = {r.change_id: r.dispatch_at for r in jobs.assign_dispatch_slots(spark, location).collect()}
    routed = defaultdict(list)
    for r in jobs.route_changes(spark, location).collect():
        routed[r.document_guid].append(r)
    found = {}
    for document, changes in routed.items():
        opened = []
        for r in sorted(changes, key=lambda r: (r.change_ts, r.change_id)):
            if r.action == "insert":
                opened = by_opener[document, r.change_id]
            for row in opened if r.action == "insert" else opened[-1:]:
                key = runs[r.change_id], row.queue_id
                update = r.action != "insert" and found.get(key, (True,))[-1]
                found[key] = (*key, document, row.promise_id, row.employee_id, row.date_completed,
                              r.change_id, update)
    return sorted(map(str, found.values()))


def _export(spark, location, stage, out, lateness, **options):
    S.run_to_completion(X.stream_export(
        spark, location, stage, T.table_path(location, "installation_touches"), out, f"{out}-checkpoint",
        lateness=lateness, max_files_per_trigger=2, **options))


@pytest.mark.parametrize("arrival", ["captured_at", "change_id % 7"])
def test_export_stream_sends_each_row_at_its_run(spark, sf_small, arrival):
    raw = spark.read.schema(schemas.INSTALLER_CHANGES).parquet(T.table_path(sf_small, "installer_changes"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stage, out = os.path.join(base, "stage"), os.path.join(base, "out")
    writers = _stage(raw, F.expr(arrival), stage, parts=2)
    # The second order of arrival is made up and has changes that are late by up to two years.
    lateness = "15 days" if arrival == "captured_at" else "800 days"
    writers[0]()
    _export(spark, sf_small, stage, out, lateness)
    early = X.sent_messages(spark, out).count()
    writers[1]()
    _export(spark, sf_small, stage, out, lateness)
    X.finish_export(spark, sf_small, T.table_path(sf_small, "installation_touches"), out)
    sent = X.sent_messages(spark, out)
    expected = _expected_messages(spark, sf_small)
    assert sorted(str(tuple(r)) for r in sent.collect()) == expected
    assert early > 0 or arrival != "captured_at"
    assert early < len(expected)
    # Running the last step again sends nothing and changes nothing.
    X.finish_export(spark, sf_small, T.table_path(sf_small, "installation_touches"), out,
                    acks_for=lambda batches: pytest.fail("sent again"))
    assert X.sent_messages(spark, out).count() == len(expected)


def test_unanswered_rows_go_out_with_the_next_run(spark, sf_small):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stage, out, outbox = (os.path.join(base, n) for n in ("stage", "out", "outbox"))
    raw = spark.read.schema(schemas.INSTALLER_CHANGES).parquet(T.table_path(sf_small, "installer_changes"))
    writers = _stage(raw, "captured_at", stage, parts=2)
    writers[0]()
    # The made-up endpoint is silent at first.
    _export(spark, sf_small, stage, out, "0 seconds", max_elements=25,
            acks_for=lambda b: b.select("batch_key", F.lit(None).cast("string").alias("reply")))
    assert X.sent_messages(spark, out).count() == 0
    assert {r[0] for r in X.exported_queue(spark, out).select("submission_result").collect()} == {0}
    writers[1]()
    _export(spark, sf_small, stage, out, "0 seconds", max_elements=25)
    X.finish_export(spark, sf_small, T.table_path(sf_small, "installation_touches"), out,
                    max_elements=25)
    queue = X.exported_queue(spark, out)
    assert {r.submission_result for r in queue.collect()} == {2}
    # The endpoint stores what was sent to it.
    bodies = (spark.read.parquet(f"{out}/bodies").select(*schemas.POSTED_BODIES.names))
    bodies.write.parquet(os.path.join(base, "posted"))
    S.run_to_completion(S.stream_ingest(spark, os.path.join(base, "posted"), outbox,
                                        os.path.join(base, "c2")))
    stored = S.stored_requests(spark, outbox)
    assert (stored.agg(F.sum("element_count")).first()[0]
            == spark.read.parquet(f"{out}/messages").count() >= queue.count())
    assert max(r.element_count for r in stored.collect()) <= 25


def test_compacted_log_holds_the_replayed_queue_and_capture_goes_on(spark, sf_small):
    raw = spark.read.schema(schemas.INSTALLER_CHANGES).parquet(T.table_path(sf_small, "installer_changes"))
    touches = T.table_path(sf_small, "installation_touches")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stage, out, ckpt = (os.path.join(base, n) for n in ("stage", "out", "ckpt"))
    asked = []

    def ask(coordinates):
        """The made-up service knows nothing about the first coordinates that it is asked for."""
        asked.append(sorted(map(tuple, coordinates.collect())))
        replies = T.read_timezone_replies(spark, T.table_path(sf_small, "timezone_replies"))
        return coordinates.join(replies, ["latitude", "longitude"], "left").withColumn(
            "reply", F.lit(None).cast("string") if len(asked) == 1 else F.col("reply"))

    index = os.path.join(base, "index")
    spark.read.parquet(touches).write.parquet(os.path.join(base, "saves"))
    S.run_to_completion(S.stream_touch_index(spark, os.path.join(base, "saves"), index, os.path.join(base, "ckpt2")))
    options = {"zones": S.growing_zones(spark, out, ask), "lateness": "15 days", "touch_index": index}
    for part in _stage(raw, "captured_at", stage, parts=2):
        part()
        S.run_to_completion(S.stream_capture(spark, sf_small, stage, touches, out, ckpt, **options))
        before = S.current_queue(spark, out)
        rows = sorted(map(str, rows_of_spark(before)))
        S.compact_queue_log(spark, out)
        assert sorted(map(str, rows_of_spark(S.queue_log(spark, out)))) == rows
        assert _same(S.current_queue(spark, out), before)
    S.finish_capture(spark, sf_small, touches, out, zones=options["zones"], touch_index=index)
    # Jobs whose changes came in order went on from their state: their history was not read again.
    routed, anew = (spark.read.parquet(f"{out}/{name}").select("batch_id", "document_guid").distinct()
                    for name in ("routed", "documents"))
    assert routed.join(anew, ["batch_id", "document_guid"], "left_anti").count() > 0
    versions = S.queue_log(spark, out).count()
    S.compact_queue_log(spark, out)
    S.compact_queue_log(spark, out)
    log = S.queue_log(spark, out)
    assert versions > log.count() == log.select("queue_id").distinct().count()
    replayed = jobs.replay_capture_history(spark, sf_small)
    fixed = [c for c in replayed.columns if c != "time_zone"]
    assert _same(log.select(*fixed), replayed.select(*fixed))
    assert len(os.listdir(os.path.join(out, "compacted"))) >= 2

    # Known coordinates are asked for once, the unanswered ones again.
    zones = {(r.latitude, r.longitude): r.time_zone
             for r in jobs.parse_timezone_replies(spark, sf_small).collect()}
    for earlier, later in combinations(asked[1:], 2):
        assert not [c for c in set(earlier) & set(later) if zones.get(c)]
    assert set(asked[0]) & set().union(*asked[1:])
    for row in S.branch_zones(spark, out).collect():
        mine = replayed.where((F.col("latitude") == row.latitude) & (F.col("longitude") == row.longitude))
        assert row.queue_rows == mine.count()
        assert row.time_zone in (None, zones.get((row.latitude, row.longitude)))
