"""Installer sync, comparison of sent messages with jobs, and resending, on made-up rows."""

from __future__ import annotations

import datetime as dt
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from glassline import schemas
from glassline.operators import changes as CH
from glassline.operators import messages as M
from glassline.operators import reconcile as R
from glassline.plans import jobs
from glassline.session import fresh_work_path
from glassline.sources import sinks
from glassline.streaming import jobs as streams

# Tasks cannot import this file, so its made-up partner travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def at(minute):
    return dt.datetime(2025, 3, 1, 12, minute)


def test_sync_installers(spark):
    table = spark.createDataFrame(
        [("kept", "i1", "e1", 0, None, at(1)), ("newer", "i1", "e1", 0, None, at(30)),
         ("gone", "i1", "e1", 0, None, at(1)), ("changed", "i1", "e1", 0, at(1), at(5))],
        schemas.SOURCE_SCHEMAS["installers"])

    def image(change, minute, kind, guid, employee):
        return (change, at(minute), kind, guid, "i1", employee, 0, None, at(minute), at(59))
    feed = spark.createDataFrame(
        [image(1, 5, "after", "newer", "e2"), image(2, 5, "before", "gone", "e1"),
         image(4, 5, "before", "changed", "e2"), image(4, 5, "after", "changed", None),
         image(3, 5, "after", "changed", "e9"), image(5, 6, "after", "added", "e3"),
         image(6, 7, "after", "brief", "e3"), image(7, 8, "before", "brief", "e3")],
        schemas.INSTALLER_CHANGES)
    once = CH.sync_installers(table, feed)
    got = {r.installer_guid: (r.employee_guid, r.last_updated) for r in once.collect()}
    assert got == {"kept": ("e1", at(1)), "newer": ("e1", at(30)), "changed": (None, at(5)),
                   "added": ("e3", at(6))}
    assert sorted(CH.sync_installers(once, feed).collect()) == sorted(once.collect())


def _messages(spark, rows):
    """Typed messages from (body_id, position, minute, document, employee id)."""
    base = spark.createDataFrame(rows, "body_id long, position int, sent_at timestamp_ntz, "
                                       "document_guid string, employee_id string")
    types = dict(schemas.QUEUE_FIELDS)
    rest = [F.lit(None).cast(types[c]).alias(c) for c in M.CONFORMED_COLUMNS
            if c not in base.columns]
    return base.select("*", F.col("position").cast("long").alias("queue_id"), *rest)


def test_reconcile_sent_jobs(spark):
    messages = _messages(spark, [
        (1, 0, at(1), "a", "old"), (2, 0, at(2), "A", " e1 "), (3, 0, at(3), "B", "e1"),
        (4, 0, at(4), "X", "e1"), (5, 0, at(5), None, "e1")])
    types = dict(schemas.SNAPSHOT_FIELDS)
    jobs_now = spark.createDataFrame([("A", "e0"), ("A", "e1"), ("B", "e2"), ("C", "e1")],
                                     "document_guid string, employee_id string")
    snapshot = jobs_now.select("*", *[F.lit(None).cast(types[c]).alias(c)
                                      for c in schemas.SNAPSHOT_COLUMNS
                                      if c not in jobs_now.columns])
    got = {r.document_guid: (r.state, r.body_id, r.differs)
           for r in R.reconcile_sent_jobs(messages, snapshot).collect()}
    assert got == {"A": ("current", 2, []), "B": ("stale", 3, ["employee_id"]),
                   "C": ("unsent", None, []), "X": ("unknown", 4, [])}


def test_resend_leaves_out_replaced_messages(spark):
    messages = _messages(spark, [
        (1, 0, at(1), "a", "e"), (2, 0, at(2), "A", "e"), (1, 1, at(1), "b", "e"),
        (3, 0, at(3), None, "e"), (1, 2, at(1), None, "e"), (3, 1, at(3), "c", "e"),
        (1, 3, at(1), "C", "e")])
    outcomes = spark.createDataFrame([(1, 0, 3), (2, 0, 2), (3, 0, 3)],
                                     "body_id long, chunk int, request_status int")
    outbox = fresh_work_path(spark, "outbox")
    for _ in range(2):
        again = jobs.resend_failed_messages(spark, messages, outcomes, outbox, "outage")
        assert sorted((r.body_id, r.position, r.document_guid) for r in again.collect()
                      if r.document_guid) == [(1, 1, "b"), (3, 1, "c")]
        assert again.where("document_guid IS NULL").count() == 2
    stored = streams.stored_requests(spark, outbox)
    assert sorted((r.body_id, r.element_count, r.request_status) for r in stored.collect()) == [
        (1, 2, 0), (3, 2, 0)]
    # Once the first body was sent again with success, only the third is left.
    later = outcomes.union(spark.createDataFrame([(1, 0, 2)], outcomes.schema))
    again = jobs.resend_failed_messages(spark, messages, later, outbox, "second outage")
    assert {r.body_id for r in again.collect()} == {3}


def test_corrections_queue_outdated_jobs_once(spark, sf_medium):
    out = fresh_work_path(spark, "corrections")
    states = jobs.reconcile_sent_jobs(spark, sf_medium).where("state = 'stale'").collect()
    top = jobs.conform_element_types(spark, sf_medium).agg(F.max("queue_id")).first()[0]
    stale = {r.document_guid for r in states}
    expected = sorted((r.document_guid, r.employee_id or "") for r in
                      jobs.validate_snapshot_rows(spark, sf_medium).collect()
                      if r.document_guid.upper() in stale and not r.violations)
    assert expected
    for _ in range(2):
        jobs.queue_corrections_to(spark, sf_medium, out)
        rows = spark.read.parquet(f"{out}/queue").orderBy("queue_id").collect()
        assert [r.queue_id for r in rows] == list(range(top + 1, top + 1 + len(expected)))
        assert sorted((r.document_guid, r.employee_id or "") for r in rows) == expected
        assert {(r.submission_result, r.time_zone) for r in rows} == {(0, None)}


def test_empty_rewrite_empties_the_partition(spark):
    path = fresh_work_path(spark, "log")
    rows = spark.range(3)
    sinks.write_partition(rows, path, "load 1")
    sinks.write_partition(rows, path, "load 2")
    sinks.write_partition(rows.where("id < 0"), path, "load 1")
    assert sinks.read_partition(spark, path, "load 1").count() == 0
    assert sinks.read_partition(spark, path, "load 2").count() == 3


class Answering:
    """A made-up partner that accepts everything."""

    def send(self, request_id, body):
        return "<R><ResultCode>1</ResultCode></R>", None


def test_delivery_rounds_write_only_what_changed(spark, sf_small):
    out = fresh_work_path(spark, "outbox")
    assert streams.deliver_round(spark, out, Answering(), 0, "made-up-key").count() == 0
    sinks.append_outbox(jobs.outbox_requests(spark, sf_small), out + "/requests", 0)
    sent = streams.deliver_round(spark, out, Answering(), 1, "made-up-key")
    assert {r.request_status for r in sent.select("request_status").distinct().collect()} == {2}
    streams.deliver_round(spark, out, Answering(), 2, "made-up-key")
    log = spark.read.parquet(out + "/status")
    assert log.where("batch_id = 2").count() == 0 < log.where("batch_id = 1").count()
