"""Queue rules on small rows built here: validation, numbering, filters, transitions."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from glassline import schemas
from glassline.operators import queueing as Q
from glassline.operators import timezones as TZ
from glassline.operators import delivery as D


def _snapshot_row(**over):
    base = {c: None for c in schemas.SNAPSHOT_COLUMNS}
    base.update(database_name="jobs", document_guid="D1", location_id="SN1",
                latitude=None, longitude=None, manager_first_name="M", manager_last_name="L",
                manager_email="m@x", employee_first_name="E", employee_last_name="F",
                employee_email="e@x", customer_first_name="C", customer_last_name="D",
                comm_preference=0, date_quoted=dt.datetime(2024, 1, 1), vehicle_make="VW",
                delete_flag=False, installer_order=0, submission_result=0)
    base.update(over)
    return base


def _frame(spark, rows):
    from decimal import Decimal
    for r in rows:
        for c in ("latitude", "longitude"):
            if r[c] is None:
                r[c] = Decimal("1.5")
    schema = ", ".join(f"{n} {t.simpleString()}" for n, t in schemas.SNAPSHOT_FIELDS)
    return spark.createDataFrame([tuple(r[c] for c in schemas.SNAPSHOT_COLUMNS) for r in rows],
                                 schema)


def test_violations(spark):
    rows = [_snapshot_row(employee_email=None), _snapshot_row(vehicle_make="x" * 21),
            _snapshot_row(employee_first_name=""), _snapshot_row(branch_short_id="ABCDE",
                                                                 manager_email=None)]
    got = [r.violations for r in Q.validate_rows(_frame(spark, rows)).collect()]
    assert got == [["employee_email"], ["vehicle_make"], [], ["branch_short_id",
                                                               "manager_email"]]


def test_filter_needs_timezone_and_enrich(spark):
    from decimal import Decimal
    queue = spark.createDataFrame([
        (1, "  ", 3, Decimal("1.5"), Decimal("2.5")),
        (2, None, 2, Decimal("1.5"), Decimal("2.5")),
        (3, None, 0, None, Decimal("2.5")),
        (4, "America/Denver", 0, Decimal("1.5"), Decimal("2.5")),
        (5, None, 0, Decimal("9.5"), Decimal("9.5")),
    ], "queue_id long, time_zone string, submission_result int, latitude decimal(18,8), "
       "longitude decimal(18,8)")
    assert sorted(r.queue_id for r in Q.filter_needs_timezone(queue).collect()) == [1, 5]
    zones = spark.createDataFrame([(Decimal("9.5"), Decimal("9.5"), "America/Chicago")],
                                  "latitude decimal(18,8), longitude decimal(18,8), time_zone string")
    after, unresolved = TZ.enrich_timezone(queue, zones)
    got = {r.queue_id: (r.time_zone, r.submission_result) for r in after.collect()}
    # No match: the zone stays NULL and the row is released anyway; status 2 untouched.
    assert got[1] == (None, 0) and got[2] == (None, 2) and got[5] == ("America/Chicago", 0)
    assert got[4] == ("America/Denver", 0) and got[3] == (None, 0)
    assert [(float(r.latitude), float(r.longitude)) for r in unresolved.collect()] == [(1.5, 2.5)]


def test_parse_timezone_replies(spark):
    from decimal import Decimal
    replies = spark.createDataFrame([
        (Decimal(1), Decimal(1), "<geonames><timezone><timezoneId>America/Denver</timezoneId>"
                                 "</timezone></geonames>"),
        (Decimal(2), Decimal(2), "<geonames><status/></geonames>"),
        (Decimal(3), Decimal(3), "<geonames>"),
        (Decimal(4), Decimal(4), None),
        (Decimal(5), Decimal(5), "<geonames><timezone><timezoneId>" + "Z" * 60
                                 + "</timezoneId></timezone></geonames>"),
    ], "latitude decimal(18,8), longitude decimal(18,8), reply string")
    got = [r.time_zone for r in TZ.parse_timezone_replies(replies).orderBy("latitude").collect()]
    assert got == ["America/Denver", None, None, None, "Z" * 50]


def test_claim_and_settle(spark):
    queue = spark.createDataFrame([(1, 0), (2, 0), (3, 3), (4, 0)],
                                  "queue_id long, submission_result int")
    claims = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "queue_id long, batch_key string")
    acks = spark.createDataFrame([("a", "true"), ("b", "oops")], "batch_key string, reply string")
    claimed = Q.claim_pending(queue, claims)
    assert {r.queue_id: r.submission_result for r in claimed.collect()} == {1: 1, 2: 1, 3: 3, 4: 0}
    settled = Q.settle_queue(claimed, claims, acks)
    assert {r.queue_id: r.submission_result for r in settled.collect()} == {1: 2, 2: 0, 3: 2, 4: 0}


def test_settle_outbox_unanswered_stays_pending(spark):
    outbox = spark.createDataFrame([("r1", 0), ("r2", 0), ("r3", 0)],
                                   "request_id string, request_status int")
    replies = spark.createDataFrame([("r1", "<ResultCode>1</ResultCode>", None),
                                     ("r2", "<ResultCode>7</ResultCode>", None),
                                     ("r3", None, "timeout")],
                                    "request_id string, reply string, error string")
    got = {r.request_id: r.request_status for r in D.settle_outbox(outbox, replies).collect()}
    assert got == {"r1": 2, "r2": 3, "r3": 0}


def test_amend_overwrites_nulls_and_resets_status(spark):
    queue = spark.createDataFrame(
        [(1, "E1", dt.datetime(2024, 1, 1), "c@x", 2, dt.datetime(2024, 1, 1))],
        "queue_id long, employee_id string, date_completed timestamp_ntz, "
        "customer_email string, submission_result int, last_updated timestamp_ntz")
    for c in Q.AMENDABLE:
        if c not in queue.columns:
            queue = queue.withColumn(c, F.lit(None).cast(
                "timestamp_ntz" if c.startswith("date") else
                "boolean" if c.startswith("is_") else "string"))
    amend = queue.select("queue_id", *Q.AMENDABLE).withColumn("date_completed",
                                                               F.lit(None).cast("timestamp_ntz"))
    amend = amend.withColumn("employee_id", F.lit("E2")).withColumn(
        "amend_order", F.lit(1)).withColumn("amend_ts", F.lit(dt.datetime(2024, 2, 1)))
    row = Q.amend_queue(queue, amend).first()
    assert row.employee_id == "E2" and row.date_completed is None
    assert row.customer_email == "c@x" and row.submission_result == 0
    assert row.last_updated == dt.datetime(2024, 2, 1)
    legacy = Q.amend_queue(queue, amend, legacy=True).first()
    assert legacy.submission_result == 2


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=7))
def test_sequential_ids_do_not_depend_on_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, tag int")
    out = Q.assign_sequential_ids(df.repartition(parts), [F.col("v").asc(), F.col("tag").asc()],
                                  after=10, num_partitions=parts)
    got = [(r.v, r.tag, r.queue_id) for r in out.orderBy("queue_id").collect()]
    expected = [(v, t, 11 + i) for i, (v, t) in enumerate(sorted((v, i) for i, v in
                                                                 enumerate(values)))]
    assert got == expected


def test_latest_row_per_document_breaks_ties_by_queue_id(spark):
    t = dt.datetime(2024, 5, 1, 12, 0)
    queue = spark.createDataFrame([(1, "D1", t, 2), (2, "D1", t, 3), (3, "D1", t -
                                   dt.timedelta(hours=1), 0), (4, "D2", None, 0)],
                                  "queue_id long, document_guid string, "
                                  "last_updated timestamp_ntz, submission_result int")
    got = {r.document_guid: r.queue_id for r in Q.latest_per_document(queue).collect()}
    assert got == {"D1": 2, "D2": 4}


def test_customer_type_flags(spark):
    from glassline.operators import snapshot as SN
    docs = spark.createDataFrame([("D1", "C1", "N1"), ("D2", "C2", None), ("D3", "C3", "N2")],
                                 "document_guid string, customer_guid string, "
                                 "insurer_guid string")
    parties = spark.createDataFrame([("C1", "T1"), ("C2", "T2"), ("C3", None), ("N1", "T3"),
                                     ("N2", "T4")], "party_guid string, type_guid string")
    # Made-up type codes for the test: 1 and 4 are customers, 2 and 3 insurers.
    types = spark.createDataFrame([("T1", 1), ("T2", 2), ("T3", 3), ("T4", 4)],
                                  "type_guid string, treat_as int")
    got = {r.document_guid: (r.customer_is_customer, r.insurer_is_insurer)
           for r in SN.join_customer_types(docs, parties, types).collect()}
    assert got == {"D1": (True, True), "D2": (False, False), "D3": (False, False)}
