"""Edge cases of the column transforms on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from glassline.functions import columns as C
from glassline.operators import queueing as Q


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_name(spark):
    df = spark.createDataFrame([("Ann Lee",), ("Mary Jo Kim",), ("Cher",), (None,),
                                (" Lead",), ("Zoë Ångström",), ("A " + "x" * 60,)], "n string")
    out = [tuple(r) for r in df.select(C.split_name("n")["first"], C.split_name("n")["last"])
           .collect()]
    assert out == [("Ann", "Lee"), ("Mary", "Jo Kim"), ("", "Cher"), (None, None),
                   ("", "Lead"), ("Zoë", "Ångström"), ("A", "x" * 50)]


def test_first_phone_counts_empty(spark):
    df = spark.createDataFrame([(None, "", "3", "4"), (None, None, None, None)],
                               "a string, b string, c string, d string")
    assert [r[0] for r in df.select(C.first_phone("a", "b", "c", "d")).collect()] == ["", None]


def test_phone_by_type(spark):
    df = spark.createDataFrame([
        ("9", "Fax", "1", "Cell", "2", None, "3"),
        ("9", "Mobile", None, "mobile ", "3", "Work", "4"),
        ("9", " Mobile", "5", "HOME  ", "6", "work", "7"),
    ], "p1 string, t2 string, p2 string, t3 string, p3 string, t4 string, p4 string")
    slots = [("t2", "p2"), ("t3", "p3"), ("t4", "p4")]
    got = [tuple(r) for r in df.select(C.phone_by_type("Mobile", slots, "p1"),
                                       C.phone_by_type("Home", slots),
                                       C.phone_by_type("Work", slots)).collect()]
    # A leading space does not match; the first matching slot wins even when NULL.
    assert got == [("9", None, None), (None, None, "4"), ("9", "6", "7")]


def test_digits_only(spark):
    assert one_col(spark, ["+1 (555) 010-2000 x12", None], "string", C.digits_only) == \
        ["1555010200012", ""]


def test_comm_preference_and_status(spark):
    assert one_col(spark, [0, 1, 2, 3, 4, None], "int", C.decode_comm_preference) == \
        ["", "EMAIL", "CALL", "TEXT", "", ""]
    df = spark.createDataFrame([(True, True), (None, None), (False, False)], "a boolean, b boolean")
    assert [tuple(r) for r in df.select(C.parts_status("a"), C.work_status("b")).collect()] == \
        [("DAMAGED", "UNCOMPLETABLE"), ("", "COMPLETABLE"), ("", "COMPLETABLE")]


def test_promise_id(spark):
    df = spark.createDataFrame([("SN1", "W9", 7), ("SN1", "W9", 1234567), ("SN1", None, 3)],
                               "l string, d string, q long")
    assert [r[0] for r in df.select(C.promise_id("l", "d", "q")).collect()] == \
        ["SN1_W9_000007", "SN1_W9_234567", None]


def test_location_key(spark):
    df = spark.createDataFrame([("SN1", None), ("SN1", "AB01"), (None, "AB01")],
                               "s string, b string")
    got = [tuple(r) for r in df.select(C.location_key("s", "b"),
                                       C.location_key("s", "b", legacy=True)).collect()]
    assert got == [("SN1", "SN1undefined"), ("SN1AB01", "SN1AB01"), ("AB01", "AB01")]


def test_appointment_time(spark):
    df = spark.createDataFrame([(ts("2024-03-05 00:00:00"), ts("1900-01-01 14:30:00")),
                                (None, ts("1900-01-01 14:30:00"))], "d timestamp_ntz, t timestamp_ntz")
    assert [r[0] for r in df.select(C.appointment_time("d", "t")).collect()] == \
        [ts("2024-03-05 14:30:00"), None]


def test_second_boundaries(spark):
    df = spark.createDataFrame([
        (ts("2024-01-01 00:00:00.900"), ts("2024-01-01 00:00:02.000")),
        (ts("2024-01-01 00:00:00.000"), ts("2024-01-01 00:00:01.990")),
        (ts("2024-01-01 00:00:05.000"), ts("2024-01-01 00:00:01.100")),
        (None, ts("2024-01-01 00:00:01.100")),
    ], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(C.second_boundaries("a", "b")).collect()] == [2, 1, -4, None]


def test_iso_seconds(spark):
    assert one_col(spark, [ts("2024-06-21 17:43:03.593"), None], "timestamp_ntz",
                   C.iso_seconds) == ["2024-06-21T17:43:03", ""]


def test_delete_flag(spark):
    assert one_col(spark, [True, False, None], "boolean", C.delete_flag) == [1, 0, 0]
    assert one_col(spark, [True, False, None], "boolean",
                   lambda c: C.delete_flag(c, legacy=True)) == [0, 0, 0]


def test_ack_and_result_status(spark):
    assert one_col(spark, ["true", "false", "oops", None, "TRUE  "], "string",
                   C.ack_status) == [2, 3, 0, 0, 2]
    replies = ["<R><ResultCode>1</ResultCode></R>", "<ResultCode>10</ResultCode>",
               "<ResultCode> 1 </ResultCode>", "", None]
    assert one_col(spark, replies, "string", C.result_status) == [2, 3, 3, 3, 3]


def test_dispatch_slot(spark):
    cases = {
        "2024-01-08 10:00:01": "2024-01-08 10:00:30",  # Monday
        "2024-01-08 18:00:00": "2024-01-09 00:07:00",
        "2024-01-12 18:00:00": "2024-01-13 00:00:00",  # Friday evening to Saturday
        "2024-01-13 06:00:00": "2024-01-13 06:00:00",  # Saturday, on a tick
        "2024-01-14 18:00:01": "2024-01-15 00:07:00",  # Sunday evening to Monday
        "2024-01-08 00:00:00": "2024-01-08 00:07:00",
        "2024-01-08 17:59:30": "2024-01-08 17:59:30",
        "2024-01-13 18:00:00.5": "2024-01-14 00:00:00",
    }
    got = one_col(spark, [ts(k) for k in cases], "timestamp_ntz", Q.dispatch_slot)
    assert got == [ts(v) for v in cases.values()]
