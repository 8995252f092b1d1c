"""Change detection and debounce rules on tiny change feeds built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from glassline import schemas
from glassline.operators import changes as CH

T0 = dt.datetime(2024, 3, 4, 10, 0, 0)


def _img(change_id, image, installer, order=0, employee="E1", punch=None, updated=T0,
         installation="I1", ts=T0):
    return (change_id, ts, image, installer, installation, employee, order, punch, updated,
            ts)


def _feed(spark, rows):
    return spark.createDataFrame(rows, schemas.INSTALLER_CHANGES)


def test_detection_cases(spark):
    punch = T0 - dt.timedelta(hours=1)
    rows = [
        _img(1, "after", "L1"),                                    # insert
        _img(2, "before", "L1"), _img(2, "after", "L1", punch=punch),  # first punch-out
        _img(3, "before", "L1"),                                   # delete
        _img(4, "before", "L1", employee="E1"), _img(4, "after", "L1", employee="E2"),
        _img(5, "before", "L1", order=1), _img(5, "after", "L2", order=1),  # not primary
        _img(6, "before", "L1", punch=punch),
        _img(6, "after", "L1", punch=punch + dt.timedelta(minutes=5)),  # corrected punch-out
        _img(7, "before", "L1"), _img(7, "after", "L9"),           # another primary row
    ]
    pairs = CH.pair_change_images(_feed(spark, rows))
    default = sorted(r.change_id for r in CH.detect_changes(pairs).collect())
    legacy = sorted(r.change_id for r in CH.detect_changes(pairs, legacy=True).collect())
    assert default == [1, 2, 6, 7]
    assert legacy == [6, 7]


def test_pairs_with_every_primary_before_image(spark):
    rows = [_img(1, "after", "L1"), _img(1, "before", "L1"), _img(1, "before", "L2"),
            _img(1, "before", "L3", order=2)]
    pairs = CH.pair_change_images(_feed(spark, rows)).collect()
    assert sorted(r.before_installer_guid for r in pairs) == ["L1", "L2"]


def _route(spark, rows, touches, legacy=False):
    changes = _feed(spark, rows)
    touch_df = spark.createDataFrame(
        [(i, "I1", t, t) for i, t in enumerate(touches)], schemas.INSTALLATION_TOUCHES)
    detected = CH.detect_changes(CH.pair_change_images(changes), legacy)
    resolved = (detected.select("change_id", "change_ts", "installation_guid").distinct()
                .withColumn("document_guid", F.lit("D1")))
    routed = CH.route_changes(resolved, changes, touch_df, legacy=legacy, bucket_seconds=60)
    return [(r.change_id, r.gap, r.action, r.generation)
            for r in routed.orderBy("change_ts", "change_id").collect()]


def test_debounce_boundaries(spark):
    # Saves at 00.900 and 00.000; installer updates at 02.000 and 01.990 seconds later.
    s1, s2 = T0, T0 + dt.timedelta(minutes=10)
    touches = [s1 + dt.timedelta(milliseconds=900), s2]
    rows = [
        _img(1, "before", "L0", ts=s1 + dt.timedelta(seconds=2)),
        _img(1, "after", "L1", updated=s1 + dt.timedelta(seconds=2),
             ts=s1 + dt.timedelta(seconds=2)),
        _img(2, "before", "L1", ts=s2 + dt.timedelta(milliseconds=1990)),
        _img(2, "after", "L2", updated=s2 + dt.timedelta(milliseconds=1990),
             ts=s2 + dt.timedelta(milliseconds=1990)),
    ]
    assert _route(spark, rows, touches) == [(1, 2, "insert", 1), (2, 1, "amend", 1)]


def test_quick_first_change_inserts_or_is_dropped(spark):
    touches = [T0]
    rows = [_img(1, "before", "L0"), _img(1, "after", "L1", updated=T0, ts=T0)]
    assert _route(spark, rows, touches) == [(1, 0, "insert", 1)]
    assert _route(spark, rows, touches, legacy=True) == [(1, 0, "drop", 0)]
