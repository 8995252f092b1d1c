"""Loads: reruns leave one copy; an ambiguous site serial fails the job."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from glassline.plans import jobs
from glassline.sources import tables as T


def test_backfill_rerun_leaves_one_copy(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = jobs.backfill_queue_to(spark, sf_small, out).count()
    again = jobs.backfill_queue_to(spark, sf_small, out).count()
    stored = spark.read.parquet(f"{out}/queue").count()
    assert first == again == stored > 0
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.filter(F.size("violations") == 0).count() == 0
    ids = [r.queue_id for r in spark.read.parquet(f"{out}/queue").select("queue_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_two_serial_numbers_fail(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(T.table_path(sf_small, "job_documents"), T.table_path(folder, "job_documents"))
    settings = spark.read.parquet(T.table_path(sf_small, "site_settings"))
    doubled = settings.unionByName(settings.filter("name = 'SerialNo'")
                                   .withColumn("value", F.lit("OTHER")))
    doubled.coalesce(1).write.parquet(T.table_path(folder, "site_settings"))
    with pytest.raises(Exception, match="(?i)more than one row|SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        jobs.attach_site_serial(spark, folder).collect()
