"""Typed source reads fail on a missing or mistyped column."""

from __future__ import annotations

import os
import tempfile

import pytest

from glassline.sources import tables as T
from glassline.sources.files import arrow_address


def test_row_counts(spark, sf_small):
    counts = {r.table_name: r.row_count for r in T.source_row_counts(spark, sf_small).collect()}
    assert set(counts) == set(T.schemas.SOURCE_TABLES)
    assert counts["job_documents"] == spark.read.parquet(
        T.table_path(sf_small, "job_documents")).count()


def test_missing_and_mistyped_columns_fail(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("V1", "Make")], "vehicle_guid string, make string") \
        .write.parquet(os.path.join(folder, "vehicles.parquet"))
    with pytest.raises(T.SchemaMismatch, match="missing column model"):
        T.read_table(spark, folder, "vehicles")
    spark.createDataFrame([("K1", 5, None)], "claim_guid string, claim_number int, "
                          "reported_at timestamp_ntz") \
        .write.parquet(os.path.join(folder, "claims.parquet"))
    with pytest.raises(T.SchemaMismatch, match="claim_number is int"):
        T.read_table(spark, folder, "claims")


def test_every_file_of_a_table_is_checked(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "claims.parquet")
    whole = spark.createDataFrame([("K1", "5", None), ("K2", "6", None)], T.schemas.SOURCE_SCHEMAS["claims"])
    whole.repartition(2).write.parquet(path)
    whole.write.mode("append").parquet(path)
    assert T.read_table(spark, folder, "claims").count() == 4
    whole.drop("claim_number").write.mode("append").parquet(path)
    with pytest.raises(T.SchemaMismatch, match="missing column claim_number"):
        T.read_table(spark, folder, "claims")


def test_addresses_name_stores_as_arrow_does():
    assert arrow_address("s3a://shop/tables") == "s3://shop/tables"
    assert arrow_address("hdfs://shop/tables") == "hdfs://shop/tables"
    assert arrow_address("/tables") == "/tables"


def test_unknown_images_are_set_aside(spark):
    import datetime as dt
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    now = dt.datetime(2024, 1, 1)
    rows = [(1, now, "after", "L1", "I1", "E1", 0, None, now, now),
            (1, now, "after", "L1", "I1", "E1", 0, None, now, now),
            (2, now, "AFTER", "L2", "I1", "E1", 0, None, now, now),
            (3, now, None, "L3", "I1", "E1", 0, None, now, now)]
    path = os.path.join(folder, "installer_changes.parquet")
    spark.createDataFrame(rows, T.schemas.INSTALLER_CHANGES).write.parquet(path)
    assert T.read_installer_changes(spark, path).count() == 1
    assert sorted(r.change_id for r in T.read_unknown_images(spark, path).collect()) == [2, 3]
