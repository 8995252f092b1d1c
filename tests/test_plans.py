"""Plan shape: the flagship snapshot runs JVM-side with pushed-down, pruned scans."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from glassline.operators import changes as CH
from glassline.operators import snapshot as S
from glassline.plans import jobs
from glassline.sources import tables as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_has_no_cartesian_product_or_python(spark, sf_small):
    plan = _plan(jobs.promise_snapshot(spark, sf_small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan


def test_snapshot_for_document_pushes_the_filter_to_the_scan(spark, sf_small):
    df = jobs.snapshot_for_document(spark, sf_small, "D-does-not-exist")
    assert df.count() == 0
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "D-does-not-exist" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.appointment_times(spark, sf_small))
    assert "is_issue_with_part" not in plan and "install_time" in plan


def test_routing_never_funnels_into_one_task(spark, sf_small):
    plan = _plan(jobs.route_changes(spark, sf_small))
    assert "SinglePartition" not in plan
    snapshot = _plan(jobs.promise_snapshot(spark, sf_small))
    assert "Window" not in snapshot


def test_jobs_without_insurer_and_claim_spread_over_tasks(spark):
    insured = "id % 10 = 0"
    documents = spark.range(1000).selectExpr(
        "concat('D', id) AS document_guid", f"IF({insured}, 'P1', NULL) AS insurer_guid",
        f"IF({insured}, concat('K', id), NULL) AS claim_guid")
    parties = spark.createDataFrame([("P1", "Acme")], "party_guid string, name string")
    claims = spark.range(1000).selectExpr("concat('K', id) AS claim_guid", "concat('C', id) AS claim_number")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = (S.join_insurer_claim(documents, parties, claims)
                .withColumn("task", F.spark_partition_id()).collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r[:3] for r in rows} == {
        (f"D{i}", None, None) if i % 10 else (f"D{i}", "Acme", f"C{i}") for i in range(1000)}
    assert len(rows) == 1000
    assert max(Counter(r.task for r in rows).values()) < 300


def test_routing_joins_the_change_feed_once(spark, sf_small):
    changes = T.read_installer_changes(spark, T.table_path(sf_small, "installer_changes"))
    touches = T.read_installation_touches(spark, T.table_path(sf_small, "installation_touches"))
    resolved = spark.createDataFrame([], "change_id long, change_ts timestamp_ntz, "
                                         "installation_guid string, document_guid string")
    routed = CH.route_changes(resolved, changes, touches)
    plan = routed._jdf.queryExecution().analyzed().toString()
    # The routed rows join changes and, in those, saves of earlier time buckets. They occur twice, as
    # they join the counts of their own time buckets.
    assert plan.count("Join ") == 2 * 2 + 1
