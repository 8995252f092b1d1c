"""Queue capture: turn routed installer changes into queue rows.

Every (document, insert) opens a generation: the document's fresh snapshot rows become
new queue rows, numbered in change order. Every amendment overwrites the nine
amendable columns of its generation's latest row and refreshes its update time.
Snapshot rows are validated first, so a rejected row takes no id and is never an
amendment's target. Rows that are in the queue already stay as they are until amended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glassline import schemas
from glassline.operators import queueing as Q


def generations(routed: DataFrame) -> DataFrame:
    """``document_guid, generation, opened_by, opened_at``: one row per insert."""
    return (routed.filter(F.col("action") == "insert")
            .select("document_guid", "generation", F.col("change_id").alias("opened_by"),
                    F.col("change_ts").alias("opened_at")))


def ranked_rows(accepted: DataFrame) -> DataFrame:
    """Snapshot rows with ``gen_rank``, their place among the rows of their document."""
    in_document = Window.partitionBy("document_guid").orderBy(
        *Q.queue_order(schemas.SNAPSHOT_COLUMNS))
    return (accepted.select(*schemas.SNAPSHOT_COLUMNS)
            .withColumn("gen_rank", F.row_number().over(in_document)))


def open_generation_rows(routed: DataFrame, ranked: DataFrame, after: int = 0,
                         prior: DataFrame | None = None,
                         carried: DataFrame | None = None) -> DataFrame:
    """The rows that each generation opens, before amendments.

    A generation that is new takes its document's ``ranked_rows`` and ids after ``after``, by
    (opening change time, opening change id, queue order of the row). A generation that
    ``prior`` holds (queue rows with ``opened_by`` and ``gen_rank``) keeps those rows with
    their ids and values, whatever the source tables say by now. So do ``carried`` generations,
    which earlier changes opened that are not in ``routed``; their update times stay too. Adds
    ``generation``, ``opened_by``, ``opened_at``, ``gen_rank`` and ``stored_at``, the update time
    of a kept row.
    """
    gens = generations(routed)
    key = ["document_guid", "opened_by"]
    fresh = gens if prior is None else gens.join(prior.select(*key).distinct(), key, "left_anti")
    order = ([F.col("opened_at").asc(), F.col("opened_by").asc()]
             + Q.queue_order(schemas.SNAPSHOT_COLUMNS))
    numbered = Q.assign_sequential_ids(fresh.join(ranked, "document_guid"), order, after)
    opened = Q.finish_queue_rows(
        numbered.withColumn("stored_at", F.lit(None).cast("timestamp_ntz")), F.col("opened_at"),
        carry=["generation", "opened_by", "opened_at", "gen_rank", "stored_at"])
    if prior is None:
        return opened
    gens = gens.withColumn("_carried", F.lit(False))
    if carried is not None:
        gens = gens.unionByName(carried.select(*gens.columns[:-1], F.lit(True).alias("_carried")))
    kept = (prior.withColumnRenamed("last_updated", "stored_at").drop("opened_at").join(gens, key)
            .withColumn("last_updated", F.when(F.col("_carried"), F.col("stored_at"))
                        .otherwise(F.col("opened_at"))).select(*opened.columns))
    return opened.unionByName(kept)


def amendments(routed: DataFrame, opened: DataFrame, ranked: DataFrame) -> DataFrame:
    """Amendments aimed at the latest row (largest queue id) of their generation.

    An amendment newer than the stored row brings the document's values of today; an older
    one, or one about a job that no longer passes the queue rules, leaves the row's own.
    ``amend_ts`` is the amending change's time.
    """
    targets = (opened.groupBy("document_guid", "generation")
               .agg(F.max_by(F.struct(*Q.AMENDABLE, "queue_id", "gen_rank", "stored_at"),
                             F.col("queue_id")).alias("_t"))
               .withColumn("gen_rank", F.col("_t.gen_rank"))
               .join(ranked.select("document_guid", "gen_rank",
                                   F.struct(*Q.AMENDABLE).alias("_now")),
                     ["document_guid", "gen_rank"], "left"))
    amends = routed.filter(F.col("action") == "amend").select(
        "document_guid", "generation", "change_id", "change_ts")
    newer = F.col("_now").isNotNull() & F.coalesce(
        F.col("change_ts") > F.col("_t.stored_at"), F.lit(True))
    return (amends.join(targets, ["document_guid", "generation"])
            .select(F.col("_t.queue_id").alias("queue_id"),
                    *[F.when(newer, F.col("_now")[c]).otherwise(F.col("_t")[c]).alias(c)
                      for c in Q.AMENDABLE],
                    F.struct("change_ts", "change_id").alias("amend_order"),
                    F.col("change_ts").alias("amend_ts")))


def capture_queue(routed: DataFrame, accepted: DataFrame, after: int = 0,
                  legacy: bool = False, prior: DataFrame | None = None,
                  carried: DataFrame | None = None) -> DataFrame:
    """The queue rows that routed changes leave (from an empty queue, or keeping ``prior``
    rows, those of ``carried`` generations too), with ``opened_by``, ``opened_at`` and ``gen_rank`` for later increments."""
    ranked = ranked_rows(accepted)
    opened = open_generation_rows(routed, ranked, after, prior, carried)
    amended = Q.amend_queue(opened, amendments(routed, opened, ranked),
                            legacy=legacy)
    return amended.select(*schemas.QUEUE_COLUMNS, "opened_by", "opened_at", "gen_rank")
