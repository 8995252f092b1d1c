"""Installer change capture: pair row images, detect changes, map them to documents,
attach the installation's prior save, measure the debounce gap and route each change.

Skew: one installation (a demo job) can carry a large share of all changes and saves.
Nothing here runs a window partitioned by installation or document alone. As-of
lookups and running counts are two-level scans: a window inside (key, time bucket),
then a prefix over the small per-bucket table, so a hot key spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glassline import schemas
from glassline.functions import columns as C

PAIR_COLUMNS = ["change_id", "change_ts", "installation_guid", "after_installer_guid",
                "after_employee_guid", "after_punch_out_at", "after_last_updated",
                "before_installer_guid", "before_employee_guid", "before_punch_out_at"]
PAIR_KEY = ["change_id", "installation_guid", "after_installer_guid", "before_installer_guid"]

# Width of the time buckets of the two-level scans, in seconds.
DEFAULT_BUCKET_SECONDS = 3600


def _images(changes: DataFrame, image: str) -> DataFrame:
    return changes.filter((F.col("image") == image) & (F.col("installer_order") == 0))


def pair_change_images(changes: DataFrame) -> DataFrame:
    """Each primary after-image with every primary before-image of the same change and
    installation (NULL before columns when there is none). Deletes give no row."""
    after = _images(changes, "after").select(
        "change_id", "change_ts", "installation_guid",
        F.col("installer_guid").alias("after_installer_guid"),
        F.col("employee_guid").alias("after_employee_guid"),
        F.col("punch_out_at").alias("after_punch_out_at"),
        F.col("last_updated").alias("after_last_updated"))
    before = _images(changes, "before").select(
        "change_id", "installation_guid",
        F.col("installer_guid").alias("before_installer_guid"),
        F.col("employee_guid").alias("before_employee_guid"),
        F.col("punch_out_at").alias("before_punch_out_at"))
    return (after.join(before, ["change_id", "installation_guid"], "left")
            .select(*PAIR_COLUMNS))


def change_predicate(legacy: bool = False) -> Column:
    """A pair counts as a change when the punch-out time or the installer row differs.

    Default: NULL compares as a value. Legacy: plain inequality, so any comparison with
    a missing value never counts.
    """
    differs = C.plain_differs if legacy else C.null_safe_differs
    return (differs("after_punch_out_at", "before_punch_out_at")
            | differs("after_installer_guid", "before_installer_guid"))


def detect_changes(pairs: DataFrame, legacy: bool = False) -> DataFrame:
    """Paired images that change what the customer sees."""
    return pairs.filter(change_predicate(legacy))


def document_map(installation_keys: DataFrame, documents: DataFrame,
                 installations: DataFrame, installers: DataFrame) -> DataFrame:
    """``installation_guid, document_guid`` for installations that exist and have at least
    one installer row, restricted to the given installation keys (already distinct)."""
    return (documents.select("installation_guid", "document_guid")
            .join(installation_keys, "installation_guid", "left_semi")
            .join(installations.select("installation_guid"), "installation_guid", "left_semi")
            .join(installers.select("installation_guid"), "installation_guid", "left_semi"))


def resolve_changed_documents(detected: DataFrame, documents: DataFrame,
                              installations: DataFrame, installers: DataFrame,
                              mapping: DataFrame | None = None) -> DataFrame:
    """One row per (change, affected document): ``change_id, change_ts,
    installation_guid, document_guid``.

    The installation-to-document map is built only for changed installations (a
    map-side-combined distinct), then joined: adaptive execution broadcasts it when it
    is small and splits a hot installation's changes otherwise. A caller that already has the
    ``document_map`` of these installations gives it as ``mapping``.
    """
    changed = detected.select("change_id", "change_ts", "installation_guid")
    if mapping is None:
        keys = changed.select("installation_guid").distinct()
        mapping = document_map(keys, documents, installations, installers)
    return (changed.join(mapping, "installation_guid")
            .dropDuplicates(["change_id", "document_guid"])
            .select("change_id", "change_ts", "installation_guid", "document_guid"))


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(C.epoch_seconds(ts) / F.lit(bucket_seconds)).cast("long")


def latest_at_or_before(events: DataFrame, marks: DataFrame, key: str, event_ts: str,
                        mark_ts: str, out: str,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """As-of join: for each event row, the latest ``mark_ts`` of its key at or before
    ``event_ts`` (a mark at the same instant counts), NULL if none.

    Two-level scan instead of a window over the whole key: a running max inside
    (key, time bucket), then a prefix max over earlier buckets of the key, taken from a
    per-bucket table that has at most one row per key and bucket.
    """
    ev_cols = [c for c in events.columns if c not in (key, event_ts)]
    ev = events.select(*ev_cols, F.col(key).alias("_k"), F.col(event_ts).alias("_t"),
                       F.lit(1).alias("_kind"), F.lit(None).cast("timestamp_ntz").alias("_m"))
    mk = marks.select(*[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in ev_cols],
                      F.col(key).alias("_k"), F.col(mark_ts).alias("_t"),
                      F.lit(0).alias("_kind"), F.col(mark_ts).alias("_m"))
    both = ev.unionByName(mk).withColumn("_b", _bucket(F.col("_t"), bucket_seconds))
    inside = Window.partitionBy("_k", "_b").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    scanned = both.withColumn("_in", F.max("_m").over(inside))
    per_bucket = both.groupBy("_k", "_b").agg(F.max("_m").alias("_bm"))
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_k", "_b", F.max("_bm").over(earlier).alias("_before"))
    return (scanned.filter(F.col("_kind") == 1)
            .join(prefix, ["_k", "_b"])
            .withColumnsRenamed({"_k": key, "_t": event_ts})
            .select(*events.columns, F.greatest("_in", "_before").alias(out)))


def change_keys(changes: DataFrame) -> DataFrame:
    """Distinct ``change_id, installation_guid`` of the feed with the change time and
    ``new_updated``, the largest ``last_updated`` of the change's primary after-images."""
    primary_after = (F.col("image") == "after") & (F.col("installer_order") == 0)
    return (changes.groupBy("change_id", "installation_guid")
            .agg(F.min("change_ts").alias("change_ts"),
                 F.max(F.when(primary_after, F.col("last_updated"))).alias("new_updated")))


def attach_prior_touch(changes: DataFrame, touches: DataFrame,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """``change_id, installation_guid, change_ts, prior_touch`` for every change: the
    installation's latest save at or before the change. Arrival order does not matter.

    ``carry`` names other columns of ``change_keys`` to keep."""
    keys = change_keys(changes).select("change_id", "installation_guid", "change_ts", *carry)
    return latest_at_or_before(keys, touches, "installation_guid", "change_ts", "touched_at",
                               "prior_touch", bucket_seconds).select(
        "change_id", "installation_guid", "change_ts", "prior_touch", *carry)


def change_gap_boundaries(detected: DataFrame, prior: DataFrame) -> DataFrame:
    """Debounce gap of each detected pair: second boundaries from the installation's
    prior save to the installer's new update time."""
    return (detected.join(prior.select("change_id", "installation_guid", "prior_touch"),
                          ["change_id", "installation_guid"], "left")
            .select(*PAIR_KEY, "prior_touch",
                    F.col("after_last_updated").alias("new_updated"),
                    C.second_boundaries("prior_touch", "after_last_updated").alias("gap")))


def route_changes(resolved: DataFrame, changes: DataFrame, touches: DataFrame,
                  threshold: int = 1, legacy: bool = False,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  known: DataFrame | None = None) -> DataFrame:
    """Debounce: does each (document, change) open a new queue row or amend the latest?

    Per document, in (change_ts, change_id) order. A change whose gap exceeds
    ``threshold`` inserts. Otherwise the default rules insert the document's first
    change and amend later ones (NULL or negative gaps amend); the legacy rules amend
    only after an earlier insert and drop the change otherwise. ``generation`` counts
    the document's inserts so far, this one included. ``known`` (``document_guid, generation``)
    holds the inserts of earlier changes that are not among ``changes``.
    """
    prior = attach_prior_touch(changes, touches, bucket_seconds, carry=("new_updated",))
    rows = (resolved.select("document_guid", "change_id", "change_ts", "installation_guid")
            .join(prior.drop("change_ts"), ["change_id", "installation_guid"], "left")
            .withColumn("gap", C.second_boundaries("prior_touch", "new_updated"))
            .withColumn("_gi", F.coalesce(F.col("gap") > threshold, F.lit(False)).cast("int"))
            .withColumn("_b", _bucket(F.col("change_ts"), bucket_seconds)))

    order = [F.col("change_ts"), F.col("change_id")]
    inside = Window.partitionBy("document_guid", "_b").orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumn("_rn", F.row_number().over(inside))
            .withColumn("_gi_run", F.sum("_gi").over(running)))

    # Per-bucket table: row count, gap inserts, and whether the bucket's first row is a
    # gap insert. At most one row per document and bucket.
    buckets = rows.groupBy("document_guid", "_b").agg(
        F.sum("_gi").alias("_gi_sum"),
        F.min_by("_gi", F.struct(*order)).alias("_first_gi"))
    by_doc = Window.partitionBy("document_guid").orderBy("_b")
    earlier = by_doc.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        "document_guid", "_b",
        F.coalesce(F.sum("_gi_sum").over(earlier), F.lit(0)).alias("_gi_before"),
        (F.row_number().over(by_doc) == 1).alias("_first_bucket"),
        F.first("_first_gi").over(by_doc.rowsBetween(Window.unboundedPreceding,
                                                     Window.currentRow)).alias("_doc_first_gi"))
    if known is None:
        buckets = buckets.withColumn("_known", F.lit(0))
    else:
        buckets = (buckets.join(known.select("document_guid", F.col("generation").alias("_known")),
                                "document_guid", "left").fillna(0, ["_known"]))
    rows = rows.join(buckets, ["document_guid", "_b"])
    inserts_so_far = F.col("_known") + F.col("_gi_before") + F.col("_gi_run")

    if legacy:
        action = (F.when(F.col("_gi") == 1, "insert")
                  .when(inserts_so_far > 0, "amend").otherwise("drop"))
        generation = inserts_so_far
    else:
        is_first = F.col("_first_bucket") & (F.col("_rn") == 1) & (F.col("_known") == 0)
        # Every row comes after the document's first change, which always inserts: it
        # adds one to the count unless it was already counted as a gap insert.
        first_forced = F.when((F.col("_doc_first_gi") == 0) & (F.col("_known") == 0), 1).otherwise(0)
        generation = inserts_so_far + first_forced
        action = F.when(is_first | (F.col("_gi") == 1), "insert").otherwise("amend")
    return rows.select("document_guid", "change_id", "change_ts", "prior_touch",
                       "new_updated", "gap", action.alias("action"),
                       generation.cast("int").alias("generation"))


def lost_changes_audit(routed: DataFrame, resolved_legacy: DataFrame,
                       routed_legacy: DataFrame) -> DataFrame:
    """For every change the corrected rules route: whether the coded (legacy) rules
    detect it for the same document, and how they route it."""
    detected = resolved_legacy.select("document_guid", "change_id",
                                      F.lit(True).alias("_det")).distinct()
    legacy_action = routed_legacy.select("document_guid", "change_id",
                                         F.col("action").alias("action_legacy"))
    return (routed.select("document_guid", "change_id", "action")
            .join(detected, ["document_guid", "change_id"], "left")
            .join(legacy_action, ["document_guid", "change_id"], "left")
            .select("document_guid", "change_id",
                    F.coalesce("_det", F.lit(False)).alias("detected_legacy"),
                    "action", "action_legacy"))


def touch_installations(installations: DataFrame, touches: DataFrame) -> DataFrame:
    """Installations with ``last_updated`` raised to their latest save in the feed.

    The latest save per installation is an aggregate with map-side combine, so a hot
    installation's many saves reduce to one row per task before the shuffle.
    """
    latest = touches.groupBy("installation_guid").agg(F.max("touched_at").alias("_touched"))
    cols = installations.columns
    return (installations.join(latest, "installation_guid", "left")
            .withColumn("last_updated", F.greatest("last_updated", "_touched"))
            .select(*cols))


def sync_installers(installers: DataFrame, changes: DataFrame) -> DataFrame:
    """The installers table after the change feed: one row per ``installer_guid``.

    An installer's last change (by ``change_ts``, then ``change_id``) replaces, adds or
    removes its row, unless the row was updated after that change. Applying the same feed
    again changes nothing.
    """
    cols = schemas.SOURCE_SCHEMAS["installers"].names
    rows = (installers.groupBy("installer_guid")
            .agg(F.max_by(F.struct(*cols), F.struct("last_updated", *cols)).alias("_row")))
    after = F.col("image") == "after"
    last = (changes.groupBy("installer_guid")
            .agg(F.max_by(F.struct("change_ts", F.when(after, F.struct(*cols)).alias("row")),
                          F.struct("change_ts", "change_id", after)).alias("_last")))
    keep = F.col("_last").isNull() | F.coalesce(
        F.col("_row.last_updated") > F.col("_last.change_ts"), F.lit(False))
    return (rows.join(last, "installer_guid", "full_outer")
            .select(F.when(keep, F.col("_row")).otherwise(F.col("_last.row")).alias("_row"))
            .where("_row IS NOT NULL").select("_row.*"))


HISTORY_COLUMNS = ["installation_guid", "employee_guid", "installer_order", "punch_out_at"]
_ALWAYS = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _next_to(points: DataFrame, value: str, name: str, later: bool, bucket_seconds: int) -> DataFrame:
    """Add ``name``: a struct with the ``value`` of the installer's previous or next point.

    The neighbour is in the same time bucket, or at the edge of the next one that has points, so
    an installer with very many changes spreads over many tasks.
    """
    shift, edge = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    key = ["installer_guid", "_b"]
    points = points.withColumn("_b", _bucket(F.col("since"), bucket_seconds))
    edges = (points.groupBy(*key).agg(edge(F.struct(value), "since").alias("_own"))
             .select(*key, shift("_own").over(Window.partitionBy("installer_guid").orderBy("_b"))
                     .alias("_edge")))
    inside = shift(F.struct(value)).over(Window.partitionBy(*key).orderBy("since"))
    return (points.withColumn("_inside", inside).join(edges, key)
            .withColumn(name, F.coalesce("_inside", "_edge")).drop("_b", "_inside", "_edge"))


def installer_history(installers: DataFrame, changes: DataFrame,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Who was on which job from when (inclusive) to when (exclusive), for every installer record.

    Each change sets a record to its after-image, or ends it if there is none; before the first
    change its before-image holds. Of several changes at one instant the last counts, and equal
    neighbours are one version. A record without changes holds always (both ends NULL).
    """
    state = F.struct(*HISTORY_COLUMNS)
    after = F.col("image") == "after"
    by_change = changes.groupBy("installer_guid", "change_ts", "change_id").agg(
        F.max(F.when(after, state)).alias("state"), F.max(F.when(~after, state)).alias("before"))
    points = by_change.groupBy("installer_guid", F.col("change_ts").alias("since")).agg(
        F.max_by(F.struct("state"), "change_id").alias("_s")).select("installer_guid", "since", "_s.state")
    first = (by_change.groupBy("installer_guid")
             .agg(F.min_by(F.struct("before"), F.struct("change_ts", "change_id")).alias("_s"))
             .select("installer_guid", F.expr(_ALWAYS).alias("since"), F.col("_s.before").alias("state")))
    unchanged = (installers.join(changes.select("installer_guid").distinct(), "installer_guid", "left_anti")
                 .select("installer_guid", F.expr(_ALWAYS).alias("since"), state.alias("state")))
    points = _next_to(points.unionByName(first).unionByName(unchanged), "state", "_last", False,
                      bucket_seconds)
    turns = points.where(F.col("_last").isNull() | ~F.col("state").eqNullSafe(F.col("_last.state")))
    return (_next_to(turns.drop("_last"), "since", "_until", True, bucket_seconds)
            .where("state IS NOT NULL")
            .select("installer_guid", F.nullif("since", F.expr(_ALWAYS)).alias("valid_from"),
                    F.col("_until.since").alias("valid_to"), "state.*"))
