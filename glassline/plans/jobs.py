"""Batch jobs over a source folder: each takes ``(spark, location)`` and returns a DataFrame.

``location`` is a folder holding one Parquet table per name (``job_documents.parquet``,
``installer_changes.parquet``, ...). Jobs that write tables (queue, quarantine) place
them under the shared checkpoint folder of the session and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glassline import schemas
from glassline.functions import columns as C
from glassline.operators import changes as CH
from glassline.operators import queueing as Q
from glassline.operators import snapshot as S
from glassline.session import fresh_work_path
from glassline.sources import sinks
from glassline.sources import tables as T

BACKFILL_NOW = "2026-01-01 00:00:00"


# ---------------------------------------------------------------- sources

def read_sources(spark: SparkSession, location: str) -> DataFrame:
    """Row count of each of the nine operational tables, read with declared schemas."""
    return T.source_row_counts(spark, location)


def read_installer_changes(spark: SparkSession, location: str) -> DataFrame:
    """The change feed, typed, exact repeats and unknown images removed."""
    return T.read_installer_changes(spark, T.table_path(location, "installer_changes"))


def read_installation_touches(spark: SparkSession, location: str) -> DataFrame:
    """The installation save feed, typed, exact repeats removed."""
    return T.read_installation_touches(spark, T.table_path(location, "installation_touches"))


def _changes(spark, location):
    return T.read_installer_changes(spark, T.table_path(location, "installer_changes"))


def _touches(spark, location):
    return T.read_installation_touches(spark, T.table_path(location, "installation_touches"))


# ---------------------------------------------------------------- snapshot

def promise_snapshot(spark: SparkSession, location: str,
                     database: str = S.DEFAULT_DATABASE) -> DataFrame:
    """The flat status snapshot of every job."""
    return S.promise_snapshot(T.read_sources(spark, location), database=database)


def sync_installers(spark: SparkSession, location: str) -> DataFrame:
    """The installers table brought up to date from the change feed, written to a new folder
    under the shared work folder and read back."""
    synced = CH.sync_installers(T.read_table(spark, location, "installers"),
                                _changes(spark, location))
    return sinks.materialize(synced, fresh_work_path(spark, "installers"))


def installer_history(spark: SparkSession, location: str) -> DataFrame:
    """Who was on which job from when to when."""
    return CH.installer_history(T.read_table(spark, location, "installers"), _changes(spark, location))


def primary_installers(spark: SparkSession, location: str) -> DataFrame:
    """Installer rows with order 0."""
    return S.primary_installers(T.read_table(spark, location, "installers"))


def join_job_core(spark: SparkSession, location: str) -> DataFrame:
    """Keys of every job row with all seven required records."""
    return S.join_job_core(T.read_sources(spark, location))


def join_insurer_claim(spark: SparkSession, location: str) -> DataFrame:
    """Optional insurer name and claim number of every job."""
    return S.join_insurer_claim(T.read_table(spark, location, "job_documents"),
                                T.read_table(spark, location, "parties"),
                                T.read_table(spark, location, "claims"))


def attach_site_serial(spark: SparkSession, location: str) -> DataFrame:
    """The site's serial number (partner location id) on every job."""
    return S.attach_site_serial(T.read_table(spark, location, "job_documents"),
                                T.read_table(spark, location, "site_settings"))


def collapse_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Merged snapshot source rows with the number of rows merged."""
    merged = S.collapse_snapshot(S.joined_sources(T.read_sources(spark, location)))
    return merged.select("document_guid", F.col("emp_employee_id").alias("employee_id"),
                         F.col("punch_out_at").alias("date_completed"), "installer_order",
                         "source_rows")


def cap_snapshot_per_document(spark: SparkSession, location: str, n: int = 1000) -> DataFrame:
    """The snapshot with at most ``n`` rows per document."""
    return S.cap_per_document(promise_snapshot(spark, location), n)


def first_document(spark: SparkSession, location: str) -> str | None:
    """The smallest document guid of the job documents (one value to the driver)."""
    row = (T.read_table(spark, location, "job_documents")
           .agg(F.min("document_guid").alias("d")).first())
    return row["d"] if row else None


def snapshot_for_document(spark: SparkSession, location: str,
                          document: str | None = None) -> DataFrame:
    """Snapshot rows of one document through the SQL table function.

    With no ``document`` given, the job's smallest document guid is used.
    """
    S.register_snapshot_function(spark, promise_snapshot(spark, location))
    doc = document if document is not None else first_document(spark, location)
    return spark.sql(f"SELECT * FROM {S.SNAPSHOT_FUNCTION}(:doc)", args={"doc": doc})


# ---------------------------------------------------------------- column transforms

def split_person_names(spark: SparkSession, location: str) -> DataFrame:
    """First and last name of every employee and party."""
    def part(df, source, guid):
        n = C.split_name("name")
        return df.select(F.lit(source).alias("source"), F.col(guid).alias("guid"), "name",
                         n["first"].alias("first_name"), n["last"].alias("last_name"))
    return (part(T.read_table(spark, location, "employees"), "employee", "employee_guid")
            .unionByName(part(T.read_table(spark, location, "parties"), "party",
                              "party_guid")))


def customer_phones(spark: SparkSession, location: str) -> DataFrame:
    """Mobile, home and work numbers of every party, raw and digits only."""
    slots = [("phone_type2", "phone2"), ("phone_type3", "phone3"), ("phone_type4", "phone4")]
    p = T.read_table(spark, location, "parties").select(
        "party_guid", C.phone_by_type("Mobile", slots, "phone1").alias("mobile"),
        C.phone_by_type("Home", slots).alias("home"),
        C.phone_by_type("Work", slots).alias("work"))
    return p.select("*", *[C.digits_only(k).alias(f"{k}_digits")
                           for k in ("mobile", "home", "work")])


def employee_phones(spark: SparkSession, location: str) -> DataFrame:
    """Each employee's contact number and its digits."""
    e = T.read_table(spark, location, "employees").select(
        "employee_guid", C.first_phone("phone1", "phone2", "phone3", "phone4").alias("phone"))
    return e.select("employee_guid", "phone", C.digits_only("phone").alias("digits"))


def decode_comm_preference(spark: SparkSession, location: str) -> DataFrame:
    """Contact preference code (NULL as 0) and the partner's label."""
    p = T.read_table(spark, location, "parties")
    code = F.coalesce(F.col("comm_preference"), F.lit(0))
    return p.select("party_guid", code.alias("comm_preference"),
                    C.decode_comm_preference(code).alias("label"))


def decode_job_status(spark: SparkSession, location: str) -> DataFrame:
    """Parts and work status words of every installation."""
    i = T.read_table(spark, location, "installations")
    return i.select("installation_guid", C.parts_status("is_issue_with_part").alias("parts_status"),
                    C.work_status("is_unable_to_complete_install").alias("work_status"))


def appointment_times(spark: SparkSession, location: str) -> DataFrame:
    """Appointment date plus time of day of every installation."""
    i = T.read_table(spark, location, "installations")
    return i.select("installation_guid",
                    C.appointment_time("install_date", "install_time").alias("date_appointment"))


def iso_second_texts(spark: SparkSession, location: str) -> DataFrame:
    """Punch-out and update times of every installer row as 19-character ISO text."""
    i = T.read_table(spark, location, "installers")
    return i.select("installer_guid", C.iso_seconds("punch_out_at").alias("punch_out_text"),
                    C.iso_seconds("last_updated").alias("last_updated_text"))


def delete_flags(spark: SparkSession, location: str) -> DataFrame:
    """0/1 delete flag of every job, and the coded variant that always sends 0."""
    d = T.read_table(spark, location, "job_documents")
    return d.select("document_guid", C.delete_flag("is_deleted").alias("delete_flag"),
                    C.delete_flag("is_deleted", legacy=True).alias("delete_flag_legacy"))


def location_keys(spark: SparkSession, location: str) -> DataFrame:
    """Partner location key of every branch, and the coded variant."""
    b = T.read_table(spark, location, "branches")
    serial = S.site_serial(T.read_table(spark, location, "site_settings"))
    return b.select("branch_guid", C.location_key(serial, "branch_short_id").alias("location_key"),
                    C.location_key(serial, "branch_short_id", legacy=True)
                    .alias("location_key_legacy"))


# ---------------------------------------------------------------- validation and queue

def validate_snapshot_rows(spark: SparkSession, location: str) -> DataFrame:
    """Every snapshot row with the queue rules it breaks."""
    return Q.validate_rows(promise_snapshot(spark, location))


def quarantine_reason_counts(spark: SparkSession, location: str) -> DataFrame:
    """Rows and documents per violated column."""
    return Q.quarantine_reason_counts(validate_snapshot_rows(spark, location))


def explain_missing_jobs(spark: SparkSession, location: str) -> DataFrame:
    """Why jobs never reach the queue: the records they lack or the columns they break."""
    return S.explain_missing_jobs(T.read_sources(spark, location),
                                  validate_snapshot_rows(spark, location))


def backfill_queue_to(spark: SparkSession, location: str, out: str,
                      now: str = BACKFILL_NOW, after: int = 0,
                      database: str = S.DEFAULT_DATABASE) -> DataFrame:
    """Initial queue load written under ``out``: accepted rows numbered and stored in
    ``out/queue``, rejected rows with their violations in ``out/quarantine``.

    The load is keyed by its parameters, so a rerun replaces its own partition and
    leaves one copy. Returns the written queue rows, read back.
    """
    validated = sinks.materialize(
        Q.validate_rows(S.promise_snapshot(T.read_sources(spark, location), database=database)),
        fresh_work_path(spark, "validated"))
    accepted, rejected = Q.split_valid(validated)
    rows = Q.number_new_rows(accepted, now, after)
    load_id = f"backfill-{database}-{after}-{now.replace(' ', 'T').replace(':', '')}"
    sinks.append_queue(rows, f"{out}/queue", load_id)
    sinks.write_partition(rejected, f"{out}/quarantine", load_id)
    return sinks.read_partition(spark, f"{out}/queue", load_id, schemas.QUEUE_SCHEMA)


def backfill_queue(spark: SparkSession, location: str, now: str = BACKFILL_NOW,
                   after: int = 0) -> DataFrame:
    """Initial queue load of the source folder into a new folder under the shared work folder,
    so that the result of an earlier load stays readable."""
    return backfill_queue_to(spark, location, fresh_work_path(spark, "backfill"), now, after)


# ---------------------------------------------------------------- change capture

def pair_change_images(spark: SparkSession, location: str) -> DataFrame:
    """Primary after-images paired with their primary before-images."""
    return CH.pair_change_images(_changes(spark, location))


def detect_installer_changes(spark: SparkSession, location: str,
                             legacy: bool = False) -> DataFrame:
    """Paired changes that matter to the customer (NULL compared as a value)."""
    return CH.detect_changes(CH.pair_change_images(_changes(spark, location)), legacy)


def detect_installer_changes_legacy(spark: SparkSession, location: str) -> DataFrame:
    """Paired changes by plain inequality (the coded rule)."""
    return detect_installer_changes(spark, location, legacy=True)


def _resolved(spark, location, legacy=False, changes=None):
    changes = changes if changes is not None else _changes(spark, location)
    detected = CH.detect_changes(CH.pair_change_images(changes), legacy)
    src = {n: T.read_table(spark, location, n)
           for n in ("job_documents", "installations", "installers")}
    return CH.resolve_changed_documents(detected, src["job_documents"], src["installations"],
                                        src["installers"])


def resolve_changed_documents(spark: SparkSession, location: str,
                              legacy: bool = False) -> DataFrame:
    """Every detected change mapped to the job documents it affects."""
    return _resolved(spark, location, legacy)


def attach_prior_touch(spark: SparkSession, location: str) -> DataFrame:
    """The installation's latest save at or before every change."""
    return CH.attach_prior_touch(_changes(spark, location), _touches(spark, location))


def change_gap_boundaries(spark: SparkSession, location: str) -> DataFrame:
    """Debounce gap of every detected change."""
    changes = _changes(spark, location)
    detected = CH.detect_changes(CH.pair_change_images(changes))
    return CH.change_gap_boundaries(detected,
                                    CH.attach_prior_touch(changes, _touches(spark, location)))


def route_changes(spark: SparkSession, location: str, threshold: int = 1,
                  legacy: bool = False) -> DataFrame:
    """Insert-or-amend decision and queue generation of every detected change."""
    changes = _changes(spark, location)
    resolved = _resolved(spark, location, legacy, changes)
    return CH.route_changes(resolved, changes, _touches(spark, location), threshold, legacy)


def route_changes_legacy(spark: SparkSession, location: str, threshold: int = 1) -> DataFrame:
    """The coded debounce: plain-inequality detection, quick first changes dropped."""
    return route_changes(spark, location, threshold, legacy=True)


def lost_changes_audit(spark: SparkSession, location: str) -> DataFrame:
    """What the coded rules lose, change by change."""
    changes = _changes(spark, location)
    touches = _touches(spark, location)
    resolved = _resolved(spark, location, False, changes)
    resolved_legacy = _resolved(spark, location, True, changes)
    return CH.lost_changes_audit(CH.route_changes(resolved, changes, touches),
                                 resolved_legacy,
                                 CH.route_changes(resolved_legacy, changes, touches,
                                                  legacy=True))


def touch_installations(spark: SparkSession, location: str) -> DataFrame:
    """Installations stamped with their latest save."""
    return CH.touch_installations(T.read_table(spark, location, "installations"),
                                  _touches(spark, location))


def assign_dispatch_slots(spark: SparkSession, location: str) -> DataFrame:
    """The dispatch run that first picks up each change."""
    return Q.assign_dispatch_slots(_changes(spark, location))


def dispatch_batches(spark: SparkSession, location: str) -> DataFrame:
    """Changes and documents per dispatch run of a history replay."""
    return Q.dispatch_batches(_resolved(spark, location))


def refresh_changed_snapshots(spark: SparkSession, location: str,
                              database: str = S.DEFAULT_DATABASE) -> DataFrame:
    """Current snapshot rows of every changed document, once per change."""
    resolved = _resolved(spark, location)
    src = T.read_sources(spark, location)
    docs = resolved.select("document_guid").distinct()
    snap = S.promise_snapshot(src, documents=docs, database=database)
    return (resolved.select("change_id", "change_ts", "document_guid")
            .join(snap, "document_guid")
            .select("change_id", "change_ts", *schemas.SNAPSHOT_COLUMNS))


# ---------------------------------------------------------------- message batches

def _parsed(spark, location):
    from glassline.operators import messages as M
    return M.parse_bodies(T.read_posted_bodies(spark, T.table_path(location, "posted_bodies")))


def screen_posted_bodies(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every distinct posted body: rejected, acknowledged or accepted."""
    from glassline.operators import messages as M
    return M.screen_bodies(_parsed(spark, location))


def body_element_counts(spark: SparkSession, location: str) -> DataFrame:
    """Bodies and elements per screening outcome."""
    from glassline.operators import messages as M
    return M.body_element_counts(_parsed(spark, location))


def parse_xml_bodies(spark: SparkSession, location: str) -> DataFrame:
    """Every element of accepted XML bodies as a lower-cased field map."""
    from glassline.operators import messages as M
    return M.flatten_elements(_parsed(spark, location), "xml")


def parse_json_bodies(spark: SparkSession, location: str) -> DataFrame:
    """Every element of accepted JSON bodies as a lower-cased field map."""
    from glassline.operators import messages as M
    return M.flatten_elements(_parsed(spark, location), "json")


def conform_element_types(spark: SparkSession, location: str) -> DataFrame:
    """Every parsed element with its declared column types."""
    from glassline.operators import messages as M
    return M.conform_types(M.flatten_elements(_parsed(spark, location)))


# ---------------------------------------------------------------- outbox and delivery

def outbox_requests(spark: SparkSession, location: str,
                    max_elements: int = 1000, legacy: bool = False) -> DataFrame:
    """Pending requests (with nested elements) built from every accepted body in one
    batch run; the ingest stream leaves the same requests."""
    from glassline.operators import messages as M
    bodies = T.read_posted_bodies(spark, T.table_path(location, "posted_bodies"))
    return M.outbox_requests(bodies, max_elements, legacy)


def render_request_xml(spark: SparkSession, location: str, access_key: str = "",
                       namespace: str | None = None, legacy: bool = False) -> DataFrame:
    """Every pending outbox request rendered as the partner's nested XML."""
    from glassline.operators import messages as M
    return M.render_request_xml(outbox_requests(spark, location, legacy=legacy), access_key,
                                namespace, legacy)


def deliver_pending(spark: SparkSession, outbox: DataFrame, transport, out: str,
                    attempt_id: str | int, access_key: str,
                    namespace: str | None = None) -> DataFrame:
    """One delivery round over ``outbox`` (current state, with ``elements``).

    Renders the pending requests, sends them through ``transport``, writes the replies
    to ``out/replies`` under ``attempt_id`` before anything reads them, and returns the
    settled outbox (without the nested elements).
    """
    from glassline.operators import delivery as D
    from glassline.operators import messages as M
    pending = outbox.filter(F.col("request_status") == 0)
    rendered = M.render_request_xml(pending, access_key, namespace)
    sinks.write_partition(D.deliver_requests(rendered, transport), f"{out}/replies", attempt_id)
    replies = sinks.read_partition(spark, f"{out}/replies", attempt_id)
    state = outbox.drop("elements")
    return D.settle_outbox(state, replies)


def sent_messages(spark: SparkSession, location: str) -> DataFrame:
    """Every element of accepted bodies with its declared columns and ``sent_at``, the time
    its body was first received."""
    bodies = T.read_posted_bodies(spark, T.table_path(location, "posted_bodies"))
    times = bodies.groupBy("body_id").agg(F.min("received_at").alias("sent_at"))
    return conform_element_types(spark, location).join(times, "body_id")


def reconcile_sent_jobs(spark: SparkSession, location: str) -> DataFrame:
    """Jobs the partner never heard of, or whose last message no longer holds."""
    from glassline.operators import reconcile as R
    return R.reconcile_sent_jobs(sent_messages(spark, location), promise_snapshot(spark, location))


def queue_corrections_to(spark: SparkSession, location: str, out: str, now: str = BACKFILL_NOW,
                         database: str = S.DEFAULT_DATABASE) -> DataFrame:
    """Queue fresh messages for all jobs about which the partner knows outdated facts.

    Every snapshot row of such a job that the queue accepts goes to ``out/queue``, with ids
    behind the largest one sent so far; the others go to ``out/quarantine``. Until new messages
    are sent, that id stays the same, and a rerun replaces its own rows.
    """
    from glassline.operators import reconcile as R
    sent = sinks.materialize(sent_messages(spark, location), fresh_work_path(spark, "sent"))
    snapshot = sinks.materialize(promise_snapshot(spark, location, database),
                                 fresh_work_path(spark, "snapshot"))
    stale = R.reconcile_sent_jobs(sent, snapshot).where("state = 'stale'").select(
        F.col("document_guid").alias("stale_guid"))
    outdated = snapshot.join(stale, F.upper("document_guid") == F.col("stale_guid"), "left_semi")
    accepted, rejected = Q.split_valid(sinks.materialize(Q.validate_rows(outdated),
                                                         fresh_work_path(spark, "validated")))
    after = sent.agg(F.max("queue_id")).first()[0] or 0
    load_id = f"corrections-{database}-{after}"
    sinks.append_queue(Q.number_new_rows(accepted, now, after), f"{out}/queue", load_id)
    sinks.write_partition(rejected, f"{out}/quarantine", load_id)
    return sinks.read_partition(spark, f"{out}/queue", load_id, schemas.QUEUE_SCHEMA)


def queue_corrections(spark: SparkSession, location: str, now: str = BACKFILL_NOW) -> DataFrame:
    """Corrections for the jobs of a folder, queued in a new folder under the shared work folder."""
    return queue_corrections_to(spark, location, fresh_work_path(spark, "corrections"), now)


def resend_failed_messages(spark: SparkSession, messages: DataFrame, outcomes: DataFrame,
                           outbox: str, resend_id: str,
                           max_elements: int = 1000) -> DataFrame:
    """Put failed messages that no newer one replaces back into ``outbox/requests``.

    ``messages`` are ``sent_messages``, ``outcomes`` the settled requests (``body_id, chunk,
    request_status``). The new requests form partition ``resend_id``, so a rerun replaces them.
    Returns ``body_id, position, queue_id, document_guid, promise_id`` of each message.
    """
    from glassline.operators import messages as M
    from glassline.operators import reconcile as R
    again = sinks.materialize(R.failed_messages(messages, outcomes, max_elements),
                              fresh_work_path(spark, "resend"))
    requests = M.assemble_requests(M.nest_elements(again), "body_id", max_elements)
    renamed = F.sha2(F.concat_ws(":", F.lit(resend_id), "request_id"), 256)
    sinks.append_outbox(requests.withColumn("request_id", renamed), f"{outbox}/requests", resend_id)
    return again.select("body_id", "position", "queue_id", "document_guid", "promise_id")


# ---------------------------------------------------------------- time zones

def parse_timezone_replies(spark: SparkSession, location: str) -> DataFrame:
    """The time zone that the service gave for each pair of coordinates."""
    from glassline.operators import timezones as TZ
    return TZ.parse_timezone_replies(
        T.read_timezone_replies(spark, T.table_path(location, "timezone_replies")))


def enrich_timezone(spark: SparkSession, location: str) -> DataFrame:
    """The backfilled queue with time zones. ``zone_unresolved`` marks the rows whose
    coordinates have no usable answer."""
    from glassline.operators import timezones as TZ
    after, unresolved = TZ.enrich_timezone(backfill_queue(spark, location),
                                           parse_timezone_replies(spark, location))
    missing = unresolved.withColumn("zone_unresolved", F.lit(True))
    return (after.join(missing, ["latitude", "longitude"], "left")
            .select(*after.columns, F.coalesce("zone_unresolved", F.lit(False))
                    .alias("zone_unresolved")))


# ---------------------------------------------------------------- queue export

def export_batches(queue: DataFrame, max_elements: int = 1000) -> DataFrame:
    """Pending rows of ``queue`` as flat XML documents, one per bounded dispatch batch:
    ``batch_key, element_count, body``."""
    from glassline.operators import messages as M
    keyed = Q.dispatch_batch_keys(Q.filter_pending(queue), max_elements)
    return M.export_flat_xml(keyed, "batch_key")


def export_flat_xml(spark: SparkSession, location: str, max_elements: int = 1000) -> DataFrame:
    """The backfilled queue's pending rows serialised as flat XML batches."""
    return export_batches(backfill_queue(spark, location), max_elements)


def receive_batches(batches: DataFrame) -> DataFrame:
    """Acknowledgements our own message endpoint gives exported batches: 'true' when a
    body is stored or acknowledged, 'false' when it is rejected."""
    from glassline.operators import messages as M
    posted = batches.select("batch_key", *M.posted_batch("batch_key"))
    screened = M.parse_bodies(posted.drop("batch_key")).select("body_id", "outcome")
    return (posted.select("body_id", "batch_key").join(screened, "body_id")
            .select("batch_key", F.when(F.col("outcome") == M.REJECTED, "false")
                    .otherwise("true").alias("reply")))


def export_pending(queue: DataFrame, acks_for, max_elements: int = 1000) -> DataFrame:
    """One drain of the queue: export pending rows in bounded batches, mark them in
    process, and settle them from each batch's acknowledgement (``acks_for(batches)``
    returns ``batch_key, reply``). Returns the queue after the drain."""
    keyed = Q.dispatch_batch_keys(Q.filter_pending(queue), max_elements)
    claims = keyed.select("queue_id", "batch_key")
    from glassline.operators import messages as M
    batches = M.export_flat_xml(keyed, "batch_key")
    claimed = Q.claim_pending(queue, claims)
    return Q.settle_queue(claimed, claims, acks_for(batches))


def export_pending_queue(spark: SparkSession, location: str,
                         max_elements: int = 1000) -> DataFrame:
    """Drain the backfilled queue through our own message endpoint."""
    return export_pending(backfill_queue(spark, location), receive_batches, max_elements)


# ---------------------------------------------------------------- queue capture

def capture_from_changes(spark: SparkSession, location: str, changes: DataFrame,
                         touches: DataFrame, out: str, version: str | int,
                         threshold: int = 1, after: int = 0,
                         database: str = S.DEFAULT_DATABASE,
                         zones=None, prior: DataFrame | None = None,
                         carried: DataFrame | None = None,
                         mapping: DataFrame | None = None) -> DataFrame:
    """Queue rows for the documents ``changes`` touch, written as version ``version``
    of ``out/queue``; snapshot rows that break the queue rules go to
    ``out/quarantine``, the documents whose rows are all written anew to ``out/documents``, the
    routed changes to ``out/routed`` and what opened each generation to ``out/generations``.

    Detect, resolve, route (debounce), snapshot the changed documents from the current
    tables, validate, number (keeping ``prior`` rows), amend, optionally add time
    zones (a table, or a function that gives it for the rows and the version), write.
    ``changes`` must hold every change of the installations it names, except for documents whose
    latest generation is in ``carried`` (``document_guid, generation, opened_by, opened_at``):
    of these only later changes, and only rows of that generation and newer ones are written.
    Repeated rows in ``changes`` and ``touches`` do no harm. ``mapping`` is the ``document_map`` of
    the changed installations, if the caller has it.
    Returns the written rows, read back (with ``opened_by``, ``opened_at`` and ``gen_rank``).
    """
    from glassline.operators import capture as K
    from glassline.operators import timezones as TZ
    src = T.read_sources(spark, location)
    detected = CH.detect_changes(CH.pair_change_images(changes))
    resolved = CH.resolve_changed_documents(detected, src["job_documents"],
                                            src["installations"], src["installers"], mapping)
    resolved = sinks.materialize(resolved, fresh_work_path(spark, "resolved"))
    sinks.write_partition(CH.route_changes(resolved, changes, touches, threshold, known=carried),
                          f"{out}/routed", version)
    routed = sinks.read_partition(spark, f"{out}/routed", version)
    docs = resolved.select("document_guid").distinct()
    validated = sinks.materialize(
        Q.validate_rows(S.promise_snapshot(src, documents=docs, database=database)),
        fresh_work_path(spark, "validated"))
    accepted, rejected = Q.split_valid(validated)
    opened = K.generations(routed)
    if carried is not None:
        carried = carried.where("generation > 0")
        opened = opened.unionByName(carried.select(*opened.columns))
    sinks.write_partition(opened, f"{out}/generations", version)
    queue = K.capture_queue(routed, accepted, after, prior=prior, carried=carried)
    if callable(zones):
        queue = sinks.materialize(queue, fresh_work_path(spark, "unzoned"))
        zones = zones(queue, version)
    if zones is not None:
        queue = TZ.enrich_timezone(queue, zones)[0]
    sinks.append_queue(queue, f"{out}/queue", version)
    sinks.write_partition(rejected, f"{out}/quarantine", version)
    whole = docs if carried is None else docs.join(carried, "document_guid", "left_anti")
    sinks.write_partition(whole, f"{out}/documents", version)
    return sinks.read_partition(spark, f"{out}/queue", version)


def replay_capture_history(spark: SparkSession, location: str, threshold: int = 1) -> DataFrame:
    """The whole queue rebuilt in one batch from the full change history."""
    out = fresh_work_path(spark, "replay")
    rows = capture_from_changes(spark, location, _changes(spark, location),
                                _touches(spark, location), out, "replay", threshold,
                                zones=parse_timezone_replies(spark, location))
    return rows.select(*schemas.QUEUE_COLUMNS)


def amend_queue(spark: SparkSession, location: str, threshold: int = 1) -> DataFrame:
    """Quick follow-up changes applied to their generation's latest queue row:
    ``queue_id, document_guid, last_updated, submission_result`` and the nine
    amendable columns of every amended row."""
    from glassline.operators import capture as K
    src = T.read_sources(spark, location)
    changes, touches = _changes(spark, location), _touches(spark, location)
    detected = CH.detect_changes(CH.pair_change_images(changes))
    resolved = CH.resolve_changed_documents(detected, src["job_documents"],
                                            src["installations"], src["installers"])
    resolved = sinks.materialize(resolved, fresh_work_path(spark, "resolved"))
    routed = sinks.materialize(CH.route_changes(resolved, changes, touches, threshold),
                               fresh_work_path(spark, "routed"))
    docs = resolved.select("document_guid").distinct()
    accepted, _ = Q.split_valid(sinks.materialize(
        Q.validate_rows(S.promise_snapshot(src, documents=docs)),
        fresh_work_path(spark, "validated")))
    ranked = K.ranked_rows(accepted)
    opened = sinks.materialize(K.open_generation_rows(routed, ranked),
                               fresh_work_path(spark, "opened"))
    amends = K.amendments(routed, opened, ranked)
    amended = Q.amend_queue(opened, amends)
    return (amended.join(amends.select("queue_id").distinct(), "queue_id", "left_semi")
            .select("queue_id", "document_guid", "last_updated", "submission_result",
                    *Q.AMENDABLE))
