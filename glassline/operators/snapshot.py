"""The job snapshot: one flat, partner-ready row per document and primary installer.

The snapshot joins each job document to its installation, primary installers, branch,
branch manager, installer employee, vehicle and customer (all required), and to its
insurer and claim (optional). Rows equal in every raw source value merge into one, then
the columns are transformed (names split, phones picked, appointment combined).

Plan shape, chosen for very large tables:

* lookups (vehicle, customer, claim, branch, employee) are equi-joins that Spark shuffles on
  their keys, or broadcasts at run time when adaptive execution sees a small side;
* insurers are few but shared by a large share of all jobs (a hot key): the lookup is
  cut to the insurers actually referenced (a map-side-combined distinct) first, which leaves
  it small enough for that;
* most jobs have no insurer and no claim: those are dealt out by document, not by the
  missing key, which would bring them all to one task;
* lookups that add few values come first and wide ones last, so that the shuffles between
  them move narrow rows;
* the merge of equal rows is a hash aggregate with map-side combine, hashed on all
  grouping columns, so one document with many installer rows still spreads out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glassline import schemas
from glassline.functions import columns as C

DEFAULT_DATABASE = "jobs"
SERIAL_SETTING = "SerialNo"

# Raw source values the snapshot reads; rows equal in all of them merge into one.
RAW_COLUMNS = [
    "document_guid", "document_number", "quoted_at", "is_deleted",
    "branch_short_id", "branch_id", "branch_phone", "latitude", "longitude",
    "mgr_employee_id", "mgr_name", "mgr_email",
    "emp_employee_id", "emp_name", "emp_email", "emp_phone1", "emp_phone2", "emp_phone3",
    "emp_phone4",
    "cust_customer_id", "cust_name", "cust_email", "cust_phone1", "cust_phone2",
    "cust_phone3", "cust_phone4", "cust_phone_type2", "cust_phone_type3", "cust_phone_type4",
    "cust_comm_preference",
    "ins_name", "claim_number",
    "install_date", "install_time", "is_issue_with_part", "is_unable_to_complete_install",
    "punch_out_at", "veh_make",
]


def primary_installers(installers: DataFrame) -> DataFrame:
    """Installer rows with installer order 0 (the primary installer), unchanged."""
    return installers.filter(F.col("installer_order") == 0)


def site_serial(settings: DataFrame) -> Column:
    """The value of the setting named exactly 'SerialNo', as a scalar subquery.

    NULL when there is no such row; more than one row fails the query.
    """
    return settings.filter(F.col("name") == SERIAL_SETTING).select("value").scalar()


def attach_site_serial(documents: DataFrame, settings: DataFrame) -> DataFrame:
    """``document_guid, location_id`` for every job document."""
    return documents.select("document_guid", site_serial(settings).alias("location_id"))


def select_by_keys(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (a semi join; ``keys`` may repeat)."""
    cols = [on] if isinstance(on, str) else on
    return df.join(keys.select(*cols), cols, "left_semi")


def _restrict(docs: DataFrame, documents: DataFrame | None) -> DataFrame:
    if documents is None:
        return docs
    return select_by_keys(docs, documents, "document_guid")


def _lookups(src: dict[str, DataFrame]) -> dict[str, DataFrame]:
    emp = src["employees"]
    managers = emp.select(F.col("employee_guid").alias("manager_guid"),
                          F.col("employee_id").alias("mgr_employee_id"),
                          F.col("name").alias("mgr_name"), F.col("email").alias("mgr_email"))
    branches = src["branches"].select(
        "branch_guid", "branch_id", "branch_short_id", F.col("phone").alias("branch_phone"),
        "latitude", "longitude", "manager_guid")
    # A branch without a known manager drops its jobs (inner join), as the snapshot needs one.
    branch_mgr = branches.join(managers, "manager_guid")
    staff = emp.select("employee_guid", F.col("employee_id").alias("emp_employee_id"),
                       F.col("name").alias("emp_name"), F.col("email").alias("emp_email"),
                       *[F.col(f"phone{i}").alias(f"emp_phone{i}") for i in range(1, 5)])
    return {
        "branch_mgr": branch_mgr,
        "staff": staff,
    }


def _customers(parties: DataFrame) -> DataFrame:
    return parties.select(
        F.col("party_guid").alias("customer_guid"),
        F.col("customer_id").alias("cust_customer_id"), F.col("name").alias("cust_name"),
        F.col("email").alias("cust_email"),
        *[F.col(f"phone{i}").alias(f"cust_phone{i}") for i in range(1, 5)],
        *[F.col(f"phone_type{i}").alias(f"cust_phone_type{i}") for i in range(2, 5)],
        F.col("comm_preference").alias("cust_comm_preference"))


def insurer_names(documents: DataFrame, parties: DataFrame) -> DataFrame:
    """``insurer_guid, ins_name`` for the insurers the given documents reference.

    The distinct of referenced insurer keys is combined map-side, so a handful of
    insurers shared by most jobs costs one small row per task; adaptive
    execution broadcasts the resulting lookup when it turns out small.
    """
    referenced = (documents.select("insurer_guid").where(F.col("insurer_guid").isNotNull())
                  .distinct())
    names = (parties.select(F.col("party_guid").alias("insurer_guid"),
                            F.col("name").alias("ins_name"))
             .join(referenced, "insurer_guid", "left_semi"))
    return names


def join_optional(jobs: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join of ``lookup`` on a key that many jobs lack.

    Jobs without it match nothing, so they are spread over the tasks by their document.
    """
    return (jobs.withColumn("_place", F.xxhash64(F.coalesce(key, "document_guid")))
            .join(lookup.withColumn("_place", F.xxhash64(key)), [key, "_place"], "left")
            .drop("_place"))


def joined_sources(src: dict[str, DataFrame], documents: DataFrame | None = None) -> DataFrame:
    """Every (document, primary installer row) with the raw values the snapshot reads.

    Seven required inner joins and two optional left joins; a NULL key never matches.
    The key columns of each matched record are kept alongside the raw values.
    """
    docs = _restrict(src["job_documents"], documents).select(
        "document_guid", "document_number", "quoted_at", "is_deleted", "installation_guid",
        "branch_guid", "vehicle_guid", "customer_guid", "insurer_guid", "claim_guid")
    look = _lookups(src)
    installations = src["installations"].select(
        "installation_guid", "install_date", "install_time", "is_issue_with_part",
        "is_unable_to_complete_install")
    installers = primary_installers(src["installers"]).select(
        "installer_guid", "installation_guid", "employee_guid", "installer_order",
        "punch_out_at")
    vehicles = src["vehicles"].select("vehicle_guid", F.col("make").alias("veh_make"))
    claims = src["claims"].select("claim_guid", "claim_number")
    insurers = insurer_names(docs, src["parties"])

    jobs = join_optional(docs.join(vehicles, "vehicle_guid"), claims, "claim_guid")
    # Installation and its primary installers share the installation key, so both
    # joins run on one hash partitioning of the job rows.
    jobs = (jobs
            .join(installations, "installation_guid")
            .join(installers, "installation_guid")
            .join(look["staff"], "employee_guid")
            .join(_customers(src["parties"]), "customer_guid"))
    return join_optional(jobs, insurers, "insurer_guid").join(look["branch_mgr"], "branch_guid")


def join_job_core(src: dict[str, DataFrame], documents: DataFrame | None = None) -> DataFrame:
    """Keys of every job row that has all seven required records (nothing grouped)."""
    docs = _restrict(src["job_documents"], documents)
    emp_keys = src["employees"].select("employee_guid")
    branch_mgr = (src["branches"].select("branch_guid", "manager_guid")
                  .join(emp_keys.withColumnRenamed("employee_guid", "manager_guid"),
                        "manager_guid", "left_semi"))
    return (docs.select("document_guid", "installation_guid", "branch_guid", "vehicle_guid",
                        "customer_guid")
            .join(src["installations"].select("installation_guid"), "installation_guid")
            .join(primary_installers(src["installers"])
                  .select("installer_guid", "installation_guid", "employee_guid"),
                  "installation_guid")
            .join(branch_mgr, "branch_guid")
            .join(emp_keys, "employee_guid")
            .join(src["vehicles"].select("vehicle_guid"), "vehicle_guid")
            .join(src["parties"].select(F.col("party_guid").alias("customer_guid")),
                  "customer_guid")
            .select("document_guid", "installer_guid", "installation_guid", "branch_guid",
                    "manager_guid", "employee_guid", "vehicle_guid", "customer_guid"))


def join_insurer_claim(documents: DataFrame, parties: DataFrame,
                       claims: DataFrame) -> DataFrame:
    """``document_guid, promise_ins_name, promise_claim_no`` for every document."""
    insurers = insurer_names(documents, parties)
    jobs = join_optional(documents.select("document_guid", "insurer_guid", "claim_guid"),
                         insurers, "insurer_guid")
    return (join_optional(jobs, claims.select("claim_guid", "claim_number"), "claim_guid")
            .select("document_guid", F.col("ins_name").alias("promise_ins_name"),
                    F.col("claim_number").alias("promise_claim_no")))


def join_customer_types(documents: DataFrame, parties: DataFrame,
                        party_types: DataFrame) -> DataFrame:
    """Whether each job's customer is typed as a customer (codes 1, 4) and its insurer
    as an insurer (codes 2, 3).

    Left joins with the code test inside the join condition, so no job is filtered
    out. ``party_types`` is ``type_guid, treat_as``; adaptive
    execution chooses how to join it by its size.
    """
    types = party_types.select("type_guid", "treat_as")
    cust_t = types.filter(F.col("treat_as").isin(1, 4)).select(
        F.col("type_guid").alias("cust_type_guid")).distinct()
    ins_t = types.filter(F.col("treat_as").isin(2, 3)).select(
        F.col("type_guid").alias("ins_type_guid")).distinct()
    cust = parties.select(F.col("party_guid").alias("customer_guid"),
                          F.col("type_guid").alias("cust_type_guid"))
    ins = insurer_type_lookup(documents, parties)
    jobs = documents.select("document_guid", "customer_guid", "insurer_guid")
    return (join_optional(jobs.join(cust, "customer_guid", "left"), ins, "insurer_guid")
            .join(cust_t.withColumn("cust_ok", F.lit(True)), "cust_type_guid",
                  "left")
            .join(ins_t.withColumn("ins_ok", F.lit(True)), "ins_type_guid",
                  "left")
            .select("document_guid",
                    F.coalesce("cust_ok", F.lit(False)).alias("customer_is_customer"),
                    F.coalesce("ins_ok", F.lit(False)).alias("insurer_is_insurer")))


def insurer_type_lookup(documents: DataFrame, parties: DataFrame) -> DataFrame:
    """``insurer_guid, ins_type_guid`` for referenced insurers ."""
    referenced = (documents.select("insurer_guid").where(F.col("insurer_guid").isNotNull())
                  .distinct())
    return (parties.select(F.col("party_guid").alias("insurer_guid"),
                           F.col("type_guid").alias("ins_type_guid"))
            .join(referenced, "insurer_guid", "left_semi"))


def collapse_snapshot(joined: DataFrame) -> DataFrame:
    """Merge rows equal in every raw source value; keep the least installer order.

    Adds ``source_rows``, the number of rows merged into each group.
    """
    return (joined.groupBy(*RAW_COLUMNS)
            .agg(F.min("installer_order").alias("installer_order"),
                 F.count(F.lit(1)).alias("source_rows")))


def shape_snapshot(collapsed: DataFrame, location_id: Column,
                   database: str = DEFAULT_DATABASE) -> DataFrame:
    """Transform merged raw rows into the snapshot's columns, in order."""
    mgr = C.split_name("mgr_name")
    emp = C.split_name("emp_name")
    cust = C.split_name("cust_name")
    slots = [("cust_phone_type2", "cust_phone2"), ("cust_phone_type3", "cust_phone3"),
             ("cust_phone_type4", "cust_phone4")]
    cols = {
        "database_name": F.lit(database),
        "document_guid": F.col("document_guid"),
        "document_number": F.col("document_number"),
        "location_id": location_id,
        "branch_short_id": F.col("branch_short_id"),
        "branch_id": F.col("branch_id"),
        "location_phone": F.col("branch_phone"),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "manager_id": F.col("mgr_employee_id"),
        "manager_first_name": mgr["first"],
        "manager_last_name": mgr["last"],
        "manager_email": F.col("mgr_email"),
        "employee_id": F.col("emp_employee_id"),
        "employee_first_name": emp["first"],
        "employee_last_name": emp["last"],
        "employee_email": F.col("emp_email"),
        "employee_phone": C.first_phone(*[f"emp_phone{i}" for i in range(1, 5)]),
        "customer_id": F.col("cust_customer_id"),
        "customer_first_name": cust["first"],
        "customer_last_name": cust["last"],
        "customer_email": F.col("cust_email"),
        "customer_mobile": C.phone_by_type("Mobile", slots, "cust_phone1"),
        "customer_home": C.phone_by_type("Home", slots),
        "customer_work": C.phone_by_type("Work", slots),
        "comm_preference": F.coalesce(F.col("cust_comm_preference"), F.lit(0)),
        "promise_ins_name": F.col("ins_name"),
        "promise_claim_no": F.col("claim_number"),
        "date_quoted": F.col("quoted_at"),
        "date_appointment": C.appointment_time("install_date", "install_time"),
        "is_issue_with_part": F.col("is_issue_with_part"),
        "is_unable_to_complete_install": F.col("is_unable_to_complete_install"),
        "date_completed": F.col("punch_out_at"),
        "vehicle_make": F.col("veh_make"),
        "delete_flag": F.col("is_deleted"),
        "installer_order": F.col("installer_order"),
        "submission_result": F.lit(0),
    }
    types = dict(schemas.SNAPSHOT_FIELDS)
    return collapsed.select(*[expr.cast(types[name]).alias(name)
                              for name, expr in cols.items()])


def promise_snapshot(src: dict[str, DataFrame], documents: DataFrame | None = None,
                     database: str = DEFAULT_DATABASE) -> DataFrame:
    """The snapshot of every job (or of the given ``documents``), one row per merged group."""
    joined = joined_sources(src, documents)
    return shape_snapshot(collapse_snapshot(joined), site_serial(src["site_settings"]),
                          database)


def snapshot_order(columns: list[str]) -> list[Column]:
    """Ascending, NULLs-first sort on the given columns, in order."""
    return [F.col(c).asc_nulls_first() for c in columns]


def cap_per_document(snapshot: DataFrame, n: int = 1000) -> DataFrame:
    """At most ``n`` rows per document: the first ``n`` by the other columns in order.

    A ``row_number() <= n`` filter lets Spark insert a partial per-group limit before
    the shuffle, so a document with very many rows ships at most ``n`` rows per task.
    """
    others = [c for c in snapshot.columns if c != "document_guid"]
    w = Window.partitionBy("document_guid").orderBy(*snapshot_order(others))
    return (snapshot.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= n).drop("_rank"))


SNAPSHOT_VIEW = "glassline_promise_snapshot"
SNAPSHOT_FUNCTION = "snapshot_for_document"


def register_snapshot_function(spark: SparkSession, snapshot: DataFrame,
                               view: str = SNAPSHOT_VIEW,
                               function: str = SNAPSHOT_FUNCTION) -> None:
    """Register ``function(document)`` as a SQL table function over the snapshot.

    ``SELECT * FROM snapshot_for_document('<guid>')`` returns that document's rows;
    the document filter is pushed down to the job-document scan.
    """
    snapshot.createOrReplaceTempView(view)
    cols = ", ".join(f"{name} {dtype.simpleString()}" for name, dtype in schemas.SNAPSHOT_FIELDS)
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {function}")
    spark.sql(
        f"CREATE TEMPORARY FUNCTION {function}(document STRING) RETURNS TABLE ({cols}) "
        f"RETURN SELECT * FROM {view} WHERE document_guid = document")


def explain_missing_jobs(src: dict[str, DataFrame], validated: DataFrame) -> DataFrame:
    """Every job without a row that the queue accepts, with all reasons.

    ``validated`` holds the snapshot rows with their ``violations``. A job without snapshot rows
    lists the records it lacks; one whose rows are all rejected is ``invalid`` and lists the
    columns they break.
    """
    found = validated.groupBy("document_guid").agg(
        F.bool_or(F.size("violations") == 0).alias("accepted"),
        F.array_intersect(F.array(*map(F.lit, schemas.SNAPSHOT_COLUMNS)),
                          F.flatten(F.collect_set("violations"))).alias("broken"))
    known = F.lit(True)
    staff = src["employees"].select("employee_guid", known.alias("is_staff")).distinct()
    branches = (src["branches"].join(staff, F.col("manager_guid") == F.col("employee_guid"), "left")
                .groupBy("branch_guid").agg(F.count("is_staff").alias("managers")))
    crews = (primary_installers(src["installers"]).join(staff, "employee_guid", "left")
             .groupBy("installation_guid").agg(F.count("is_staff").alias("crew")))

    def keys(table: str, key: str, name: str, flag: str) -> DataFrame:
        return src[table].select(F.col(key).alias(name)).distinct().withColumn(flag, known)

    jobs = (src["job_documents"].join(found, "document_guid", "left")
            .where(~F.coalesce("accepted", F.lit(False)))
            .join(keys("installations", "installation_guid", "installation_guid", "has_installation"),
                  "installation_guid", "left")
            .join(crews, "installation_guid", "left").join(branches, "branch_guid", "left")
            .join(keys("vehicles", "vehicle_guid", "vehicle_guid", "has_vehicle"), "vehicle_guid", "left")
            .join(keys("parties", "party_guid", "customer_guid", "has_customer"), "customer_guid", "left"))
    lacks = {"installation": F.col("has_installation").isNull(), "installer": F.col("crew").isNull(),
             "branch": F.col("managers").isNull(), "manager": F.col("managers") == 0,
             "employee": F.col("crew") == 0, "vehicle": F.col("has_vehicle").isNull(),
             "customer": F.col("has_customer").isNull(), "invalid": F.col("accepted").isNotNull()}
    return jobs.select(
        "document_guid",
        F.array_compact(F.array(*[F.when(test, name) for name, test in lacks.items()])).alias("reasons"),
        F.coalesce("broken", F.array().cast("array<string>")).alias("violations"))
