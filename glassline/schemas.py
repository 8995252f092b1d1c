"""Declared schemas of the source tables, feeds, queue and requests.

Times are wall-clock values without a zone (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
INT = T.IntegerType()
LONG = T.LongType()
BOOL = T.BooleanType()
DEC = T.DecimalType(18, 8)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "site_settings": _struct(("name", S), ("value", S)),
    "branches": _struct(("branch_guid", S), ("branch_id", S), ("branch_short_id", S),
                        ("phone", S), ("latitude", DEC), ("longitude", DEC),
                        ("manager_guid", S)),
    "employees": _struct(("employee_guid", S), ("employee_id", S), ("name", S), ("email", S),
                         ("phone1", S), ("phone2", S), ("phone3", S), ("phone4", S),
                         ("hired_at", TS)),
    "parties": _struct(("party_guid", S), ("customer_id", S), ("name", S), ("email", S),
                       ("phone1", S), ("phone2", S), ("phone3", S), ("phone4", S),
                       ("phone_type2", S), ("phone_type3", S), ("phone_type4", S),
                       ("comm_preference", INT), ("type_guid", S)),
    "vehicles": _struct(("vehicle_guid", S), ("make", S), ("model", S), ("model_year", INT),
                        ("vin", S)),
    "claims": _struct(("claim_guid", S), ("claim_number", S), ("reported_at", TS)),
    "job_documents": _struct(("document_guid", S), ("document_number", S), ("quoted_at", TS),
                             ("is_deleted", BOOL), ("installation_guid", S),
                             ("branch_guid", S), ("vehicle_guid", S), ("customer_guid", S),
                             ("insurer_guid", S), ("claim_guid", S)),
    "installations": _struct(("installation_guid", S), ("install_date", TS),
                             ("install_time", TS), ("is_issue_with_part", BOOL),
                             ("is_unable_to_complete_install", BOOL), ("last_updated", TS)),
    "installers": _struct(("installer_guid", S), ("installation_guid", S), ("employee_guid", S),
                          ("installer_order", INT), ("punch_out_at", TS), ("last_updated", TS)),
}

# The nine operational tables, in the order they are reported.
SOURCE_TABLES = ["site_settings", "job_documents", "installations", "installers", "branches",
                 "employees", "parties", "vehicles", "claims"]

INSTALLER_CHANGES = _struct(
    ("change_id", LONG), ("change_ts", TS), ("image", S), ("installer_guid", S),
    ("installation_guid", S), ("employee_guid", S), ("installer_order", INT),
    ("punch_out_at", TS), ("last_updated", TS), ("captured_at", TS))

INSTALLATION_TOUCHES = _struct(
    ("touch_id", LONG), ("installation_guid", S), ("touched_at", TS), ("captured_at", TS))

# The time-zone service's answer for each pair of coordinates.
TIMEZONE_REPLIES = _struct(("latitude", DEC), ("longitude", DEC), ("reply", S))

POSTED_BODIES = _struct(
    ("body_id", LONG), ("received_at", TS), ("content_type", S), ("body", S))

# Snapshot columns, in order (one row per document and distinct primary installer).
SNAPSHOT_FIELDS: list[tuple[str, T.DataType]] = [
    ("database_name", S), ("document_guid", S), ("document_number", S), ("location_id", S),
    ("branch_short_id", S), ("branch_id", S), ("location_phone", S), ("latitude", DEC),
    ("longitude", DEC), ("manager_id", S), ("manager_first_name", S),
    ("manager_last_name", S), ("manager_email", S), ("employee_id", S),
    ("employee_first_name", S), ("employee_last_name", S), ("employee_email", S),
    ("employee_phone", S), ("customer_id", S), ("customer_first_name", S),
    ("customer_last_name", S), ("customer_email", S), ("customer_mobile", S),
    ("customer_home", S), ("customer_work", S), ("comm_preference", INT),
    ("promise_ins_name", S), ("promise_claim_no", S), ("date_quoted", TS),
    ("date_appointment", TS), ("is_issue_with_part", BOOL),
    ("is_unable_to_complete_install", BOOL), ("date_completed", TS), ("vehicle_make", S),
    ("delete_flag", BOOL), ("installer_order", INT), ("submission_result", INT),
]
SNAPSHOT_COLUMNS = [name for name, _ in SNAPSHOT_FIELDS]

# Queue columns: the snapshot plus the generated ones.
QUEUE_FIELDS = SNAPSHOT_FIELDS + [("queue_id", LONG), ("time_zone", S), ("promise_id", S),
                                  ("last_updated", TS)]
QUEUE_COLUMNS = [name for name, _ in QUEUE_FIELDS]
QUEUE_SCHEMA = _struct(*QUEUE_FIELDS)

# Queue rules: columns that must not be NULL, and text length limits in characters.
REQUIRED_COLUMNS = [
    "database_name", "document_guid", "location_id", "latitude", "longitude",
    "manager_first_name", "manager_last_name", "manager_email",
    "employee_first_name", "employee_last_name", "employee_email",
    "customer_first_name", "customer_last_name", "comm_preference", "date_quoted",
    "vehicle_make", "delete_flag",
]
LENGTH_LIMITS = {
    "database_name": 100, "document_number": 10, "location_id": 10, "branch_short_id": 4,
    "branch_id": 20, "location_phone": 30, "manager_id": 20, "manager_first_name": 50,
    "manager_last_name": 50, "manager_email": 50, "employee_id": 20,
    "employee_first_name": 50, "employee_last_name": 50, "employee_email": 50,
    "employee_phone": 30, "customer_id": 50, "customer_first_name": 50,
    "customer_last_name": 50, "customer_email": 100, "customer_mobile": 30,
    "customer_home": 30, "customer_work": 30, "promise_ins_name": 50,
    "promise_claim_no": 30, "vehicle_make": 20,
}

# Flat message columns: every queue column except the coordinates, in queue order,
# with the XML tag each is written under.
FLAT_TAGS = {
    "queue_id": "QueueID", "database_name": "DatabaseName", "document_guid": "DocumentGUID",
    "document_number": "DocumentNumber", "location_id": "LocationID",
    "branch_short_id": "BranchShortID", "branch_id": "BranchID",
    "location_phone": "LocationPhone", "time_zone": "TimeZone", "manager_id": "ManagerID",
    "manager_first_name": "ManagerFirstName", "manager_last_name": "ManagerLastName",
    "manager_email": "ManagerEmail", "employee_id": "EmployeeID",
    "employee_first_name": "EmployeeFirstName", "employee_last_name": "EmployeeLastName",
    "employee_email": "EmployeeEmail", "employee_phone": "EmployeePhone",
    "customer_id": "CustomerID", "customer_first_name": "CustomerFirstName",
    "customer_last_name": "CustomerLastName", "customer_email": "CustomerEmail",
    "customer_mobile": "CustomerMobile", "customer_home": "CustomerHome",
    "customer_work": "CustomerWork", "comm_preference": "CommPreference",
    "promise_id": "PromiseID", "promise_ins_name": "PromiseInsName",
    "promise_claim_no": "PromiseClaimNo", "date_quoted": "DateQuoted",
    "date_appointment": "DateAppointment", "is_issue_with_part": "IsIssueWithPart",
    "is_unable_to_complete_install": "IsUnableToCompleteInstall",
    "date_completed": "DateCompleted", "vehicle_make": "VehicleMake",
    "delete_flag": "DeleteFlag", "installer_order": "InstallerOrder",
    "submission_result": "SubmissionResult", "last_updated": "LastUpdated",
}
FLAT_COLUMNS = list(FLAT_TAGS)
