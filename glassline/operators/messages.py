"""Message batches: screen posted bodies, parse flat XML or JSON, type and nest each
element, fold elements into outbox requests, and render the partner's nested XML.

Parsing uses Spark's built-in ``from_xml`` and ``from_json`` (JVM-side, per body), never
a Python parser. Each body is parsed once; the element arrays are exploded with their
positions, so work spreads by body over all tasks. A request holds at most
``max_elements`` elements, so no collected array grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glassline import schemas
from glassline.functions import columns as C

REJECTED, ACKNOWLEDGED, ACCEPTED = "rejected", "acknowledged", "accepted"
DEFAULT_MAX_ELEMENTS = 1000

_XML_SCHEMA = "element array<string>, _corrupt_record string"
_XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}
_XML_MISC = r"(?:(?:<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)\s*+)*+"
# One root element with nothing but comments and white space around it.
_XML_WHOLE = (r"(?s)^\uFEFF?\s*+" + _XML_MISC + r"<([^\s/>]+)(?:[^>]*/>|.*</\1\s*+>)\s*+"
              + _XML_MISC + "$")
_XML_FIELD = r"(?s)<([^\s/>]+)[^>]*>(.*?)</\1>"
_WS = r"^\s+|\s+$"
# The next JSON number outside texts, behind everything since the last one.
_JSON_NUMBER = (r"""\G((?:[^"\d-]|"(?:[^"\\]|\\.)*+")*+)"""
                r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=[\s,}\]])")
# Stand for an escaped '<' in XML text and for the start of a JSON text that opens with '['.
_LESS, _TEXT = "\ue000", "\ue001"


def body_format(content_type: Column | str) -> Column:
    """'json', 'xml' or NULL from the media type before any ';' (case and spaces ignored)."""
    ct = F.lower(F.trim(F.split_part(F.coalesce(F.col(content_type) if isinstance(
        content_type, str) else content_type, F.lit("")), F.lit(";"), F.lit(1))))
    return (F.when(ct == "application/json", "json")
            .when(ct.isin("application/xml", "text/xml"), "xml"))


def distinct_bodies(bodies: DataFrame) -> DataFrame:
    """One row per ``body_id`` (its retries carry the same body): the first received."""
    return (bodies.groupBy("body_id")
            .agg(F.min_by(F.struct("received_at", "content_type", "body"),
                          F.struct("received_at"))
                 .alias("_b"))
            .select("body_id", "_b.received_at", "_b.content_type", "_b.body"))


def _field_maps(fields: Column) -> Column:
    """Maps from an array of ``keys, values``: keys in lower case, values without
    surrounding white space, missing values left out; of equal keys the first counts."""
    tidy = F.transform(fields, lambda f: F.struct(
        F.transform(f["keys"], F.lower).alias("keys"),
        F.transform(f["values"], lambda v: F.regexp_replace(v, _WS, "")).alias("values")))
    return F.transform(tidy, lambda f: F.map_from_entries(F.filter(
        F.zip_with(f["keys"], f["values"], lambda k, v: F.struct(k.alias("key"), v.alias("value"))),
        lambda e, i: e["value"].isNotNull() & (F.array_position(f["keys"], e["key"]) == i + 1))))


def _xml_elements(elements: Column) -> Column:
    """Field maps from the inner XML of each element, whose tags stand in body order."""
    return _field_maps(F.transform(elements, lambda e: F.struct(
        F.regexp_extract_all(e, F.lit(_XML_FIELD), F.lit(1)).alias("keys"),
        F.transform(F.regexp_extract_all(e, F.lit(_XML_FIELD), F.lit(2)),
                    lambda v: F.replace(v, F.lit(_LESS), F.lit("<"))).alias("values"))))


def _json_value(v: Column) -> Column:
    """A JSON item value as text: lists by their first item, scalars as their text."""
    first = F.get(F.from_json(v, "array<string>"), 0)
    return F.replace(F.when(F.startswith(v, F.lit("[")), first).otherwise(v),
                     F.lit(_TEXT), F.lit(""))


def _json_elements(items: Column) -> Column:
    return _field_maps(F.transform(items, lambda m: F.struct(
        F.transform(F.map_keys(m), lambda k: F.replace(k, F.lit(_TEXT), F.lit(""))).alias("keys"),
        F.transform(F.map_values(m), _json_value).alias("values"))))


def _single_root(body: Column) -> Column:
    """Whether the first element of an XML text that ends with its closing tag is the whole text.

    Only a text that opens the same tag again after closing it needs its tags counted.
    """
    root = F.regexp_extract(F.regexp_replace(body, "(?s)^\uFEFF?\\s*+" + _XML_MISC, ""), r"^<([^\s/>]+)", 1)
    tags = F.regexp_extract_all(
        body, F.concat(F.lit("(?s)</?\\Q"), root, F.lit("\\E(?:\\s[^>]*+)?+>")), F.lit(0))

    def step(state: Column, tag: Column) -> Column:
        change = F.when(F.startswith(tag, F.lit("</")), -1).when(F.endswith(tag, F.lit("/>")), 0).otherwise(1)
        depth = state["depth"] + change
        return F.struct(depth.alias("depth"), (state["roots"] + (depth == 0).cast("int")).alias("roots"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("roots"))
    closed = F.instr(body, F.concat(F.lit("</"), root))
    again = F.contains(F.substr(body, closed), F.concat(F.lit("<"), root))
    return F.when((closed > 0) & again, F.aggregate(tags, start, step)["roots"] == 1).otherwise(True)


def parse_bodies(bodies: DataFrame) -> DataFrame:
    """Screen and parse distinct bodies.

    Adds ``format``, ``outcome`` (rejected / acknowledged / accepted), ``element_count``
    and ``elements`` (array of lower-cased field maps, body order; NULL unless accepted).
    """
    b = distinct_bodies(bodies).withColumn("format", body_format("content_type"))
    blank = F.coalesce(F.trim(F.regexp_replace("body", r"\s", " ")) == "", F.lit(True))

    xml = F.from_xml(F.replace("body", F.lit("&lt;"), F.lit(_LESS)), _XML_SCHEMA, _XML_OPTIONS)
    xml_ok = (F.col("body").rlike(_XML_WHOLE) & xml["_corrupt_record"].isNull()
              & _single_root(F.col("body")))
    xml_elements = _xml_elements(xml["element"])

    # Only a whole object parses both as the single item of a list and in front of another key.
    quoted = F.regexp_replace("body", _JSON_NUMBER, '$1"$2"')  # numbers keep their text
    marked = F.regexp_replace(quoted, r'(?<!\\)"(?=\s*\[)', '"' + _TEXT)
    objects = F.from_json(F.concat(F.lit("["), marked, F.lit("]")), "array<map<string,string>>")
    behind = F.from_json(F.concat(F.lit('{"body":'), marked, F.lit(f',"{_TEXT}":1}}')), f"`{_TEXT}` int")
    json_ok = F.coalesce((F.size(objects) == 1) & (F.size(F.get(objects, 0)) > 0), F.lit(False)) \
        & behind[_TEXT].isNotNull()
    inner = F.get(F.map_values(F.get(objects, 0)), 0)
    items = F.from_json(inner, "struct<element: array<map<string,string>>>")["element"]
    json_elements = _json_elements(items)

    parsed = (F.when(F.col("format") == "xml", F.when(xml_ok, F.struct(xml_elements.alias("e"))))
              .when(F.col("format") == "json", F.when(json_ok, F.struct(json_elements.alias("e")))))
    b = b.withColumn("_p", F.when(~blank, parsed))
    count = F.coalesce(F.size(F.col("_p")["e"]), F.lit(-1))
    outcome = (F.when(F.col("_p").isNull(), REJECTED)
               .when(count <= 0, ACKNOWLEDGED).otherwise(ACCEPTED))
    return (b.withColumn("outcome", outcome)
            .withColumn("element_count",
                        F.when(F.col("outcome") == ACCEPTED, count).otherwise(0).cast("int"))
            .withColumn("elements", F.when(F.col("outcome") == ACCEPTED, F.col("_p")["e"]))
            .drop("_p"))


def screen_bodies(parsed: DataFrame) -> DataFrame:
    """``body_id, format, outcome, element_count`` of every distinct body."""
    return parsed.select("body_id", "format", "outcome", "element_count")


def rejection_reason(parsed: DataFrame) -> DataFrame:
    """Rejected bodies with the reason they were refused (for the quarantine)."""
    blank = F.coalesce(F.trim(F.regexp_replace("body", r"\s", " ")) == "", F.lit(True))
    reason = (F.when(F.col("format").isNull(), "unsupported content type")
              .when(blank, "empty body").otherwise("does not parse"))
    return (parsed.filter(F.col("outcome") == REJECTED)
            .select("body_id", "received_at", "content_type", "body",
                    reason.alias("reason")))


def body_element_counts(parsed: DataFrame) -> DataFrame:
    """Bodies and elements per screening outcome."""
    return (parsed.groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("bodies"),
                 F.sum("element_count").cast("long").alias("elements")))


def flatten_elements(parsed: DataFrame, fmt: str | None = None) -> DataFrame:
    """One row per element of accepted bodies: ``body_id, position, queue_id, fields``.

    ``elements`` is NULL unless a body is accepted, so exploding it needs no filter on
    the outcome (a filter there would be pushed below the parse and parse twice).
    Each body is parsed once.
    """
    acc = parsed
    if fmt is not None:
        acc = acc.filter(F.col("format") == fmt)
    # The outer form keeps Spark from inferring a filter on the array and pushing it
    # below the parse; the empty rows it adds are dropped after the explode.
    flat = (acc.select("body_id", F.posexplode_outer("elements").alias("position", "fields"))
            .filter(F.col("position").isNotNull()))
    qid = F.col("fields")["queueid"].try_cast("bigint")
    return flat.select("body_id", F.col("position").cast("int"), qid.alias("queue_id"),
                       "fields")


def ingest_xml(bodies: DataFrame) -> DataFrame:
    """Elements of accepted flat-XML bodies, one row each, in body order."""
    return flatten_elements(parse_bodies(bodies), "xml")


def ingest_json(bodies: DataFrame) -> DataFrame:
    """Elements of accepted JSON bodies, one row each, in list order."""
    return flatten_elements(parse_bodies(bodies), "json")


def count_batches(df: DataFrame, batch_key: str) -> DataFrame:
    """Rows per batch: ``batch_key, elements``. An empty batch has no row, so it is
    never sent."""
    return df.groupBy(batch_key).agg(F.count(F.lit(1)).alias("elements"))


# Declared element columns after typing, in order.
CONFORMED_COLUMNS = ([c for c in schemas.SNAPSHOT_COLUMNS if c not in ("latitude", "longitude")]
                     + ["time_zone", "promise_id", "last_updated"])
_TYPES = dict(schemas.QUEUE_FIELDS)
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"


def _typed(value: Column, dtype) -> Column:
    name = dtype.simpleString()
    if name == "int":
        return value.try_cast("int")
    if name == "boolean":
        v = F.lower(value)
        return F.when(v.isin("1", "true"), F.lit(True)).when(v.isin("0", "false"), F.lit(False))
    if name == "timestamp_ntz":
        return F.when(value.rlike(_ISO), value.try_cast("timestamp_ntz"))
    return value


def conform_types(flat: DataFrame) -> DataFrame:
    """Declared types from text: integers, 0/1/true/false flags, ISO dates; other
    fields dropped. A missing field or a value that does not convert gives NULL."""
    cols = [_typed(F.col("fields")[c.replace("_", "")], _TYPES[c]).cast(_TYPES[c]).alias(c)
            for c in CONFORMED_COLUMNS]
    return flat.select("body_id", "position", "queue_id", *cols)


def nest_element(legacy: bool = False) -> Column:
    """The nested element built from conformed columns (partner field names).

    Location id is the site serial plus the branch short id; the manager gets no phone;
    phones keep digits only. ``legacy`` omits the customer's work phone and appends
    'undefined' for a missing short id, as the original formatter did.
    """
    customer = [F.col("customer_id").alias("ID"),
                F.col("customer_first_name").alias("FirstName"),
                F.col("customer_last_name").alias("LastName"),
                F.col("customer_email").alias("Email"),
                C.digits_only("customer_mobile").alias("MobilePhone"),
                C.digits_only("customer_home").alias("HomePhone")]
    if not legacy:
        customer.append(C.digits_only("customer_work").alias("WorkPhone"))
    customer.append(C.decode_comm_preference("comm_preference").alias("CommPreference"))
    return F.struct(
        F.col("queue_id").alias("QueueID"),
        F.struct(C.location_key("location_id", "branch_short_id", legacy).alias("ID"),
                 F.col("time_zone").alias("TimeZone"), F.col("branch_id").alias("Name"),
                 F.col("branch_short_id").alias("ShortName"),
                 C.digits_only("location_phone").alias("Phone")).alias("Location"),
        F.struct(F.col("manager_id").alias("ID"),
                 F.col("manager_first_name").alias("FirstName"),
                 F.col("manager_last_name").alias("LastName"),
                 F.col("manager_email").alias("Email")).alias("Manager"),
        F.struct(F.col("employee_id").alias("ID"),
                 F.col("employee_first_name").alias("FirstName"),
                 F.col("employee_last_name").alias("LastName"),
                 F.col("employee_email").alias("Email"),
                 C.digits_only("employee_phone").alias("MobilePhone")).alias("Employee"),
        F.struct(*customer).alias("Customer"),
        _promise(C.decode_job_status("is_issue_with_part",
                                     "is_unable_to_complete_install")).alias("Promise"))


def _promise(status: Column) -> Column:
    return F.struct(F.col("promise_id").alias("ID"),
                    F.col("promise_ins_name").alias("ThirdPartyName"),
                    F.col("promise_claim_no").alias("ThirdPartyID"),
                    F.col("date_quoted").alias("DateQuoted"),
                    F.col("date_appointment").alias("DateAppointment"),
                    status["parts"].alias("PartsStatus"),
                    status["work"].alias("WorkStatus"),
                    F.col("date_completed").alias("DateCompleted"),
                    F.col("vehicle_make").alias("VehicleMake"),
                    F.col("delete_flag").alias("DeleteFlag"))


def nest_elements(conformed: DataFrame, legacy: bool = False) -> DataFrame:
    """``body_id, position, queue_id, element`` for every conformed element."""
    return conformed.select("body_id", "position", "queue_id",
                            nest_element(legacy).alias("element"))


def request_id(batch_key: Column, chunk: Column) -> Column:
    """Stable id of a request: the same batch and chunk give the same id on every run."""
    return F.sha2(F.concat_ws(":", batch_key.cast("string"), chunk.cast("string")), 256)


def assemble_requests(elements: DataFrame, batch_key: str = "body_id",
                      max_elements: int = DEFAULT_MAX_ELEMENTS) -> DataFrame:
    """Fold each batch's elements, in position order, into requests of at most
    ``max_elements`` elements, each with status 0 (pending)."""
    chunked = elements.withColumn(
        "chunk", F.floor(F.col("position") / F.lit(max_elements)).cast("int"))
    grouped = (chunked.groupBy(batch_key, "chunk")
               .agg(F.array_sort(F.collect_list(F.struct("position", "queue_id", "element")))
                    .alias("_items")))
    return grouped.select(
        request_id(F.col(batch_key), F.col("chunk")).alias("request_id"),
        F.col(batch_key), "chunk",
        F.size("_items").cast("int").alias("element_count"),
        F.col("_items")[0]["queue_id"].alias("first_queue_id"),
        F.element_at("_items", -1)["queue_id"].alias("last_queue_id"),
        F.lit(0).alias("request_status"),
        F.transform("_items", lambda x: x["element"]).alias("elements"))


def outbox_requests(bodies: DataFrame, max_elements: int = DEFAULT_MAX_ELEMENTS,
                    legacy: bool = False) -> DataFrame:
    """Pending requests, with nested elements, of every accepted body."""
    elements = nest_elements(conform_types(flatten_elements(parse_bodies(bodies))), legacy)
    return assemble_requests(elements, "body_id", max_elements)


def _wire_element(e: Column, legacy: bool) -> Column:
    promise = (e["Promise"]
               .withField("DateQuoted", C.iso_seconds(e["Promise"]["DateQuoted"]))
               .withField("DateAppointment", C.iso_seconds(e["Promise"]["DateAppointment"]))
               .withField("DateCompleted", C.iso_seconds(e["Promise"]["DateCompleted"]))
               .withField("DeleteFlag", C.delete_flag(e["Promise"]["DeleteFlag"], legacy)))
    fields = [e["Location"].alias("Location"), e["Manager"].alias("Manager"),
              e["Employee"].alias("Employee"), e["Customer"].alias("Customer"),
              promise.alias("Promise")]
    if legacy:
        fields = [e["QueueID"].alias("QueueID")] + fields
    return F.struct(*fields)


def render_request_xml(requests: DataFrame, access_key: str, namespace: str | None = None,
                       legacy: bool = False) -> DataFrame:
    """``request_id, xml``: each request as the partner's nested XML.

    Dates become 19-character ISO text ('' when missing) and the delete flag 0/1, so
    every tag of the element is written. ``namespace`` (the partner's XML namespace) is
    set on the root when given. ``legacy`` adds the request status and queue ids and
    drops the namespace, as the original renderer did.
    """
    elements = F.transform("elements", lambda e: _wire_element(e, legacy))
    top = []
    if namespace and not legacy:
        top.append(F.lit(namespace).alias("_xmlns"))
    top.append(F.lit(access_key).alias("AccessKey"))
    if legacy:
        top.append(F.col("request_status").alias("RequestStatus"))
    top.append(F.struct(elements.alias("Element")).alias("Elements"))
    xml = F.to_xml(F.struct(*top), {"rowTag": "PromiseChangeRequest", "indent": ""})
    return requests.select("request_id", F.regexp_replace(xml, r"\n$", "").alias("xml"))


def export_flat_xml(queue: DataFrame, batch_key: str = "batch_key") -> DataFrame:
    """``batch_key, element_count, body``: pending rows as one flat XML document per
    batch, ordered by queue id, without coordinates; NULL columns are omitted and flags
    are written as 0/1.

    The batch key must bound the batch size (see ``dispatch_batch_keys``).
    """
    row = F.struct(*[
        (F.col(c).cast("int") if dict(schemas.QUEUE_FIELDS)[c].simpleString() == "boolean"
         else F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS")
         if dict(schemas.QUEUE_FIELDS)[c].simpleString() == "timestamp_ntz"
         else F.col(c)).alias(tag)
        for c, tag in schemas.FLAT_TAGS.items()])
    grouped = (queue.groupBy(batch_key)
               .agg(F.array_sort(F.collect_list(F.struct(F.col("queue_id").alias("_q"),
                                                         row.alias("_r")))).alias("_rows")))
    doc = F.to_xml(F.struct(F.transform("_rows", lambda x: x["_r"]).alias("Element")),
                   {"rowTag": "PromiseChangeElements", "indent": ""})
    return grouped.select(batch_key, F.size("_rows").cast("int").alias("element_count"),
                          F.regexp_replace(doc, r"\n$", "").alias("body"))


def posted_batch(batch_key: str) -> list[Column]:
    """The columns of a posted body for exported batches (``batch_key, body``).

    The body id is made of the batch's dispatch run and queue-id range, so no two batches share
    one: the run's seconds since 1970 in the upper bits, the range in the lower 30.
    """
    run = F.to_timestamp_ntz(F.split_part(batch_key, F.lit("#"), F.lit(1)),
                             F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    chunk = F.split_part(batch_key, F.lit("#"), F.lit(2)).cast("long")
    return [(F.shiftleft(C.epoch_seconds(run), 30) + chunk).alias("body_id"),
            run.alias("received_at"), F.lit("application/xml").alias("content_type"), F.col("body")]
