"""Posted bodies: screening, parsing and typing on made-up bodies, a brute-force check
against Python's own parsers, and an exact round trip through the flat XML export."""

from __future__ import annotations

import datetime as dt
import json
import xml.etree.ElementTree as ET

from glassline import schemas
from glassline.operators import messages as M
from glassline.plans import jobs
from glassline.sources import tables as T

# Made-up bodies for the test, clean and dirty.
BODIES = [
    (1, "application/xml", "<PromiseChangeElements><Element><QueueID> 7 </QueueID>"
                           "<CustomerLastName>Glass &amp; Co</CustomerLastName><Zed/></Element>"
                           "<element><queueid>x8</queueid></element></PromiseChangeElements>"),
    (2, "text/xml; charset=utf-8", "<?xml version='1.0'?><PromiseChangeElements/>"),
    (3, "application/xml", "<PromiseChangeElements><Element><QueueID>1</QueueID>"),
    (4, "application/json", '{"batch": {"element": [{"queueid": ["9"], "commpreference": 2, '
                            '"isissuewithpart": true, "empty": [], "gone": null}]}}'),
    (5, "application/json", "{}"),
    (6, "APPLICATION/JSON ", '{"x": {"y": 1}}'),
    (7, None, "<PromiseChangeElements><Element/></PromiseChangeElements>"),
    (8, "application/xml", "   "),
    (9, "application/json", '{"data": {"element": [{"QueueID": "10", "DateQuoted": '
                            '"2024-06-21T17:43:03.593", "DeleteFlag": "TRUE", '
                            '"InstallerOrder": "zero"}]}}'),
]


def _bodies(spark, rows=BODIES):
    when = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, when, ct, b) for i, ct, b in rows],
                                 "body_id long, received_at timestamp_ntz, content_type string, "
                                 "body string")


def test_screening(spark):
    got = {r.body_id: (r.format, r.outcome, r.element_count)
           for r in M.screen_bodies(M.parse_bodies(_bodies(spark))).collect()}
    assert got == {1: ("xml", "accepted", 2), 2: ("xml", "acknowledged", 0),
                   3: ("xml", "rejected", 0), 4: ("json", "accepted", 1),
                   5: ("json", "rejected", 0), 6: ("json", "acknowledged", 0),
                   7: (None, "rejected", 0), 8: ("xml", "rejected", 0),
                   9: ("json", "accepted", 1)}


def test_fields_and_types(spark):
    flat = M.flatten_elements(M.parse_bodies(_bodies(spark)))
    rows = {(r.body_id, r.position): (r.queue_id, dict(r.fields)) for r in flat.collect()}
    assert rows[(1, 0)] == (7, {"queueid": "7", "customerlastname": "Glass & Co", "zed": ""})
    assert rows[(1, 1)] == (None, {"queueid": "x8"})
    assert rows[(4, 0)] == (9, {"queueid": "9", "commpreference": "2",
                                "isissuewithpart": "true"})
    typed = {r.body_id: r for r in M.conform_types(flat).collect()}
    assert typed[4].comm_preference == 2 and typed[4].is_issue_with_part is True
    assert typed[9].date_quoted == dt.datetime(2024, 6, 21, 17, 43, 3, 593000)
    assert typed[9].delete_flag is True and typed[9].installer_order is None


def _fields(spark, content_type, body):
    rows = M.flatten_elements(M.parse_bodies(_bodies(spark, [(1, content_type, body)])))
    return [r.fields for r in rows.orderBy("position").collect()]


def test_first_of_repeated_tags_counts(spark):
    body = ("<R><Element><QueueID>1</QueueID><A>a</A><B>b</B><C>c</C><D>&lt;/D&gt; &amp;amp;</D>"
            "<queueid>2</queueid><QueueID>3</QueueID></Element></R>")
    assert _fields(spark, "text/xml", body) == [
        {"queueid": "1", "a": "a", "b": "b", "c": "c", "d": "</D> &amp;"}]


def test_texts_that_look_like_lists_stay_whole(spark):
    body = json.dumps({"x": {"element": [{
        "Name": "[Unit 5] Smith", "Note": '["x","y"]', "Quote": 'say "[no]"',
        "First": ["[a] b", "c"], "Padded": "  [z]", "Names": ["x", "y"]}]}})
    assert _fields(spark, "application/json", body) == [
        {"name": "[Unit 5] Smith", "note": '["x","y"]', "quote": 'say "[no]"',
         "first": "[a] b", "padded": "[z]", "names": "x"}]


def test_only_whole_bodies_parse(spark):
    rows = [(1, "text/xml", "<R><Element><A>1</A></Element></R><oops"),
            (2, "text/xml", "<R><Element><A>1</A></Element></R> loose"),
            (3, "application/json", '{"x": {"element": [{"a": 1}]}} loose'),
            (4, "text/xml", "<R><Element>text</Element></R>\n<!-- end -->\n"),
            (5, "application/json", '{"x": {"element": [{"a": 1}]}}\n')]
    got = {r.body_id: (r.outcome, r.element_count)
           for r in M.screen_bodies(M.parse_bodies(_bodies(spark, rows))).collect()}
    assert got == {1: ("rejected", 0), 2: ("rejected", 0), 3: ("rejected", 0),
                   4: ("accepted", 1), 5: ("accepted", 1)}


def test_text_behind_the_root_is_rejected(spark):
    element = '{"x": {"element": [{"a": 1}]}}'
    bodies = {"text/xml": ["<R><Element/></R><R><Element/></R>", "<R><Element/></R><R/>",
                           "<R><Element><R>in</R><R/></Element></R>", "<R><Element/></R>",
                           "<R><Element/></R><!-- end -->"],
              "application/json": [element + "] oops", element + "] {}", element + '}, "y": {"z": 1}',
                                   element + ', "y": 1', element + " 1", element]}
    rows = [(i, kind, body) for i, (kind, body) in enumerate(
        (kind, body) for kind, some in bodies.items() for body in some)]
    got = M.screen_bodies(M.parse_bodies(_bodies(spark, rows))).orderBy("body_id").collect()
    assert [r.outcome for r in got] == ["rejected"] * 2 + ["accepted"] * 3 + ["rejected"] * 5 + ["accepted"]


def test_json_numbers_keep_their_text(spark):
    body = ('{"x": {"element": [{"a": 1.50, "b": -0.0e+10, "c": "1.50, 2", "d": [1.0, 2], "e": true, '
            '"f": "\\"3, 4", "[g]": 12, "[h": ["y"], "i": null}]}}')
    assert _fields(spark, "application/json", body) == [
        {"a": "1.50", "b": "-0.0e+10", "c": "1.50, 2", "d": "1.0", "e": "true", "f": '"3, 4',
         "[g]": "12", "[h": "y"}]
    many = json.dumps({"x": {"element": [{"a": "text, 1", "b": 2.5}] * 30_000}})
    assert len(_fields(spark, "application/json", many)) == 30_000
    wrong = [(i, "application/json", f'{{"x": {{"element": [{{"a": {n}}}]}}}}')
             for i, n in enumerate(["01", "1.", "-", ".5", "1 2"])]
    got = M.screen_bodies(M.parse_bodies(_bodies(spark, wrong))).collect()
    assert {r.outcome for r in got} == {"rejected"}


def test_duplicate_body_ids_count_once(spark):
    rows = BODIES + [(1, "application/xml", BODIES[0][2])]
    counts = {r.outcome: (r.bodies, r.elements)
              for r in M.body_element_counts(M.parse_bodies(_bodies(spark, rows))).collect()}
    assert counts == {"accepted": (3, 4), "acknowledged": (2, 0), "rejected": (4, 0)}


def _python_parse(body: str, fmt: str):
    if fmt == "xml":
        root = ET.fromstring(body.encode())
        return [{ch.tag.lower(): (ch.text or "").strip() for ch in reversed(list(e))}
                for e in root if e.tag.lower() == "element"]
    obj = json.loads(body)
    items = list(obj.values())[0].get("element") or []

    def text(v):
        if isinstance(v, list):
            v = v[0] if v else None
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v)
    return [{k.lower(): text(v).strip() for k, v in reversed(list(it.items()))
             if text(v) is not None} for it in items]


def test_parse_matches_python_parsers(spark, sf_large):
    parsed = M.parse_bodies(T.read_posted_bodies(spark, T.table_path(sf_large, "posted_bodies")))
    accepted = {r.body_id: (r.format, r.body) for r in
                parsed.filter("outcome = 'accepted'").select("body_id", "format", "body").collect()}
    got = {}
    for r in M.flatten_elements(parsed).collect():
        got.setdefault(r.body_id, {})[r.position] = dict(r.fields)
    assert {fmt for fmt, _ in accepted.values()} == {"xml", "json"}
    for body_id, (fmt, body) in accepted.items():
        expected = _python_parse(body, fmt)
        assert [got[body_id][i] for i in range(len(expected))] == expected


def test_flat_xml_round_trip(spark, sf_small):
    queue = jobs.backfill_queue(spark, sf_small, now="2026-01-01 00:00:00")
    batches = jobs.export_batches(queue, max_elements=40)
    assert max(r.element_count for r in batches.collect()) <= 40
    posted = batches.selectExpr("abs(xxhash64(batch_key)) AS body_id",
                                "CAST(NULL AS timestamp_ntz) AS received_at",
                                "'application/xml' AS content_type", "body")
    typed = M.conform_types(M.flatten_elements(M.parse_bodies(posted)))
    cols = ["queue_id"] + M.CONFORMED_COLUMNS

    def key(row):
        # Ingest strips the white space around every value; nothing else may change.
        return tuple(v.strip() if isinstance(v, str) else v for v in row)
    back = sorted(map(key, typed.select(*cols).collect()), key=str)
    original = sorted(map(key, queue.select(*cols).collect()), key=str)
    assert back == original


def test_requests_are_chunked_and_stable(spark, sf_medium):
    first = jobs.outbox_requests(spark, sf_medium, max_elements=100)
    rows = first.select("request_id", "body_id", "chunk", "element_count").collect()
    assert all(r.element_count <= 100 for r in rows)
    screened = {r.body_id: r.element_count for r in jobs.screen_posted_bodies(spark, sf_medium)
                .filter("outcome = 'accepted'").collect()}
    per_body = {}
    for r in rows:
        per_body[r.body_id] = per_body.get(r.body_id, 0) + r.element_count
    assert per_body == screened
    again = jobs.outbox_requests(spark, sf_medium, max_elements=100)
    assert sorted(r.request_id for r in again.collect()) == sorted(r.request_id for r in rows)


def test_render_request_xml(spark, sf_small):
    # Made-up key and namespace for the test.
    out = jobs.render_request_xml(spark, sf_small, "test-key", "urn:example:test").first()
    root = ET.fromstring(out.xml)
    assert root.tag == "{urn:example:test}PromiseChangeRequest"
    ns = {"p": "urn:example:test"}
    assert root.find("p:AccessKey", ns).text == "test-key"
    element = root.find("p:Elements/p:Element", ns)
    assert [c.tag.split("}")[1] for c in element] == ["Location", "Manager", "Employee",
                                                      "Customer", "Promise"]
    promise = element.find("p:Promise", ns)
    assert promise.find("p:DeleteFlag", ns).text in ("0", "1")
    assert len(promise.find("p:DateQuoted", ns).text) == 19
    legacy = jobs.render_request_xml(spark, sf_small, "test-key", legacy=True).first()
    assert "<RequestStatus>0</RequestStatus>" in legacy.xml and "xmlns" not in legacy.xml
    assert "<QueueID>" in legacy.xml and "<WorkPhone>" not in legacy.xml
    assert set(schemas.FLAT_TAGS) >= {"queue_id"}
