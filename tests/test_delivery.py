"""Delivery through the shared-folder transport: files out, answers back, retries."""

from __future__ import annotations

import os
import tempfile

from glassline.operators import delivery as D
from glassline.plans import jobs


def test_file_drop_round_trip(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    transport = D.FileDropTransport(folder)
    # Made-up key and namespace for the test.
    rendered = jobs.render_request_xml(spark, sf_small, "test-key", "urn:example:test")
    outbox = jobs.outbox_requests(spark, sf_small).drop("elements")
    first = D.deliver_requests(rendered, transport).collect()
    assert all(r.reply is None and r.error is None for r in first)
    written = sorted(f for f in os.listdir(folder) if f.endswith(".xml"))
    assert written == sorted(f"{r.request_id}.xml" for r in first)
    with open(os.path.join(folder, written[0]), encoding="utf-8") as fh:
        assert fh.read().startswith("<PromiseChangeRequest")
    # The partner answers one request (a made-up reply); the next round reads it.
    answered = written[0][:-len(".xml")]
    with open(os.path.join(folder, f"{answered}.reply"), "w", encoding="utf-8") as fh:
        fh.write("<Result><ResultCode>1</ResultCode></Result>")
    second = D.deliver_requests(rendered, transport)
    settled = {r.request_id: r.request_status for r in D.settle_outbox(outbox, second).collect()}
    assert settled[answered] == 2
    assert all(v == 0 for k, v in settled.items() if k != answered)
