"""Delivery of rendered requests to the partner, and settlement of their statuses.

Sending is the one place where Python runs per row: each rendered request is posted
through an injected transport inside ``mapInPandas``, so the sends run in parallel on
the executors, bounded by the number of partitions, and no request passes through the
driver. Spark may rerun a task, so delivery is at least once; each request keeps a
stable ``request_id`` so the partner (and the outbox) can recognise a resend.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassline.functions import columns as C
from glassline.session import fresh_work_path
from glassline.sources.sinks import materialize

REPLY_SCHEMA = "request_id string, reply string, error string"


class FileDropTransport:
    """Exchange requests through a shared folder.

    Each request is written as ``<request_id>.xml`` (UTF-8, written to a temporary name
    and renamed, so a reader never sees half a file). The partner's answer, when it has
    written one, is read from ``<request_id>.reply``; no answer yet gives no reply.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def send(self, request_id: str, body: bytes) -> tuple[str | None, str | None]:
        os.makedirs(self.folder, exist_ok=True)
        target = os.path.join(self.folder, f"{request_id}.xml")
        temp = f"{target}.{os.getpid()}.part"
        with open(temp, "wb") as fh:
            fh.write(body)
        os.replace(temp, target)
        answer = os.path.join(self.folder, f"{request_id}.reply")
        if os.path.exists(answer):
            with open(answer, encoding="utf-8") as fh:
                return fh.read(), None
        return None, None


def _sender(transport):
    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            replies, errors = [], []
            for rid, xml in zip(pdf["request_id"], pdf["xml"]):
                try:
                    reply, error = transport.send(rid, (xml or "").encode("utf-8"))
                except Exception as exc:  # a failed send is recorded, not raised
                    reply, error = None, f"{type(exc).__name__}: {exc}"
                replies.append(reply)
                errors.append(error)
            yield pd.DataFrame({"request_id": pdf["request_id"], "reply": replies,
                                "error": errors})
    return send_partition


def deliver_requests(rendered: DataFrame, transport) -> DataFrame:
    """Send every rendered request once; ``request_id, reply, error`` per request.

    The replies are stored before this returns, so using the result sends nothing again.

    ``transport`` is any picklable object with ``send(request_id, body_bytes)`` returning
    ``(reply_text_or_None, error_text_or_None)``.
    """
    sent = rendered.select("request_id", "xml").mapInPandas(_sender(transport), REPLY_SCHEMA)
    return materialize(sent, fresh_work_path(rendered.sparkSession, "replies"))


def settle_outbox(outbox: DataFrame, replies: DataFrame,
                  status_col: str = "request_status") -> DataFrame:
    """Answered requests get 2 (result code 1 in the reply) or 3; unanswered stay as
    they are. A send error without an answer counts as unanswered. When a request was
    sent more than once, one successful answer is enough."""
    answered = (replies.filter(F.col("reply").isNotNull())
                .groupBy("request_id").agg(F.min(C.result_status("reply")).alias("_s")))
    cols = outbox.columns
    return (outbox.join(answered, "request_id", "left")
            .withColumn(status_col, F.coalesce(F.col("_s"), F.col(status_col)))
            .select(*cols))
