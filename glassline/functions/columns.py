"""Column expressions used by the snapshot, the queue and the partner messages.

Every function returns a built-in Spark Column expression, so it runs inside
whole-stage code generation on the executors; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
TIME_OF_DAY_BASE = "TIMESTAMP_NTZ '1900-01-01 00:00:00'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_name(name: Column | str) -> Column:
    """Split a person's name at the first space into ``struct<first, last>``.

    ``first`` is the text before the first space, ``last`` the up to 50 characters after
    it. A name without a space gives ``first = ''`` and ``last`` = its first 50 characters.
    Nothing is trimmed; NULL gives NULL for both.
    """
    n = _c(name)
    pos = F.instr(n, " ")
    return F.struct(F.left(n, pos - 1).alias("first"),
                    F.substring(n, pos + 1, 50).alias("last"))


def first_phone(*phones: Column | str) -> Column:
    """First phone that is not NULL; an empty string counts as a value."""
    return F.coalesce(*[_c(p) for p in phones])


def _type_matches(phone_type: Column | str, kind: str) -> Column:
    # Case-insensitive comparison that ignores trailing spaces only.
    return F.lower(F.rtrim(_c(phone_type))) == F.lit(kind.lower())


def phone_by_type(kind: str, slots: list[tuple[Column | str, Column | str]],
                  fallback: Column | str | None = None) -> Column:
    """Number of the first ``(type, number)`` slot whose type is ``kind``.

    The first matching slot wins even when its number is NULL or empty. With no match
    the result is ``fallback`` (NULL when not given).
    """
    expr = None
    for phone_type, number in slots:
        cond = _type_matches(phone_type, kind)
        expr = F.when(cond, _c(number)) if expr is None else expr.when(cond, _c(number))
    if fallback is not None:
        return expr.otherwise(_c(fallback))
    return expr


def digits_only(col: Column | str) -> Column:
    """Remove every character that is not 0-9; NULL becomes ''."""
    return F.regexp_replace(F.coalesce(_c(col), F.lit("")), "[^0-9]", "")


def decode_comm_preference(code: Column | str) -> Column:
    """Contact preference label: 1 EMAIL, 2 CALL, 3 TEXT, anything else ''."""
    c = _c(code)
    return (F.when(c == 1, "EMAIL").when(c == 2, "CALL").when(c == 3, "TEXT")
            .otherwise(""))


def parts_status(is_issue_with_part: Column | str) -> Column:
    """'DAMAGED' when the part flag is true; NULL counts as false."""
    return F.when(F.coalesce(_c(is_issue_with_part), F.lit(False)), "DAMAGED").otherwise("")


def work_status(is_unable_to_complete: Column | str) -> Column:
    """'UNCOMPLETABLE' when the flag is true, otherwise 'COMPLETABLE'."""
    return (F.when(F.coalesce(_c(is_unable_to_complete), F.lit(False)), "UNCOMPLETABLE")
            .otherwise("COMPLETABLE"))


def decode_job_status(is_issue_with_part: Column | str,
                      is_unable_to_complete: Column | str) -> Column:
    """``struct<parts, work>`` status words of an installation's two issue flags."""
    return F.struct(parts_status(is_issue_with_part).alias("parts"),
                    work_status(is_unable_to_complete).alias("work"))


def promise_id(location_id: Column | str, document_number: Column | str,
               queue_id: Column | str) -> Column:
    """``location_document_NNNNNN`` with the queue id's last six digits, zero-padded.

    NULL when any part is NULL.
    """
    suffix = F.right(F.concat(F.lit("00000"), _c(queue_id).cast("string")), F.lit(6))
    return F.concat(_c(location_id), F.lit("_"), _c(document_number), F.lit("_"), suffix)


def location_key(serial: Column | str, short_id: Column | str, legacy: bool = False) -> Column:
    """Site serial number followed by the branch short id, with no separator.

    A missing serial counts as ''. A missing short id adds nothing, or the text
    'undefined' in legacy mode (as the original message formatter did).
    """
    missing = F.lit("undefined") if legacy else F.lit("")
    return F.concat(F.coalesce(_c(serial), F.lit("")), F.coalesce(_c(short_id), missing))


def appointment_time(install_date: Column | str, install_time: Column | str) -> Column:
    """Appointment date plus the time of day of ``install_time`` (stored on 1900-01-01)."""
    return _c(install_date) + (_c(install_time) - F.expr(TIME_OF_DAY_BASE))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (no zone is applied)."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _c(ts))


def _floor_div(value: Column, divisor: int) -> Column:
    return (value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 (floor) of a zone-less timestamp."""
    return _floor_div(epoch_micros(ts), 1_000_000).cast("long")


def second_boundaries(start: Column | str, end: Column | str) -> Column:
    """Signed count of whole-second boundaries from ``start`` to ``end``.

    Both ends are truncated to the second first, so 00.900 to 02.000 gives 2 and
    00.000 to 01.990 gives 1. NULL when either end is NULL.
    """
    return epoch_seconds(end) - epoch_seconds(start)


def iso_seconds(ts: Column | str) -> Column:
    """19-character ISO text, fraction cut (never rounded); NULL becomes ''."""
    return F.coalesce(F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss"), F.lit(""))


def delete_flag(is_deleted: Column | str, legacy: bool = False) -> Column:
    """0/1 delete flag; NULL is 0. Legacy mode always gives 0."""
    if legacy:
        return F.lit(0)
    return F.coalesce(_c(is_deleted).cast("int"), F.lit(0))


def ack_status(reply: Column | str) -> Column:
    """Queue status from a batch acknowledgement: 'true' 2, 'false' 3, else 0.

    Compared without case and trailing spaces, as the source database's default
    collation does.
    """
    r = F.lower(F.rtrim(_c(reply)))
    return F.when(r == "true", 2).when(r == "false", 3).otherwise(0)


RESULT_OK = "<ResultCode>1</ResultCode>"


def result_status(reply: Column | str) -> Column:
    """2 when the partner reply contains the exact text of result code 1, else 3."""
    return F.when(F.coalesce(_c(reply).contains(RESULT_OK), F.lit(False)), 2).otherwise(3)


def null_safe_differs(a: Column | str, b: Column | str) -> Column:
    """True when the values differ, treating NULL as a value."""
    return ~_c(a).eqNullSafe(_c(b))


def plain_differs(a: Column | str, b: Column | str) -> Column:
    """True only when both values are non-NULL and differ."""
    return F.coalesce(_c(a) != _c(b), F.lit(False))
