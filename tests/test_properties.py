"""Properties of the column transforms over generated text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from glassline.functions import columns as C

TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8",
                                                           exclude_categories=["Cs"]),
                                    max_size=80))


def _split(name):
    if name is None:
        return None, None
    if " " not in name:
        return "", name[:50]
    i = name.index(" ")
    return name[:i], name[i + 1:i + 51]


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_split_name_matches_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [tuple(r) for r in df.select(C.split_name("n")["first"], C.split_name("n")["last"])
           .collect()]
    assert got == [_split(n) for n in names]


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_digits_only_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(C.digits_only("v").alias("d"))
    rows = once.select("d", C.digits_only("d").alias("dd")).collect()
    assert all(r.d == r.dd and (r.d == "" or r.d.isdigit()) for r in rows)
    assert [r.d for r in rows] == ["".join(ch for ch in (v or "") if ch in "0123456789")
                                   for v in values]
