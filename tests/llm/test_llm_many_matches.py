"""Texts with very many matches and sources with very high rates, made up for these tests."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from glassline.llm import mixing, personal_data, secret_scan


def _seconds(job) -> float:
    start = time.time()
    job()
    return time.time() - start


def test_many_secrets_in_one_text(spark):
    text = "é token=abcdef12\n" * 40_000  # made-up credentials
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = secret_scan.find_secrets(docs).first().secrets
    places = [(m.start(), m.end()) for m in re.finditer("token=abcdef12", text)]
    assert [(s.start, s.end) for s in found if s.kind == "assign"] == places


def test_many_addresses_in_one_text(spark):
    def job(count):
        text = "é a.b@example.org, " * count  # made-up addresses
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        found = personal_data.find_personal_data(docs).first().personal_data
        places = [(m.start(), m.end()) for m in re.finditer("a.b@example.org", text)]
        assert [(s.start, s.end) for s in found if s.kind == "email"] == places
    job(99), job(100), job(101)
    assert _seconds(lambda: job(16_000)) < 3 * _seconds(lambda: job(8_000)) + 2


def test_high_rates_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, f"text {i}", "a") for i in range(2000)] + [(1, "x", "b")],
                                 "doc_id long, text string, source string")
    rates = spark.createDataFrame([("a", 1.5), ("b", 30_000.0)], "source string, rate double")
    mixed = mixing.mix(docs, rates)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    # Within five standard deviations of the mean.
    assert abs(counts["a"] - 3000) < 5 * 3000 ** 0.5
    assert abs(counts["b"] - 30_000) < 5 * 30_000 ** 0.5
    copies = mixed.where("source = 'a'").groupBy("text").count().groupBy("count").agg(
        F.count("*").alias("n")).collect()
    assert len(copies) > 4
