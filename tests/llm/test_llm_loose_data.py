"""Phone numbers and names without a strict format, all made up for this test."""

from __future__ import annotations

import random

from glassline.llm import personal_data


def _texts(count: int) -> list[tuple[str, str | None, str]]:
    """Sentences as text before a span, kind of the span or None, and the span."""
    pick = random.Random(8)
    digits = lambda n: "".join(pick.choices("0123456789", k=n))
    found = []
    for _ in range(count):
        found += [
            (pick.choice(["Please call ", "My mobile is ", "Telefon: ", "Phone "]), "number",
             f"0{pick.randint(20, 99)} {digits(3)} {digits(4)}"),
            (pick.choice(["Your order ", "See invoice ", "ISBN ", "Serial no "]), None, "8" + digits(9)),
            (pick.choice(["A letter to ", "Contact: ", "We met "]), "name",
             pick.choice(["Frau Anna ", "Mr. John ", "Dr. Maria "]) + pick.choice(["Sample", "Muster"])),
            ("The file has ", None, digits(8)),
        ]
    return found


def test_loose_numbers_and_names_are_told_from_other_numbers(spark):
    rows = _texts(60)
    docs = spark.createDataFrame([(i, f"{before}{span} today.") for i, (before, _, span) in enumerate(rows)],
                                 "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.personal_data]
             for r in personal_data.find_personal_data(docs).collect()}
    for i, (before, kind, span) in enumerate(rows):
        wanted = [(kind, len(before), len(before) + len(span))] if kind else []
        assert found[i] == wanted, (before, span)
