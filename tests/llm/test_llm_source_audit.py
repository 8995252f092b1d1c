"""The comparison of sources against a plain version, on rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from glassline.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def _plain(rows, min_docs, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", folded)
        counts[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    found = set()
    for (lang, source), own in counts.items():
        kept = [w for w, n in held[lang].items() if n >= min_docs]

        def rates(words):
            total = sum(words[w] for w in kept)
            return {w: 1 + 10 ** 9 * (words[w] + 5) // (total + 5 * len(kept)) for w in kept}

        mine = rates(own)
        usual = rates(sum((c for (x, _), c in counts.items() if x == lang), Counter()))
        pairs = [(-sum(abs(mine[w] - p) for w, p in rates(c).items()), s.encode())
                 for (x, s), c in counts.items() if x == lang and s != source]
        terms = [(usual[w] - mine[w], w.encode()) for w in kept if own[w] and mine[w] > usual[w]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            found |= {(lang, source, part, i.decode(), -v, r) for r, (v, i) in enumerate(items, 1)}
    return found


def _rows(count=600):
    pick = random.Random(3)
    words = ["the", "The", "über", "ÜBER", "naïve", "中文", "a1b", "x_y", "don't", "\x85", "İ", "...", "12"]
    words += ["".join(pick.choices("abcdé", k=3)) for _ in range(60)]
    rows = []
    for i in range(count):
        lang = pick.choice(["en", "de/x y", None, ""]) if i % 20 else f"rare{i % 3}"
        source = pick.choice(["hot", "hot", "hot", "b", "é", None, f"s{i % 9}"])
        some = words[:40] if source == "hot" else words[20:]
        rows.append((i % 500, None if i % 17 == 0 else " ".join(pick.choices(some, k=pick.randint(0, 30))),
                     lang, source, "x", 1))
    return rows + [(1, "12 !", "en", "no words", "x", 1), (2, "the " * 50_000, "en", "b", "x", 1)]


def test_audit_matches_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "_CELLS_AT_ONCE", 100)
    rows = _rows()
    counts, groups = source_audit.count_terms(spark.createDataFrame(rows, SCHEMA), min_docs=12)
    found = source_audit.audit_sources(counts, groups, top_terms=7)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == _plain(rows, 12, 7)


def test_audit_of_few_or_no_rows(spark):
    few = spark.createDataFrame([(1, "a b", "en", "x", "", 1), (2, "a", "en", "y", "", 1)], SCHEMA)
    got = source_audit.audit_sources(*source_audit.count_terms(few)).collect()
    assert {tuple(r) for r in got} == {("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)}
    none = source_audit.count_terms(spark.createDataFrame([], SCHEMA))
    assert source_audit.audit_sources(*none).count() == 0
