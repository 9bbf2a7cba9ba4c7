"""The source audit against the same rules written out term by term, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from adcredit.llm import source_audit

DOCS = "doc_id long, text string, lang string, source string, n int"


def audited(rows: list[tuple]) -> set[tuple]:
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    found = set()
    for lang, sources in groups.items():
        kept = [term for term, n in documents[lang].items() if n >= 10]
        whole = Counter()
        for source in sources:
            whole.update(counts[lang, source])

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 2) // total for term in kept}

        difference = lambda p, q: (p - q) ** 2 // (p + q)
        lang_shares = shares(whole)
        for source in sources:
            p = shares(counts[lang, source])
            pairs = [(-sum(difference(p[t], q[t]) for t in kept), other.encode()) for other in sources - {source} for q in [shares(counts[lang, other])]]
            terms = [(-difference(p[t], lang_shares[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > lang_shares[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


def made_up_rows() -> list[tuple]:
    chance = random.Random(11)
    words = ["".join(chance.choices("abcdEFéя", k=chance.randint(1, 4))) for _ in range(150)]
    sources = ["s1", "s1", "s1", "S2", "é", None]
    rows = []
    for doc_id in range(400):
        source = chance.choice(sources)
        own = words[: 40 + 20 * sources.index(source)]
        rows.append((doc_id, chance.choice([" ", "-1_", "\n"]).join(chance.choices(own, k=30)), chance.choice(["en", None]), source, 5))
    odd = [None, "", "1 2 3", "Same words\x00same"]
    return rows + rows[:20] + [(500 + i, text, "xx", f"x{i}", None) for i, text in enumerate(odd)] + [(600, "one", "lone", "only", None)]


def test_audit_equals_the_rules_term_by_term(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "MOST_COUNTED", 50)
    monkeypatch.setattr(source_audit, "BLOCK", 100)
    rows = made_up_rows()
    got = source_audit.audit(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(set(got)) and {tuple(row) for row in got} == audited(rows)


def test_audit_of_no_documents(spark):
    assert source_audit.audit(spark.createDataFrame([], DOCS)).count() == 0


def test_shares_of_very_large_counts():
    counts, total = np.array([0, 5 * 10**12, 8 * 10**15]), np.array([9 * 10**15])
    assert source_audit.shares(counts, total).tolist() == [1 + 10**9 * (c + 2) // (9 * 10**15) for c in counts.tolist()]
