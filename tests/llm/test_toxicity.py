"""The index of labelled examples against plain cosines over all of them, and the filter's handling of columns."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from adcredit.llm import toxicity


def test_nearest_examples_equal_brute_force(monkeypatch):
    """Every cosine computed term by term, on made-up counts with many ties and empty examples."""
    monkeypatch.setattr(toxicity, "RANGE", 16)
    chance = random.Random(1)
    words = [a + b + c for a in "xyz" for b in "aeiou" for c in "klm"]
    texts = [chance.choices(words[: chance.choice([5, 20, 45])], k=chance.randint(0, 6)) for _ in range(500)]
    frequency = Counter(word for text in texts for word in set(text))
    examples = [(1_000 - i, i % 3 == 0, dict(Counter(text))) for i, text in enumerate(texts)]
    index = toxicity.ExampleIndex(dict(frequency), len(texts), examples)

    def vector(text: list[str]) -> np.ndarray:
        counts = Counter(text)
        raw = np.array([(1 + math.log(counts[w])) * math.log(501 / frequency[w]) if counts[w] else 0.0 for w in words])
        return raw / (np.linalg.norm(raw) or 1.0)

    vectors = np.array([vector(text) for text in texts])
    for text in [*texts[:80], [*words], ["unknown"], []]:
        cosines = (vectors @ vector(text)).round(9)
        best = sorted((-c, 1_000 - i) for i, c in enumerate(cosines.tolist()) if c > 0)[: toxicity.NEIGHBOURS]
        got = index.nearest(index.counter.counts(" ".join(text)))
        assert [int(index.ids[row]) for _, row in got] == [key for _, key in best]
        np.testing.assert_allclose([c for c, _ in got], [-c for c, _ in best], atol=2e-9)


def test_filter_keeps_columns_that_are_called_like_its_own(spark):
    """Made-up texts, of which every fifth has a made-up insult."""
    chance = random.Random(2)
    rows = []
    for doc_id in range(300):
        text = ["".join(chance.choices("abcde", k=5)) for _ in range(20)] + ["zqinsult"] * (doc_id % 5 == 0)
        rows.append((doc_id, " ".join(text), f"score {doc_id}", doc_id, [str(doc_id)], int(doc_id % 5 == 0)))
    rows.append((None, None, None, None, None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, Score string, predicted long, evidence array<string>, toxic int")
    kept = toxicity.keep_civil(docs, docs)
    assert kept.schema == docs.schema
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.where("toxic = 0 OR doc_id IS NULL").collect()))
