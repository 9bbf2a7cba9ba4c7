"""Raked probabilities against their targets, on made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adcredit.llm import mixing


@pytest.mark.parametrize("most_local", [0, 60])
def test_raking_meets_its_targets(spark, monkeypatch, most_local):
    monkeypatch.setattr(mixing, "MOST_LOCAL", most_local)  # by Spark aggregates, then in memory
    chance = np.random.default_rng(5)
    tokens = chance.uniform(100, 1_000, 60).round().astype(int)
    margins = dict(zip(mixing.MARGINS, [np.arange(60) % 3, np.arange(60) // 3 % 4, np.arange(60) // 12]))
    targets = dict(zip(mixing.MARGINS, [{0: 0.3, 1: 0.3, 2: 0.4}, dict.fromkeys(range(4), 0.25), dict.fromkeys(range(5), 0.2)]))
    rows = [(*(f"={groups[i]}" for groups in margins.values()), int(tokens[i])) for i in range(60)]
    factors = mixing.rake(spark.createDataFrame(rows, "source string, lang string, topic string, tokens long"), 0.3, targets, 1e-9)
    found = {margin: {row[0]: row[1] for row in table.collect()} for margin, table in factors.items()}
    chances = np.array([0.3 * np.prod([found[margin][key] for margin, key in zip(mixing.MARGINS, row)]) for row in rows])
    assert chances.max() <= 1
    for margin, groups in margins.items():
        np.testing.assert_allclose(np.bincount(groups, tokens * chances), np.array(list(targets[margin].values())) * 0.3 * tokens.sum(), rtol=1e-6)


@pytest.fixture(scope="module")
def many_sources(spark):
    """150 sources of falling size, the first with a third of all texts; columns are called like those that mixing adds."""
    chance = random.Random(3)
    words = {lang: ["".join(chance.choices(letters, k=4)) for _ in range(80)] for lang, letters in (("en", "abcde"), ("de", "fghij"), (None, "klmno"))}
    rows = []
    for doc_id in range(3_000):
        source = 0 if doc_id % 3 == 0 else doc_id % 150
        lang = chance.choice(list(words))
        rows.append((doc_id, " ".join(chance.choices(words[lang], k=30)), lang, f"s{source}", f"t{doc_id}", 0.5))
    rows += [(None, None, None, None, None, None), (3_000, "", "en", "s1", None, None), rows[5], rows[5]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string, Chance double")


def test_every_source_keeps_its_target(many_sources):
    targets = {"source": {"s149": 0.004, "s148": 0.0, "s0": 0.2}}
    mixed = mixing.with_chances(many_sources, 0.5, targets)
    assert mixed.count() == many_sources.count()
    expected = F.sum(F.col("n_tokens") * F.col("chance"))
    total = mixed.agg(expected).first()[0]
    share = {row[0]: row[1] / total for row in mixed.groupBy("source").agg(expected).collect()}
    assert share["s148"] == 0 and abs(share["s149"] - 0.004) < 1e-4 and abs(share["s0"] - 0.2) < 1e-3


def test_sampling_keeps_columns_and_is_repeatable(many_sources):
    first, again = (mixing.keep_mix(docs, 0.5) for docs in (many_sources, many_sources.repartition(7)))
    assert first.schema == many_sources.schema
    rows = [sorted(map(str, df.collect())) for df in (first, again, many_sources)]
    assert rows[0] == rows[1] and set(rows[0]) < set(rows[2])
    assert sum("'t5'" in row for row in rows[0]) in (0, 3)  # repeated rows stay or go together


def test_no_documents(many_sources):
    assert mixing.keep_mix(many_sources.limit(0)).count() == 0
