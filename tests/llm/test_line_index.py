"""The line index with repeated ids, growing shards, and lookups that its filters spare."""

from __future__ import annotations

import pytest

from adcredit.llm import line_dedup

DOCS = "doc_id long, text string, text_hash string"
SHARED = "a line that several texts share"


def test_repeated_ids_lose_only_their_own_lines(spark):
    rows = [
        (1, f"first of all texts\n{SHARED}", "clash"),
        (2, f"{SHARED}\nanother text that is kept", "clash"),
        (2, "the same id with a text of its own", None),
        (2, "the same id with a text of its own", None),
        (None, SHARED, None),
    ]
    got = line_dedup.keep_first_lines(spark.createDataFrame(rows, DOCS)).collect()
    want = [rows[0][1], "another text that is kept", rows[2][1], rows[3][1], SHARED]
    assert sorted((str(r.doc_id), r.text) for r in got) == sorted((str(row[0]), text) for row, text in zip(rows, want))
    assert {r.text_hash for r in got} == {"clash", None}


def test_filters_grow_and_decide_what_is_looked_up(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 40)
    texts = {i: "\n".join(f"line number {i + k} of made-up texts" for k in range(3)) for i in range(0, 200, 2)}
    index, shards = line_dedup.LineIndex.empty(spark), []
    for start in (0, 60, 120):
        index = index.insert(spark.createDataFrame([(i, t, None) for i, t in texts.items() if start <= i < start + 60], DOCS))
        shards.append(index.shards)
    assert shards == sorted(shards) and shards[0] < shards[-1]
    # Neighbours share one line each; all other keys have one holder.
    assert index.repeated.count() == 89
    assert index.delete(spark.createDataFrame([(60,)], "doc_id long")).repeated.count() == 87
    # Without the filters' word no stored count is looked up, so lines of earlier insertions go unseen.
    blind = line_dedup.replace(index, filters=index.filters.limit(0)).insert(spark.createDataFrame([(500, texts[0], None)], DOCS))
    seen = index.insert(spark.createDataFrame([(500, texts[0], None)], DOCS))
    assert (blind.repeated.count(), seen.repeated.count()) == (88, 91)


@pytest.mark.parametrize("text", [None, "", "\n\n", "short\nshort"])
def test_texts_without_long_lines(spark, text):
    got = line_dedup.keep_first_lines(spark.createDataFrame([(1, text, None), (2, text, None)], DOCS)).collect()
    assert [(r.text, r.n_lines, r.n_dropped) for r in got] == [(text or "", (text or "").count("\n") + 1, 0)] * 2
