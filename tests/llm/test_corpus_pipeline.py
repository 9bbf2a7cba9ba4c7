"""The chained stages on made-up documents: each decision takes effect, and clean documents pass."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, topic string"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    chance = random.Random(12)
    word = lambda: "".join(chance.choices("abcdefghij", k=6))
    rows, toxic = [], set()
    for doc_id in range(400):
        lines = [" ".join(word() for _ in range(12)) for _ in range(5)]
        if doc_id % 8 == 0:  # made-up insult
            toxic.add(doc_id)
            lines[2] += " zqinsult " + word()
        elif doc_id % 8 == 1:
            lines.append("Every eighth of these texts ends in this line")
        elif doc_id % 8 == 2 and doc_id > 8:
            lines = rows[2][1].split("\n")  # copies of one text but for a word
            lines[-1] += " " + word()
        text = "\n".join(lines)
        rows.append((doc_id, text, "en", f"s{doc_id % 5}", len(text), "own column"))
    rows.append((900, None, None, None, None, None))
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    found, docs = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.store_table(stage(spark, docs, folder), "stage")
        found[name] = docs
    return folder, {row[0]: row for row in rows}, toxic, found


def test_stages_keep_the_columns_of_documents(stages):
    for name, docs in list(stages[3].items())[:-1]:
        assert docs.schema.simpleString() == f"struct<{COLUMNS.replace(' string', ':string').replace(' long', ':bigint').replace(', ', ',')}>", name


def test_toxic_documents_go(stages):
    _, rows, toxic, found = stages
    assert {r.doc_id for r in found["toxicity"].collect()} == set(rows) - toxic


def test_shared_lines_stay_in_their_first_document(stages):
    _, rows, toxic, found = stages
    texts = {r.doc_id: r.text for r in found["line dedup"].collect()}
    shared = "Every eighth of these texts ends in this line"
    assert [doc_id for doc_id, text in sorted(texts.items()) if shared in text] == [1]
    assert all(texts[i] == rows[i][1] for i in rows if i % 8 > 2 and i < 400)


def test_one_document_of_each_group_stays(stages):
    before, after = ({r.doc_id: r.text for r in stages[3][name].collect()} for name in ("line dedup", "near duplicates"))
    assert set(after) <= set(before) and {i for i in before if i % 8 > 2 and i < 400} <= set(after)


def test_packed_sequences_hold_what_the_mix_kept(spark, stages):
    folder, _, _, found = stages
    mixed = {r.doc_id for r in found["source mix"].collect()}
    packed = {r.doc_id for r in found["packing"].where("doc_id IS NOT NULL").collect()}
    assert packed == mixed and len(mixed) > 100
    assert corpus_pipeline.run(spark, folder).count() == found["packing"].count()
