"""Rearranged and restored texts against a direct computation, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from adcredit.llm import middle_filling


def rearranged(doc_id: int | None, text: str | None) -> tuple[str, str, int | None, int | None]:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    start, end = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return "plain", text, None, None
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if h4 % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", start, end - start
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", start, end - start


def made_up_rows() -> list[tuple]:
    chance = random.Random(5)
    rows = [(i, "".join(chance.choices("abé 漢\n<PSM>", k=chance.randint(1, 80)))) for i in range(300)]
    odd = [None, "", "<P>", "a<M>b", "é" * 30_000, "x" * middle_filling.PIECE, " \x00 "]
    return rows + [(400 + i, text) for i, text in enumerate(odd)] + [(None, "no id"), (None, None), *rows[:5], (7, "another text")]


def test_digests_of_output_and_restored_texts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, form string").repartition(5)
    got = middle_filling.restored_pieces(middle_filling.output_pieces(docs)).where("piece IS NULL").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = Counter()
    for doc_id, text in rows:
        form, output, start, size = rearranged(doc_id, text)
        want[doc_id, len(text or ""), form, start, size, sha(output), sha(text or "")] += 1
    assert {form for _, _, form, *_ in want} == {"plain", "psm", "spm"}
    assert want == Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256) for r in got)


def test_whole_texts(spark):
    rows = made_up_rows()
    output = middle_filling.output_pieces(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {(r.doc_id, r.form, r.text) for r in middle_filling.whole_texts(output).collect()}
    assert got == {(doc_id, *rearranged(doc_id, text)[:2]) for doc_id, text in rows}
    back = {(r.doc_id, r.text) for r in middle_filling.whole_texts(middle_filling.restored_pieces(output)).collect()}
    assert back == {(doc_id, text or "") for doc_id, text in rows}


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert middle_filling.restored_pieces(middle_filling.output_pieces(nothing)).count() == 0
