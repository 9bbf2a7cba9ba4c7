"""Token ids against the tiktoken library, exact round trips, and changed texts against fresh tables."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from adcredit.llm import byte_pair

#: Characters of made-up texts: letters, contractions, numbers, signs and several kinds of white space.
CHARACTERS = "aaabt'sdlX é12!?.,-_  　漢字😀  \n\t\r"


@pytest.fixture(scope="module")
def rank_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def pairs(rank_file):
    return byte_pair.BytePairs(byte_pair.parse_ranks(rank_file))


@pytest.fixture(scope="module")
def expected(pairs):
    library = tiktoken.Encoding("made-up", pat_str=byte_pair.SPLIT.pattern, mergeable_ranks=pairs.ranks, special_tokens={})
    return lambda text: np.array(library.encode_ordinary(text or ""), "<u4").tobytes()


def made_up(chance: random.Random, most: int) -> str:
    return "".join(chance.choices(CHARACTERS, k=chance.randint(0, most)))


def test_tokens_and_single_characters(pairs, expected):
    for token in pairs.ranks:
        text = token.decode("utf-8", "replace")
        assert pairs.encode(text) == expected(text)
    for code in [*range(0xD800), *range(0xE000, 0x30000, 7)]:
        text = f"a{chr(code)}1{chr(code)}!{chr(code)}  {chr(code)} x"
        assert pairs.encode(text) == expected(text)


def test_vocabulary_whose_tokens_cannot_all_be_merged():
    """``abc`` is a token that merging never makes, so only a piece that equals it gets it."""
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"cd": 257}
    pairs = byte_pair.BytePairs(ranks)
    library = tiktoken.Encoding("made-up", pat_str=byte_pair.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    for text in ("abc", "abcd", " abc", "abcabc", "cdcd", "abc cd"):
        assert byte_pair.unpacked(pairs.encode(text)) == library.encode_ordinary(text)


def test_changed_texts_keep_what_lies_around_the_change(pairs, expected):
    chance = random.Random(3)
    for _ in range(1_500):
        old = made_up(chance, 40)
        start = chance.randint(0, len(old))
        new = old[:start] + made_up(chance, 5) + old[chance.randint(start, len(old)) :]
        table = pairs.changed_table(old, pairs.table(old), new)
        assert table == pairs.table(new) and pairs.ids(byte_pair.unpacked(table)) == expected(new)
    assert pairs.changed_table(None, None, "new") == pairs.table("new") and pairs.changed_table("old", pairs.table("old"), None) == b""


def test_documents_round_trip(spark, rank_file, expected):
    chance = random.Random(4)
    texts = [None, "", "x" * 30_000, " " * 5_000 + "y", "<|endoftext|>", "a\x00b", *(made_up(chance, 300) for _ in range(60))]
    rows = [(i, text, "clash", b"clash") for i, text in enumerate(texts)] + [(1, "again", "", b""), (1, "again", "", b"")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded binary")
    got = byte_pair.decode(byte_pair.encode(docs, rank_file), rank_file).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.ids == expected(row.text) and row.decoded == (row.text or "").encode()
    assert byte_pair.encode(docs.limit(0), rank_file).count() == 0


def test_appended_documents(spark, rank_file, expected):
    rows = [(1, "The first par", "The first part, and more"), (2, None, "new"), (3, "gone", None), (4, "same", "same")]
    docs = byte_pair.with_tables(spark.createDataFrame(rows, "doc_id long, text string, new_text string"), rank_file)
    got = {row.doc_id: row for row in byte_pair.follow_changes(docs, rank_file).collect()}
    assert {key: (row.text, row.ids) for key, row in got.items()} == {key: (new, expected(new)) for key, _, new in rows}
