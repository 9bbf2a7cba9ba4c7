"""Near-duplicate documents by SimHash.

Each text becomes a 64-bit fingerprint: the majority of the XXH64 hashes of its word shingles,
bit by bit.  Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
linked documents form groups.

Equal fingerprints are folded first, so copies cost one row.  Of ``BLOCKS`` parts of a
fingerprint, ``max_bits`` changes leave at least ``BLOCKS - max_bits`` untouched; every
combination of that many parts gives a routing key, so each linked pair meets under one key.
The rows of a slot (many keys) are searched with a ``GrayIndex``, which returns a spanning set
of links, never all pairs, and ``components`` joins them into groups.

NULL and blank texts have fingerprint zero and are linked like others.  A row with a NULL doc_id
gets its fingerprint and the group of the documents near it, or NULL if there is none."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.llm.components import components
from adcredit.llm.gray_index import GrayIndex
from adcredit.sources.storage import store_table

SEED = 42
BLOCKS = 6
#: Rows of a slot, from which the number of slots follows.
SLOT_ROWS = 100_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's lower-cased (A-Z) words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1) - 1
    if len(words) <= shingle_words:
        starts, ends = [0], ends[-1:]
    else:
        starts, ends = np.r_[0, ends[:-shingle_words] + 1].tolist(), ends[shingle_words - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends.tolist())], ">u8")
    ones = np.zeros(64, "i8")
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view("u1").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype="u4")
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits): the fingerprint as a signed long."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(text, shingle_words) for text in batch["text"]], "u8").view("i8")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": bits})

    return docs.select("doc_id", "text").mapInPandas(hashed, "doc_id long, bits long")


def _routing_masks(max_bits: int) -> list[int]:
    """Masks that keep each combination of the parts which ``max_bits`` changes can leave alone."""
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(parts, BLOCKS - max_bits)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _spanning_links(max_bits: int):
    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        groups = np.unique(rows[["mask", "key"]].to_numpy("i8"), axis=0, return_inverse=True)[1].ravel()
        root = np.arange(len(rows))
        for left, right in GrayIndex(rows["bits"].to_numpy("i8").view("u8"), groups).pairs_within(max_bits):
            while True:
                a, b = root[left], root[right]
                apart = a != b
                if not apart.any():
                    break
                np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
                while (root != root[root]).any():
                    root = root[root]
        nodes = rows["first_doc"].to_numpy("i8")
        own = np.flatnonzero(root != np.arange(len(rows)))
        return pd.DataFrame({"a": nodes[own], "b": nodes[root[own]]}).drop_duplicates()

    return linked


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per input row: ``doc_id``, ``bits`` (the fingerprint as a signed long) and
    ``component_id``, the smallest doc_id reachable over links of ``max_bits`` bits or fewer."""
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {BLOCKS - 1}")
    prints = store_table(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = store_table(
        prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc")).where("first_doc IS NOT NULL"), "distinct_fingerprints"
    )
    masks = _routing_masks(max_bits)
    slots = max(1, distinct.count() * len(masks) // SLOT_ROWS)
    routed = (
        distinct.select("*", F.explode(F.array(*[F.lit(mask) for mask in masks])).alias("mask"))
        .withColumn("key", F.col("bits").bitwiseAND(F.col("mask")))
        .withColumn("slot", F.pmod(F.xxhash64("mask", "key"), F.lit(slots)))
    )
    links = routed.groupBy("slot").applyInPandas(_spanning_links(max_bits), "a long, b long")
    grouped = store_table(
        distinct.join(components(links).withColumnRenamed("node", "first_doc"), "first_doc", "left")
        .select("bits", F.coalesce("component", "first_doc").alias("component_id")),
        "fingerprint_groups",
    )
    return prints.join(grouped, "bits", "left").select("doc_id", "bits", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group the smallest doc_id stays.  Rows
    without a doc_id stay, since nothing names them."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
