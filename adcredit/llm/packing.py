"""Pack documents into training sequences of fixed length.

A document longer than a sequence is cut; its full pieces fill sequences alone.  Every other piece goes, longest first,
to the fullest sequence that has room for it and no conflict.  Two pieces conflict if their documents have
one source or belong to one cluster of duplicates.  Sequences are ordered by the room left and carry
one bitmap of sources and one of clusters; from the tightest fit the search moves on to the next
sequence until one is compatible.  A bit may stand for several names, which can only rule out a
sequence without need.

Pieces are dealt by hash to shards of about ``SHARD_PIECES`` that are packed side by side, so a
source with a third of all documents is spread over all of them; each shard leaves at most a few
sequences half full.

Documents without words get one row with no sequence.  A NULL source conflicts with nothing.  Rows with a NULL
doc_id are packed like others; repeated rows are packed each time, in different sequences."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.sources.storage import store_table

CAPACITY = 2_048
SHARD_PIECES = 20_000
SOURCE_BITS, CLUSTER_BITS = 256, 1_024


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The sequence of each piece.  ``sources`` and ``clusters`` are bitmaps with at most one bit set."""
    placed = [0] * len(sizes)
    room: list[tuple[int, int]] = []  # (tokens left, sequence), ascending
    held_sources: list[int] = []
    held_clusters: list[int] = []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, source, cluster = sizes[piece], sources[piece], clusters[piece]
        at = bisect_left(room, (size, -1))
        while at < len(room) and (held_sources[room[at][1]] & source or held_clusters[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, sequence = room.pop(at)
        else:
            left, sequence = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[sequence] |= source
        held_clusters[sequence] |= cluster
        if left > size:
            insort(room, (left - size, sequence))
        placed[piece] = sequence
    return placed


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts, clusters = [], []
        for text in batch["text"]:
            words = (text or "").encode("utf-8", "replace").lower().split()
            counts.append(len(words))
            clusters.append(xxhash.xxh64_intdigest(b" ".join(words)) >> 1)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "source": batch["source"], "n_tokens": counts, "cluster": clusters})


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, source, n_tokens, cluster): words as tokens, and texts that are equal but for case
    and white space as duplicates."""
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), "text")
    return rows.mapInPandas(_measured, "doc_id long, source string, n_tokens long, cluster long")


def pack(measured: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack rows of ``doc_id``, ``source``, ``n_tokens`` and ``cluster`` (any of them may be NULL).

    One row per piece: ``doc_id``, ``first_token`` and ``n_tokens`` say what part of which document
    it is, ``sequence_id`` and ``position`` where it goes.  ``position`` counts tokens from 0."""
    tokens = F.coalesce("n_tokens", F.lit(0))
    rows = store_table(measured.select("doc_id", "source", "cluster", tokens.alias("n_tokens"),
                                       F.monotonically_increasing_id().alias("row")), "packing_rows")
    shards = max(1, -(-rows.count() // SHARD_PIECES))
    full = rows.where(F.col("n_tokens") >= capacity).select(
        "doc_id", "row", F.explode(F.sequence(F.lit(0), F.expr(f"n_tokens div {capacity}") - 1)).alias("part")
    )
    full = full.select(
        "doc_id", (F.col("part") * capacity).alias("first_token"), F.lit(capacity).cast("long").alias("n_tokens"),
        F.concat_ws("-", F.lit("full"), "row", "part").alias("sequence_id"), F.lit(0).cast("long").alias("position"),
    )
    rest = rows.withColumn("left", F.col("n_tokens") % capacity).where("left > 0").select(
        "doc_id", "source", "cluster", "row", (F.col("n_tokens") - F.col("left")).alias("first_token"), "left",
        F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"),
    )

    def packed(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("row")
        sources = [0 if pd.isna(s) else 1 << xxhash.xxh32_intdigest(s) % SOURCE_BITS for s in pieces["source"]]
        clusters = [0 if pd.isna(c) else 1 << int(c) % CLUSTER_BITS for c in pieces["cluster"]]
        pieces["sequence"] = best_fit(pieces["left"].tolist(), sources, clusters, capacity)
        before = pieces.groupby("sequence")["left"].cumsum() - pieces["left"]
        shard = pieces["shard"].iloc[0]
        return pd.DataFrame({
            "doc_id": pieces["doc_id"], "first_token": pieces["first_token"], "n_tokens": pieces["left"],
            "sequence_id": [f"{shard}-{s}" for s in pieces["sequence"]], "position": before,
        })

    schema = "doc_id long, first_token long, n_tokens long, sequence_id string, position long"
    empty = rows.where("n_tokens = 0").select(
        "doc_id", F.lit(0).cast("long").alias("first_token"), "n_tokens",
        F.lit(None).cast("string").alias("sequence_id"), F.lit(None).cast("long").alias("position"),
    )
    return rest.groupBy("shard").applyInPandas(packed, schema).unionByName(full).unionByName(empty)
