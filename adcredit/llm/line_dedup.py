"""Line deduplication that can be undone document by document.

A ``LineIndex`` holds four stored tables:

* references: one row per (document, line key) with the line numbers that carry it;
* counts: signed changes of each key's number of documents, one batch per insertion or
  deletion; their sum is the exact reference count;
* filters: one cuckoo filter per shard of the key space.  A filter answers "never seen"
  for certain, so an insertion or deletion looks up only the remaining keys in the exact counts, and
  unlike a Bloom filter it forgets a key when its last document is deleted;
* repeated: the keys that at least two documents hold, kept current from those lookups.

A key is the line without ASCII white space at its ends and with A-Z lower-cased; keys under
``MIN_KEY_CHARS`` code points are never removed.  Keys are compared by their 128-bit hash.

Every key is counted with a map-side combine, and lines meet the repeated keys in a join of two
stored tables, which adaptive execution can split when one line fills much of a corpus.  The number of
shards follows the number of keys; when they outgrow it, the filters are built anew from the counts.

Rows with a NULL doc_id are kept whole and never count as holders.  Two rows with one doc_id
are one document, of which each row loses its own lines.  NULL and empty texts have one empty line.
Further columns pass through, but for ``n_lines`` and ``n_dropped``, which are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm.cuckoo import CuckooFilter
from adcredit.llm.frames import free_names, schema_with
from adcredit.sources.storage import store_table

MIN_KEY_CHARS = 10
#: Keys in a shard of the key space; its filter is about 2 MB.
SHARD_KEYS = 500_000

REFERENCE_SCHEMA = "doc_id long, text_hash long, key_high long, key_low long, lines array<int>"
KEY = ["key_high", "key_low"]


def line_keys(text: str | None) -> dict[bytes, list[int]]:
    """The line numbers of each 128-bit key of a text, short keys left out."""
    found: dict[bytes, list[int]] = {}
    for number, line in enumerate((text or "").encode("utf-8", "replace").split(b"\n")):
        key = line.strip().lower()
        if len(key) >= MIN_KEY_CHARS and (key.isascii() or len(key.decode("utf-8")) >= MIN_KEY_CHARS):
            found.setdefault(xxhash.xxh3_128_digest(key), []).append(number)
    return found


def _references(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        docs, hashes, keys, lines = [], [], [], []
        for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"]):
            for key, numbers in line_keys(text).items():
                docs.append(doc_id)
                hashes.append(text_hash)
                keys.append(key)
                lines.append(numbers)
        if not keys:
            continue
        halves = np.frombuffer(b"".join(keys), dtype=">i8").reshape(-1, 2).astype("i8")
        yield pd.DataFrame({"doc_id": docs, "text_hash": hashes, "key_high": halves[:, 0], "key_low": halves[:, 1], "lines": lines})


def references(docs: DataFrame) -> DataFrame:
    """One row per document, text and key."""
    known = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return known.mapInPandas(_references, REFERENCE_SCHEMA)


def _without_lines(text: str | None, gone: list[int] | None) -> tuple[str, int, int]:
    """The text without the numbered lines, its number of lines before, and the number of lines dropped."""
    lines = (text or "").split("\n")
    drop = set(() if gone is None else gone)
    return "\n".join(line for i, line in enumerate(lines) if i not in drop), len(lines), len(drop)


@dataclass(frozen=True)
class LineIndex:
    """The stored state; every change returns a new index and leaves the old one valid."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    repeated: DataFrame
    shards: int = 1
    #: Upper bound of the number of keys in the filters.
    keys: int = 0

    @staticmethod
    def empty(spark: SparkSession) -> LineIndex:
        return LineIndex(
            spark.createDataFrame([], REFERENCE_SCHEMA),
            spark.createDataFrame([], "key_high long, key_low long, change long"),
            spark.createDataFrame([], "shard int, filter binary"),
            spark.createDataFrame([], "key_high long, key_low long"),
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents whose ids are not in the index yet."""
        new = store_table(references(docs), "line_references")
        batch = new.select("doc_id", *KEY).distinct().groupBy(*KEY).agg(F.count(F.lit(1)).alias("change"))
        return self._changed(batch, self.references.unionByName(new))

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Take the documents named in column ``doc_id`` out; their lines stop counting,
        and the next holder of each keeps its copy."""
        ids = doc_ids.select("doc_id").distinct()
        gone = self.references.join(ids, "doc_id", "left_semi").select("doc_id", *KEY).distinct()
        batch = gone.groupBy(*KEY).agg((-F.count(F.lit(1))).alias("change"))
        left = store_table(self.references.join(ids, "doc_id", "left_anti"), "line_references")
        return self._changed(batch, left)

    def _shard(self) -> Column:
        return F.pmod("key_high", F.lit(self.shards)).cast("int").alias("shard")

    def _with_room_for(self, new: int) -> LineIndex:
        """The same index with enough shards, and so with new filters if there were too few."""
        if self.keys + new <= self.shards * SHARD_KEYS:
            return replace(self, keys=self.keys + new)
        live = self.counts.groupBy(*KEY).agg(F.sum("change").alias("change")).where("change > 0")
        keys = (live.count() if self.keys else 0) + new
        grown = replace(self, keys=keys, shards=2 * keys // SHARD_KEYS + 1, filters=self.filters.limit(0))
        return replace(grown, filters=grown._updated(live.select(grown._shard(), *KEY, "change"))) if self.keys else grown

    def _updated(self, turned: DataFrame) -> DataFrame:
        """The filters after keys came in (positive change) or went out."""
        filters = turned.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInPandas(_updated_filter, "shard int, filter binary")
        return store_table(filters, "line_filters")

    def _changed(self, batch: DataFrame, references: DataFrame) -> LineIndex:
        """Probe and update the filters with a batch of changed keys.  Only keys that a
        filter has seen are looked up in the exact counts; for all others the batch is all there is."""
        batch = store_table(batch, "line_changes")
        index = self._with_room_for(batch.count())
        seen = (
            batch.select(index._shard(), *KEY).groupBy("shard").cogroup(index.filters.groupBy("shard"))
            .applyInPandas(_seen_before, "key_high long, key_low long")
        )
        before = self.counts.join(seen, KEY, "left_semi").groupBy(*KEY).agg(F.sum("change").alias("before"))
        counted = batch.join(before, KEY, "left").select(index._shard(), *KEY, "change", F.coalesce("before", F.lit(0)).alias("before"))
        counted = store_table(counted.withColumn("after", F.col("before") + F.col("change")), "line_counts")
        still = self.repeated.join(counted, KEY, "left_anti")
        return replace(
            index,
            references=references,
            counts=self.counts.unionByName(batch),
            # Keys whose count leaves or reaches zero change their filter.
            filters=index._updated(counted.where("(before = 0) != (after = 0)").select("shard", *KEY, "change")),
            repeated=store_table(still.unionByName(counted.where("after > 1").select(*KEY)), "repeated_lines"),
        )

    def keep_first_copies(self, docs: DataFrame) -> DataFrame:
        """``docs`` (which the index must hold) with every shared line kept only in the
        smallest document holding it, plus ``n_lines`` (before) and ``n_dropped``."""
        held = store_table(self.references.join(self.repeated, KEY), "shared_lines")
        # Stored, so that the join shuffles both tables itself and can split a very common line over several tasks.
        first = store_table(held.groupBy(*KEY).agg(F.min("doc_id").alias("first_doc")), "first_holders")
        repeats = held.join(first, KEY).where("doc_id > first_doc")
        clean = docs.drop("n_lines", "n_dropped")
        drop, doc, text_hash = free_names(clean, "drop", "doc", "text_hash")
        drops = repeats.groupBy(F.col("doc_id").alias(doc), F.col("text_hash").alias(text_hash)).agg(F.flatten(F.collect_list("lines")).alias(drop))
        joined = clean.join(drops, (F.col("doc_id") == F.col(doc)) & (F.xxhash64("text") == F.col(text_hash)), "left")

        def without_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [_without_lines(text, gone) for text, gone in zip(batch["text"], batch.pop(drop))]
                yield batch.assign(text=[t for t, _, _ in found], n_lines=[n for _, n, _ in found], n_dropped=[n for *_, n in found])

        return joined.select(*clean.columns, drop).mapInPandas(without_lines, schema_with(clean, "n_lines long, n_dropped long"))


def _hashes(rows: pd.DataFrame) -> np.ndarray:
    return rows["key_low"].to_numpy("i8").view("u8")


def _seen_before(batch: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    if len(stored) and len(batch):
        batch = batch[CuckooFilter.from_bytes(stored["filter"].iloc[0]).contains(_hashes(batch))]
    else:
        batch = batch.iloc[:0]
    return batch[["key_high", "key_low"]]


def _updated_filter(turned: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    shard = (turned if len(turned) else stored)["shard"].iloc[0]
    current = CuckooFilter.from_bytes(stored["filter"].iloc[0]) if len(stored) else CuckooFilter()
    current.remove(_hashes(turned[turned["change"] < 0]))
    current.add(_hashes(turned[turned["change"] > 0]))
    return pd.DataFrame({"shard": [shard], "filter": [current.to_bytes()]})


def keep_first_lines(docs: DataFrame) -> DataFrame:
    """Index a whole corpus and drop its repeated lines."""
    return LineIndex.empty(docs.sparkSession).insert(docs).keep_first_copies(docs)
