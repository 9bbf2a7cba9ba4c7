"""Remove passages that an earlier document already has.

A byte goes if it lies in a string of ``DEPTH`` bytes that also starts in a document with a smaller doc_id.
Such a string can begin anywhere, and most begin only once, so the work is narrowed down first:

1. Texts are stored in compressed blocks of about ``BLOCK_BYTES``.
2. Every string gets as its key the smallest hash among its parts of ``PART`` bytes.  Neighbouring strings mostly share
   a key, so a text has few keys, and equal strings have equal keys.  Keys that occur in one document only are dropped.
3. The runs of strings with the remaining keys are sent, once per block, to the bucket of their key.  There a suffix array
   brings equal strings together, and each learns the smallest document that holds it.
4. Each block takes the answers back and cuts its texts.

A run that a third of all documents share is one row per block, so no task sees all its copies.  A phrase amid ever new text
gives its key a different run in each document.  The runs of such common keys are taken apart, and each string gets the hash of all
its bytes as its key, which spreads them over all buckets.

Strings are compared as UTF-8 bytes and never reach across documents.  NULL texts are empty.  Rows with one doc_id do not
remove each other's text.  A NULL doc_id counts as larger than all others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.llm.suffix_array import DEPTH, equal_prefixes, suffix_array, words_at
from adcredit.sources.storage import store_table

BLOCK_BYTES = 4 << 20
PART = 16
#: Strings that can share a part, and the usual bytes of a run.
STRINGS = DEPTH - PART + 1
RUN_BYTES = 70
#: Keys and bytes that one task compares at once.
BUCKET_KEYS = 4 << 20
BUCKET_BYTES = 3 << 20
#: A key with about this many different runs or more is common (each block rounds its count down to a power of two).
COMMON_RUNS = 4_096
GAP = b"\xff"  # never part of UTF-8 text
NO_ID = np.iinfo("i8").max


def _packed(values: np.ndarray | bytes) -> bytes:
    return zstandard.compress(values if isinstance(values, bytes) else values.tobytes(), 1)


def _unpacked(data: bytes, kind: str = "i8") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ids: list[int] = []
    texts: list[bytes] = []
    size = 0

    def block() -> pd.DataFrame:
        sizes = np.array([len(text) for text in texts], "i8")
        return pd.DataFrame({
            "ids": [_packed(np.array(ids, "i8"))], "sizes": [_packed(sizes)], "data": [_packed(GAP.join(texts))],
        })

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(NO_ID if pd.isna(doc_id) else int(doc_id))
            texts.append((text or "").encode("utf-8", "replace"))
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield block()
                ids, texts, size = [], [], 0
    if ids:
        yield block()


def string_keys(data: np.ndarray) -> np.ndarray:
    """The key of the ``DEPTH`` bytes from each position on, as far as there are so many."""
    count = max(len(data) - DEPTH + 1, 0)
    keys = np.empty(count, "u8")
    width = DEPTH - PART + 1
    for start in range(0, count, 1 << 15):  # small pieces stay in the processor's cache
        end = min(start + (1 << 15), count)
        words = words_at(data[start : end + DEPTH - 1])
        part = words[: end - start + width - 1] * np.uint64(0x9E3779B97F4A7C15)
        part ^= part >> np.uint64(29)
        part += words[PART - 8 : PART - 8 + len(part)]
        part *= np.uint64(0xBF58476D1CE4E5B9)
        part ^= part >> np.uint64(32)
        span = 1
        while 2 * span <= width:
            part = np.minimum(part[:-span], part[span:])
            span *= 2
        keys[start:end] = np.minimum(part[: end - start], part[width - span :][: end - start])
    return keys


class Block:
    """A block's texts and their runs: neighbouring strings with one key."""

    def __init__(self, ids: bytes, sizes: bytes, data: bytes):
        self.ids, self.sizes, self.data = _unpacked(ids), _unpacked(sizes), zstandard.decompress(data)
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        keys = string_keys(np.frombuffer(self.data, "u1"))
        long = self.sizes >= DEPTH
        firsts, stops = self.starts[long], self.starts[long] + self.sizes[long] - DEPTH + 1
        begin = np.unique(np.concatenate([np.flatnonzero(keys[1:] != keys[:-1]) + 1, firsts, stops[stops < len(keys)]]))
        text = np.searchsorted(firsts, begin, "right") - 1
        inside = (text >= 0) & (begin < stops[text]) if len(firsts) else np.zeros(len(begin), bool)
        self.count = np.diff(np.append(begin, len(keys)))[inside]
        self.begin, self.key = begin[inside], keys[begin[inside]]
        self.doc = self.ids[long][text[inside]]

    def keep(self, keys: np.ndarray, common: np.ndarray) -> None:
        """Forget the runs whose key is not among ``keys``, and take those with ``common`` keys apart."""
        kept = np.isin(self.key, keys)
        self.begin, self.count, self.key, self.doc = (x[kept] for x in (self.begin, self.count, self.key, self.doc))
        apart = np.isin(self.key, common)
        if apart.any():
            size = self.count[apart]
            begin = np.repeat(self.begin[apart] - np.cumsum(size) + size, size) + np.arange(size.sum())
            self.begin = np.append(self.begin[~apart], begin)
            self.doc = np.append(self.doc[~apart], np.repeat(self.doc[apart], size))
            self.count = np.append(self.count[~apart], np.ones(len(begin), "i8"))
            self.key = np.append(self.key[~apart], self._whole_hash(begin))

    def _whole_hash(self, begin: np.ndarray) -> np.ndarray:
        """The hash of all ``DEPTH`` bytes from each position on."""
        words, found = words_at(np.frombuffer(self.data, "u1")), np.zeros(len(begin), "u8")
        for depth in (*range(0, DEPTH - 8, 8), DEPTH - 8):
            found = (found ^ words[begin + depth]) * np.uint64(0x9E3779B97F4A7C15)
            found ^= found >> np.uint64(32)
        return found

    def run_ends(self) -> np.ndarray:
        """A number for each run from its first and last bytes, by which to tell different runs apart roughly."""
        data, eight = np.frombuffer(self.data, "u1"), np.arange(8)
        first, last = (data[at[:, None] + eight].view("u8")[:, 0] for at in (self.begin, self.begin + self.count + DEPTH - 9))
        return first * np.uint64(0x9E3779B97F4A7C15) + last

    def distinct_runs(self, buckets: int) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """The different runs, ordered by bucket: their bytes, smallest documents and buckets;
        and which of them each run is."""
        numbers: dict[bytes, int] = {}
        spans = zip(self.begin.tolist(), (self.begin + self.count + DEPTH - 1).tolist())
        which = np.array([numbers.setdefault(self.data[a:b], len(numbers)) for a, b in spans], "i8")
        docs, bucket = np.full(len(numbers), NO_ID), np.zeros(len(numbers), "i8")
        np.minimum.at(docs, which, self.doc)
        bucket[which] = (self.key % np.uint64(buckets)).astype("i8")
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), "i8")
        place[order] = np.arange(len(order))
        texts = list(numbers)
        return [texts[i] for i in order.tolist()], docs[order], bucket[order], place[which]


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, int, int]]:
    edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(bucket) else np.zeros(1, "i8")
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield int(bucket[low]), low, high


def _keys_of(buckets: int):
    """Per block and bucket the sorted keys, each with a byte: the lowest bit says whether two documents of the block have
    it, the others hold the binary logarithm of its number of different runs."""

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = Block(row.ids, row.sizes, row.data)
                if not len(block.key):
                    continue
                ends = block.run_ends()
                order = np.lexsort((ends, block.key))
                key, doc, ends = block.key[order], block.doc[order], ends[order]
                first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
                several = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
                new = np.r_[True, (key[1:] != key[:-1]) | (ends[1:] != ends[:-1])]
                runs = np.log2(np.add.reduceat(new.astype("i8"), first)).astype("u1")
                key, notes = key[first], 2 * runs + several
                bucket = (key >> np.uint64(40)).astype("i8") % buckets
                order = np.argsort(bucket, kind="stable")
                found = [
                    (b, row.block, key[order[i:j]].tobytes(), notes[order[i:j]].astype("u1").tobytes()) for b, i, j in _by_bucket(bucket[order])
                ]
                yield pd.DataFrame(found, columns=["bucket", "block", "keys", "notes"])

    return sent


def _runs(notes: np.ndarray) -> np.ndarray:
    return np.left_shift(1, notes >> 1, dtype="i8")


def _shared_keys(common_runs: int):
    """For each block, its keys that another document has too, the common ones among them, and about how many bytes
    their runs have."""

    def shared_keys(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(rows["keys"]), "u8")
        notes = np.frombuffer(b"".join(rows["notes"]), "u1")
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        shared, common = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        shared[order] = np.r_[False, same] | np.r_[same, False]
        # A key that one block has twice is in that block only once here.
        shared |= (notes & 1).astype(bool)
        # Only the shared keys, which are few, are looked at further.
        order = order[shared[order]]
        if len(order):
            first = np.flatnonzero(np.r_[True, keys[order[1:]] != keys[order[:-1]]])
            runs = np.add.reduceat(_runs(notes[order]), first)
            common[order] = np.repeat(runs >= common_runs, np.diff(np.append(first, len(order))))
        ends = np.cumsum(rows["keys"].map(len).to_numpy() // 8)
        spans = list(zip(np.r_[0, ends[:-1]], ends))
        return pd.DataFrame({
            "block": rows["block"],
            "keys": [keys[a:b][shared[a:b]].tobytes() for a, b in spans],
            "common": [keys[a:b][common[a:b]].tobytes() for a, b in spans],
            "size": [
                int(RUN_BYTES * shared[a:b].sum() + STRINGS * DEPTH * _runs(notes[a:b][common[a:b]]).sum()) for a, b in spans
            ],
        })

    return shared_keys


def _block_with_keys(row: object) -> Block:
    block = Block(row.ids, row.sizes, row.data)
    block.keep(*(np.frombuffer(b"".join(keys), "u8") for keys in (row.keys, row.common)))
    return block


def _runs_of(buckets: int):
    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                texts, docs, bucket, _ = _block_with_keys(row).distinct_runs(buckets)
                found = [(b, row.block, _packed(GAP.join(texts[i:j])), _packed(docs[i:j])) for b, i, j in _by_bucket(bucket)]
                yield pd.DataFrame(found, columns=["bucket", "block", "runs", "docs"])

    return sent


def _smallest_holders(rows: pd.DataFrame) -> pd.DataFrame:
    """For each string of each run, the smallest document that has it."""
    numbers: dict[bytes, int] = {}
    which = [
        np.array([numbers.setdefault(run, len(numbers)) for run in zstandard.decompress(runs).split(GAP)], "i8") for runs in rows["runs"]
    ]
    docs = np.full(len(numbers), NO_ID)
    np.minimum.at(docs, np.concatenate(which), np.concatenate([_unpacked(d) for d in rows["docs"]]))
    text = np.frombuffer(GAP.join(numbers), "u1")
    sizes = np.fromiter(map(len, numbers), "i8", len(numbers))
    starts, counts = np.cumsum(sizes + 1) - sizes - 1, sizes - DEPTH + 1
    words = words_at(text)
    run_of = np.full(len(text), -1, "i4")
    firsts = np.cumsum(counts) - counts
    positions = np.repeat(starts - firsts, counts) + np.arange(counts.sum())
    run_of[positions] = np.repeat(np.arange(len(sizes)), counts)
    order = suffix_array(text, words)
    order = order[run_of[order] >= 0]
    group = np.flatnonzero(np.r_[True, ~equal_prefixes(words, order)])
    smallest = np.minimum.reduceat(docs[run_of[order]], group)
    holder = np.empty(len(text), "i8")
    holder[order] = np.repeat(smallest, np.diff(np.append(group, len(order))))
    holder = holder[positions]
    answers = []
    for runs in which:
        size = counts[runs]
        at = np.repeat(firsts[runs] - np.cumsum(size) + size, size) + np.arange(size.sum())
        answers.append(_packed(holder[at]))
    return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "holders": answers})


def _cut(buckets: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = _block_with_keys(row)
                gone = np.zeros(len(block.data) + 1, "i4")
                if len(block.begin):
                    texts, _, _, which = block.distinct_runs(buckets)
                    answers = sorted(row.answers, key=lambda answer: answer["bucket"])
                    holder = np.concatenate([_unpacked(answer["holders"]) for answer in answers])
                    sizes = np.fromiter(map(len, texts), "i8", len(texts)) - DEPTH + 1
                    firsts = np.cumsum(sizes) - sizes
                    step = np.arange(block.count.sum()) - np.repeat(np.cumsum(block.count) - block.count, block.count)
                    earlier = holder[np.repeat(firsts[which], block.count) + step] < np.repeat(block.doc, block.count)
                    strings = (np.repeat(block.begin, block.count) + step)[earlier]
                    gone += np.bincount(strings, minlength=len(gone)).astype("i4")
                    gone -= np.bincount(strings + DEPTH, minlength=len(gone)).astype("i4")[: len(gone)]
                yield _texts_without(block, np.cumsum(gone[:-1]) > 0)

    return cut


def _texts_without(block: Block, gone: np.ndarray) -> pd.DataFrame:
    data, rows = np.frombuffer(block.data, "u1"), []
    for doc_id, start, size in zip(block.ids.tolist(), block.starts.tolist(), block.sizes.tolist()):
        drop = gone[start : start + size]
        if drop.any():
            edges = np.flatnonzero(np.diff(np.r_[False, drop, False])).reshape(-1, 2)
            rows.append((doc_id, size, edges.tolist(), data[start : start + size][~drop].tobytes()))
        else:
            rows.append((doc_id, size, [], block.data[start : start + size]))
    found = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])
    return found.assign(doc_id=found["doc_id"].astype("Int64").mask(found["doc_id"] == NO_ID))


def remove_repeated_passages(docs: DataFrame, common_runs: int = COMMON_RUNS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``removed`` (start and end of each removed run of bytes) and
    ``kept``, the remaining bytes joined (a cut can fall within a character).  ``common_runs`` changes how the work is spread, never the result."""
    packed = docs.select("doc_id", "text").mapInPandas(_blocks, "ids binary, sizes binary, data binary")
    blocks = store_table(packed.withColumn("block", F.monotonically_increasing_id()), "text_blocks")
    count = blocks.count()
    # A text has a key for about every 18 bytes.
    buckets = max(1, count * BLOCK_BYTES // 18 // BUCKET_KEYS)
    keys = blocks.mapInPandas(_keys_of(buckets), "bucket long, block long, keys binary, notes binary")
    found = keys.groupBy("bucket").applyInPandas(_shared_keys(common_runs), "block long, keys binary, common binary, size long")
    shared = store_table(found, "shared_keys")
    buckets = max(1, (shared.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES)
    lists = [F.collect_list(c).alias(c) for c in ("keys", "common")]
    wanted = blocks.join(shared.groupBy("block").agg(*lists), "block", "left")
    wanted = wanted.withColumns({c: F.coalesce(c, F.array().cast("array<binary>")) for c in ("keys", "common")})
    runs = wanted.mapInPandas(_runs_of(buckets), "bucket long, block long, runs binary, docs binary")
    holders = runs.groupBy("bucket").applyInPandas(_smallest_holders, "block long, bucket long, holders binary")
    answers = holders.groupBy("block").agg(F.collect_list(F.struct("bucket", "holders")).alias("answers"))
    schema = "doc_id long, n_bytes long, removed array<array<long>>, kept binary"
    return wanted.join(answers, "block", "left").mapInPandas(_cut(buckets), schema)
