"""Byte-level BPE token ids of texts, and back.

The BPE encoding of a piece of text has one last token for each of the piece's byte prefixes.  A token can be that last
token only if the tokens before it, which are the encoding of a shorter prefix, end in a token that doesn't merge with it:
two neighbours are valid if merging their joint bytes from scratch gives the same two tokens again, and a sequence is
the encoding if all its neighbours are valid.  So one pass over the bytes finds every prefix's last token, and walking
back from the end reads off the ids.

A text's table of last tokens (one entry a byte) can be stored.  Appending to the text, or changing it, keeps the
entries in front of the change and those after it from the first place on where old and new text are split alike.

Texts are split by ``SPLIT`` first, and a piece that is itself a token stays whole.  Special tokens are ordinary text.
NULL counts as an empty text, which has no ids.  Every input row gives one row, repeated ones too; columns of the input
that are called like an added one are replaced."""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame

from adcredit.llm.frames import schema_with

#: How texts are cut before encoding: contractions, words, numbers, other signs and white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pieces and pairs of tokens that a process remembers, and the longest piece among them.
MOST_KNOWN, LONGEST_KNOWN = 200_000, 200
#: Rank of bytes that are no token.
NEVER = 1 << 32


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: lines of base64 bytes and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def unpacked(data: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(data) // 4}I", data))


class Remembered(dict):
    """Results of ``find`` by argument; starts afresh when it holds ``MOST_KNOWN``."""

    def __init__(self, find: Callable):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        if len(self) >= MOST_KNOWN:
            self.clear()
        found = self[key] = self.find(key)
        return found


class BytePairs:
    """Encodes and decodes with the given ranks, which must hold every single byte of the texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(self.sizes.values(), default=0)
        self.endings = ahocorasick.Automaton()  # gives all tokens that end at a byte, longest first
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self.valid = Remembered(self._stay_apart)
        self.known = Remembered(lambda piece: self.ids(self.last_tokens(piece.encode())))

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether the second token can follow the first, or begin a piece if the first is -1."""
        tokens = [token for token in pair if token >= 0]
        return self.merged(b"".join(map(self.tokens.__getitem__, tokens))) == tokens

    def merged(self, data: bytes) -> list[int]:
        """The ids of a few bytes by merging: always the pair of lowest rank, the first of several."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def last_tokens(self, piece: bytes, known: list[int] = []) -> list[int]:
        """The last token of each byte prefix of a piece.  ``known`` holds those of its first bytes."""
        last, valid, found = known + [0] * (len(piece) - len(known)), self.valid, len(known)
        for end, (token, size) in self.endings.iter(piece.decode("latin-1"), max(0, found - self.longest + 1)):
            if end >= found and valid[last[end - size] if end >= size else -1, token]:
                last[end] = token
                found = end + 1
        if piece in self.ranks:
            last[-1] = self.ranks[piece]
        return last

    def ids(self, last: list[int]) -> bytes:
        """Walks back through a table of last tokens."""
        at, found, sizes = len(last), [], self.sizes
        while at:
            found.append(last[at - 1])
            at -= sizes[found[-1]]
        return packed(found[::-1])

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit integers."""
        known = self.known
        return b"".join([known[p] if len(p) <= LONGEST_KNOWN else known.find(p) for p in SPLIT.findall(text or "")])

    def table(self, text: str | None) -> bytes:
        """The last token of every byte prefix of each piece of a text, one piece after the other."""
        return b"".join(packed(self.last_tokens(piece.encode())) for piece in SPLIT.findall(text or ""))

    def changed_table(self, old: str | None, table: bytes | None, new: str | None) -> bytes:
        """``table(new)``, from the table of the old text and the pieces around the change."""
        old, new, table = old or "", new or "", table or b""
        same = _shared_start(old, new)
        tail = _shared_start(old[same:][::-1], new[same:][::-1])
        start = 0
        for match in SPLIT.finditer(new):  # a piece depends on at most two characters after it
            if match.end() + 2 > same:
                break
            start = match.end()
        # Where the old text is split behind the change, counted from its end.
        cuts = {len(old) - match.start(): None for match in SPLIT.finditer(old, start)}
        head = 4 * len(new[:start].encode())
        parts, rest = [table[:head]], b""
        for match in SPLIT.finditer(new, start):
            left = len(new) - match.start()
            if left <= tail and left in cuts:
                rest = table[len(table) - 4 * len(new[match.start() :].encode()) :]
                break
            known = []
            if match.start() == start and (was := SPLIT.match(old, start)):
                # The first bytes may be as they were, but for the old piece's last one: that piece may be one token.
                size = len(new[start : min(same, match.end(), was.end())].encode()) - 1
                known = unpacked(table[head : head + 4 * max(0, size)])
            parts.append(packed(self.last_tokens(match.group().encode(), known)))
        return b"".join([*parts, rest])


def _shared_start(a: str, b: str) -> int:
    """How many first characters two texts share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


@lru_cache(1)
def encoder_of(rank_file: bytes) -> BytePairs:
    """One encoder a process, as workers go on to further partitions."""
    return BytePairs(parse_ranks(rank_file))


@lru_cache(1)
def tokens_of(rank_file: bytes) -> dict[int, bytes]:
    """All that decoding needs."""
    return {rank: token for token, rank in parse_ranks(rank_file).items()}


def _with_column(docs: DataFrame, rank_file: bytes, name: str, make: Callable, tool: Callable = encoder_of) -> DataFrame:
    """``docs`` plus a binary column that ``make`` gives from ``tool(rank_file)`` and a batch.

    The rank file (below a MB for 50,000 tokens) goes to every executor."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    clean = docs.drop(name)

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = tool(shared.value)
        for batch in batches:
            yield batch.assign(**{name: make(made, batch)})

    return clean.mapInPandas(added, schema_with(clean, f"{name} binary"))


def encode(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``docs`` plus ``ids``: the ids of ``text`` as little-endian unsigned 32-bit integers."""
    return _with_column(docs, rank_file, "ids", lambda encoder, batch: [encoder.encode(text) for text in batch["text"]])


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` plus ``decoded``: the UTF-8 bytes that ``ids`` stand for."""

    def decoded(tokens: dict[int, bytes], batch: pd.DataFrame) -> list[bytes]:
        return [b"".join(map(tokens.__getitem__, unpacked(ids or b""))) for ids in batch["ids"]]

    return _with_column(encoded, rank_file, "decoded", decoded, tokens_of)


def with_tables(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``docs`` plus ``last_tokens``, the table that ``follow_changes`` needs."""
    return _with_column(docs, rank_file, "last_tokens", lambda encoder, batch: [encoder.table(text) for text in batch["text"]])


def follow_changes(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Documents whose ``text`` became ``new_text``: the new text with its ``last_tokens`` and ``ids``, of which
    only the part around each change is encoded anew."""
    changed = _with_column(
        docs.withColumnRenamed("last_tokens", "old_tokens"), rank_file, "last_tokens",
        lambda encoder, batch: [encoder.changed_table(*row) for row in zip(batch["text"], batch["old_tokens"], batch["new_text"])],
    )
    changed = changed.drop("old_tokens", "text").withColumnRenamed("new_text", "text")
    return _with_column(changed, rank_file, "ids", lambda encoder, batch: [encoder.ids(unpacked(table)) for table in batch["last_tokens"]])
