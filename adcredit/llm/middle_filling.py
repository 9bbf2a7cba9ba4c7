"""Rearranges documents for training a model to fill in a missing middle, and puts them back.

Each text is cut into a prefix, a middle and a suffix at two places that follow from its ``doc_id``.  The output has the
middle last: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle (form ``psm``), or ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
(``spm``).  One text in ten stays as it is (``plain``), and so do empty texts and those that contain a mark.

``output_pieces`` sends every text as short pieces, keyed by document and place in the output, through one shuffle that also
sorts them.  A task then reads a document's pieces one after the other, whatever its length, and never holds a whole
text.  ``restored_pieces`` sorts the same partitions again, by the place that marks and form give each piece.  Both take
digests while the pieces pass.  ``whole_texts`` joins the pieces of texts that fit in memory.

NULL is an empty text, and a NULL ``doc_id`` is cut like an empty id.  Repeated rows have equal pieces next to each other
and give one digest each; rows with one id and different texts stay apart.  Other columns aren't read."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.llm.frames import schema_with

#: The marks, and the place of the part behind each in the original text.
MARKS = {"<P>": 0, "<M>": 1, "<S>": 2}
#: Percentage of texts that are rearranged, and that of those with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Code points in a piece.
PIECE = 4_096

#: ``place`` of the row behind a document's last piece, which carries what holds for the whole document.
END = (1 << 62) - 1
PIECES = "document binary, form string, place long, piece string, doc_id long, n long, prefix_chars long, middle_chars long"
NUMBERS = ["doc_id", "n", "prefix_chars", "middle_chars"]


def plan(doc_id: int | None, text: str) -> tuple[str, int, int]:
    """The form of a document, and where its prefix and its middle end."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or chance % 100 >= REARRANGED or any(mark in text for mark in MARKS):
        return "plain", 0, 0
    cuts = first % (len(text) + 1), second % (len(text) + 1)
    return "spm" if order % 100 < SUFFIX_FIRST else "psm", min(cuts), max(cuts)


def arranged(text: str, form: str, start: int, end: int) -> list[str]:
    """The parts of the output, marks included."""
    if form == "plain":
        return [text]
    prefix, suffix = ["<P>", text[:start]], ["<S>", text[end:]]
    return [*(prefix + suffix if form == "psm" else suffix + prefix), "<M>", text[start:end]]


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in PIECES.split(", ")]
    nothing = [None] * len(NUMBERS)

    def frame(rows: list[list]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype(dict.fromkeys(NUMBERS, "Int64"))

    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
            doc_id, text = None if pd.isna(doc_id) else doc_id, text or ""
            form, start, end = plan(doc_id, text)
            document = hashlib.blake2b(f"{doc_id}:{text}".encode(), digest_size=16).digest()
            pieces = [part[i : i + PIECE] for part in arranged(text, form, start, end) for i in range(0, len(part), PIECE)]
            rows += [[document, form, place, piece, *nothing] for place, piece in enumerate(pieces)]
            sizes = [None, None] if form == "plain" else [start, end - start]
            rows.append([document, form, END, None, doc_id, len(text), *sizes])
            if len(rows) >= 5_000:
                yield frame(rows)
                rows = []
        yield frame(rows)


def _with_digest(pieces: DataFrame, name: str) -> DataFrame:
    """Adds the SHA-256 of each document's pieces to its last row.  The pieces must be in order."""

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, digest = (None, None), hashlib.sha256()
        for batch in batches:
            found = []
            for document, place, piece in zip(batch["document"], batch["place"], batch["piece"]):
                if document != last[0]:
                    digest = hashlib.sha256()
                if place != END and (document, place) != last:
                    digest.update(piece.encode())
                last = document, place
                found.append(digest.hexdigest() if place == END else None)
            whole = {column: batch[column].astype("Int64") for column in NUMBERS}
            yield batch.assign(**whole, **{name: pd.Series(found, batch.index, "object")})

    return pieces.mapInPandas(digested, schema_with(pieces, f"{name} string"))


def output_pieces(docs: DataFrame) -> DataFrame:
    """The rearranged texts as rows (document, form, place, piece), whole documents in order in each partition.  A row
    without a piece ends each document; it has ``doc_id``, the lengths in code points and ``output_sha256``."""
    pieces = docs.select("doc_id", "text").mapInPandas(_cut, PIECES)
    return _with_digest(pieces.repartition("document").sortWithinPartitions("document", "place"), "output_sha256")


def restored_pieces(output: DataFrame) -> DataFrame:
    """The original texts in the same form, from ``output_pieces``; adds ``restored_sha256``."""

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, part = None, 0
        for batch in batches:
            places = []
            for document, form, place, piece in zip(batch["document"], batch["form"], batch["place"], batch["piece"]):
                part, last = (part if document == last else 0), document
                is_mark = form != "plain" and piece in MARKS
                part = MARKS[piece] if is_mark else part
                places.append(-1 if is_mark else place if place == END else (part << 40) + place)
            whole = {column: batch[column].astype("Int64") for column in NUMBERS}
            batch = batch.assign(place=places, **whole)
            yield batch[batch["place"] >= 0]

    # The pieces of a document are still in one partition, so this needs no further shuffle.
    return _with_digest(output.mapInPandas(placed, output.schema).sortWithinPartitions("document", "place"), "restored_sha256")


def whole_texts(pieces: DataFrame) -> DataFrame:
    """(document, doc_id, form, text) of pieces in either order; repeated rows give one text."""
    parts = F.array_sort(F.collect_set(F.when(F.col("piece").isNotNull(), F.struct("place", "piece"))))
    texts = pieces.groupBy("document", "form").agg(F.max("doc_id").alias("doc_id"), F.array_join(parts["piece"], "").alias("text"))
    return texts.select("document", "doc_id", "form", "text")
