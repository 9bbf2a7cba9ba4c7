"""How the words of a language's sources differ: each source against every other one, and the words that stand out most.

Terms are runs of letters, with A to Z in lower case.  A language keeps the terms that at least ``LEAST_DOCUMENTS`` of its
documents have.  ``share`` turns a term's count in a source, or in the whole language, into a smoothed share in billionths,
and a term's difference is ``(p - q)² / (p + q)``, rounded down.  All of it is exact integer arithmetic.

A source has few different pairs of (count in the source, count in the language), however many terms it has.  The words that
stand out are ranked by these cells: one difference a cell, cells of equal difference taken together, and only the cells
that reach the first ``TOP_TERMS`` ranks give their terms back.  For the sums over all terms between two sources,
blocks of terms are compared for all sources at once, so no row is made for a term and two sources.

NULL in ``text``, ``lang`` or ``source`` counts as an empty text or name.  Each row is a document, repeated rows too; other
columns aren't read.  The list of languages' sources goes to every executor; the result has its square in rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.sources.storage import store_table

LEAST_DOCUMENTS, TOP_TERMS = 10, 10
#: Terms and sources that are counted before a task passes them on.
MOST_COUNTED = 300_000
#: Counts in a block of terms, and in a slice of it that is compared at once.
BLOCK, SLICE = 200_000, 1_000_000
#: Bytes as terms have them: ASCII letters in lower case, blanks for other ASCII characters, the rest as it is.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
GROUP = ["lang", "source"]


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def counted() -> pd.DataFrame:
        rows = [(*group, term, n, documents[group][term]) for group, found in counts.items() for term, n in found.items()]
        counts.clear(), documents.clear()
        return pd.DataFrame(rows, columns=[*GROUP, "term", "n", "documents"])

    for batch in batches:
        for text, *group in zip(batch["text"], batch["lang"], batch["source"]):
            terms = text.encode().translate(LETTERS).split()
            counts[tuple(group)].update(terms)
            documents[tuple(group)].update(set(terms))
            if sum(map(len, counts.values())) > MOST_COUNTED:
                yield counted()
    yield counted()


def kept_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, lang_n, first): the counts of kept terms.  ``first`` marks one row of each language's term."""
    counts = (
        docs.mapInPandas(_count_terms, "lang string, source string, term binary, n long, documents long")
        .groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    )
    same_term = Window.partitionBy("lang", "term")
    found = counts.select(
        *GROUP, F.col("term").cast("string").alias("term"), "n", F.sum("n").over(same_term).alias("lang_n"),
        (F.min("source").over(same_term) == F.col("source")).alias("first"), F.sum("documents").over(same_term).alias("lang_documents"),
    )
    return found.where(F.col("lang_documents") >= LEAST_DOCUMENTS).drop("lang_documents")


def share(count: Column, total: Column) -> Column:
    """Smoothed share in billionths; ``total`` is the sum of all counts and twice the number of terms."""
    return 1 + F.call_function("div", (count + 2).cast("decimal(19,0)") * F.lit(10**9).cast("decimal(10,0)"), total.cast("decimal(19,0)"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``share`` of numpy arrays: a long division by thousands, exact for totals below 9 * 10^15."""
    rest, found = counts + 2, np.zeros_like(counts)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1_000, totals)
        found = found * 1_000 + digits
    return found + 1


def standing_out(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """(lang, source, item, value, rank): the terms that a source has more often than its language, by difference."""
    cells = kept.groupBy(*GROUP, "n", "lang_n").agg(F.count(F.lit(1)).alias("terms")).join(sizes, GROUP)
    p, q = share(F.col("n"), F.col("total")), share(F.col("lang_n"), F.col("lang_total"))
    cells = cells.select("*", p.alias("p"), q.alias("q")).where("p > q").selectExpr(*GROUP, "n", "lang_n", "terms", "(p - q) * (p - q) div (p + q) AS value")
    best_first = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    # Each value has a term at least, so the first ranks lie within as many values.
    values = cells.groupBy(*GROUP, "value").agg(F.sum("terms").alias("terms")).withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= TOP_TERMS)
    before = F.coalesce(F.sum("terms").over(best_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = values.withColumn("before", before).where(F.col("before") < TOP_TERMS).select(*GROUP, "value")
    terms = kept.join(cells.join(reached, [*GROUP, "value"]).select(*GROUP, "n", "lang_n", "value"), [*GROUP, "n", "lang_n"])
    ranked = terms.withColumn("rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "term")))
    return ranked.where(F.col("rank") <= TOP_TERMS).select(*GROUP, F.col("term").alias("item"), "value", "rank")


def differences(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """(lang, source, item, value, rank): every other source of the language by the summed difference over all kept terms."""
    spark = kept.sparkSession
    totals = defaultdict(dict)
    for row in sizes.select(*GROUP, "total").orderBy(*GROUP).toLocalIterator():
        totals[row.lang][row.source] = row.total
    shared = spark.sparkContext.broadcast(dict(totals))

    def compared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        (lang, _), found = key, rows[rows["n"] > 0]
        names, total = list(shared.value[lang]), np.array(list(shared.value[lang].values()), "i8")
        place = {name: number for number, name in enumerate(names)}
        terms, sources = pd.factorize(found["term"])[0], found["source"].map(place).to_numpy("i8")
        sums, kinds, step = np.zeros((len(names), len(names)), "i8"), terms.max(initial=-1) + 1, max(1, SLICE // len(names))
        for start in range(0, kinds, step):
            inside = (terms >= start) & (terms < start + step)
            counts = np.zeros((min(step, kinds - start), len(names)), "i8")
            counts[terms[inside] - start, sources[inside]] = found["n"].to_numpy("i8")[inside]
            p = shares(counts, total)
            for a in range(len(names) - 1):
                one, others = p[:, a : a + 1], p[:, a + 1 :]
                sums[a, a + 1 :] += ((one - others) ** 2 // (one + others)).sum(axis=0)
        a, b = np.triu_indices(len(names), 1)
        names = np.array(names, "object")
        return pd.DataFrame({"lang": lang, "a": names[a], "b": names[b], "value": sums[a, b]})

    blocks = kept.count() // BLOCK + 1
    # One row of each source without a term, so that languages without kept terms have a block too.
    rows = kept.select(*GROUP, "term", "n").unionByName(sizes.select(*GROUP, F.lit("").alias("term"), F.lit(0).cast("long").alias("n")))
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")
    sums = rows.groupBy("lang", block).applyInPandas(compared, "lang string, a string, b string, value long")
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).select("lang", both.alias("pair"), "value").select("lang", "pair.*", "value")
    return pairs.withColumn("rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")))


def audit(docs: DataFrame) -> DataFrame:
    """Both results in one table: (lang, source, part, item, value, rank) with ``part`` 'pair' or 'term'."""
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", *GROUP)])
    kept = store_table(kept_terms(docs), "audited_terms")
    by_source = kept.groupBy(*GROUP).agg(F.sum("n").alias("n"))
    by_lang = kept.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.count_if("first").alias("terms"))
    sizes = docs.select(*GROUP).distinct().join(by_source, GROUP, "left").join(by_lang, "lang", "left").fillna(0)
    sizes = store_table(sizes.selectExpr(*GROUP, "n + 2 * terms AS total", "lang_n + 2 * terms AS lang_total"), "audited_sources")
    parts = [(differences(kept, sizes), "pair"), (standing_out(kept, sizes), "term")]
    pairs, terms = (df.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank") for df, part in parts)
    return pairs.unionByName(terms)
