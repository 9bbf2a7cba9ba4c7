"""Mix documents to target shares of tokens.

Iterative proportional fitting gives each source, each language and each topic a factor, so that the expected tokens of
every one of them meet its target.  A document is sampled with the product of its three factors, at most 1.  It stays if
the hash of its id, read as a number from 0 to 1, lies below that probability: the choice survives reruns and layouts.

Documents are first summed up by source, language and topic, and only these sums are fitted.  Up to ``MOST_LOCAL`` of them
are fitted in memory, as each step is tiny; more are fitted by one Spark aggregate for each step over a margin.  Both ways take the
same steps, and every source keeps a target of its own, however many there are.  Without given targets, the groups
of a margin get their own shares raised to ``TEMPER``, which lifts small ones.

Topics are directions in which word use departs from its language's mean.  Means and directions come from sums over all
documents; whole numbers make them independent of the order.

NULL sources and languages are groups like others.  Documents without words weigh nothing and stay with their group's
probability.  A NULL ``doc_id`` is sampled by the text's hash.  Repeated rows stay or go together."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.llm.frames import free_names, schema_with
from adcredit.sources.storage import store_table

KEEP_SHARE = 0.8
TEMPER = 0.7
TOPICS, TOPIC_PASSES = 8, 5
#: Places for words in a vector, and for languages in the table of means; few languages share one.
HASHED_WORDS, HASHED_LANGS = 256, 1_024
#: Vectors are stored as whole numbers of this length.
LENGTH = 1_000
MARGINS = ("source", "lang", "topic")
#: Fitting ends when a pass moves less than this share of the tokens, or after so many passes.
TOLERANCE, MOST_PASSES = 1e-4, 50
#: Most sums (rows of source, language and topic) that are fitted in the calling process: about 20 MB.
MOST_LOCAL = 200_000
ADDED = ("n_tokens", "topic", "chance")


def word_use(text: str | None) -> tuple[int, bytes]:
    """The number of words, and a vector of hashed word frequencies."""
    counts = Counter((text or "").encode().lower().split())
    places = np.fromiter((crc32(word) % HASHED_WORDS for word in counts), "i8", len(counts))
    weights = np.bincount(places, np.sqrt(np.fromiter(counts.values(), "f8", len(counts))), HASHED_WORDS)
    return counts.total(), _whole(weights[None])[0].astype("i2").tobytes()


def _whole(vectors: np.ndarray) -> np.ndarray:
    """Vectors brought to the common length and rounded."""
    return np.rint(vectors * (LENGTH / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))).astype("i8")


def _summed(words: DataFrame, groups: int, place: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sums of vectors by group, with their number as last entry.  ``place`` gives each row's group and vector."""

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((groups, HASHED_WORDS + 1), "i8")
        for batch in batches:
            if len(batch):
                group, vectors = place(batch)
                np.add.at(sums, group, np.c_[vectors, np.ones(len(vectors), "i8")])
        group, entry = np.nonzero(sums)
        yield pd.DataFrame({"group": group, "entry": entry, "total": sums[group, entry]})

    sums = np.zeros((groups, HASHED_WORDS + 1))
    for group, entry, total in words.mapInPandas(parts, "group int, entry int, total long").groupBy("group", "entry").sum("total").collect():
        sums[group, entry] = total
    return sums


def _lang_places(batch: pd.DataFrame) -> np.ndarray:
    return np.array([crc32((lang or "").encode()) % HASHED_LANGS for lang in batch["lang"]])


def _vectors(batch: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(batch["words"]), "i2").reshape(-1, HASHED_WORDS).astype("i8")


def topic_column(docs: DataFrame, lang: str, words: str) -> Column:
    """The topic, 0 to ``TOPICS`` - 1, of documents with their language and ``word_use``."""
    found = docs.select(F.col(lang).cast("string").alias("lang"), F.col(words).alias("words"))
    sums = _summed(found, HASHED_LANGS, lambda batch: (_lang_places(batch), _vectors(batch)))
    means = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
    centres = np.random.default_rng(0).normal(size=(TOPICS, HASHED_WORDS))

    def nearest(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        own = _whole(_vectors(batch) - means[_lang_places(batch)])
        return (own @ centres.T).argmax(axis=1), own

    for _ in range(TOPIC_PASSES):
        sums = _summed(found, TOPICS, nearest)[:, :-1]
        some = sums.any(axis=1)
        centres = np.where(some[:, None], sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9), centres)

    @F.pandas_udf("int")
    def topic(lang: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series(nearest(pd.DataFrame({"lang": lang, "words": words}))[0] if len(words) else [], dtype="i4")

    return topic(F.col(lang).cast("string"), F.col(words))


def _key(value: Column) -> Column:
    """A group's name as text that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _goals(cells: DataFrame, margin: str, wanted: Mapping[object, float] | None) -> DataFrame:
    """(margin, goal): the share of tokens that each group of a margin should have."""
    groups = cells.groupBy(margin).agg(F.sum("tokens").cast("double").alias("own"))
    if wanted is None:
        groups = groups.withColumn("share", F.pow("own", F.lit(TEMPER)))
    else:
        rows = [("" if name is None else f"={name}", float(share)) for name, share in wanted.items()]
        groups = groups.join(cells.sparkSession.createDataFrame(rows, f"{margin} string, given double"), margin, "left")
        given, others = groups.agg(F.sum("given"), F.sum(F.when(F.col("given").isNull(), F.col("own")))).first()
        rest = max(0.0, 1 - (given or 0.0)) / (others or 1.0)
        groups = groups.withColumn("share", F.coalesce("given", F.col("own") * rest))
    total = groups.agg(F.sum("share")).first()[0] or 1.0
    return groups.select(margin, (F.col("share") / total).alias("goal"))


def _chance(keep_share: float) -> Column:
    return F.least(F.lit(1.0), keep_share * F.col("source_factor") * F.col("lang_factor") * F.col("topic_factor"))


def _rake_locally(
    rows: pd.DataFrame, goals: Mapping[str, DataFrame], keep_share: float, budget: float, tolerance: float
) -> dict[str, list[tuple[str, float]]]:
    """The groups of each margin and their factors, by the steps of ``rake``."""
    tables = {margin: goals[margin].toPandas() for margin in MARGINS}
    places = {margin: pd.Index(table[margin]).get_indexer(rows[margin]) for margin, table in tables.items()}
    wanted = {margin: table["goal"].to_numpy("f8") * budget for margin, table in tables.items()}
    factors = {margin: np.ones(len(table)) for margin, table in tables.items()}
    expected = {margin: np.zeros(len(table)) for margin, table in tables.items()}
    tokens = rows["tokens"].to_numpy("f8")
    for _ in range(MOST_PASSES):
        moved = 0.0
        for margin in MARGINS:
            chance = np.minimum(1.0, keep_share * np.prod([factors[m][places[m]] for m in MARGINS], axis=0))
            now = np.bincount(places[margin], tokens * chance, len(wanted[margin])).astype("f8")
            factors[margin] *= np.divide(wanted[margin], now, out=np.ones_like(now), where=now > 0)
            moved = max(moved, np.abs(now - expected[margin]).sum())
            expected[margin] = now
        if moved <= tolerance * budget:
            break
    return {margin: list(zip(tables[margin][margin], factors[margin].tolist())) for margin in MARGINS}


def rake(
    cells: DataFrame, keep_share: float, targets: Mapping[str, Mapping[object, float]] | None = None, tolerance: float = TOLERANCE
) -> dict[str, DataFrame]:
    """For each margin a table of its groups and their factors.  ``cells`` has the ``tokens`` of each combination of groups."""
    budget = keep_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    goals = {margin: store_table(_goals(cells, margin, (targets or {}).get(margin)), "mix_goals") for margin in MARGINS}
    if cells.count() <= MOST_LOCAL:
        found = _rake_locally(cells.toPandas(), goals, keep_share, budget, tolerance)
        spark = cells.sparkSession
        return {m: store_table(spark.createDataFrame(rows, f"{m} string, {m}_factor double"), "mix_factors") for m, rows in found.items()}
    factors = {m: goals[m].select(m, F.lit(1.0).alias(f"{m}_factor"), F.lit(0.0).alias("expected")) for m in MARGINS}
    for _ in range(MOST_PASSES):
        moved = 0.0
        for margin in MARGINS:
            known = cells
            for other in MARGINS:
                known = known.join(factors[other].drop("expected"), other)
            expected = known.groupBy(margin).agg(F.sum(F.col("tokens") * _chance(keep_share)).alias("now"))
            step = factors[margin].join(goals[margin], margin).join(expected, margin)
            # A group without tokens keeps its factor.
            factor = F.col(f"{margin}_factor") * F.coalesce(F.try_divide(F.col("goal") * budget, F.col("now")), F.lit(1.0))
            step = store_table(step.select(margin, factor.alias(f"{margin}_factor"), F.col("now").alias("expected"), F.abs(F.col("now") - F.col("expected")).alias("moved")), "mix_factors")
            moved = max(moved, step.agg(F.sum("moved")).first()[0] or 0.0)
            factors[margin] = step.drop("moved")
        if moved <= tolerance * budget:
            break
    return {margin: table.drop("expected") for margin, table in factors.items()}


def with_chances(
    docs: DataFrame, keep_share: float = KEEP_SHARE, targets: Mapping[str, Mapping[object, float]] | None = None, names: tuple[str, str, str] = ADDED
) -> DataFrame:
    """``docs`` (with doc_id, text, source and lang) plus the number of words, the topic and the probability with which
    each is sampled; they replace columns that have their ``names``.  ``targets`` may give a margin's shares by group;
    groups that it leaves out share the rest in proportion to their tokens."""
    n_tokens, topic, chance = names
    clean = docs.drop(*names)
    words, *keys = free_names(clean, "words", *(f"{margin}_group" for margin in MARGINS))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            use = [word_use(text) for text in batch["text"]]
            yield batch.assign(**{n_tokens: [n for n, _ in use], words: [vector for _, vector in use]})

    counted = store_table(clean.mapInPandas(measured, schema_with(clean, f"{n_tokens} long, {words} binary")), "measured_documents")
    found = counted.withColumn(topic, topic_column(counted, "lang", words)).drop(words)
    groups = [_key(F.col(column)) for column in ("source", "lang", topic)]
    cells = found.groupBy(*[group.alias(margin) for group, margin in zip(groups, MARGINS)]).agg(F.sum(n_tokens).alias("tokens"))
    factors = rake(store_table(cells, "mix_cells"), keep_share, targets)
    found = found.select("*", *[group.alias(key) for group, key in zip(groups, keys)])
    for margin, key in zip(MARGINS, keys):
        found = found.join(factors[margin].withColumnRenamed(margin, key), key)
    return found.select(*clean.columns, n_tokens, topic, _chance(keep_share).alias(chance))


def sample_mix(
    docs: DataFrame, keep_share: float = KEEP_SHARE, targets: Mapping[str, Mapping[object, float]] | None = None, names: tuple[str, str, str] = ADDED
) -> DataFrame:
    """The sampled documents, with the columns that ``with_chances`` adds."""
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    place = F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))
    return with_chances(docs, keep_share, targets, names).where(place < F.col(names[2]))


def keep_mix(docs: DataFrame, keep_share: float = KEEP_SHARE, targets: Mapping[str, Mapping[object, float]] | None = None) -> DataFrame:
    """The sampled documents with their own columns, whatever those are called."""
    return sample_mix(docs, keep_share, targets, free_names(docs, *ADDED)).select(*docs.columns)
