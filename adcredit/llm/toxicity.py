"""Toxicity scores from the nearest labelled examples.

``ExampleIndex`` holds labelled documents as TF-IDF vectors of unit length in an inverted index.  The examples lie in
ranges of ``RANGE`` neighbours, and for each term and range the index knows the largest weight.  A query first
bounds the best cosine of every range and then reads only ranges that can still beat its ``NEIGHBOURS``-th best example.
The cosines are exact.  The nearest examples vote with a weight that falls with their distance, beside half a vote at
the rate of toxic texts among examples without any term, so distant neighbours leave the score near that rate.

The terms are beginnings of words, so all forms of an insult count as one.  Only those count that toxic texts have more often
than chance explains: a long text with one insult then lies next to other texts with insults, not next to texts of its
subject.  The test is a likelihood ratio, which also lets a word in that only a handful of toxic texts and no
others have.  Spark counts and tests the candidates; the chosen ones alone reach the driver.

Training takes at most ``MOST_EXAMPLES`` labelled documents and ``MOST_TERMS`` candidates, so the index (some MB) can go to
every executor.  NULL and empty texts are texts without terms.  Every input row gives one row, repeated ones too.  A
document that is labelled more than once is toxic if one of its labels says so."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.llm.frames import free_names, schema_with
from adcredit.llm.labels import held_out, training_sample
from adcredit.sources.storage import store_table

MOST_EXAMPLES, MOST_TERMS = 10_000, 20_000
#: Lengths of a word's beginning that can be a term.
SHORTEST, LONGEST = 3, 8
#: Least likelihood ratio of a term; by chance alone, one candidate in 50,000 gets there.
LEAST_RATIO = 18.0
NEIGHBOURS, RANGE = 15, 512
PRIOR_VOTES = 0.5
#: Texts with a score from here on are toxic.
THRESHOLD = 0.3
#: Words and term counts that a process remembers.
MOST_KNOWN = 100_000

WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def beginnings(word: str) -> set[str]:
    return {word[:size] for size in range(SHORTEST, LONGEST + 1)} if len(word) >= SHORTEST else set()


def choose_terms(found: dict[str, tuple[int, int]]) -> dict[str, int]:
    """Of candidate terms with (toxic, all) documents, those that say something of their own:
    the longest of several that occur in the same texts, and a longer one beside a shorter only if it
    is the surer sign.  Returns the number of documents of each."""
    chosen: dict[str, int] = {}
    extended = {(term[:-1], counts) for term, counts in found.items()}
    for term in sorted(found, key=lambda term: (len(term), term)):
        toxic, total = found[term]
        shorter = [found[term[:size]] for size in range(SHORTEST, len(term)) if term[:size] in chosen]
        if (term, found[term]) not in extended and all(toxic * t > 1.1 * x * total for x, t in shorter):
            chosen[term] = total
    return chosen


class TermCounter:
    """Counts the given terms in texts."""

    def __init__(self, terms: list[str]):
        self.terms, self.known = set(terms), {}

    def counts(self, text: str | None) -> dict[str, int]:
        found: Counter[str] = Counter()
        for word, n in Counter(words(text)).items():
            terms = self.known.get(word)
            if terms is None:
                terms = sorted(beginnings(word) & self.terms)
                if len(self.known) < MOST_KNOWN:
                    self.known[word] = terms
            for term in terms:
                found[term] += n
        return dict(found)


class ExampleIndex:
    """``terms`` with their document frequencies among ``size`` texts; ``examples`` are
    (id, label, counts of the terms)."""

    def __init__(self, terms: dict[str, int], size: int, examples: list[tuple[int, int, dict[str, int]]]):
        self.counter = TermCounter(list(terms))
        self.idf = {term: math.log((1 + size) / frequency) for term, frequency in terms.items()}
        empty = [label for _, label, counts in examples if not counts]
        self.base = (sum(empty) + 1e-3) / (len(empty) + 1)
        rows = [(sorted(self.weights(counts).items()), label, key) for key, label, counts in examples if counts]
        rows.sort()  # like texts share ranges, which makes their bounds tight
        self.labels = np.array([label for _, label, _ in rows], "f8")
        self.ids = np.array([key for _, _, key in rows], "i8")
        found: dict[str, list[tuple[int, float]]] = {}
        for row, (weights, _, _) in enumerate(rows):
            for term, weight in weights:
                found.setdefault(term, []).append((row, weight))
        edges = np.arange(0, len(rows) + RANGE, RANGE)
        #: For each term the rows that have it, their weights, where each range begins, and each range's largest weight.
        self.postings: dict[str, tuple[np.ndarray, np.ndarray, list[int], np.ndarray]] = {}
        for term, pairs in found.items():
            at, weight = np.array([r for r, _ in pairs]), np.array([w for _, w in pairs])
            highest = np.zeros(len(edges) - 1)
            np.maximum.at(highest, at // RANGE, weight)
            self.postings[term] = at, weight, np.searchsorted(at, edges).tolist(), highest
        self.seen: dict[tuple, tuple[float, list[int]]] = {}

    def weights(self, counts: dict[str, int]) -> dict[str, float]:
        raw = {term: (1 + math.log(n)) * self.idf[term] for term, n in counts.items()}
        length = math.sqrt(sum(w * w for w in raw.values())) or 1.0
        return {term: w / length for term, w in raw.items()}

    def nearest(self, counts: dict[str, int]) -> list[tuple[float, int]]:
        """The nearest examples' (cosine, row): all with a positive cosine, or the ``NEIGHBOURS`` best."""
        query = [(w, *self.postings[term]) for term, w in sorted(self.weights(counts).items()) if term in self.postings]
        if not query:
            return []
        bounds = sum(w * highest for w, *_, highest in query)
        best = np.zeros(0), np.zeros(0, "i8")
        for number in np.argsort(-bounds, kind="stable").tolist():
            if bounds[number] <= 0 or len(best[0]) == NEIGHBOURS and bounds[number] < best[0][-1] - 1e-9:
                break
            cosines = np.zeros(RANGE)
            for w, at, weight, edges, _ in query:
                low, high = edges[number], edges[number + 1]
                cosines[at[low:high] - number * RANGE] += w * weight[low:high]
            rows = np.flatnonzero(cosines)
            # Rounded, so that equal texts tie whatever the order of their sum.
            cosines, rows = np.r_[best[0], cosines[rows].round(9)], np.r_[best[1], rows + number * RANGE]
            order = np.lexsort((self.ids[rows], -cosines))[:NEIGHBOURS]
            best = cosines[order], rows[order]
        return list(zip(best[0].tolist(), best[1].tolist()))

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Probability of toxicity and the ids of the examples that speak for the verdict."""
        counts = self.counter.counts(text)
        key = tuple(sorted(counts.items()))
        if key in self.seen:
            return self.seen[key]
        votes, total = PRIOR_VOTES * self.base, PRIOR_VOTES
        near = self.nearest(counts)
        for cosine, row in near:
            weight = cosine * cosine / (1.05 - min(cosine, 1.0)) / 20
            votes, total = votes + weight * self.labels[row], total + weight
        found = min(1.0, votes / total), [int(self.ids[row]) for _, row in near[:3]]
        if len(self.seen) < MOST_KNOWN:
            self.seen[key] = found
        return found


def _term_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.iloc[start : start + 500]
            toxic, every = Counter(), Counter()
            for text, label in zip(part["text"], part["label"]):
                found = set().union(*map(beginnings, set(words(text))))
                every.update(found)
                if label:
                    toxic.update(found)
            yield pd.DataFrame({"term": list(every), "toxic": [toxic[t] for t in every], "total": list(every.values())})


def train(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Learn the terms and build the index from labelled documents that are not held out."""
    sample = store_table(training_sample(docs, labels, "toxic", MOST_EXAMPLES), "toxicity_examples")
    toxic, size = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    frequencies = (
        sample.mapInPandas(_term_frequencies, "term string, toxic long, total long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    )
    # How much better the term's own rate of toxic texts explains its counts than the rate of all texts does.
    rate = F.lit(toxic / max(size, 1))
    clean, expected = F.col("total") - F.col("toxic"), F.col("total") * rate
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / expected) + F.when(clean > 0, clean * F.log(clean / (F.col("total") - expected))).otherwise(0))
    likely = (
        frequencies.where(F.col("toxic") > expected).withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
        .orderBy(F.desc("ratio"), "term").limit(MOST_TERMS).collect()
    )
    terms = choose_terms({row.term: (row.toxic, row.total) for row in likely})
    names = list(terms)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TermCounter(names)
        for batch in batches:
            yield batch[["doc_id", "label"]].assign(counts=[counter.counts(text) for text in batch["text"]])

    rows = sample.mapInPandas(counted, "doc_id long, label int, counts map<string,int>").collect()
    return ExampleIndex(terms, size, [(r.doc_id, r.label, r.counts) for r in rows])


def with_toxicity(docs: DataFrame, labels: DataFrame, names: tuple[str, str, str] = ("score", "predicted", "evidence")) -> DataFrame:
    """``docs`` plus a score (0 to 1), the verdict (0 or 1) and the ids of the nearest labelled examples.  They
    replace columns that have their ``names``."""
    index = docs.sparkSession.sparkContext.broadcast(train(docs, labels))
    clean = docs.drop(*names)
    schema = schema_with(clean, "{} double, {} int, {} array<long>".format(*names))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = index.value
        for batch in batches:
            found = [examples.score(text) for text in batch["text"]]
            scores = np.array([score for score, _ in found], "f8")
            yield batch.assign(**dict(zip(names, (scores, (scores >= THRESHOLD).astype("i4"), [ids for _, ids in found]))))

    return clean.mapInPandas(scored, schema)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its score; texts stay behind."""
    scored = with_toxicity(docs.select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "evidence")


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, with their columns as they were."""
    names = free_names(docs, "score", "predicted", "evidence")
    return with_toxicity(docs, labels, names).where(F.col(names[1]) == 0).select(*docs.columns)
