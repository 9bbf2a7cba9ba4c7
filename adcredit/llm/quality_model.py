"""Quality scores from boosted trees over document statistics.

The statistics are those of ``text_stats``: no word lists, labels, languages, sources or ids.  They are measured once per
document and stored; the trees are fitted on the statistics of at most ``MOST_EXAMPLES`` labelled documents
that are not held out, and every document is scored from the stored figures.

NULL and empty texts are scored like others, from figures that are zero.  Every input row gives one row.
Without any labels all scores are 0.5."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.llm.boosted_trees import BoostedTrees
from adcredit.llm.labels import held_out
from adcredit.llm.quality_rules import text_figures
from adcredit.llm.text_stats import BASE, SHAPE
from adcredit.sources.storage import store_table

MOST_EXAMPLES = 40_000
#: Texts with a score from here on are good.
THRESHOLD = 0.7


def inputs(figures: pd.DataFrame) -> np.ndarray:
    """The model's features: shape figures as they are, counts per word."""
    words = np.maximum(figures["n_words"].to_numpy("f8"), 1)
    counts = [figures[name].to_numpy("f8") / words for name in BASE[1:]]
    return np.column_stack([np.log1p(words), *counts, figures[SHAPE].to_numpy("f8")])


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document."""
    figures = store_table(text_figures(docs).select("doc_id", *BASE, *SHAPE), "quality_features")
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("label"))
    sample = (
        figures.join(known, "doc_id").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES).toPandas()
    )
    model = BoostedTrees().fit(inputs(sample), sample["label"].to_numpy("f8")) if len(sample) else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = shared.value.predict(inputs(batch)) if shared.value else np.full(len(batch), 0.5)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= THRESHOLD).astype("i4")})

    found = figures.mapInPandas(scored, "doc_id long, score double, predicted int")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
