"""Quality rules whose limits follow the data.

Two fixed rules remove what no corpus wants: very short texts, and texts that mostly repeat
themselves.  All other limits come from the documents: each rule's figure is summarised by a mergeable
quantile sketch per language and source, and a text fails where it lies beyond the median by more than
``REACH`` times the median's distance from the lower quartile (at least a rule's step).  Junk lies above the median,
so it does not widen its own limit.  Sketches of groups with fewer than ``LEAST_GROUP`` documents say little, so those
groups use the merged sketch of their language.  A source whose median is beyond the middle one of its language's limits
is mostly junk and gets that limit.

Only texts that pass the fixed rules enter the sketches.  NULL languages and sources are groups like others;
NULL and empty texts fail."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.llm.text_stats import BASE, SHAPE, measure
from adcredit.sources.storage import store_table

LEAST_WORDS = 50
REACH = 9.0
LEAST_GROUP = 200
#: The figures that limit a text from above, with the smallest distance that counts.
RULES = {
    "symbol_share": ("n_symbols / word_chars", 0.004),
    "repeat_share": ("n_repeat_words / n_words", 0.03),
    "upper_share": ("upper_share", 0.01),
    "punctuation_share": ("punctuation_share", 0.01),
    "run_share": ("run_share", 0.005),
}


def text_figures(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) with the counts of ``text_stats``."""

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*base, *shape) for base, shape in map(measure, batch["text"])]
            figures = pd.DataFrame(rows, columns=BASE + SHAPE, index=batch.index)
            yield pd.concat([batch.drop(columns="text"), figures], axis=1)

    columns = [F.col(c).cast("string").alias(c) for c in ("lang", "source")]
    schema = ", ".join(["doc_id long, lang string, source string", *(f"{c} long" for c in BASE), *(f"{c} double" for c in SHAPE)])
    return docs.select("doc_id", *columns, "text").mapInPandas(measured, schema)


def thresholds(figures: DataFrame) -> DataFrame:
    """One row per language and source with a limit for each rule."""
    sound = figures.where(~F.col("base_failed"))
    own = store_table(
        sound.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(rule).alias(rule) for rule in RULES]
        ),
        "quality_sketches",
    )
    merged = own.groupBy("lang").agg(*[F.kll_merge_agg_double(rule).alias(f"{rule}_merged") for rule in RULES])
    both = own.join(merged, own["lang"].eqNullSafe(merged["lang"])).drop(merged["lang"])
    middles, limits, usual = {}, {}, {}
    for rule, (_, step) in RULES.items():
        sketch = F.when(F.col("n") >= LEAST_GROUP, F.col(rule)).otherwise(F.col(f"{rule}_merged"))
        lower, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5))
        middles[f"{rule}_middle"] = middle
        limits[f"{rule}_own"] = middle + REACH * F.greatest(middle - lower, F.lit(step))
        usual[f"{rule}_usual"] = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {rule}_own)")
    found = store_table(both.select("lang", "source", *[c.alias(n) for n, c in (middles | limits).items()]), "quality_source_limits")
    languages = found.groupBy(F.col("lang").alias("_lang")).agg(*[c.alias(n) for n, c in usual.items()])
    chosen = [
        F.when(F.col(f"{rule}_middle") > F.col(f"{rule}_usual"), F.col(f"{rule}_usual")).otherwise(F.col(f"{rule}_own")).alias(f"{rule}_limit")
        for rule in RULES
    ]
    return found.join(languages, found["lang"].eqNullSafe(languages["_lang"])).select("lang", "source", *chosen)


def apply_rules(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and ``failed_rules``."""
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    shares = {rule: F.coalesce(F.when(F.col("n_words") > 0, F.expr(figure)), F.lit(0.0)) for rule, (figure, _) in RULES.items()}
    figures = store_table(text_figures(docs).withColumn("base_failed", base_failed).withColumns(shares), "quality_figures")
    limits = store_table(thresholds(figures), "quality_limits").withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = figures.join(limits, figures["lang"].eqNullSafe(limits["_lang"]) & figures["source"].eqNullSafe(limits["_source"]), "left")
    failed = F.array_compact(F.array(*[F.when(F.col(rule) > F.col(f"{rule}_limit"), F.lit(rule)) for rule in RULES]))
    kept = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return joined.withColumn("failed_rules", failed).select("doc_id", *BASE, "base_failed", kept.alias("kept"), "failed_rules")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules."""
    bad = apply_rules(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)
