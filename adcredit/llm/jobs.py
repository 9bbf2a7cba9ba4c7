"""Functions of (spark, tables_dir) that apply the text operators to the stored tables with
production settings.  Each reads its whole table and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm import (
    byte_pair,
    line_dedup,
    middle_filling,
    mixing,
    packing,
    page_text,
    passages,
    quality_model,
    quality_rules,
    simhash_dedup,
    source_audit,
    toxicity,
    vector_search,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that a smaller document already has."""
    kept = line_dedup.keep_first_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, at most four differing bits."""
    groups = simhash_dedup.near_duplicate_groups(_table(spark, tables_dir, "documents"), 4, 4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document."""
    return toxicity.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a training mix whose sources, languages and topics have tempered shares."""
    mix = mixing.sample_mix(_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang"))
    return mix.select("doc_id", "source", "lang", "topic", "n_tokens", "chance")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 words."""
    return packing.pack(packing.measure(_table(spark, tables_dir, "documents")))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.with_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def adaptive_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return quality_rules.apply_rules(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score and verdict for every document."""
    return quality_model.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages of 50 bytes that a smaller document has."""
    cut = passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_search.nearest(vectors, vectors.where(F.col("id") % 20 == 0), count=20)


def token_ids(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document's length in tokens, with digests of its ids and of the bytes they decode to.

    ``rank_file`` is the vocabulary; without it, the 50,000 tokens in the folder that ``TOKENIZER_DIR`` names."""
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoded = byte_pair.encode(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    decoded = byte_pair.decode(encoded, ranks)
    length = (F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", length.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each two sources of a language differ, and the ten words that stand out most in each."""
    return source_audit.audit(_table(spark, tables_dir, "documents"))


def middle_filling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the output and of the text put back."""
    output = middle_filling.output_pieces(_table(spark, tables_dir, "documents"))
    ends = middle_filling.restored_pieces(output).where("piece IS NULL")
    return ends.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
