"""Operators that prepare large text collections for training language models:
deduplication, quality and toxicity filters, page extraction, vector search, mixing
and packing.  Every operator takes and returns DataFrames; ``jobs`` holds the thin
functions of (spark, tables_dir) that apply them to the stored tables."""
