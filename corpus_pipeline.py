"""From raw documents to packed training sequences.

The documents pass five stages.  Each gets what the one before it kept, as a
Parquet table, and all but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.llm import credentials, line_dedup, line_quality, packing, shingle_join
from lookalike.session import materialize
from lookalike.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the counting rules or consist mostly of boilerplate lines."""
    return line_quality.keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones; a document that loses its last word this way goes."""
    cut = line_dedup.drop_repeated_lines(docs)
    left = cut.where((F.col("n_dropped_lines") == 0) | F.col("text").rlike(r"\S"))
    return _recounted(left.select(docs.columns))


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return shingle_join.keep_one_of_each(docs)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return _recounted(credentials.redact_secrets(docs))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them, ids included."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE)
    return packing.pack_pieces(packing.token_pieces(docs, ranks))


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_copies", near_copies),
    ("secrets", secrets),
    ("sequences", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
