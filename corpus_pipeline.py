"""From raw documents to token counts for training, in five stages.

Low-quality and toxic documents go, one document of each group of
near-duplicates stays, documents that repeat benchmark passages go, and the
rest is encoded. Each stage reads what the one before it has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from murmur.llm import decontamination, pieces, quality, simhash, toxicity
from murmur.session import stored
from murmur.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled documents."""
    model = quality.train(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return quality.only_good(docs, model)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier flags; it learns from the labelled documents."""
    model = toxicity.train(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with linked SimHash fingerprints."""
    return simhash.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a ten-word window with a benchmark item."""
    return decontamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the remaining texts into pieces and report each document's tokens."""
    return pieces.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
