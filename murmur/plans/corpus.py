"""Language detection and corpus preparation.

The detector is trained on the labelled language samples and scores the raw
comment text. ``prepare_corpus`` follows the normalisation study: take the
comment files of one search language, detect each comment's language on the
raw text, keep the rows detected as that language, then normalise with that
language's rules and add length metrics. All of it is done in one pass over the
texts, and only kept rows are normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators import language as L
from murmur.operators import normalize as N
from murmur.plans.common import KEY, comments, spread, table

HOLDOUT_MOD = 5


def trained_model(spark: SparkSession, tables_dir: str) -> L.LanguageModel:
    return L.train(table(spark, tables_dir, "lang_samples"))


def detect_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely trained language of every comment's raw text."""
    model = trained_model(spark, tables_dir)
    df = spread(comments(spark, tables_dir).select(*KEY, "text"))
    return L.score(df, model, list(KEY))


def language_detector_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-language accuracy on held-out samples (sample_id mod 5 = 0)."""
    samples = table(spark, tables_dir, "lang_samples").filter(F.col("text").isNotNull())
    test = F.col("sample_id") % HOLDOUT_MOD == 0
    model = L.train(samples.filter(~test))
    held = samples.filter(test)
    predicted = L.score(held, model, ["sample_id", "lang"])
    return L.accuracy(predicted)


def prepare_corpus(
    spark: SparkSession,
    tables_dir: str,
    lang: str,
) -> DataFrame:
    """Comments of the ``lang`` export files detected as ``lang``, normalised
    with that language's rules and with length metrics."""
    raw = comments(spark, tables_dir).filter(F.col("source_lang") == lang)
    model = trained_model(spark, tables_dir)
    changes = [N.stopwords_of(table(spark, tables_dir, "stopwords"), lang)]
    if lang == "en":
        changes.append(N.lemmas_of(table(spark, tables_dir, "lemma_lexicon")))
    return N.normalize_detected(spread(raw), model, lang, *changes).select(
        *KEY,
        "comment_id",
        "video_id",
        "source_lang",
        "detected_language",
        "text",
        "normalized_text",
        "extracted_domains",
        "word_count",
        "word_count_regular",
        "word_count_delta",
    )


def prepare_corpus_en(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English corpus: English-file comments detected as English, normalised."""
    return prepare_corpus(spark, tables_dir, "en")


def prepare_corpus_pt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portuguese corpus: Portuguese-file comments detected as Portuguese, normalised."""
    return prepare_corpus(spark, tables_dir, "pt")


def language_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many comments of each source language the language filter keeps and drops."""
    df = spread(comments(spark, tables_dir).select("source_lang", "text"))
    kept = L.detected(trained_model(spark, tables_dir), F.col("text")) == F.col("source_lang")
    counts = df.withColumn("_kept", kept).groupBy("source_lang").agg(F.count(F.lit(1)).alias("total"), F.count_if("_kept").alias("kept"))
    return counts.select("source_lang", "total", "kept", (F.col("total") - F.col("kept")).alias("dropped"), (F.col("kept") / F.col("total")).alias("kept_share"))
