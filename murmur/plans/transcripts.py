"""Labelling whole video transcripts with a language model.

A transcript longer than the model's context is read in windows that overlap, so
that no sentence is only seen in part. Each window is labelled by itself, and the
labels are merged per transcript. Equal transcripts are labelled once.

Results are appended in slices. A later run skips the videos that have results.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import transcripts as T
from murmur.operators.inference import GROUP_TOPIC_TERMS, BackendSpec, generate, lexicon_labels
from murmur.operators.labels import RAW_OUTPUT_CHARS
from murmur.plans.common import table
from murmur.prompts import load as load_prompt
from murmur.session import new_work_dir, stored
from murmur.sources.sinks import append_results

WINDOW_CHARS = 20_000  # fits into 8,192 tokens with the prompt and the reply
OVERLAP_CHARS = 1_000
MAX_TOKENS = 512
SLICE_TRANSCRIPTS = 100_000
LABELS = "summary string, topics array<string>, keywords array<string>, is_ai_related boolean, conf_total double, conf_rationale double, conf_classification double"
RESULT = f"doc_id long, {LABELS}, raw_output string"


class TranscriptLexiconLabeller:
    """Labels a transcript from word lists, in the reply format of a real model."""

    def generate(self, prompts: list[list[dict]], max_tokens: int) -> list[str]:
        out = []
        for messages in prompts:
            text = next(m["content"] for m in messages if m["role"] == "user").partition("\n")[2]
            labels = lexicon_labels(text, GROUP_TOPIC_TERMS, T.MAX_KEYWORDS, T.MAX_TOPICS)
            sure = min(1.0, 0.5 + len(labels["topics"]) / 6)
            labels |= {"summary": text.strip()[:80], "conf_total": sure, "conf_rationale": 0.5, "conf_classification": sure}
            out.append("```json\n" + json.dumps(labels, ensure_ascii=False) + "\n```")
        return out


TRANSCRIPT_BACKEND = BackendSpec(TranscriptLexiconLabeller, "transcript-lexicon-labeller")


def windows(texts: DataFrame, size: int = WINDOW_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``key``, ``nth`` and ``window`` of each text: all of it, in pieces of
    ``size`` characters that share ``overlap`` characters with the next."""
    last = F.greatest(F.length("text") - overlap - 1, F.lit(0))
    starts = F.posexplode(F.sequence(F.lit(0), last, F.lit(size - overlap))).alias("nth", "start")
    return texts.select("key", "text", starts).select("key", "nth", F.substring("text", F.col("start") + 1, F.lit(size)).alias("window"))


def merged_labels(replies: DataFrame) -> DataFrame:
    """One row per ``key`` from the replies to its windows."""

    @F.pandas_udf(f"{LABELS}, usable boolean")
    def merge(numbers: pd.Series, replies: pd.Series) -> pd.DataFrame:
        none = {"summary": None, "topics": [], "keywords": [], "is_ai_related": False} | dict.fromkeys(T.SCORES)
        rows = []
        for nth, found in zip(numbers, replies, strict=True):
            labels = T.merge([(n, T.read_labels(r)) for n, r in zip(nth, found, strict=True)])
            rows.append((labels or none) | {"usable": labels is not None})
        return pd.DataFrame(rows, columns=[*none, "usable"])

    grouped = replies.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("nth", "reply"))).alias("found"))
    labelled = grouped.withColumn("labels", merge(F.col("found.nth"), F.col("found.reply")))
    return labelled.select("key", "labels.*", F.when(~F.col("labels.usable"), F.substring(F.get("found.reply", F.lit(0)), 1, RAW_OUTPUT_CHARS)).alias("raw_output")).drop("usable")


def read_results(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(RESULT).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def classify_transcripts(
    spark: SparkSession,
    transcripts: DataFrame,
    results_path: str,
    backend: BackendSpec = TRANSCRIPT_BACKEND,
    window_chars: int = WINDOW_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    slice_transcripts: int = SLICE_TRANSCRIPTS,
) -> DataFrame:
    """Label transcripts (``doc_id``, ``text``) that have no result yet, append
    the results to ``results_path`` and return all of them. Null and blank texts
    are left out."""
    todo = transcripts.select("doc_id", "text").where(F.col("text").rlike(r"[^\s\p{Z}\x{85}\x{1C}-\x{1F}]"))
    done = read_results(spark, results_path)
    if done is not None:
        todo = todo.join(done.select("doc_id"), "doc_id", "left_anti")
    slices = max(1, -(-todo.count() // slice_transcripts))
    staged = new_work_dir(spark, "transcripts")
    keyed = todo.withColumn("key", F.sha2("text", 256)).withColumn("slice", F.pmod(F.xxhash64("text"), F.lit(slices)))
    keyed.write.partitionBy("slice").parquet(staged)
    rows = spark.read.schema("doc_id long, text string, key string, slice long").parquet(staged)
    for number in range(slices):
        here = rows.where(F.col("slice") == number)
        distinct = here.groupBy("key").agg(F.first("text").alias("text"))  # a key stands for one text
        asked = windows(distinct, window_chars, overlap_chars).withColumn("message", F.concat(F.lit("Transcript:\n"), "window"))
        replies = generate(asked, backend, load_prompt("transcript_labelling.txt"), "message", ["key", "nth"], MAX_TOKENS)
        labels = stored(merged_labels(replies), "transcript-labels")
        append_results(here.select("doc_id", "key").join(labels, "key").drop("key"), results_path)
    return read_results(spark, results_path)


def label_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of every document, read as the transcript of a video."""
    return classify_transcripts(spark, table(spark, tables_dir, "documents"), new_work_dir(spark, "transcript-labels"))
