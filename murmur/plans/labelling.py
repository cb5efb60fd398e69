"""Labelling: prompt packs, model calls, reply parsing and resumable results.

``classify`` labels each video's most-liked clean comments, five comments per
prompt, and appends results slice by slice to a results folder:

1. the row limit (first n rows in input order) applies first, then top-k per
   video, then the resume anti-join against the saved results, so a rerun
   never promotes a video's eleventh comment;
2. the pending rows are cut into packs and staged once, partitioned by slice,
   in ``_stage/<run id>`` inside the results folder, and the run is logged as
   started in ``_runs``. This fixes the pending set before anything is
   appended to the folder it was derived from. Parquet readers skip folders
   whose names start with ``_``, so the results stay a plain Parquet table;
3. each slice is one Spark job: render prompts, call the model in Arrow
   batches, parse, give each member its labels and append. A crash loses at
   most the slice in progress; failed replies are saved too and never retried;
4. when every slice is saved the run is logged as finished. A call that finds
   an unfinished run resumes it instead of starting a new one: it labels the
   staged rows that run has not saved yet (matched by row key, so a partly
   committed slice is completed and a comment that appears in two selected
   rows is labelled for both, as in an unbroken run).

With nothing pending no model is loaded. Results without a ``comment_id``
column are an error unless ``overwrite`` is asked for, in which case such rows
are ignored for the resume check (nothing is deleted).
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from murmur.functions import prompts as PR
from murmur.operators.inference import GROUP_LEXICON_BACKEND, LEXICON_BACKEND, BackendSpec, generate
from murmur.operators.labels import label_columns, parse_replies, unpack_labels as unpack_calls, unpack_members
from murmur.operators.packing import gather_packs, pack_rows
from murmur.operators.selection import first_rows, pending
from murmur.plans.common import comments, table
from murmur.plans.screening import CLEAN_COLUMNS, clean_comments
from murmur.plans.selection import PACK_SIZE, TOP_K, pack_order, top_comments
from murmur.prompts import load as load_prompt
from murmur.session import checkpoint_root, new_work_dir
from murmur.sources.sinks import append_results

LABEL_MAX_TOKENS = 512
SLICE_PACKS = 100_000
MEMBER_FIELDS = list(CLEAN_COLUMNS)
RESULT_COLUMNS = (
    *CLEAN_COLUMNS,
    "keywords",
    "topics",
    "is_ai_related",
    "is_ai_generated_content",
    "raw_output",
    "parse_status",
)
RESULT_SCHEMA = StructType(
    [
        StructField("comment_id", StringType()),
        StructField("video_id", StringType()),
        StructField("text", StringType()),
        StructField("like_count", LongType()),
        StructField("published_at", StringType()),
        StructField("detected_lang", StringType()),
        StructField("source_lang", StringType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("keywords", ArrayType(StringType())),
        StructField("topics", ArrayType(StringType())),
        StructField("is_ai_related", BooleanType()),
        StructField("is_ai_generated_content", BooleanType()),
        StructField("raw_output", StringType()),
        StructField("parse_status", StringType()),
        StructField("run_id", StringType()),
        StructField("slice_no", IntegerType()),
    ]
)


@dataclass
class ClassifyRun:
    run_id: str
    results_path: str
    pending_rows: int
    slices: int
    slices_done: int


def read_results(spark: SparkSession, path: str, overwrite: bool = False) -> DataFrame | None:
    """The saved results with the result schema, or None when there are none.

    Raises when results exist but have no ``comment_id`` column. With
    ``overwrite``, rows without a ``comment_id`` are left out instead, so what
    later runs have saved beside them still counts.
    """
    try:
        found = spark.read.parquet(path).schema
    except AnalysisException:
        return None
    if overwrite:
        return spark.read.schema(RESULT_SCHEMA).parquet(path).where(F.col("comment_id").isNotNull())
    if "comment_id" not in found.fieldNames():
        raise ValueError(f"results at {path} have no comment_id column; pass overwrite=True to ignore them")
    return spark.read.schema(RESULT_SCHEMA).parquet(path)


def select_for_labelling(clean: DataFrame, row_limit: int = 0, k: int = TOP_K) -> DataFrame:
    """Row limit in input order first, then the k most-liked rows per video."""
    return top_comments(first_rows(clean, row_limit), k)


def label_packs(
    packs: DataFrame, backend: BackendSpec, system_prompt: str, max_tokens: int, member_fields: Sequence[str] = MEMBER_FIELDS
) -> DataFrame:
    """Render, generate and unpack: one labelled row per pack member."""
    messages = packs.withColumn("user_message", PR.numbered_comments("members"))
    replies = generate(messages, backend, system_prompt, "user_message", ["pack_id", "members"], max_tokens)
    return unpack_members(replies, list(member_fields))


RUNS_SCHEMA = "run_id string, event string, at timestamp"
ROW_KEY = ("source_file", "line_no")


def _runs_path(results_path: str) -> str:
    return results_path.rstrip("/") + "/_runs"


def _stage_path(results_path: str, run_id: str) -> str:
    return f"{results_path.rstrip('/')}/_stage/{run_id}"


def _log_run(spark: SparkSession, results_path: str, run_id: str, event: str) -> None:
    row = spark.createDataFrame([(run_id, event)], "run_id string, event string")
    row.select("run_id", "event", F.current_timestamp().alias("at")).write.mode("append").parquet(
        _runs_path(results_path)
    )


def unfinished_run(spark: SparkSession, results_path: str) -> str | None:
    """The latest run logged as started but not finished, if any."""
    try:
        log = spark.read.schema(RUNS_SCHEMA).parquet(_runs_path(results_path))
    except AnalysisException:
        return None
    started = log.filter(F.col("event") == "started")
    finished = log.filter(F.col("event") == "finished").select("run_id")
    open_runs = started.join(finished, "run_id", "left_anti").orderBy(F.desc("at"), F.desc("run_id")).limit(1)
    rows = open_runs.collect()
    return rows[0]["run_id"] if rows else None


def _stage_run(
    spark: SparkSession,
    clean: DataFrame,
    results_path: str,
    done: DataFrame | None,
    prior: DataFrame | None,
    row_limit: int,
    k: int,
    pack_size: int,
    slice_packs: int,
) -> str:
    """Fix the pending set of a new run: select, skip saved comments, pack,
    stage by slice, then log the run as started."""
    run_id = uuid.uuid4().hex
    selected = select_for_labelling(clean.select(*CLEAN_COLUMNS), row_limit, k)
    todo = selected
    for d in (done, prior):
        if d is not None:
            todo = pending(todo, d.select("comment_id"))
    # Packing range-partitions the rows, which samples its input in a job of
    # its own; the pending set (at most k rows per video) is materialised in
    # the shared checkpoint folder first, so the screening join and top-k run once.
    checkpoint_root(spark)
    todo = todo.drop("rank").checkpoint(eager=True)
    packed = pack_rows(todo, pack_order(), pack_size)
    packed = packed.withColumn("slice_no", F.floor(F.col("pack_id") / F.lit(slice_packs)).cast("int"))
    packed.write.partitionBy("slice_no").parquet(_stage_path(results_path, run_id))
    _log_run(spark, results_path, run_id, "started")
    return run_id


def classify(
    spark: SparkSession,
    clean: DataFrame,
    results_path: str,
    backend: BackendSpec = LEXICON_BACKEND,
    system_prompt: str | None = None,
    row_limit: int = 0,
    k: int = TOP_K,
    pack_size: int = PACK_SIZE,
    max_tokens: int = LABEL_MAX_TOKENS,
    slice_packs: int = SLICE_PACKS,
    prior: DataFrame | None = None,
    overwrite: bool = False,
    max_slices: int | None = None,
) -> ClassifyRun:
    """Label pending comments and append them to ``results_path``.

    Resumes the unfinished run in ``results_path`` if there is one (its
    pending set was fixed when it started); otherwise starts a new run.
    ``prior`` is an optional table of rows labelled elsewhere that also
    count as done. ``max_slices`` stops the call after that many slices.
    """
    prompt = system_prompt if system_prompt is not None else load_prompt("comment_labelling.txt")
    done = read_results(spark, results_path, overwrite)

    run_id = unfinished_run(spark, results_path)
    if run_id is None:
        run_id = _stage_run(spark, clean, results_path, done, prior, row_limit, k, pack_size, slice_packs)

    try:
        staged = spark.read.parquet(_stage_path(results_path, run_id))
    except AnalysisException:  # an empty pending set stages no files
        staged = None
    remaining = []
    if staged is not None:
        if done is not None:
            saved = done.filter(F.col("run_id") == run_id).select(*ROW_KEY)
            staged = staged.join(saved, list(ROW_KEY), "left_anti")
        remaining = staged.groupBy("slice_no").agg(F.count(F.lit(1)).alias("n")).orderBy("slice_no").collect()
    n_rows = sum(r["n"] for r in remaining)
    n_slices = len(remaining)

    done_slices = 0
    for r in remaining:
        if max_slices is not None and done_slices >= max_slices:
            break
        s = r["slice_no"]
        members = staged.filter(F.col("slice_no") == s)
        packs = gather_packs(members, MEMBER_FIELDS)
        labelled = label_packs(packs, backend, prompt, max_tokens)
        labelled = labelled.withColumn("run_id", F.lit(run_id)).withColumn("slice_no", F.lit(s).cast("int"))
        append_results(labelled.select(*RESULT_SCHEMA.fieldNames()), results_path)
        done_slices += 1
    if done_slices == n_slices:
        _log_run(spark, results_path, run_id, "finished")
    return ClassifyRun(run_id, results_path, n_rows, n_slices, done_slices)


def run_classification(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    prompt_file: str | None = None,
    row_limit: int = 0,
    slice_packs: int = SLICE_PACKS,
    backend: BackendSpec = LEXICON_BACKEND,
    overwrite: bool = False,
) -> ClassifyRun:
    """Entry point: clean comments at ``input_path`` (Parquet), results
    appended under ``output_path``, system prompt from ``prompt_file``."""
    prompt = None
    if prompt_file:
        with open(prompt_file, encoding="utf-8") as fh:
            prompt = fh.read()
    clean = spark.read.parquet(input_path)
    return classify(
        spark, clean, output_path, backend, prompt, row_limit=row_limit, slice_packs=slice_packs, overwrite=overwrite
    )


def classify_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly labelled rows of one run over the clean comments, with the saved
    labels as the results so far."""
    results = new_work_dir(spark, "label-results")
    run = classify(spark, clean_comments(spark, tables_dir), results, prior=table(spark, tables_dir, "comment_labels"))
    out = read_results(spark, results)
    if out is None:
        return spark.createDataFrame([], RESULT_SCHEMA).select(*RESULT_COLUMNS)
    return out.filter(F.col("run_id") == run.run_id).select(*RESULT_COLUMNS)


def parse_label_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kind of JSON value found in each labelling reply and its length."""
    calls = table(spark, tables_dir, "label_replies")
    return parse_replies(calls.select("call_id", "reply")).select("call_id", "kind", "n_elements")


def unpack_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-comment labels from each labelling call's reply, by position."""
    return unpack_calls(table(spark, tables_dir, "label_replies"))


def group_members(df: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per video, its k most-liked comments in rank order (bounded by k)."""
    top = top_comments(df, k)
    member = F.struct(F.col("rank").alias("rank"), F.col("text").alias("text"))
    return top.groupBy("video_id").agg(F.array_sort(F.collect_list(member)).alias("members"))


def group_prompt_rows(df: DataFrame, k: int = TOP_K) -> DataFrame:
    g = group_members(df, k)
    return g.select(
        "video_id",
        F.size("members").cast("int").alias("n_comments"),
        PR.numbered_comments("members").alias("user_message"),
    )


def group_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelling prompt per video from its ten most-liked comments."""
    return group_prompt_rows(comments(spark, tables_dir))


def classify_groups(
    df: DataFrame,
    backend: BackendSpec = GROUP_LEXICON_BACKEND,
    system_prompt: str | None = None,
    k: int = TOP_K,
    max_tokens: int = LABEL_MAX_TOKENS,
) -> DataFrame:
    """One label set per video from its k most-liked comments."""
    prompt = system_prompt if system_prompt is not None else load_prompt("group_labelling.txt")
    replies = generate(group_prompt_rows(df, k), backend, prompt, "user_message", ["video_id", "n_comments"], max_tokens)
    is_object = F.col("kind") == "object"
    labels = F.when(is_object, F.get("labels", F.lit(0)))
    return parse_replies(replies).select("video_id", "n_comments", *label_columns(labels, "reply", is_object))


def group_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-video labels from each video's ten most-liked comments."""
    out = classify_groups(comments(spark, tables_dir))
    return out.select(
        "video_id", "n_comments", "keywords", "topics", "is_ai_related", "is_ai_generated_content", "raw_output"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Label clean comments with a language model, resumably.")
    parser.add_argument("--input", required=True, help="clean comments (Parquet folder)")
    parser.add_argument("--output", required=True, help="results folder; finished slices are appended")
    parser.add_argument("--prompt-file", default=None, help="system prompt text file")
    parser.add_argument("--row-limit", type=int, default=0, help="first n input rows only; 0 means all")
    parser.add_argument("--slice-packs", type=int, default=SLICE_PACKS, help="prompt packs per appended slice")
    parser.add_argument("--overwrite", action="store_true", help="ignore results that lack comment_id")
    args = parser.parse_args(argv)
    from murmur.session import build_session

    spark = build_session("murmur-classify")
    run = run_classification(
        spark, args.input, args.output, args.prompt_file, args.row_limit, args.slice_packs, overwrite=args.overwrite
    )
    print(run)


if __name__ == "__main__":
    main()


# Reference SQL (DuckDB).
GROUP_PROMPTS_SQL = """
WITH top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id
                                 ORDER BY like_count DESC NULLS LAST, (source_lang <> 'pt'), source_file, line_no) AS rank
    FROM raw_comments WHERE video_id IS NOT NULL
  ) WHERE rank <= 10
)
SELECT video_id, CAST(count(*) AS INTEGER) AS n_comments,
       'Comments:' || string_agg(chr(10) || CAST(rank AS VARCHAR) || '. "' || coalesce(text, 'None') || '"', '' ORDER BY rank)
         AS user_message
FROM top GROUP BY video_id
"""
