"""Repairing saved labels: comments whose reply was unusable are labelled again.

The repaired table is a new version beside the old one (see
``murmur.sources.versions``), so a job that ends early loses no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.inference import LEXICON_BACKEND, BackendSpec
from murmur.operators.packing import gather_packs, pack_rows
from murmur.plans.common import table
from murmur.plans.labelling import LABEL_MAX_TOKENS, label_packs
from murmur.plans.selection import PACK_SIZE
from murmur.prompts import load as load_prompt
from murmur.session import new_work_dir, stored
from murmur.sources.versions import publish

LABELS = ("keywords", "topics", "is_ai_related", "is_ai_generated_content", "raw_output")


def relabel_failed(
    labels: DataFrame, backend: BackendSpec = LEXICON_BACKEND, system_prompt: str | None = None, max_tokens: int = LABEL_MAX_TOKENS
) -> DataFrame:
    """All rows of saved labels, those with a ``raw_output`` labelled anew.

    Each comment with such a row is sent once, whatever the number of its rows,
    and all of them take the new labels. ``retried`` tells these rows. The others
    stay as they are. With nothing to repair, no model is loaded.
    """
    labels = labels.withColumn("retried", F.col("raw_output").isNotNull())
    # One text for each comment. Nothing else of the row enters the prompt.
    failed = labels.where("retried").groupBy("comment_id").agg(F.min("text").alias("text"))
    failed = stored(failed, "failed-labels")
    if failed.isEmpty():
        return labels
    packs = gather_packs(pack_rows(failed, [F.asc("comment_id")], PACK_SIZE), ["comment_id", "text"])
    prompt = system_prompt if system_prompt is not None else load_prompt("comment_labelling.txt")
    anew = label_packs(packs, backend, prompt, max_tokens, ["comment_id"])
    anew = anew.select(F.col("comment_id").alias("_id"), F.struct(*LABELS).alias("_new"))
    joined = labels.join(anew, F.col("retried") & labels.comment_id.eqNullSafe(anew._id), "left")
    changed = {name: F.when(F.col("retried"), F.col(f"_new.{name}")).otherwise(F.col(name)) for name in LABELS}
    return joined.withColumns(changed).drop("_id", "_new")


def retry_failed_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved labels after a second try for unusable replies, as a new version."""
    repaired = publish(relabel_failed(table(spark, tables_dir, "comment_labels")), new_work_dir(spark, "repaired-labels"))
    return repaired.select("comment_id", "video_id", "retried", *LABELS)
