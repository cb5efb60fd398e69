"""Parse labelling replies and give each comment of a call its labels.

Matching is by position: the k-th element of the reply's JSON list labels
the k-th comment of the call. Extra elements are ignored. An element that is
missing or not an object gives default labels with status ``missing``; a
reply that is not a list gives every member the defaults, status ``failed``
and the first 200 characters of the reply as ``raw_output``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions import replies as R

RAW_OUTPUT_CHARS = 200
LABEL_COLUMNS = ("keywords", "topics", "is_ai_related", "is_ai_generated_content", "raw_output", "parse_status")


def parse_replies(df: DataFrame, reply: str = "reply") -> DataFrame:
    """Add ``kind``, ``n_elements`` and ``labels`` (one entry for each element) of the JSON in a reply."""
    return df.withColumn("_read", R.read_labels(R.json_candidate(F.col(reply)))).select(*df.columns, "_read.*")


def label_columns(labels: Column, reply: str, usable: Column) -> list[Column]:
    """Label columns from parsed labels, which may be null; an unusable reply is kept in part."""
    none = F.array().cast("array<string>")
    return [
        *[F.coalesce(labels[name], none).alias(name) for name in ("keywords", "topics")],
        *[F.coalesce(labels[name], F.lit(False)).alias(name) for name in ("is_ai_related", "is_ai_generated_content")],
        F.when(~usable, F.substring(F.col(reply), 1, RAW_OUTPUT_CHARS)).alias("raw_output"),
    ]


def label_element(reply: str, index0: Column) -> list[Column]:
    """Label columns for the element at 0-based ``index0`` of a parsed reply."""
    is_list = F.col("kind") == "list"
    labels = F.when(is_list, F.get(F.col("labels"), index0))
    status = F.when(labels.isNotNull(), F.lit("ok")).when(is_list, F.lit("missing")).otherwise(F.lit("failed"))
    return [*label_columns(labels, reply, is_list), status.alias("parse_status")]


def unpack_labels(
    calls: DataFrame,
    ids_col: str = "comment_ids",
    reply: str = "reply",
    keep: tuple[str, ...] = ("call_id",),
) -> DataFrame:
    """One row per member of each call with its labels and ``pos`` from 1."""
    parsed = parse_replies(calls.select(*keep, ids_col, reply), reply)
    exploded = parsed.select(*keep, "kind", "labels", reply, F.posexplode(ids_col).alias("_p0", "comment_id"))
    return exploded.select(
        *keep,
        (F.col("_p0") + 1).cast("int").alias("pos"),
        "comment_id",
        *label_element(reply, F.col("_p0")),
    )


def unpack_members(packs: DataFrame, member_fields: list[str], reply: str = "reply") -> DataFrame:
    """Like ``unpack_labels`` for prompt packs: ``members`` is an array of
    structs in position order; each member's fields are kept."""
    parsed = parse_replies(packs.select("pack_id", "members", reply), reply)
    exploded = parsed.select("pack_id", "kind", "labels", reply, F.posexplode("members").alias("_p0", "_m"))
    return exploded.select(
        *[F.col(f"_m.{c}").alias(c) for c in member_fields],
        *label_element(reply, F.col("_p0")),
    )
