"""Per-video report of labelled comments.

``report_table`` selects the first videos of the labelled results in stored
order, attaches catalog metadata and gathers each video's comments ordered by
likes. A video's comment list is bounded only by its labelled rows, which the
labelling job caps per video. ``report_sections`` renders one escaped HTML
section per video as a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.operators.selection import first_groups, keep_groups


def html_escape(c: Column) -> Column:
    """Escape ``& < > " '`` as Python's ``html.escape`` does."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(ent))
    return out


def report_table(labels: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """One row per selected video: rank, id, title, channel and comments.

    ``labels`` must carry its stored order as ``_file`` and ``_row``.
    """
    order = F.struct(F.col("_file"), F.col("_row"))
    chosen = first_groups(labels, "video_id", n, order=order)
    rows = keep_groups(labels, chosen, "video_id")
    comment = F.struct(
        F.struct(
            F.when(F.col("like_count").isNull(), 1).otherwise(0).alias("nulls_last"),
            (-F.col("like_count")).alias("neg_likes"),
            F.col("_file"),
            F.col("_row"),
        ).alias("_o"),
        F.struct(
            F.col("text"),
            F.col("like_count"),
            F.col("is_ai_related"),
            F.col("topics"),
            F.col("keywords"),
        ).alias("c"),
    )
    grouped = rows.groupBy("video_id", "group_rank").agg(F.array_sort(F.collect_list(comment)).alias("_cs"))
    meta = catalog.select("video_id", "title", "channel_title")
    out = grouped.join(F.broadcast(meta.join(F.broadcast(chosen.select("video_id")), "video_id")), "video_id", "left")
    return out.select(
        F.col("group_rank").cast("int").alias("group_rank"),
        "video_id",
        "title",
        "channel_title",
        F.transform("_cs", lambda e: e["c"]).alias("comments"),
    )


def _tags(items: Column) -> Column:
    return F.coalesce(
        F.array_join(F.transform(items, lambda t: F.concat(F.lit('<span class="tag">'), html_escape(t), F.lit("</span>"))), ""),
        F.lit(""),
    )


def _row(c: Column) -> Column:
    return F.concat(
        F.lit('<tr class="'),
        F.when(c["is_ai_related"] == F.lit(True), F.lit("ai-yes")).otherwise(F.lit("ai-no")),
        F.lit('"><td>'),
        F.coalesce(html_escape(c["text"]), F.lit("")),
        F.lit("</td><td>"),
        F.when(c["is_ai_related"] == F.lit(True), F.lit("Yes")).otherwise(F.lit("No")),
        F.lit("</td><td>"),
        _tags(c["topics"]),
        F.lit("</td><td>"),
        _tags(c["keywords"]),
        F.lit("</td></tr>"),
    )


def report_sections(report: DataFrame) -> DataFrame:
    """Add ``html``: one section per video with a header and a comment table."""
    header = F.concat(
        F.lit('<section class="video"><h2>'),
        F.coalesce(html_escape(F.col("title")), F.lit("")),
        F.lit(' <small>'),
        F.coalesce(html_escape(F.col("channel_title")), F.lit("")),
        F.lit("</small></h2>\n<table>\n"),
    )
    body = F.array_join(F.transform("comments", _row), "\n")
    return report.withColumn("html", F.concat(header, body, F.lit("\n</table></section>")))
