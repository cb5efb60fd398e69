"""Comment export CSV files, read from their physical lines or from files.

The exports arrive as CSV text (``video_id,comment_id,text,like_count,
published_at``) with quoted fields that may span lines, doubled quotes inside
quotes, records with too many or too few fields, and counts such as ``1.2K``.

``assemble_records`` rebuilds records from a table of (file, line number,
line) without gathering a file into one task. Whether a line continues a quoted
field depends on the lines before it. A line either fixes that for the next one
(most do), or turns it over, or leaves it as it is. So the last fixing line and
the number of turns since then tell where each record starts: first within
blocks of lines, then for whole blocks, of which there are few. Only quotes that
open or close a field count; others are text. Records are then gathered by
(file, start line): within their block, and across blocks only where one
continues in the next.

``parse_records`` splits a record into fields (commas inside quotes do not
separate, a trailing empty field counts), unquotes them and applies the
declared schema. Records with more fields than the header are skipped by
``read_exports`` and listed by ``quarantine``.

``read_files`` numbers the lines of real files first, so that one large file is
read and parsed by many tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from murmur.session import stored

EXPORT_FIELDS = ("video_id", "comment_id", "text", "like_count", "published_at")
EXPORT_SCHEMA = StructType(
    [
        StructField("video_id", StringType()),
        StructField("comment_id", StringType()),
        StructField("text", StringType()),
        StructField("like_count", LongType()),
        StructField("published_at", StringType()),
    ]
)
BLOCK_LINES = 100_000
# One field: a quoted run with doubled quotes inside, or unquoted text.
FIELD = r'(?s)(?:^|(?<=,))("(?:[^"]|"")*+"|[^,]*)'
# A line that ends inside a quoted field: whole fields, then one that stays open.
_OPENED = r'(?:(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]|"")*+\z'
OPEN_FROM_OUTSIDE = rf"\A{_OPENED}"
OPEN_FROM_INSIDE = rf'\A(?:[^"]|"")*+(?:\z|"[^,]*+,{_OPENED})'
LANG_FROM_FILE = r"^export_([a-z]+)_\d+\.csv$"
INTEGER = r"^[+-]?[0-9]+$"


def assemble_records(
    lines: DataFrame,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """(file, line_no of the first line, record text, is_header) per record."""
    df = lines.select(F.col(file_col).alias("file"), F.col(line_no_col).alias("line_no"), F.col(line_col).alias("line"))
    df = df.withColumn("_blk", F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("bigint"))
    outside, inside = F.col("line").rlike(OPEN_FROM_OUTSIDE), F.col("line").rlike(OPEN_FROM_INSIDE)
    df = df.withColumn("_outside", outside).withColumn("_inside", inside)

    in_block = Window.partitionBy("file", "_blk").orderBy("line_no")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.col("_outside") & ~F.col("_inside")
    df = df.withColumn("_turns", F.sum(turns.cast("int")).over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    fixed = F.when(F.col("_outside") == F.col("_inside"), F.struct(F.col("_outside").cast("int").alias("open"), "_turns"))
    df = df.withColumn("_fixed", F.last(fixed, ignorenulls=True).over(before))
    df = df.withColumn("_turned", F.coalesce(F.lag("_turns").over(in_block), F.lit(0)))

    def open_at(begun):
        """Whether a line starts inside a field, given whether its block does."""
        since = F.col("_turned") - F.col("_fixed._turns")
        return F.when(F.col("_fixed").isNotNull(), (F.col("_fixed.open") + since) % 2).otherwise((begun + F.col("_turned")) % 2)

    def last_start(begun: int) -> Column:
        return F.max(F.when(open_at(F.lit(begun)) == 0, F.col("line_no")))

    def open_after(begun: int) -> Column:
        inside_now = open_at(F.lit(begun)) == 1
        return F.max_by(F.when(inside_now, F.col("_inside")).otherwise(F.col("_outside")).cast("int"), "line_no")

    blocks = df.groupBy("file", "_blk").agg(
        F.min("line_no").alias("_first"),
        *[agg(begun).alias(f"{name}{begun}") for begun in (0, 1) for agg, name in ((last_start, "_start"), (open_after, "_end"))],
    )
    by_file = Window.partitionBy("file").orderBy("_blk")
    earlier = by_file.rowsBetween(Window.unboundedPreceding, -1)
    block_turns = F.sum((F.col("_end0") > F.col("_end1")).cast("int"))
    blocks = blocks.withColumn("_n", block_turns.over(by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    block_fixed = F.when(F.col("_end0") == F.col("_end1"), F.struct(F.col("_end0").alias("open"), "_n"))
    blocks = blocks.withColumn("_last", F.last(block_fixed, ignorenulls=True).over(earlier)).withColumn("_before", F.coalesce(F.lag("_n").over(by_file), F.lit(0)))
    blocks = blocks.withColumn("_begun", (F.coalesce("_last.open", F.lit(0)) + F.col("_before") - F.coalesce("_last._n", F.lit(0))) % 2)
    own = F.when(F.col("_begun") == 1, F.col("_start1")).otherwise(F.col("_start0"))
    blocks = blocks.withColumn("_carried", F.max(own).over(earlier)).withColumn("_file_first", F.min("_first").over(Window.partitionBy("file")))

    blocks = blocks.withColumn("_open", F.when(F.lead("_begun").over(by_file) == 1, own))

    df = df.join(blocks.select("file", "_blk", "_begun", "_carried", "_file_first", "_open"), ["file", "_blk"])
    starts = F.when(open_at(F.col("_begun")) == 0, F.col("line_no"))
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("record_line", F.coalesce(F.max(starts).over(upto), F.col("_carried")))
    # The lines of a block are together already, so only records that reach into another block are shuffled again.
    begun_before = F.floor((F.col("record_line") - 1) / F.lit(block_lines)) < F.col("_blk")
    parts = df.groupBy("file", "_blk", "record_line").agg(
        F.collect_list(F.struct("line_no", "line")).alias("_lines"),
        F.first("_file_first").alias("_file_first"),
        F.max(begun_before | F.coalesce(F.col("record_line") == F.col("_open"), F.lit(False))).alias("_parted"),
    )
    joined = parts.where("_parted").groupBy("file", "record_line").agg(F.flatten(F.collect_list("_lines")).alias("_lines"), F.first("_file_first").alias("_file_first"))
    records = parts.where("not _parted").select(joined.columns).unionByName(joined).withColumn("_lines", F.array_sort("_lines"))
    return records.select(
        F.col("file").alias(file_col),
        F.col("record_line").alias(line_no_col),
        F.array_join(F.transform("_lines", lambda e: e["line"]), "\n").alias("record"),
        (F.col("record_line") == F.col("_file_first")).alias("is_header"),
    )


def split_fields(record: Column) -> Column:
    """Raw fields of one CSV record, quotes still on."""
    return F.regexp_extract_all(record, F.lit(FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip surrounding quotes and undouble inner quotes; empty is null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != F.lit(""), value)


def parse_records(records: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no") -> DataFrame:
    """Data records with their field count and typed fields."""
    data = records.filter(~F.col("is_header") & (F.col("record") != F.lit("")))
    data = data.withColumn("_fields", split_fields(F.col("record")))
    data = data.withColumn("n_fields", F.size("_fields").cast("int"))
    cols = []
    for i, name in enumerate(EXPORT_FIELDS):
        raw = unquote(F.get(F.col("_fields"), i))
        if name == "like_count":
            raw = F.when(raw.rlike(INTEGER), raw.try_cast("bigint"))
        cols.append(raw.alias(name))
    lang = F.regexp_extract(F.col(file_col), LANG_FROM_FILE, 1)
    return data.select(
        file_col, line_no_col, "n_fields", *cols, F.when(lang != "", lang).alias("source_lang")
    )


def read_exports(lines: DataFrame, max_fields: int = len(EXPORT_FIELDS)) -> DataFrame:
    """One row per data record with at most ``max_fields`` fields."""
    parsed = parse_records(assemble_records(lines))
    return parsed.filter(F.col("n_fields") <= max_fields).drop("n_fields")


def quarantine(lines: DataFrame, max_fields: int = len(EXPORT_FIELDS)) -> DataFrame:
    """The records ``read_exports`` skips: more fields than the header."""
    parsed = parse_records(assemble_records(lines))
    return parsed.filter(F.col("n_fields") > max_fields).select("file_name", "line_no", "n_fields")


def existing(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths that Spark can find, in whatever store they are."""
    found = []
    for path in paths:
        try:
            spark.read.text(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            found.append(path)
    return found


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of text files: ``file_name`` (the whole path), ``line_no`` from 1, ``line``.

    Files are read in splits. Lines are counted in each, and the counts of the
    splits before it say where a split's numbers begin. Only line feeds end a
    line; a carriage return stays part of it.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    lines = stored(lines, "export-lines")  # another read may cut other splits
    splits = lines.groupBy("file_name", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    number = F.col("before") + F.col("at") - F.col("first") + 1
    return lines.join(splits, ["file_name", "split"]).select("file_name", number.alias("line_no"), "line")


def read_files(spark: SparkSession, sources: list[tuple[str, str]]) -> DataFrame:
    """All data records of export files given as (path, language), typed, with
    ``n_fields``, ``source_lang`` and where they came from.

    Every file starts with a header. Paths that don't exist are skipped. Lines
    may end with a carriage return before the line feed. The records are stored,
    so that kept and quarantined ones come from one reading.
    """
    paths: dict[str, list[str]] = {}
    for path, lang in sources:
        paths.setdefault(lang, []).append(path)
    schema = "file_name string, line_no bigint, n_fields int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EXPORT_SCHEMA)
    out = spark.createDataFrame([], f"{schema}, source_lang string")
    for lang, given in paths.items():
        found = existing(spark, given)
        if found:
            records = assemble_records(numbered_lines(spark, found))
            records = records.withColumn("record", F.regexp_replace("record", "\\r\\z", ""))
            out = out.unionByName(parse_records(records).withColumn("source_lang", F.lit(lang)))
    return stored(out, "export-records")
