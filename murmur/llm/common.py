"""Helpers that several training-data operators share.

Python stages read Arrow batches. ``text_slices`` cuts them into runs of a few
megabytes of text, so a task's memory doesn't depend on how long documents are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


SLICE_BYTES = 2 << 20
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
# Bytes to bytes: A-Z to lower case.
LOWER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Bytes to bytes: A-Z to lower case; ASCII that is neither letter nor digit to a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Runs of digits, ASCII letters (lower-cased) and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def pieces_of(text: bytes, limit: int = SLICE_BYTES) -> Iterator[bytes]:
    """A text in pieces of about ``limit`` bytes, cut at white space."""
    start = 0
    while len(text) - start > limit:
        cut = WHITE_SPACE.search(text, start + limit)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def word_chunks(text: bytes, table: bytes = WORD_BYTES) -> Iterator[list[bytes]]:
    """The words of a text after ``table`` is applied to its bytes. A long text
    gives several lists, so that its words are never held at once."""
    for piece in pieces_of(text.translate(table)):
        yield piece.split()


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Runs of rows with about ``limit`` bytes of text (one row at least), and
    their texts as UTF-8; null texts are empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start), [t or b"" for t in texts.slice(start, stop - start).to_pylist()]
            start = stop


def set_aside(docs: DataFrame, made: Iterable[str]) -> DataFrame:
    """The same columns, those renamed that have the name of a column to be made."""
    made = {m.lower() for m in made}
    taken = made | {c.lower() for c in docs.columns}
    names = []
    for name in docs.columns:
        if name.lower() in made:
            while name.lower() in taken:
                name += "_"
            taken.add(name.lower())
        names.append(name)
    return docs.toDF(*names)


def id_remainder(id_col: str, modulus: int):
    """crc32 of the id's decimal text, modulo ``modulus``: a stable split."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, held_out_modulus: int, held_out: int, max_rows: int
) -> DataFrame:
    """Texts and labels to learn from: ``text``, ``label`` (0 or 1).

    Rows whose id falls into the held-out remainder never take part, nor do
    null labels. ``max_rows`` bounds the sample: the ids with the smallest
    hashes, so it is the same on every run. The ids are at most ``max_rows``
    pairs of numbers and are therefore broadcast.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .where(id_remainder("doc_id", held_out_modulus) != held_out)
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def broadcast_value(spark: SparkSession, value):
    """Send a value of fixed size (a model, an automaton) to the executors once."""
    return spark.sparkContext.broadcast(value)
