"""Importance resampling: draw the documents that look most like a target text.

Every run of one or two words is hashed into one of 10,000 buckets. A bucket's
gain says how much more often the target uses it than the corpus does, and a
document's weight is the mean gain of its runs. Adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement, in
proportion to their weights.

Weights are exact integers. A document's bucket counts are cut into bit-planes,
one bit for each bucket, and so are the gains, in two's complement. Each pair of
planes is combined with AND, its set bits are counted, and the counts are summed
as powers of two.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import broadcast_value, set_aside, text_slices, word_chunks
from murmur.operators.ordering import global_positions
from murmur.session import stored
from murmur.sources.tables import read_table

BUCKETS = 10_000
GAIN_BITS = 20
DOCS_AT_ONCE = 128
MIN_WORDS = 20
PERCENT = 25
SEED = 7
MADE = ("n_words", "n_features", "weight", "score")


def buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the buckets of all runs of one and two words, in
    pieces of bounded size. A pair's checksum continues that of its first word."""
    last: list[int] = []
    for words in word_chunks(text):
        singles = list(map(crc32, words))
        firsts = last + list(map(crc32, repeat(b" "), singles))
        pairs = map(crc32, words if last else words[1:], firsts)
        hashes = singles + list(pairs)
        last = firsts[-1:]
        yield len(words), np.array(hashes, np.int64) % BUCKETS


def bucket_totals(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts. Each task sends one number
    for each bucket, whatever the number of its documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, texts in text_slices(batches):
            for text in texts:
                for _, found in buckets(text):
                    total += np.bincount(found, minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, rounded down."""
    n_corpus, n_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * n_corpus / ((s + 1) * n_target))) for s, t in pairs], np.int64)


def planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit-planes of the last axis: axis -2 tells the bit, axis -1 holds 64 buckets in each number."""
    wide = np.zeros((*values.shape[:-1], bits, -(-values.shape[-1] // 64) * 64), np.uint8)
    for bit in range(bits):
        wide[..., bit, : values.shape[-1]] = (values >> bit) & 1
    return np.packbits(wide, axis=-1).view(np.uint64)


def gain_sums(counts: np.ndarray, gain_planes: np.ndarray) -> np.ndarray:
    """The sum of count times gain over the buckets of each row of ``counts``."""
    place = 1 << np.arange(len(gain_planes), dtype=np.int64)
    place[-1] = -place[-1]  # the sign's plane
    sums = np.zeros(len(counts), np.int64)
    highest = counts.max(axis=1)
    for bit in range(int(highest.max(initial=0)).bit_length()):
        rows = np.flatnonzero(highest >> bit)
        set_bits = np.bitwise_count(planes(counts[rows] >> bit, 1) & gain_planes).sum(axis=-1, dtype=np.uint32)
        sums[rows] += (set_bits @ place) << bit
    return sums


def noise(seed: int, doc_id: int | None) -> int:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh(docs: DataFrame, target: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score`` (all long) to
    the documents. Null and empty texts have no features and weight 0. Columns
    of these names that the documents bring get an underscore."""
    gain_planes = broadcast_value(docs.sparkSession, planes(gains(bucket_totals(docs), bucket_totals(target)), GAIN_BITS))
    docs = set_aside(docs, MADE)

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole, all_texts in text_slices(batches):
            for start in range(0, len(all_texts), DOCS_AT_ONCE):
                rows, texts = whole.slice(start, DOCS_AT_ONCE), all_texts[start : start + DOCS_AT_ONCE]
                counts = np.zeros((len(texts), BUCKETS), np.int32)
                n_words = np.zeros(len(texts), np.int64)
                for i, text in enumerate(texts):
                    for n, found in buckets(text):
                        n_words[i] += n
                        np.add.at(counts[i], found, 1)
                n_features = counts.sum(axis=1, dtype=np.int64)
                weight = gain_sums(counts, gain_planes.value) // np.maximum(n_features, 1)
                ids = rows.column(rows.schema.get_field_index("doc_id")).to_pylist()
                score = weight + np.array([noise(seed, i) for i in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *map(pa.array, (n_words, n_features, weight, score))], names=[*rows.schema.names, *MADE]
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(weights, f"{fields}, n_words long, n_features long, weight long, score long")


def draw(weighed: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Rank the drawn documents (``rank``, from 1): ``percent`` of those with
    ``min_words`` words or more, by the highest scores, ties going to the smaller id.

    Takes what ``weigh`` returns and gives all its rows back; ``rank`` is null
    for documents not drawn. Rows that repeat an id are drawn one by one. Where
    no document is long enough, none is drawn.
    """
    weighed = stored(weighed, "weighed")  # the range borders below are found by an extra pass
    long_enough = F.col("n_words") >= min_words
    order = [F.desc(long_enough), F.desc("score"), F.asc_nulls_last("doc_id"), F.desc("n_features"), F.desc("weight")]
    n_drawn = percent * weighed.where(long_enough).count() // 100
    placed = global_positions(weighed, order, "_position")
    return placed.withColumn("rank", F.when(F.col("_position") < n_drawn, F.col("_position") + 1)).drop("_position")


def draw_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents, those most like the benchmark texts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weighed = weigh(docs, read_table(spark, tables_dir, "benchmark"))
    return draw(weighed.select("doc_id", "n_words", "n_features", "weight", "score")).drop("n_words")
