"""Spelling variants: words that differ by one letter from a far more frequent one.

The vocabulary is counted first. Every word then generates all spellings that
one deleted or replaced letter makes (an inserted letter is a deleted one seen
from the other word), and asks Bloom filters whether they are words. The filters
are split by word length, and a word sets all its bits in one 64-bit block, so a
question costs one look into memory. Only spellings that a filter accepts are
shuffled to the vocabulary, where an exact join removes the false ones.

Filters are sent to every executor, so each covers at most ``FILTER_WORDS``
words. A larger vocabulary is cut into parts, and all words ask one part's
filters after the other.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import LOWER_BYTES, broadcast_value, pieces_of, text_slices
from murmur.session import stored
from murmur.sources.tables import read_table

MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10
TYPO_MODULUS = 31
FILTER_WORDS = 16_000_000
BITS_PER_WORD = 24
SEGMENT = 1 << 16
COUNTED_AT_ONCE = 200_000
PROBES_AT_ONCE = 1 << 20
LONGEST = 64  # longer words share one filter
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def observed(doc_id: int | None, runs: list[str], modulus: int) -> list[str]:
    """The runs of letters as read. Every ``modulus``-th, chosen by the checksum
    of id and run, is read with one letter missing."""
    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for i, h in enumerate(map(crc32, map(str.encode, runs), repeat(start))):
        if h % modulus == 0:
            at = h % len(runs[i])
            runs[i] = runs[i][:at] + runs[i][at + 1 :]
    return runs


def vocabulary(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, typo_modulus: int = TYPO_MODULUS) -> DataFrame:
    """Words of the documents (runs of Latin letters, A-Z lower-cased) with at
    least ``min_length`` letters and ``min_count`` occurrences: ``word``, ``n``.
    Null and empty texts have none."""
    letters = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen)), pa.array(list(seen.values()))], names=["word", "n"])

        for rows, texts in text_slices(batches):
            for doc_id, text in zip(rows.column(rows.schema.get_field_index("doc_id")).to_pylist(), texts, strict=True):
                for piece in pieces_of(text.translate(LOWER_BYTES)):
                    seen.update(observed(doc_id, letters.findall(piece.decode()), typo_modulus))
            if len(seen) > COUNTED_AT_ONCE:
                yield counted()
                seen.clear()
        if seen:
            yield counted()

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n long").where(F.length("word") >= min_length)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, BASE, np.uint64))


def by_length(words: list[str]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Positions of the words of each length, and their letters as a matrix."""
    groups = defaultdict(list)
    for i, word in enumerate(words):
        groups[len(word)].append(i)
    for length, at in groups.items():
        letters = np.frombuffer("".join(words[i] for i in at).encode("latin-1"), np.uint8)
        yield at, letters.reshape(len(at), length).astype(np.uint64)


class Filters:
    """Where a word's bits are: a block within its length's filter and a mask of
    up to four bits. ``bits`` holds all filters, once they are built."""

    def __init__(self, words_by_length: dict[int, int]):
        self.blocks = np.zeros(LONGEST + 1, np.uint64)
        for length, n in words_by_length.items():
            self.blocks[length] = -(-n * BITS_PER_WORD // 64)
        self.start = np.cumsum(self.blocks) - self.blocks
        self.bits = np.zeros(0, np.uint64)

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        mask = np.zeros_like(mixed)
        for shift in (0, 6, 12, 18):
            mask |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
        length = min(length, LONGEST)
        return self.start[length] + ((mixed >> np.uint64(32)) * self.blocks[length] >> np.uint64(32)), mask

    def accept(self, hashes: np.ndarray, length: int) -> np.ndarray:
        if length < 1 or not self.blocks[min(length, LONGEST)]:
            return np.zeros(hashes.shape, bool)
        block, mask = self.place(hashes, length)
        return self.bits[block] & mask == mask


def build_filters(words: DataFrame) -> Filters:
    """Bloom filters of at most ``FILTER_WORDS`` words, put together in segments
    by the executors."""
    lengths = words.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("length")).count().collect()
    filters = Filters({row.length: row["count"] for row in lengths})
    n_blocks = int(filters.blocks.sum())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in by_length(batch.column(0).to_pylist()):
                block, mask = filters.place((letters * powers(letters.shape[1])).sum(axis=1, dtype=np.uint64), letters.shape[1])
                columns = [block // np.uint64(SEGMENT), block % np.uint64(SEGMENT), mask]
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=["segment", "block", "mask"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: dict[int, np.ndarray] = {}
        for batch in batches:
            segment, block, mask = (batch.column(i).to_numpy() for i in range(3))
            for s in np.unique(segment).tolist():
                here = segment == s
                bits = segments.setdefault(s, np.zeros(SEGMENT, np.uint64))
                np.bitwise_or.at(bits, block[here], mask[here].view(np.uint64))
        for s, bits in segments.items():
            yield pa.RecordBatch.from_arrays([pa.array([s]), pa.array([bits.tobytes()])], names=["segment", "bits"])

    placed = words.select("word").mapInArrow(place, "segment long, block long, mask long")
    bits = np.zeros(-(-n_blocks // SEGMENT) * SEGMENT, np.uint64)
    for row in placed.repartition("segment").mapInArrow(gather, "segment long, bits binary").toLocalIterator():
        bits[row.segment * SEGMENT : (row.segment + 1) * SEGMENT] = np.frombuffer(row.bits, np.uint64)
    filters.bits = bits
    return filters


def accepted_edits(words: list[str], filters: Filters) -> Iterator[tuple[int, str]]:
    """Spellings that the filters accept: the word's position and the spelling.
    Replaced letters only grow, since the other word of a pair finds the rest."""
    for at, letters in by_length(words):
        length = letters.shape[1]
        power = powers(length)
        rows = max(1, PROBES_AT_ONCE // (length * len(LETTERS)))
        columns = max(1, PROBES_AT_ONCE // (rows * len(LETTERS)))
        for top in range(0, len(at), rows):
            part = letters[top : top + rows]
            ends = np.cumsum(part * power, axis=1)
            whole = ends[:, -1:]
            shorter = ends - part * power + (whole - ends) * np.uint64(INVERSE)
            again = np.zeros(part.shape, bool)  # deleting the next letter gives the same spelling
            again[:, :-1] = part[:, :-1] == part[:, 1:]
            for i, j in np.argwhere(filters.accept(shorter, length - 1) & ~again).tolist():
                word = words[at[top + i]]
                yield at[top + i], word[:j] + word[j + 1 :]
            for left in range(0, length, columns):
                old = part[:, left : left + columns, None]
                changed = whole[:, :, None] + (LETTERS - old) * power[left : left + columns, None]
                for i, j, k in np.argwhere(filters.accept(changed, length) & (LETTERS > old)).tolist():
                    word = words[at[top + i]]
                    yield at[top + i], word[: left + j] + chr(int(LETTERS[k])) + word[left + j + 1 :]


def near_words(words: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Pairs of words that differ by one letter, in both directions: ``word``,
    ``near``, ``near_n``. ``words`` should be a stored table (``word``, ``n``)."""
    spark = words.sparkSession
    parts = max(1, -(-words.count() // filter_words))
    found = None
    for part in range(parts):
        here = words.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == part)
        filters = broadcast_value(spark, build_filters(here))

        def probe(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(accepted_edits(batch.column(0).to_pylist(), filters.value))
                rows = batch.take(pa.array([i for i, _ in hits], pa.int64()))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([s for _, s in hits], pa.string())], names=["a", "a_n", "b"])

        edits = words.select("word", "n").mapInArrow(probe, "a string, a_n long, b string")
        pairs = stored(edits.join(here.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b"), "near-words")
        filters.unpersist()
        found = pairs if found is None else found.unionByName(pairs)
    return found.select("a", "b", "b_n").union(found.select("b", "a", "a_n")).toDF("word", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to the last one: ``word``, ``root``. Every
    turn doubles the length of the way followed."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ways.join(further, "root", "left_semi").isEmpty():
            return ways
        ways = stored(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def variants(words: DataFrame, ratio: int = RATIO, filter_words: int = FILTER_WORDS) -> DataFrame:
    """For each word of a vocabulary (``word``, ``n``): ``form``, the most
    frequent word one letter away if that is ``ratio`` times as frequent (ties:
    the first in code-point order), ``root``, the last form reached from it,
    ``n_near``, the number of words one letter away, and ``form_n``.

    A word has at most some hundred neighbours for each of its letters, so no
    group is large. An empty vocabulary gives no rows.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    near = near_words(words, filter_words)
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    enough = -F.col("best.n") >= ratio * F.col("n")
    joined = words.join(best, "word", "left").select(
        "word",
        F.when(enough, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(enough, -F.col("best.n")).alias("form_n"),
    )
    joined = stored(joined, "variants")
    roots = last_forms(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return variants(vocabulary(read_table(spark, tables_dir, "documents")))
