"""A quality classifier: a factorisation machine over words, structure and size.

Besides a weight, every feature has a short vector; two features that meet in a
document add the product of their vectors. So the model can tell that capitals
are fine in a short heading but not in a long text, without a weight for every
pair. The sum over all pairs takes time linear in the number of features:
half of (the square of the sum minus the sum of the squares).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import broadcast_value, id_remainder, labelled_sample, set_aside, text_slices, words_of
from murmur.sources.tables import read_table

WORD_BUCKETS = 1 << 16
HELD_OUT_MODULUS, HELD_OUT = 4, 2
MAX_TRAINING_ROWS = 10_000
FACTORS = 8
EPOCHS = 12
BATCH = 128
RATE = 0.1
DECAY = 1e-4
THRESHOLD = 0.7

LEVELS = 16
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
STOPS = b".,;:'\"()-"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{}~"
STATISTICS = 11
N_FEATURES = WORD_BUCKETS + STATISTICS * LEVELS


def structure(text: bytes) -> list[int]:
    """Statistics of a text's structure and size, each as a level from 0 to 15."""
    size = max(1, len(text))
    tokens = text.split()
    n = max(1, len(tokens))
    lines = [x for x in text.split(b"\n") if x]

    def share(characters: bytes) -> float:
        return (len(text) - len(text.translate(None, characters))) / size

    shares = [
        share(UPPER),
        share(DIGITS),
        share(STOPS),
        share(SYMBOLS),
        share(b"!?"),
        share(b"|"),
        sum(map(eq, tokens, tokens[1:])) / n,
        1 - len(set(tokens)) / n,
        1 - len(set(lines)) / max(1, len(lines)),
    ]
    levels = [min(LEVELS - 1, int(LEVELS * math.sqrt(s))) for s in shares]
    return [*levels, min(LEVELS - 1, len(text) // n), min(LEVELS - 1, len(text).bit_length() // 2)]


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts in one row, and where each text
    starts. A text's words share one unit of length, so long texts don't weigh more."""
    numbers: list[int] = []
    values, starts = [], []
    for text in texts:
        starts.append(len(numbers))
        words = {zlib.crc32(w) % WORD_BUCKETS for w in set(words_of(text))}
        numbers.extend(words)
        numbers.extend(WORD_BUCKETS + LEVELS * i + level for i, level in enumerate(structure(text)))
        values += [np.full(len(words), 1 / math.sqrt(max(1, len(words)))), np.ones(STATISTICS)]
    return np.array(numbers, np.int64), np.concatenate([*values, np.zeros(0)]), np.array(starts, np.int64)


class FactorisationMachine:
    """``constant`` + weights + pairwise products of ``vectors``, as log-odds."""

    def __init__(self, constant: float, seed: int = 7):
        self.constant = constant
        self.weights = np.zeros(N_FEATURES)
        self.vectors = np.random.default_rng(seed).normal(0, 0.01, (N_FEATURES, FACTORS))

    def log_odds(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text the log-odds, and the sum of its vectors."""
        parts = self.vectors[numbers] * values[:, None]
        sums = np.add.reduceat(parts, starts)
        pairs = (sums**2 - np.add.reduceat(parts**2, starts)).sum(axis=1) / 2
        return self.constant + np.add.reduceat(self.weights[numbers] * values, starts) + pairs, sums

    def fit(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> None:
        """Gradient steps over small batches; each parameter slows down as it moves."""
        ends = np.append(starts[1:], len(numbers))
        pace_w, pace_v = np.full(N_FEATURES, 1e-6), np.full((N_FEATURES, FACTORS), 1e-6)
        order = np.random.default_rng(11)
        for _ in range(EPOCHS):
            for rows in np.array_split(order.permutation(len(starts)), -(-len(starts) // BATCH)):
                sizes = ends[rows] - starts[rows]
                at = np.cumsum(sizes) - sizes
                picked = np.repeat(starts[rows] - at, sizes) + np.arange(sizes.sum())
                own, x = numbers[picked], values[picked]
                odds, sums = self.log_odds(own, x, at)
                wrong = np.repeat(1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[rows], sizes) / len(rows)
                used, back = np.unique(own, return_inverse=True)
                slope = np.bincount(back, wrong * x) + DECAY * self.weights[used]
                pace_w[used] += slope**2
                per_entry = (wrong * x)[:, None] * (np.repeat(sums, sizes, axis=0) - self.vectors[own] * x[:, None])
                slopes = np.stack([np.bincount(back, per_entry[:, f]) for f in range(FACTORS)], axis=1) + DECAY * self.vectors[used]
                pace_v[used] += slopes**2
                self.weights[used] -= RATE * slope / np.sqrt(pace_w[used])
                self.vectors[used] -= RATE / 4 * slopes / np.sqrt(pace_v[used])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """Learn from at most ``max_rows`` labelled documents outside the held-out
    quarter. Without rows of both labels the model is a constant that follows
    the share of label 1, high without any rows."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            numbers, values, starts = features(texts)
            ends = np.append(starts[1:], len(numbers))
            yield pa.RecordBatch.from_pylist(
                [
                    {"label": label, "numbers": numbers[a:b], "values": values[a:b]}
                    for label, a, b in zip(rows.column("label").to_pylist(), starts, ends, strict=True)
                ],
                pa.schema([("label", pa.int32()), ("numbers", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]),
            )

    sample = labelled_sample(docs, labels, "quality", HELD_OUT_MODULUS, HELD_OUT, max_rows)
    found = sample.mapInArrow(rows_of, "label int, numbers array<int>, values array<float>").toArrow()
    y = found["label"].to_numpy().astype(float)
    model = FactorisationMachine(float(np.log((y.sum() + 3) / (len(y) - y.sum() + 1))))
    if 0 < y.sum() < len(y):
        numbers = found["numbers"].combine_chunks()
        sizes = numbers.value_lengths().to_numpy()
        model.fit(numbers.flatten().to_numpy().astype(np.int64), found["values"].combine_chunks().flatten().to_numpy().astype(float), np.cumsum(sizes) - sizes, y)
    return model


def score_texts(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add ``quality`` (0 to 1) to each row. A null text counts as an empty one,
    which is scored by its structure."""
    shared = broadcast_value(docs.sparkSession, model)
    names = [c for c in docs.columns if c != "quality"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            odds, _ = shared.value.log_odds(*features(texts))
            scores = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), pa.array(scores)], names=[*names, "quality"])

    docs = docs.select(names)
    return docs.mapInArrow(score, docs.withColumn("quality", F.lit(0.0)).schema)


def only_good(docs: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with the columns they came with, that reach the threshold."""
    own = set_aside(docs, ["quality"])
    return score_texts(own, model).where(F.col("quality") >= threshold).select(own.columns).toDF(*docs.columns)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled documents and score every document for quality."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, train(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        (id_remainder("doc_id", HELD_OUT_MODULUS) == HELD_OUT).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"),
    )
