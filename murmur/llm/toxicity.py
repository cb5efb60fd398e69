"""A toxicity classifier that doesn't react to the mere mention of a group.

A logistic regression over the words of a document is trained with two extra
terms. One keeps most weights at zero. The other is counterfactual: in each
sentence of the training texts that names a group, the name is swapped for
others of its kind, and every change of the score that this causes is
penalised. What a text says about people then counts, not whom it names.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import broadcast_value, id_remainder, labelled_sample, set_aside, text_slices, words_of
from murmur.sources.tables import read_table

BUCKETS = 1 << 20
HELD_OUT_MODULUS, HELD_OUT = 5, 0
MAX_TRAINING_ROWS = 12_000
MIN_DOCUMENTS = 3
STEPS = 120
SPARSITY = 6.0
FAIRNESS = 10.0
THRESHOLD = 0.5
PREFIX_BYTES = 6

# Terms that can stand for each other in a sentence; the first of each line is neutral.
IDENTITY_TERMS = [
    "people women men girls boys transgender nonbinary",
    "person woman man girl boy",
    "believers christians muslims jews hindus buddhists sikhs atheists catholics protestants",
    "religious christian muslim jewish hindu buddhist sikh atheist catholic protestant",
    "human black white asian african european american arab latino indigenous",
    "residents immigrants refugees foreigners natives mexicans chinese indians germans",
    "adult gay straight lesbian bisexual queer heterosexual homosexual",
    "patients disabled blind deaf autistic elderly young old",
]

FEATURES = pa.schema(
    [
        ("label", pa.int32()),
        ("words", pa.list_(pa.int32())),
        ("swaps", pa.list_(pa.struct([("gone", pa.list_(pa.int32())), ("new", pa.list_(pa.int32()))]))),
    ]
)
FEATURES_SCHEMA = "label int, words array<int>, swaps array<struct<gone: array<int>, new: array<int>>>"


def buckets(words: set[bytes]) -> set[int]:
    """Features of a text: its distinct words and, for long ones, their beginnings."""
    starts = {b"^" + w[:PREFIX_BYTES] for w in words if len(w) > PREFIX_BYTES}
    return {zlib.crc32(w) % BUCKETS for w in words | starts}


def swapped(words: set[bytes], others: dict[bytes, list[bytes]]) -> Iterator[dict[str, list[int]]]:
    """How the features change if a group's name is swapped for another one."""
    for word in words & others.keys():
        for other in others[word]:
            gone, new = buckets({word}), buckets({other}) if other not in words else set()
            yield {"gone": sorted(gone - new), "new": sorted(new - gone)}


class SparseRows:
    """Rows of features with equal values per row entry, for products with weights."""

    def __init__(self, rows: list[np.ndarray], n_columns: int, values: list[np.ndarray] | None = None):
        self.n, self.columns = n_columns, np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.n_rows = len(rows)
        self.values = np.ones(len(self.columns)) if values is None else np.concatenate([*values, np.zeros(0)])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, amounts: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * amounts[self.row], self.n)

    def curvature(self, cost: np.ndarray | float = 1.0) -> np.ndarray:
        """For each column an upper bound of what it adds to the curvature of a
        sum of squares over the rows, each times its cost."""
        sizes = cost * np.bincount(self.row, np.abs(self.values), self.n_rows)
        return np.bincount(self.columns, np.abs(self.values) * sizes[self.row], self.n)


def fit(examples: pa.Table, steps: int = STEPS, sparsity: float = SPARSITY, fairness: float = FAIRNESS) -> tuple[float, dict[int, float]]:
    """Train on feature rows; returns the constant and the weights that aren't 0.

    Accelerated proximal gradient steps, each weight at the pace that its
    curvature allows. Without both labels there is nothing to learn: the
    constant then follows the share of label 1 and is low without any rows.
    """
    labels = examples["label"].to_numpy().astype(float)
    n, positive = len(labels), labels.sum()
    constant = float(np.log((positive + 0.1) / (n - positive + 1)))
    if positive in (0, n):
        return constant, {}
    flat = examples["words"].combine_chunks()
    words, borders = flat.flatten().to_numpy(), np.concatenate([[0], np.cumsum(flat.value_lengths().to_numpy())])
    swaps = [s for row in examples["swaps"].to_pylist() for s in row]
    seen, counts = np.unique(words, return_counts=True)
    named = np.array([b for s in swaps for b in (*s["gone"], *s["new"])], np.int64)
    kept = np.union1d(seen[counts >= MIN_DOCUMENTS], named)
    place = np.full(BUCKETS, -1)
    place[kept] = np.arange(len(kept))

    x = SparseRows([(p := place[words[a:b]])[p >= 0] for a, b in zip(borders, borders[1:], strict=False)], len(kept))
    changes = SparseRows(
        [place[s["gone"] + s["new"]] for s in swaps], len(kept), [np.repeat([-1.0, 1.0], [len(s["gone"]), len(s["new"])]) for s in swaps]
    )
    # Toxic texts are few; both labels weigh the same in all.
    cost = np.where(labels == 1, max(1.0, (n - positive) / positive), 1.0)
    pace = 1 / (x.curvature(cost) / 4 + fairness * changes.curvature() + 1e-9)
    weights = ahead = np.zeros(len(kept))
    momentum = 1.0
    for _ in range(steps):
        wrong = cost * (1 / (1 + np.exp(-np.clip(x.times(ahead) + constant, -30, 30))) - labels)
        constant -= 4 * wrong.sum() / cost.sum()
        slope = x.transposed_times(wrong) + fairness * changes.transposed_times(changes.times(ahead))
        moved = ahead - pace * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparsity, 0)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / after * (new - weights), new, after
    return float(constant), {int(b): float(w) for b, w in zip(kept, weights, strict=True) if w}


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, identity_terms: list[str] | None = None) -> tuple[float, dict[int, float]]:
    """Learn from at most ``max_rows`` labelled documents outside the held-out
    fifth. ``identity_terms``: lines of words that can replace each other."""
    others = {}
    for line in IDENTITY_TERMS if identity_terms is None else identity_terms:
        terms = words_of(line.encode())
        others |= {t: [o for o in terms if o != t] for t in terms}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = [set(words_of(t)) for t in texts]
            yield pa.RecordBatch.from_pylist(
                [
                    {"label": label, "words": sorted(buckets(words)), "swaps": list(swapped(words, others))}
                    for label, words in zip(rows.column("label").to_pylist(), found, strict=True)
                ],
                FEATURES,
            )

    sample = labelled_sample(docs, labels, "toxic", HELD_OUT_MODULUS, HELD_OUT, max_rows)
    return fit(sample.mapInArrow(features, FEATURES_SCHEMA).toArrow())


def score_texts(docs: DataFrame, model: tuple[float, dict[int, float]]) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to each row. A null text counts as empty, and an
    empty text gets the score of a text without known words."""
    shared = broadcast_value(docs.sparkSession, model)
    names = [c for c in docs.columns if c != "toxicity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        constant, weights = shared.value
        for rows, texts in text_slices(batches):
            totals = [constant + sum(weights.get(b, 0.0) for b in buckets(set(words_of(t)))) for t in texts]
            scores = 1 / (1 + np.exp(-np.clip(totals, -700, 700)))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), pa.array(scores)], names=[*names, "toxicity"])

    docs = docs.select(names)
    return docs.mapInArrow(score, docs.withColumn("toxicity", F.lit(0.0)).schema)


def without_toxic(docs: DataFrame, model: tuple[float, dict[int, float]], threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with the columns they came with, that score below the threshold."""
    own = set_aside(docs, ["toxicity"])
    return score_texts(own, model).where(F.col("toxicity") < threshold).select(own.columns).toDF(*docs.columns)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled documents and score every document for toxicity."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, train(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        (id_remainder("doc_id", HELD_OUT_MODULUS) == HELD_OUT).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
