"""Find and remove benchmark passages in training documents.

The benchmark's windows of ten words are kept in a hash set that every task
holds. Each document is read once: rolling hashes of its word windows are
looked up in a bit table, the few that pass are compared with the windows
word by word, and the words of true matches are marked.

The set is built from parts of bounded size. A benchmark of more than
``max_windows`` windows is looked up in several passes over the documents. What
a pass has found is stored before the next one, so tasks hold one part at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import broadcast_value, set_aside, text_slices, words_of
from murmur.session import stored
from murmur.sources.tables import read_table

WINDOW = 10
MAX_WINDOWS = 2_000_000
TABLE_BITS = 22
FACTOR = 0x9E3779B97F4A7C15


class Windows:
    """Word windows of benchmark items, with the items that hold each."""

    def __init__(self, items: list[tuple[str, bytes]], size: int = WINDOW):
        self.items: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            length = min(size, len(words))
            for i in range(len(words) - length + 1 if words else 0):
                self.items[tuple(words[i : i + length])].add(item)
        self.tables: dict[int, np.ndarray] = {}
        for length in {len(window) for window in self.items}:
            words = [w for window in self.items if len(window) == length for w in window]
            self.tables[length] = np.zeros(1 << TABLE_BITS, bool)
            self.tables[length][run_hashes(words, length)[::length]] = True

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """Per text: its number of words, the word ranges (end excluded) of
        matching windows, and the items found."""
        per_text = [words_of(t) for t in texts]
        words = [w for ws in per_text for w in ws]
        ends = np.cumsum([len(ws) for ws in per_text])
        spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
        items: dict[int, set[str]] = defaultdict(set)
        for length, table in self.tables.items():
            for at in np.flatnonzero(table[run_hashes(words, length)]).tolist():
                owners = self.items.get(tuple(words[at : at + length]))
                text = int(np.searchsorted(ends, at, side="right"))
                if owners and at + length <= ends[text]:
                    first = at - int(ends[text]) + len(per_text[text])
                    spans[text].append((first, first + length))
                    items[text] |= owners
        for i, ws in enumerate(per_text):
            yield len(ws), spans.get(i, []), items.get(i, set())


def run_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Bit-table positions of all runs of ``length`` words. They hold within
    one process only, as Python's string hashes do."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(FACTOR) + hashes[i : i + n]
    return (total * np.uint64(FACTOR)) >> np.uint64(64 - TABLE_BITS)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same covered words as disjoint ranges in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def benchmark_parts(benchmark: DataFrame, max_windows: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in lists of at most ``max_windows`` words (one item at least)."""
    items: list[tuple[str, bytes]] = []
    total = 0
    rows = benchmark.where("item_id is not null and text is not null")
    for row in rows.select(F.col("item_id").cast("string").alias("item"), "text").toLocalIterator():
        text = row.text.encode()
        n = len(words_of(text))
        if items and total + n > max_windows:
            yield items
            items, total = [], 0
        items.append((row.item, text))
        total += n
    yield items


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Add to each row of ``docs`` what it shares with the benchmark:
    ``n_words``, ``n_hit`` (words inside matching windows), ``items`` (sorted
    ids) and ``spans`` (covered word ranges, end excluded).

    Words are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case. An item of fewer words than a window is one window; an item
    without words or without an id has none. Null texts have no words. Columns
    of ``docs`` with the new names are replaced.
    """
    kept = [c for c in docs.columns if c not in MADE.names]
    docs = docs.select(
        *[F.col(f"`{c}`") for c in kept],
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast("array<struct<first: bigint, last: bigint>>").alias("spans"),
    )
    shared = None
    for items in benchmark_parts(benchmark, max_windows):
        if shared is not None:
            docs = stored(docs, "passages")
            shared.destroy()
        shared = broadcast_value(docs.sparkSession, items)
        docs = docs.mapInArrow(_scanner(shared, kept, window), docs.schema)
    return docs


MADE = pa.schema(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ]
)


def _scanner(shared, kept: list[str], window: int):
    """A pass over the documents that adds the matches of one part of the benchmark."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(shared.value, window)
        for rows, texts in text_slices(batches):
            earlier = zip(rows.column("items").to_pylist(), rows.column("spans").to_pylist(), strict=True)
            out = []
            for (n, found, items), (old_items, old_spans) in zip(windows.matches(texts), earlier, strict=True):
                spans = merged(found + [(s["first"], s["last"]) for s in old_spans])
                out.append(
                    {
                        "n_words": n,
                        "n_hit": sum(last - first for first, last in spans),
                        "items": sorted(items.union(old_items)),
                        "spans": [{"first": first, "last": last} for first, last in spans],
                    }
                )
            added = pa.RecordBatch.from_pylist(out, MADE)
            yield pa.RecordBatch.from_arrays([rows.column(c) for c in kept] + added.columns, names=kept + MADE.names)

    return scan


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with the columns they came with, that share no window with the benchmark."""
    own = set_aside(docs, MADE.names)
    return find_passages(own, benchmark).where("n_hit = 0").select(own.columns).toDF(*docs.columns)


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the benchmark's passages cut out of their texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            new = [
                remove_words(text, [(s["first"], s["last"]) for s in spans]) if spans else text
                for text, spans in zip(texts, rows.column("spans").to_pylist(), strict=True)
            ]
            arrays = [rows.column(c) for c in names]
            at = names.index("text")
            arrays[at] = pa.array([t.decode("utf-8", "replace") for t in new], pa.string(), mask=rows.column("text").is_null().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    own = set_aside(docs, MADE.names)
    names = own.columns
    return find_passages(own, benchmark).select(*names, "spans").mapInArrow(cut, own.schema).toDF(*docs.columns)


def remove_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Cut word ranges, from the first word's start to the last word's end."""
    places = [m.span() for m in re.finditer(rb"[0-9A-Za-z\x80-\xff]+", text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : places[first][0]])
        at = places[last - 1][1]
    return b"".join(kept) + text[at:]


def check_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report for every document which benchmark items it repeats and how many of its words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_passages(docs, read_table(spark, tables_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
