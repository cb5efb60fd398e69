"""Token ids in compressed, searchable files: one wavelet matrix per shard.

Documents are ordered by id, encoded, and cut into shards of about a million
tokens. A shard stores its ids as bit-planes, the highest bit first; after each
plane the ids are reordered, those with a 0 before those with a 1. Running
counts of ones beside each plane give ``rank``, so a shard can tell the token
at any position, how often an id occurs before it, and where it occurs next
without unpacking the rest.

Shards are rows of a Parquet folder (``part``, ``seq`` give their order), so
Spark commits, compresses and recovers them like any other table.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from murmur.llm.common import broadcast_value, text_slices
from murmur.session import new_work_dir
from murmur.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SHARD_TOKENS = 1 << 20
BLOCK_BITS = 512
REMEMBERED_CHUNKS = 1_000_000
REMEMBERED_CHARS = 48
# A space before a word belongs to it; other white space stands alone, and letters end
# at punctuation. No token of a byte-level vocabulary with this split reaches over these borders.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
CHUNK = re.compile(rf" ?[{LETTERS}]++(?:(?=[!-/:-@\[-`{{-~])|[^{SPACE}]*+)| ?[^{SPACE}]++|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WORD = re.compile(rf" ?[{LETTERS}]+")
# Byte-level vocabularies write each byte as one visible character; other bytes follow from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: b for b in VISIBLE} | {b: 256 + i for i, b in enumerate(sorted({*range(256)}.difference(VISIBLE)))}
PLAIN_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}

SHARD_SCHEMA = (
    "part int, seq int, first_token long, n_tokens long, doc_ids binary, doc_tokens binary, "
    "zeros array<long>, planes array<binary>, ranks array<binary>"
)
DOCUMENT_SCHEMA = "part int, doc_id long, first_token long, n_tokens long, ids_crc32 long"


class WaveletMatrix:
    """A sequence of ids below ``2 ** len(planes)`` as bit-planes with rank."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.n, self.zeros = n, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for bit in range(bits - 1, -1, -1):
            ones = (ids >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            counts = np.bitwise_count(np.pad(packed, (0, -len(packed) % (BLOCK_BITS // 8))))
            per_block = counts.reshape(-1, BLOCK_BITS // 8).sum(axis=1, dtype=np.uint32)
            planes.append(packed.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(per_block)]).astype(np.uint32).tobytes())
            low = ids.take(np.flatnonzero(~ones))
            zeros.append(len(low))
            ids = np.concatenate([low, ids.take(np.flatnonzero(ones))])
        return cls(len(ids), zeros, planes, ranks)

    def rank(self, plane: int, at: int) -> int:
        """Ones of a plane before a position."""
        block = at // BLOCK_BITS
        bits, first = self.planes[plane], block * BLOCK_BITS // 8
        whole = int(np.bitwise_count(bits[first : at // 8]).sum())
        rest = int(bits[at // 8] & (1 << at % 8) - 1).bit_count() if at % 8 else 0
        return int(self.ranks[plane][block]) + whole + rest

    def access(self, at: int) -> int:
        """The id at a position."""
        found = 0
        for plane, zeros in enumerate(self.zeros):
            one = int(self.planes[plane][at // 8]) >> at % 8 & 1
            ones = self.rank(plane, at)
            at = zeros + ones if one else at - ones
            found = found << 1 | one
        return found

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before ``end`` (by default in all)."""
        first, last = self._range(token, self.n if end is None else end)
        return last - first

    def _range(self, token: int, end: int) -> tuple[int, int]:
        first, last = 0, end
        if token >> len(self.zeros):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            ones = self.rank(plane, first), self.rank(plane, last)
            if token >> len(self.zeros) - 1 - plane & 1:
                first, last = zeros + ones[0], zeros + ones[1]
            else:
                first, last = first - ones[0], last - ones[1]
        return first, last

    def locate(self, token: int, nth: int) -> int:
        """Position of the ``nth`` occurrence of an id, from 0; -1 if there are fewer."""
        first, last = self._range(token, self.n)
        if not 0 <= nth < last - first:
            return -1
        at = first + nth
        for plane in range(len(self.zeros) - 1, -1, -1):
            one = token >> len(self.zeros) - 1 - plane & 1
            at = self._select(plane, one, at - self.zeros[plane] if one else at)
        return at

    def _select(self, plane: int, one: int, nth: int) -> int:
        """Position of a plane's ``nth`` bit with the value ``one``."""
        ones = self.ranks[plane].astype(np.int64)
        counts = ones if one else np.arange(len(ones)) * BLOCK_BITS - ones
        block = int(np.searchsorted(counts, nth, side="right")) - 1
        start = block * BLOCK_BITS // 8
        bits = np.unpackbits(self.planes[plane][start : start + BLOCK_BITS // 8], bitorder="little")
        return block * BLOCK_BITS + int(np.flatnonzero(bits == one)[nth - int(counts[block])])

    def tokens(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane to the first."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for plane in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[plane], count=self.n, bitorder="little").view(bool)
            zeros, before = self.zeros[plane], np.empty_like(ids)
            before[np.flatnonzero(~ones)] = ids[:zeros]
            before[np.flatnonzero(ones)] = ids[zeros:] | ids.dtype.type(1 << len(self.planes) - 1 - plane)
            ids = before
        return ids


class ChunkEncoder:
    """Encode with a byte-level tokenizer, remembering the ids of frequent chunks."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        self.plain = settings.get("normalizer") is None and settings["pre_tokenizer"] == PLAIN_SPLIT
        added = [t["content"] for t in settings.get("added_tokens", [])]
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        known = self.known
        if len(known) >= REMEMBERED_CHUNKS:
            known.clear()
        chunks = [CHUNK.findall(t) for t in texts]
        new = set().union(*chunks).difference(known)
        words = list(filter(WORD.fullmatch, new)) if self.plain else []
        merge = self.library.model.tokenize  # a word needs no further splitting, only merges
        for word in words:
            known[word] = np.array([t.id for t in merge(word.encode().decode("latin-1").translate(BYTE_CHARS))], "<u4").tobytes()
        others = list(new.difference(words))
        for chunk, found in zip(others, self.library.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[chunk] = np.array(found.ids, "<u4").tobytes()
        out = [b"".join(map(known.__getitem__, c)) for c in chunks]
        for chunk in new:
            if len(chunk) > REMEMBERED_CHARS:
                del known[chunk]
        if self.added:
            for i, text in enumerate(texts):
                if self.added.search(text):  # these strings are tokens wherever they stand
                    out[i] = np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return out


_encoders: dict[int, ChunkEncoder] = {}


def encoder_for(definition: str) -> ChunkEncoder:
    """The encoder of a tokenizer file, built once in each Python worker."""
    key = hash(definition)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[key] = ChunkEncoder(definition)
    return _encoders[key]


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Encode all texts in ascending ``doc_id`` order, each followed by
    ``end_id``, and write them to ``path`` as shards.

    Null texts are empty: they have the end id alone. Documents without an id
    come first; rows that share an id follow each other in text order. A
    document is never split, so a very long one makes a large shard.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    bits = max(1, max(end_id, Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True) - 1).bit_length())
    shared = broadcast_value(docs.sparkSession, definition)
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(shared.value), np.array([end_id], "<u4").tobytes()
        part, seq, written = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        encoded: list[bytes] = []
        waiting = 0

        def shard() -> pa.RecordBatch:
            nonlocal seq, written, waiting
            ids = np.frombuffer(b"".join(encoded), "<u4")
            matrix = WaveletMatrix.build(ids, bits)
            known = np.array([i is not None for i in doc_ids])
            row = {
                "part": part, "seq": seq, "first_token": written, "n_tokens": len(ids),
                "doc_ids": np.array([i or 0 for i in doc_ids], "<i8").tobytes() + np.packbits(known).tobytes(),
                "doc_tokens": np.array([len(e) // 4 for e in encoded], "<i8").tobytes(),
                "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes], "ranks": [r.tobytes() for r in matrix.ranks],
            }
            seq, written, waiting = seq + 1, written + len(ids), 0
            doc_ids.clear()
            encoded.clear()
            return pa.RecordBatch.from_pylist([row], SHARD_ARROW)

        for rows, texts in text_slices(batches):
            for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode([t.decode("utf-8", "replace") for t in texts]), strict=True):
                doc_ids.append(doc_id)
                encoded.append(ids + end)
                waiting += len(ids) // 4 + 1
                if waiting >= SHARD_TOKENS:
                    yield shard()
        if encoded:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


SHARD_ARROW = pa.schema(
    [
        ("part", pa.int32()), ("seq", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.binary()), ("doc_tokens", pa.binary()),
        ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary())),
    ]
)


def matrix_of(shard: dict) -> WaveletMatrix:
    """The wavelet matrix of a shard row."""
    return WaveletMatrix(shard["n_tokens"], shard["zeros"], shard["planes"], shard["ranks"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as
    little-endian 32-bit integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = batch.slice(i, 1).to_pylist()[0]
                ids = matrix_of(shard).tokens().astype("<u4")
                counts = np.frombuffer(shard["doc_tokens"], "<i8")
                doc_ids = np.frombuffer(shard["doc_ids"], "<i8", len(counts))
                known = np.unpackbits(np.frombuffer(shard["doc_ids"], np.uint8, offset=8 * len(counts)), count=len(counts))
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(counts), shard["part"], np.int32)),
                        pa.array(doc_ids, pa.int64(), mask=known == 0),
                        pa.array(ends - counts + shard["first_token"]),
                        pa.array(counts),
                        pa.array([zlib.crc32(ids[e - c : e]) for e, c in zip(ends, counts, strict=True)], pa.int64()),
                    ],
                    names=["part", "doc_id", "first_token", "n_tokens", "ids_crc32"],
                )

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row for each write task, so these totals are few whatever the number of documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    offsets = totals.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (
        shards.mapInArrow(documents, DOCUMENT_SCHEMA)
        .join(F.broadcast(offsets), "part")
        .select("doc_id", (F.col("_before") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32")
    )


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to token files in the shared work folder, and
    report each document from what the files hold."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), path)
    return read_documents(spark, path)
