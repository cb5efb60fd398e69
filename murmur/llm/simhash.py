"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in at
most three bits, and the groups that such links connect.

A fingerprint is cut into six blocks. Three differing bits leave three blocks or
more as they are, so two fingerprints within the radius agree in one choice of
three blocks at least. Each distinct fingerprint goes to one shard for each of
the 20 choices. The 32 bits that a shard shares keep it small, also among
billions of fingerprints.

A shard keeps its fingerprints in a BK-tree, whose children are keyed by their
distance to the parent; a search follows only the edges within the radius of its
own distance. Branches that are already linked to the searched fingerprint are
skipped, so a dense group costs about as much as a sparse one and gives one link
per fingerprint, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.llm.common import LOWER_BYTES, text_slices, word_chunks
from murmur.llm.groups import components, links_in_groups
from murmur.session import stored
from murmur.sources.tables import read_table

BITS = 64
SHINGLE = 3
RADIUS = 3
SPARE_BLOCKS = 3  # blocks that a shard's fingerprints share
SEED = 42
MAX_TREE = 50_000


def shingle_hashes(text: bytes, shingle: int) -> Iterator[np.ndarray]:
    """Hashes of a text's word shingles, in pieces of bounded size. A text of
    fewer words than a shingle is a single one; without words there is none."""
    last: list[bytes] = []
    n = 0
    for words in word_chunks(text, LOWER_BYTES):
        words = last + words
        runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64)
        n += len(hashes)
        yield hashes
        last = words[len(words) - min(len(words), shingle - 1) :]
    if not n and last:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(last), SEED)], np.uint64)


def fingerprints(texts: list[bytes], shingle: int = SHINGLE) -> np.ndarray:
    """The SimHash of each text as a signed 64-bit integer. A bit is set if
    more than half of the word shingles' hashes have it; a text without words has 0."""
    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        n, set_in = 0, np.zeros(BITS, np.int64)
        for hashes in shingle_hashes(text, shingle):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            set_in += bits.sum(axis=0, dtype=np.int32)
            n += len(hashes)
        out[i] = np.packbits(2 * set_in > n, bitorder="little").view("<u8")[0]
    return out.view(np.int64)


def linked(prints: list[int], radius: int = RADIUS, known: list[int] | None = None) -> list[int]:
    """For each of some distinct fingerprints, the smallest index of those it is
    linked to, directly or over others, by at most ``radius`` differing bits.
    ``known`` are links from before: for each fingerprint, an index not above its own."""
    group = list(known or range(len(prints)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    children: list[dict[int, int]] = [{} for _ in prints]
    same = list(range(len(prints)))  # a member of the one group that a whole branch belongs to, or -1
    for new in range(1, len(prints)):
        value, waiting = prints[new], [0]
        while waiting:
            node = waiting.pop()
            if same[node] >= 0 and top(same[node]) == top(new):
                continue
            distance = (prints[node] ^ value).bit_count()
            if distance <= radius:
                a, b = sorted((top(node), top(new)))
                group[b] = a
            edges = children[node]
            if len(edges) > 2 * radius + 1:
                waiting.extend(edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges)
            else:
                waiting.extend(child for d, child in edges.items() if abs(d - distance) <= radius)
        node = 0
        while True:
            if same[node] >= 0 and top(same[node]) != top(new):
                same[node] = -1
            distance = (prints[node] ^ value).bit_count()
            child = children[node].get(distance)
            if child is None:
                children[node][distance] = new
                break
            node = child
    return [top(i) for i in range(len(prints))]


def links(prints: DataFrame, radius: int = RADIUS, max_tree: int = MAX_TREE) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``, long) that
    connect all within ``radius`` bits: ``a``, ``b``, at most one for each
    fingerprint and shard."""
    n_blocks = min(BITS, radius + SPARE_BLOCKS)
    borders = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(borders, borders[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, n_blocks - radius)]
    signed = [int(np.array(m, np.uint64).view(np.int64)) for m in masks]
    shards = F.array(*[F.xxhash64(F.lit(i), F.col("node").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    keyed = prints.select(F.col("fingerprint").alias("node")).withColumn("group", F.explode(shards))
    shared = stored(keyed.groupBy("group").count().where("count > 1").select("group"), "shards")
    rows = stored(keyed.join(shared, "group").withColumn("weight", F.lit(1)), "shards")

    def link(table: pa.Table, tops: np.ndarray) -> np.ndarray:
        values = table.column("node").to_numpy().view(np.uint64).tolist()
        if len(values) == 2:  # most shards
            return tops if (values[0] ^ values[1]).bit_count() > radius else np.zeros(2, np.int64)
        return np.array(linked(values, radius, tops.tolist()), np.int64)

    return links_in_groups(rows, link, max_tree)


def fingerprint_groups(docs: DataFrame, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """Every document's fingerprint (``doc_id``, ``text_hash``, ``fingerprint``),
    and for each fingerprint the first document of its group (``first``: the
    smallest ``doc_id`` and its ``text_hash``). Both are stored."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(fingerprints(texts, shingle))], names=["doc_id", "text_hash", "fingerprint"])

    given = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    printed = stored(given.mapInArrow(prints, "doc_id long, text_hash long, fingerprint long"), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = stored(printed.groupBy("fingerprint").agg(F.min(first).alias("first")), "fingerprints")
    roots = stored(components(links(distinct, radius)), "components")
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    rooted = stored(rooted, "components")
    firsts = stored(rooted.groupBy("root").agg(F.min("first").alias("first")), "components")
    return printed, stored(rooted.drop("first").join(firsts, "root").select("fingerprint", "first"), "components")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Fingerprint every text and group those linked by near fingerprints.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest ``doc_id`` that links reach. Null, empty and blank texts have
    fingerprint 0, which is linked like any other. Copies share a fingerprint,
    so only distinct fingerprints are searched. Long texts are read in pieces.
    """
    printed, groups = fingerprint_groups(docs, shingle, radius)
    return printed.join(groups, "fingerprint").select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates,
    with all columns.

    Rows that share an id but not their text are documents of their own. Of rows
    that share both, one stays, always the same. Documents without an id are kept
    as they are, since no id can stand for them.
    """
    named = docs.where("doc_id is not null")
    _, groups = fingerprint_groups(named, SHINGLE, RADIUS)
    kept = groups.select("first.*").distinct()
    row, rest = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")), [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = named.select(row.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.to_json(F.struct(F.lit(0).alias("0"), *[F.col(f"`{c}`") for c in rest])).alias("rest"))
    packed = packed.join(kept, (packed.key.id == kept.doc_id) & (packed.key.hash == kept.text_hash), "left_semi")
    nth = F.row_number().over(Window.partitionBy("key.id", "key.hash").orderBy("rest"))
    return packed.withColumn("nth", nth).where("nth = 1").select("row.*").union(docs.where("doc_id is null"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
