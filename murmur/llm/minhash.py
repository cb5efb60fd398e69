"""Near-duplicates by MinHash: documents whose sets of word pairs overlap by 80 %.

1. Every document gets 300 MinHash samples of its set. They are cut into 50
   bands of six; documents that overlap by 80 % miss each other in all bands
   once in four million times. The samples are also folded into an odd sketch:
   each one flips a bit of a 512-bit map. Equal samples cancel out in the XOR of
   two maps, so its set bits tell how many samples differ.
2. Documents that share a band and whose sketches look similar enough form
   candidate groups. Only links within these can be real.
3. The whole sets of each candidate group are compared. Sketches decide which
   pairs are worth it, and pairs that are already connected are passed over.

Equal sets are searched once. No step lists the pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import LOWER_BYTES, text_slices, word_chunks
from murmur.llm.groups import components, links_in_groups, search_groups
from murmur.session import stored
from murmur.sources.tables import read_table

BANDS = 50
BAND_ROWS = 6
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
PERCENT = 80
MAX_BAND = 1000
MAX_SHINGLES = 2_000_000
ROW_WEIGHT = 1000  # a row's share of the time a group takes, in shingles
SHINGLES_AT_ONCE = 1024

_random = np.random.default_rng(12)
FACTORS = _random.integers(0, 1 << 31, SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, SAMPLES, np.uint32)
PLACES = _random.integers(0, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
FIRST = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIXER
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct pairs of neighbouring words. One
    word alone counts as a pair; a text without words has none."""
    found, last = [], np.zeros(0, np.uint64)
    for words in word_chunks(text, LOWER_BYTES):
        hashes = np.concatenate([last, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))])
        found.append(np.unique(mixed(hashes[:-1] * FIRST + hashes[1:])))
        last = hashes[-1:]
    pairs = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
    return pairs if len(pairs) else mixed(last)


def samples(shingles: np.ndarray) -> np.ndarray:
    """MinHash samples of a set that isn't empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    lowest = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), SHINGLES_AT_ONCE):
        np.minimum(lowest, (short[start : start + SHINGLES_AT_ONCE] * FACTORS + OFFSETS).min(axis=0), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One key for each band of each row of samples."""
    terms = mixed(lowest.astype(np.uint64) * PLACES + PLACES)
    return mixed((terms.reshape(-1, BANDS, BAND_ROWS) * PLACES[:BAND_ROWS]).sum(axis=2, dtype=np.uint64))


def odd_sketches(lowest: np.ndarray) -> np.ndarray:
    """The parity of the number of samples that fall on each bit, packed."""
    place = (mixed(lowest.astype(np.uint64) * PLACES + PLACES) % np.uint64(SKETCH_BITS)).astype(np.int64)
    place += np.arange(len(lowest))[:, None] * SKETCH_BITS
    parity = np.bincount(place.ravel(), minlength=len(lowest) * SKETCH_BITS).reshape(-1, SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8), axis=1)


def most_differing_bits(percent: int = PERCENT) -> int:
    """Sketches of sets that overlap by ``percent`` differ in more bits than
    this less than once in a million times (five standard deviations)."""
    differ = 1 - percent / 100
    flips = 2 * SAMPLES * differ
    left = math.exp(-2 * flips / SKETCH_BITS)
    bits = SKETCH_BITS / 2 * (1 - left)
    deviation = math.hypot(2 * math.sqrt(SAMPLES * differ * (1 - differ)) * left, math.sqrt(bits * (1 - bits / SKETCH_BITS)))
    return math.ceil(bits + 5 * deviation)


def sizes_and_sketches(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(table.num_rows, -1)
    return table.column("n_shingles").to_numpy(), sketches


def joined_if(table: pa.Table, tops: np.ndarray, percent: int, confirm) -> np.ndarray:
    """Join the components of rows whose sizes and sketches allow an overlap of
    ``percent`` and which ``confirm(i, j)`` accepts, the most similar first."""
    sizes, sketches = sizes_and_sketches(table)
    limit = most_differing_bits(percent)
    tops = tops.copy()
    for i in range(1, len(tops)):
        others = np.flatnonzero(tops[:i] != tops[i])
        fits = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
        others = others[fits]
        bits = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        near = bits <= limit
        others = others[near][np.argsort(bits[near], kind="stable")]
        while len(others):
            j, others = others[0], others[1:]
            if confirm(i, j):
                a, b = sorted((tops[i], tops[j]))
                tops[tops == b] = a
                others = others[tops[others] != a]
    return tops


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of word pairs overlap by ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (the size of the set) and
    ``component_id``, the smallest id that links reach. Null, empty and blank
    texts have no shingles and no links. Documents without an id take part, but
    no id stands for them: a group of such documents alone has a null
    ``component_id``.
    """

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            sets = [shingle_set(text) for text in texts]
            some = [i for i, s in enumerate(sets) if len(s)]
            lowest = np.array([samples(sets[i]) for i in some], np.uint32).reshape(-1, SAMPLES)
            keys, sketches = [None] * len(sets), [None] * len(sets)
            for i, k, s in zip(some, band_keys(lowest).view(np.int64), odd_sketches(lowest), strict=True):
                keys[i], sketches[i] = k, s.tobytes()
            nodes = pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            ids = rows.column(rows.schema.get_field_index("doc_id"))
            columns = [ids, sizes, nodes, pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "node", "keys", "sketch"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    prints = docs.select("doc_id", "text").mapInArrow(printed, f"doc_id {id_type}, n_shingles long, node long, keys array<long>, sketch binary")
    prints = stored(prints, "minhash")
    links = confirmed(docs, stored(candidate_groups(prints, percent), "candidates"), percent)
    roots = stored(components(links), "components")
    firsts = prints.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    rooted = stored(firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "components")
    smallest = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    groups = stored(rooted.join(smallest, "root").select("node", "component_id"), "components")
    alone = F.when(F.col("node").isNull(), F.col("doc_id"))
    return prints.join(groups, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", alone).alias("component_id"))


def set_id(shingles: np.ndarray) -> int:
    """A number that stands for a whole set."""
    return int(mixed(shingles).sum(dtype=np.uint64).view(np.int64))


def candidate_groups(prints: DataFrame, percent: int) -> DataFrame:
    """Groups outside which no set overlaps by ``percent``: ``doc_id`` (one that
    has the set), ``node``, ``group``, ``sketch``, ``n_shingles``.

    Sets that share a band are compared by sketch. A band that more than
    ``MAX_BAND`` sets share makes them one group as it is; the sets are compared
    later anyway.
    """
    distinct = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "n_shingles", "sketch", "keys")).alias("first")
    sets = stored(prints.where("node is not null").groupBy("node").agg(distinct).select("node", "first.*"), "sets")
    keyed = sets.select("node", F.explode("keys").alias("group"))
    shared = stored(keyed.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first")).where("n > 1"), "bands")
    met = stored(keyed.join(shared, "group"), "bands")
    sketched = met.where(F.col("n") <= MAX_BAND).select("node", "group").join(sets.select("node", "n_shingles", "sketch"), "node")

    def link(table: pa.Table, tops: np.ndarray) -> np.ndarray:
        return joined_if(table, tops, percent, lambda i, j: True)

    by_sketch = search_groups(sketched, ["group"], link)
    by_band = met.where(F.col("n") > MAX_BAND).select(F.col("first").alias("a"), F.col("node").alias("b"))
    grouped = stored(components(by_sketch.union(by_band)).withColumnRenamed("root", "group"), "groups")
    return sets.join(grouped, "node").select("doc_id", "node", "group", "n_shingles", "sketch")


def confirmed(docs: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all candidates of a group whose whole
    sets overlap by ``percent``. The sets are built again from the texts."""

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            sets = [shingle_set(text) for text in texts]
            nodes = rows.column("node").to_pylist()
            same = [i for i, s in enumerate(sets) if len(s) and set_id(s) == nodes[i]]  # ids may repeat with other texts
            kept = rows.select(["node", "group", "n_shingles", "sketch"]).take(pa.array(same, pa.int64()))
            weights = pa.array([len(sets[i]) + ROW_WEIGHT for i in same], pa.int64())
            yield pa.RecordBatch.from_arrays([*kept.columns, weights, pa.array([sets[i].tobytes() for i in same], pa.binary())], names=[*kept.schema.names, "weight", "shingles"])

    def link(table: pa.Table, tops: np.ndarray) -> np.ndarray:
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]

        def overlap(i: int, j: int) -> bool:
            both = np.concatenate([sets[i], sets[j]])
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            return 100 * common >= percent * (len(both) - common)

        return joined_if(table, tops, percent, overlap)

    texts = docs.select("doc_id", "text").join(candidates, docs.doc_id.eqNullSafe(candidates.doc_id)).select("text", "node", "group", "n_shingles", "sketch")
    rows = texts.mapInArrow(whole_sets, "node long, group long, n_shingles long, sketch binary, weight long, shingles binary")
    return links_in_groups(stored(rows, "shingle-sets"), link, MAX_SHINGLES)


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
