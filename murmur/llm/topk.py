"""Exact nearest vectors by inner product, in tiles.

Vectors are packed into blocks once, and the queries among them into blocks of
their own. Every task reads a share of the candidate blocks and takes the query
blocks one after another, so no vector is shuffled. Each pair of blocks is one
matrix product, of which the best candidates of every query are kept by partial
selection. A task's tiles are merged as they come; the lists of different tasks
are merged level by level, so no group holds more than a few hundred entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.session import stored
from murmur.sources.tables import read_table

K = 5
QUERY_STEP = 50
SCALE = 256
BLOCK = 4096
QUERY_BLOCKS_AT_ONCE = 64
FAN_IN = 64
BLOCKS = "is_query boolean, dim int, rows binary, ids binary, data binary"
FOUND = ("query_row", "query_id", "vec_id", "score")


def packed(vectors: DataFrame, is_query, scale: int, block: int) -> DataFrame:
    """Blocks of vectors of one length with components ``floor(scale * x)``, for
    all rows that have an id and a vector of finite components. ``rows`` number
    the vectors, since ids may repeat; within a block they are in order of ids."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    usable = usable.select(
        F.monotonically_increasing_id().alias("row"), "vec_id", F.coalesce(is_query, F.lit(False)).alias("is_query"), F.col("embedding").cast("array<double>").alias("embedding")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids, asked = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            sizes = pc.list_value_length(batch.column(3)).to_numpy()
            for dim in np.unique(sizes).tolist():
                here = np.flatnonzero(sizes == dim)
                values = batch.column(3).take(pa.array(here)).flatten().to_numpy().reshape(-1, dim)
                values = np.floor(values * scale)
                order = np.argsort(ids[here], kind="stable")
                for kind in (False, True):
                    chosen = order[asked[here][order]] if kind else order
                    for part in (chosen[i : i + block] for i in range(0, len(chosen), block)):
                        columns = [rows[here][part], ids[here][part], values[part]]
                        yield pa.RecordBatch.from_pylist([{"is_query": kind, "dim": dim, **dict(zip(("rows", "ids", "data"), (c.tobytes() for c in columns), strict=True))}], PACKED)

    return stored(usable.mapInArrow(pack, BLOCKS), "vector-blocks")


PACKED = pa.schema([("is_query", pa.bool_()), ("dim", pa.int32()), ("rows", pa.binary()), ("ids", pa.binary()), ("data", pa.binary())])


def tile_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in single precision where that holds them."""
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if largest < 2**24:
        return (queries.astype(np.float32) @ candidates.astype(np.float32).T).astype(np.int64)
    if largest < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    return queries.astype(np.int64) @ candidates.astype(np.int64).T


def best_of_tile(own: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of each query's ``k`` best candidates, ties to the
    smaller id. ``own`` marks the query itself. Columns must be in ascending
    order of id."""
    masked = np.where(own, np.iinfo(np.int64).min, scores)
    k = min(k, scores.shape[1])
    border = np.partition(masked, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
    better = masked > border[:, None]
    level = masked == border[:, None]
    wanted = k - better.sum(axis=1)
    return np.nonzero((better | level & (np.cumsum(level, axis=1) <= wanted[:, None])) & ~own)


def best_of_lists(lists: list[np.ndarray], k: int) -> np.ndarray:
    """Merge found candidates (columns as in ``FOUND``) to the ``k`` best of each query."""
    found = np.concatenate(lists)
    found = found[np.lexsort((found[:, 2], -found[:, 3], found[:, 0]))]
    starts = np.flatnonzero(np.r_[True, found[1:, 0] != found[:-1, 0]][: len(found)])
    nth = np.arange(len(found)) - np.repeat(starts, np.diff(np.r_[starts, len(found)]))
    return found[nth < k]


def nearest(vectors: DataFrame, is_query, k: int = K, scale: int = SCALE, block: int = BLOCK) -> DataFrame:
    """For every query, the ``k`` other vectors with the highest integer inner
    product: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``is_query`` is a condition on ``vec_id`` that picks the queries; all rows
    are candidates. Components x count as ``floor(scale * x)``. Ties go to the
    smaller id. Vectors are compared with those of their own length only; null
    and empty vectors and those with null or infinite components take no part.
    Rows that repeat an id are vectors of their own.
    """
    blocks = packed(vectors, is_query, scale, block)
    queries = blocks.where("is_query").select(F.col("dim").alias("query_dim"), F.col("rows").alias("query_rows"), F.col("ids").alias("query_ids"), F.col("data").alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, np.ndarray] = {}

        def lists() -> pa.RecordBatch:
            columns = np.concatenate(list(best.values())).T
            part = np.full(columns.shape[1], TaskContext.get().partitionId())
            return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(part)], names=[*FOUND, "part"])

        for batch in batches:
            for pair in batch.to_pylist():
                dim = pair["dim"]
                if dim != pair["query_dim"]:
                    continue
                query_rows, query_ids, rows, ids = (np.frombuffer(pair[c], np.int64) for c in ("query_rows", "query_ids", "rows", "ids"))
                scores = tile_scores(*(np.frombuffer(pair[c]).reshape(-1, dim) for c in ("queries", "data")))
                i, j = best_of_tile(query_rows[:, None] == rows, scores, k)
                found = np.stack([query_rows[i], query_ids[i], ids[j], scores[i, j]], axis=1)
                key = int(query_rows[0])
                if key not in best and len(best) == QUERY_BLOCKS_AT_ONCE:
                    yield lists()
                    best.clear()
                best[key] = best_of_lists([best[key], found] if key in best else [found], k)
        if best:
            yield lists()

    # Whole blocks of the stated queries meet whole blocks of candidates; rows are never paired.
    tiles = queries.crossJoin(blocks.where("not is_query").drop("is_query"))
    found = stored(tiles.mapInArrow(search, ", ".join(f"{c} long" for c in (*FOUND, "part"))), "nearest")
    entry = F.struct((-F.col("score")).alias("minus"), F.col("vec_id"))
    query = ["query_row", "query_id"]
    lists = found.groupBy(*query, F.floor(F.col("part") / FAN_IN).alias("part")).agg(F.slice(F.sort_array(F.collect_list(entry)), 1, k).alias("top"))
    groups = (found.agg(F.max("part")).first()[0] or 0) // FAN_IN + 1
    while groups > 1:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k)
        lists = lists.groupBy(*query, F.floor(F.col("part") / FAN_IN).alias("part")).agg(merged.alias("top"))
        groups = -(-groups // FAN_IN)
    return lists.select("query_id", F.posexplode("top").alias("at", "entry")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "entry.vec_id", (-F.col("entry.minus")).alias("score")
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
