"""Linking rows within groups, and the connected components of such links.

A group may hold a large share of all rows. It is then searched in parts, and
pairs of rows aren't tried out against each other across all parts: rows of a
dense group soon form one component, and only the few rows outside it still
have to meet all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.session import stored

Linker = Callable[[pa.Table, np.ndarray], np.ndarray]
LINK = "a long, b long"


def search_groups(rows: DataFrame, group: list, link: Linker) -> DataFrame:
    """Run ``link`` on the rows of each group and return links ``a``, ``b`` that
    connect what it puts together.

    ``link`` gets the group's rows and each row's component so far, as the
    position of one of its rows, and returns the components in the same form.
    Rows need a ``node`` and may bring a ``label``, the node that stands for
    the component they are known to belong to.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def found(parts: list[pa.RecordBatch]) -> np.ndarray:
        table = pa.Table.from_batches(parts)
        nodes = table.column("node").to_numpy()
        tops = np.arange(len(nodes))
        if "label" in table.column_names:
            _, first, known = np.unique(table.column("label").to_numpy(), return_index=True, return_inverse=True)
            tops = first[known]
        tops = link(table, tops)
        linked = tops != np.arange(len(tops))
        return np.stack([nodes[tops[linked]], nodes[linked]])

    def batch_of(links: list[np.ndarray]) -> pa.RecordBatch:
        a, b = np.concatenate(links, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, links = None, [], []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            borders = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, stop in zip(borders, borders[1:], strict=False):
                if start == stop:
                    continue
                if keys[start] != current:
                    if len(parts) > 1 or parts and parts[0].num_rows > 1:
                        links.append(found(parts))
                    current, parts = keys[start], []
                parts.append(batch.slice(start, stop - start))
            if links:
                yield batch_of(links)
                links = []
        if len(parts) > 1 or parts and parts[0].num_rows > 1:
            yield batch_of([found(parts)])

    # Groups are told apart by a hash. Two that share it are searched as one, which finds the same links.
    keyed = rows.select(F.xxhash64(*group).alias("_group"), *[c for c in rows.columns if c not in ("group", "parts")])
    return keyed.repartition(n, "_group").sortWithinPartitions("_group").mapInArrow(search, LINK)


def links_in_groups(rows: DataFrame, link: Linker, max_weight: int) -> DataFrame:
    """Links that connect, within each ``group``, all rows that ``link`` would
    put together if it saw the whole group.

    ``rows`` is a stored table with ``group``, ``node`` (longs), ``weight`` (the
    row's share of a task's memory) and what ``link`` reads. Groups heavier than
    ``max_weight`` are dealt into parts twice, at random. What both deals link
    is labelled, and each group's largest component is settled. The other rows
    then meet all rows of the group.
    """
    parts = F.ceil(F.sum("weight") / max_weight).cast("int")
    large = stored(rows.groupBy("group").agg(parts.alias("parts")).where("parts > 1"), "large-groups")
    if large.isEmpty():
        return search_groups(rows, ["group"], link)
    small = search_groups(rows.join(large, "group", "left_anti"), ["group"], link)
    rows = stored(rows.join(large, "group"), "large-groups")

    def deal(seed: int, n: str = "parts"):
        return F.pmod(F.xxhash64("node", F.lit(seed)), F.col(n)).cast("int")

    dealt = search_groups(rows, [F.col("group"), deal(0)], link).union(search_groups(rows, [F.col("group"), deal(1)], link))
    dealt = stored(dealt, "links")
    labels = stored(components(dealt).withColumnRenamed("root", "label"), "labels")
    labelled = stored(rows.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")), "labelled")
    sizes = labelled.groupBy("group", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight"))
    rest = sizes.groupBy("group").agg(
        F.max(F.struct("n", "label")).getField("label").alias("settled"),
        F.greatest(F.ceil((F.sum("weight") - F.max_by("weight", F.struct("n", "label"))) / max_weight), F.lit(1)).cast("int").alias("loose_parts"),
        F.count(F.lit(1)).alias("n_labels"),
    )
    meeting = labelled.join(stored(rest.where("n_labels > 1"), "settled"), "group")
    every = F.explode(F.sequence(F.lit(0), F.col("loose_parts") - 1))
    as_any = meeting.withColumn("p", every).withColumn("q", deal(0))
    as_loose = meeting.where("label != settled").withColumn("p", deal(2, "loose_parts")).withColumn("q", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    as_loose = as_loose.where(F.col("q") != deal(0))  # in its own part it is there already
    last = as_any.unionByName(as_loose).drop("settled", "loose_parts", "n_labels")
    return small.union(dealt).union(search_groups(last, ["group", "p", "q"], link))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of links ``a``, ``b`` (longs): ``node``, ``root``
    (the component's smallest node), for all nodes with links.

    Two steps take turns until nothing changes. The first links each node's
    larger neighbours to its smallest one, the second does so with the smaller
    neighbours. Components turn into stars in a number of turns that grows with
    the logarithm of their size. The centre of a large star is a hot key: the
    smallest neighbours are stored before they are joined, since adaptive
    execution can only split a side that comes straight from a shuffle.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), "smallest")
        large = stored(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        smallest = stored(large.groupBy("a").agg(F.min("b").alias("m")), "smallest")
        small = large.join(smallest, "a")
        turned = small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest)
        edges = stored(turned.distinct(), "links")
