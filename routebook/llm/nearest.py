"""Exact search for the rows with the highest inner products, by cover trees on both sides.

Queries and data are each put in a cover tree: a node's points lie within its
radius of its centre, and the centres of its children keep their distance. Both
bound any inner product between two nodes, so a pair of nodes is dropped when
the bound is below the worst kth score among the node's queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.llm.common import table

LEAF = 64
SHRINK = 0.7
QUERY_BLOCK = 4096
DATA_BLOCK = 20_000


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A tree over the points; leaves hold up to LEAF rows, or more where the points are too alike or too scattered to part."""
    rows = np.arange(len(points)) if rows is None else rows
    centre = points[rows[0]]
    away = np.sqrt(np.square(points[rows] - centre).sum(1))
    # A little more than computed, so that rounding can't make a bound too low.
    node = Node(centre, float(away.max()) * (1 + 1e-9), rows)
    if len(rows) <= LEAF or node.radius == 0:
        return node
    left, groups = rows, []
    while len(left):
        near = np.square(points[left] - points[left[0]]).sum(1) <= (SHRINK * node.radius) ** 2
        groups.append(left[near])
        left = left[~near]
        if len(groups) > len(rows) // 8:
            return node
    if len(groups) > 1:
        node.children = [cover_tree(points, g) for g in groups]
    return node


class Best:
    """The k best (score, id) for each query; equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.query, self.found, self.score = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.worst = np.full(len(ids), -np.inf)

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Scores of queries ``rows`` (down) with candidates ``ids`` (across)."""
        at, across = np.nonzero((scores >= self.worst[rows][:, None]) & (ids[None] != self.ids[rows][:, None]))
        if not len(at):
            return
        old = np.isin(self.query, rows)
        query = np.concatenate([self.query[old], rows[at]])
        found = np.concatenate([self.found[old], ids[across]])
        score = np.concatenate([self.score[old], scores[at, across].astype(np.int64)])
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.worst[query[place == self.k - 1]] = score[place == self.k - 1]
        keep = place < self.k
        self.query = np.concatenate([self.query[~old], query[keep]])
        self.found = np.concatenate([self.found[~old], found[keep]])
        self.score = np.concatenate([self.score[~old], score[keep]])


def search(queries: np.ndarray, tree: Node, data: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Add the best of ``data`` to ``best``, going through pairs of nodes from the highest bound on."""
    other = cover_tree(data)
    length = lambda x: float(np.sqrt(x @ x))

    def bound(q: Node, d: Node) -> float:
        top = q.centre @ d.centre + length(q.centre) * d.radius + length(d.centre) * q.radius + q.radius * d.radius
        return top + 1e-9 * abs(top) + 1e-6

    pairs = [(bound(tree, other), tree, other)]
    while pairs:
        top, q, d = pairs.pop()
        if top < best.worst[q.rows].min():
            continue
        if not q.children and not d.children:
            best.add(q.rows, ids[d.rows], queries[q.rows] @ data[d.rows].T)
            continue
        if d.children and (d.radius >= q.radius or not q.children):
            split = [(q, x) for x in d.children]
        else:
            split = [(x, d) for x in q.children]
        pairs += sorted(((bound(*p), *p) for p in split), key=lambda p: p[0])


def whole_vectors(rows: DataFrame, factor: int = 1024) -> DataFrame:
    """(vec_id, vector) with each component as the whole number below ``factor`` times it.

    Rows without an id, without a vector, or with a null or non-finite component are left out.
    """
    good = F.expr("NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    return rows.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & good).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * factor).cast("double")).alias("vector"))


def top_products(data: DataFrame, queries: DataFrame, k: int, block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` highest inner products of each query with all data rows but its own: query_id, rank, vec_id, score.

    Both sides hold (vec_id, vector of whole numbers). Vectors of another
    length than the query's are no candidates. If an id has several query rows,
    the smallest vector counts. Queries are sent to the data ``block`` rows at
    a time, so what a task holds doesn't follow their number.
    """
    spark = data.sparkSession
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    count = queries.count()
    parts = []
    for b in range(-(-count // block) or 1):
        rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(-(-count // block) or 1)) == b).collect()
        sizes = {len(r["vector"]) for r in rows}
        groups = {n: (np.array([r["vec_id"] for r in rows if len(r["vector"]) == n], np.int64),
                      np.array([r["vector"] for r in rows if len(r["vector"]) == n])) for n in sizes}
        sent = spark.sparkContext.broadcast(groups)

        def run(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            state = {n: (x, cover_tree(x), Best(ids, k)) for n, (ids, x) in sent.value.items()}
            for batch in batches:
                lengths = batch["vector"].str.len()
                for n in set(lengths) & state.keys():
                    own = batch[lengths == n]
                    for i in range(0, len(own), DATA_BLOCK):
                        piece = own.iloc[i:i + DATA_BLOCK]
                        x, tree, best = state[n]
                        search(x, tree, np.stack(piece["vector"]), piece["vec_id"].to_numpy(np.int64), best)
            for _, _, best in state.values():
                yield pd.DataFrame({"query_id": best.ids[best.query], "vec_id": best.found, "score": best.score})

        parts.append(data.mapInPandas(run, "query_id long, vec_id long, score long"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = whole_vectors(table(spark, folder, "embeddings"))
    return top_products(vectors, vectors.filter("vec_id % 100 = 0"), 10)
