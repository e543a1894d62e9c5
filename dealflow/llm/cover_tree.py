"""Exact top-k search by inner product with two cover trees.

Vectors and queries are dealt into blocks, and each pair of blocks is searched in
one task. Both sides get a tree: a node has a centre, the radius that covers all
its vectors, and children around centres picked far apart. Two nodes are compared
only if their centres and radii allow a score as good as the worst k-th score in
the query node. The best of every block are then ranked for each query.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 64
FANOUT = 16
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 2048


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)
    norm: float = 0.0


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Tree over the rows of ``points``. A node's children are centred on vectors picked one by
    one, each the farthest from those before it; every other vector joins its nearest centre."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own[np.argmin(((own - own.mean(axis=0)) ** 2).sum(axis=1))]
    away = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(centre, float(away.max()), rows, norm=float(np.sqrt((centre**2).sum())))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    near, nearest = np.full(len(rows), np.inf), np.zeros(len(rows), int)
    pick = int(away.argmax())
    for k in range(FANOUT):
        far = np.sqrt(((own - own[pick]) ** 2).sum(axis=1))
        nearest[far < near] = k
        near = np.minimum(near, far)
        pick = int(near.argmax())
        if near[pick] <= node.radius / 4:
            break
    node.children = [cover_tree(points, rows[nearest == k]) for k in np.unique(nearest)]
    return node


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, point_ids: np.ndarray, k: int):
    """Scores and ids [query, k] of the best points, best first, ties to smaller ids; a query's own
    id is left out. Places without a point have score -inf."""
    best = np.full((len(queries), k), -np.inf)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: Node, p: Node) -> float:
        # a little slack, so that rounding never rules out an equal score
        return float(q.centre @ p.centre + q.radius * p.norm + p.radius * q.norm + q.radius * p.radius) * (1 + 1e-12) + 1e-6

    def visit(q: Node, p: Node) -> None:
        if bound(q, p) < best[q.rows, -1].min():
            return
        if q.children and (not p.children or q.radius >= p.radius):
            for child in q.children:
                visit(child, p)
        elif p.children:
            for child in sorted(p.children, key=lambda c: -bound(q, c)):
                visit(q, child)
        else:
            scores = queries[q.rows] @ points[p.rows].T
            scores[query_ids[q.rows][:, None] == point_ids[p.rows][None, :]] = -np.inf
            better = (scores >= best[q.rows, -1:]).any(axis=1)
            rows = q.rows[better]
            if len(rows):
                all_scores = np.hstack([best[rows], scores[better]])
                all_ids = np.hstack([ids[rows], np.broadcast_to(point_ids[p.rows], (len(rows), len(p.rows)))])
                order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                best[rows] = np.take_along_axis(all_scores, order, 1)
                ids[rows] = np.take_along_axis(all_ids, order, 1)

    if len(queries) and len(points):
        visit(cover_tree(queries), cover_tree(points))
    return best, ids


def _one_of_each(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id once; of several vectors the one that comes first component by component."""
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    order = np.lexsort((*vectors.T[::-1], ids))
    kept = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
    return ids[kept], vectors[kept]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, *, candidate_block: int = CANDIDATE_BLOCK,
                query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best vectors by inner
    product; fewer if there aren't as many. Ties go to the smaller ``vec_id``.

    Both inputs have ``vec_id`` (long) and ``vector`` (array of whole numbers, as double), without NULLs.
    A vector with the query's own ``vec_id`` is no candidate. A query is compared with the vectors of its own
    length, as there is no inner product with others; between empty vectors it is 0. Of rows of one length
    that share a ``vec_id`` one counts, the first by its components."""
    blocks = max(1, -(-vectors.count() // candidate_block))
    query_blocks = max(1, -(-queries.count() // query_block))

    def deal(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    both = vectors.select(F.lit(False).alias("asks"), "vec_id", "vector", deal(blocks).alias("b"), every(query_blocks).alias("q")).unionByName(
        queries.select(F.lit(True).alias("asks"), "vec_id", "vector", deal(query_blocks).alias("q"), every(blocks).alias("b"))
    )

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        asks = frame["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        data, own = np.stack(frame["vector"].to_numpy()), frame["vec_id"].to_numpy()
        (query_ids, asked), (point_ids, points) = _one_of_each(own[asks], data[asks]), _one_of_each(own[~asks], data[~asks])
        best, ids = search(asked, query_ids, points, point_ids, k)
        found = np.isfinite(best)
        return pd.DataFrame(
            {"query_id": np.repeat(query_ids, found.sum(axis=1)), "vec_id": ids[found], "score": best[found].astype(np.int64)}
        )

    found = both.groupBy("b", "q", F.size("vector")).applyInPandas(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down. Vectors that are NULL, or
    hold a component that is NULL or not finite, are left out."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return embeddings.where(F.col("embedding").isNotNull() & ~bad).select("vec_id", whole.alias("vector"))
