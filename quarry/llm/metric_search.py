"""Exact search for the highest inner products through an M-tree.

Inner products are no metric, so every vector gets one more component that
brings it to the length of the longest. The angle between such vectors is a
metric, and the smallest angle to a query means the highest inner product.

The tree has three levels of paged nodes: regions around routing vectors,
subtrees of bounded size within each region, and pages of ``PAGE`` vectors. A
region that holds much of the data, such as one vector repeated without end, has
many subtrees. Every node keeps its covering radius and its members' distances
to it. A search opens the most promising page first and stops when no other can
hold a better vector; the stored distances tell this by the triangle
inequality, without computing the distance to each page or vector.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.sources.tables import read_table

PAGE = 128  # vectors in a page
SUBTREE_NUMBERS = 1 << 20  # vector components in a subtree
QUERY_NUMBERS = 1 << 22  # vector components of the queries that are sent to all tasks at once
QUERIES_AT_ONCE = 2048  # queries that a task follows through a subtree together
REGIONS = 64
SAMPLE_NUMBERS = 1 << 18  # vector components of the rows that routing vectors are picked from
SLACK = 1e-6  # radians; covers rounding of angles


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; NULL if the vector or a component
    is NULL or not finite."""
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, numbers)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.to_list(), dtype=float).reshape(len(vectors), -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors: the vectors brought to length ``longest`` by one more component."""
    missing = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, missing]) / longest


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


class Subtree(NamedTuple):
    """A node over pages; every page's vectors stand together."""

    ids: np.ndarray
    rows: np.ndarray
    vectors: np.ndarray
    to_pivot: np.ndarray  # angle of each vector to its page's routing vector
    starts: np.ndarray  # first vector of each page, and the end of the last
    pivots: np.ndarray
    radii: np.ndarray  # covering radius of each page
    to_root: np.ndarray  # angle of each page's routing vector to the subtree's
    root: np.ndarray
    radius: float  # covering radius of the subtree


def build_subtree(ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray, longest: float) -> Subtree:
    """Bulk-load: members are dealt to the nearest of evenly picked routing
    vectors, and those of one routing vector are paged by their distance to it."""
    lifted = _lifted(vectors, longest)
    root = lifted[[np.argmax(lifted @ lifted.mean(axis=0))]]
    picked = lifted[::PAGE]
    angles = _angles(lifted, picked)
    nearest = angles.argmin(axis=1)
    to_pivot = angles[np.arange(len(ids)), nearest]
    order = np.lexsort((to_pivot, nearest))
    nearest, to_pivot = nearest[order], to_pivot[order]
    first = np.searchsorted(nearest, nearest)  # where each routing vector's members begin
    starts = np.flatnonzero((np.arange(len(ids)) - first) % PAGE == 0)
    pivots = picked[nearest[starts]]
    return Subtree(ids[order], rows[order], vectors[order], to_pivot, np.append(starts, len(ids)), pivots,
                   np.maximum.reduceat(to_pivot, starts), _angles(pivots, root)[:, 0], root, _angles(lifted, root).max())


class Best:
    """The best ``k`` vectors found so far for each query."""

    def __init__(self, queries: int, k: int, floor: np.ndarray):
        self.scores = np.full((queries, k), -np.inf)
        self.ids, self.rows = np.zeros((queries, k), np.int64), np.full((queries, k), -1)
        self.least = floor.copy()  # vectors below this score are of no use

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Offer vectors to the queries ``at``; of equal scores, smaller ids win."""
        some = (scores >= self.least[at, None]) & (scores > -np.inf)
        useful, at = some.any(axis=0), at[some.any(axis=1)]
        scores = scores[some.any(axis=1)][:, useful]
        if not len(at):
            return
        k = self.scores.shape[1]
        every = [np.hstack([self.scores[at], scores]), np.hstack([self.ids[at], np.broadcast_to(ids[useful], scores.shape)]),
                 np.hstack([self.rows[at], np.broadcast_to(rows[useful], scores.shape)])]
        first = np.lexsort((every[2], every[1], -every[0]), axis=1)[:, :k]
        self.scores[at], self.ids[at], self.rows[at] = (np.take_along_axis(part, first, axis=1) for part in every)
        self.least[at] = np.maximum(self.least[at], self.scores[at, -1])


def search_subtree(tree: Subtree, vectors: np.ndarray, rows: np.ndarray, longest: float, best: Best) -> None:
    """Take every query through the subtree, its most promising page first.
    ``rows`` are the queries' own rows, which they don't find."""
    lengths = np.sqrt((vectors**2).sum(axis=1))
    directions = np.column_stack([vectors / np.maximum(lengths, 1)[:, None], np.zeros(len(vectors))])
    directions[lengths > 0] /= np.sqrt((directions[lengths > 0] ** 2).sum(axis=1))[:, None]
    reach = lengths * longest

    def may_hold(at: np.ndarray, angle: np.ndarray) -> np.ndarray:
        """Whether vectors at least ``angle`` away can still be among the best."""
        shape = (-1,) + (1,) * (angle.ndim - 1)
        highest = reach[at].reshape(shape) * (np.cos(np.clip(angle - SLACK, 0, np.pi)) + 1e-12)
        return highest >= best.least[at].reshape(shape)

    to_root = _angles(directions, tree.root)[:, 0]
    active = np.flatnonzero(may_hold(np.arange(len(vectors)), to_root - tree.radius))
    away = np.abs(to_root[:, None] - tree.to_root) - tree.radii
    order = np.argsort(away, axis=1)
    for turn in range(len(tree.radii)):
        active = active[may_hold(active, away[active, order[active, turn]])]
        if not len(active):
            return
        pages = order[active, turn]
        by_page = np.argsort(pages, kind="stable")
        for at in np.split(active[by_page], np.flatnonzero(np.diff(pages[by_page])) + 1):
            page = order[at[0], turn]
            to_page = _angles(directions[at], tree.pivots[[page]])[:, 0]
            near = may_hold(at, to_page - tree.radii[page])
            at, to_page = at[near], to_page[near]
            members = np.arange(tree.starts[page], tree.starts[page + 1])
            members = members[may_hold(at, np.abs(to_page[:, None] - tree.to_pivot[members])).any(axis=0)]
            scores = vectors[at] @ tree.vectors[members].T
            scores[rows[at][:, None] == tree.rows[members]] = -np.inf
            best.add(at, scores, tree.ids[members], tree.rows[members])


def build_index(vectors: DataFrame, sample: np.ndarray, longest: float, dims: int) -> DataFrame:
    """One row per subtree over ``vectors`` (row, vec_id, v)."""
    routing = _lifted(np.unique(sample, axis=0), longest)
    routing = routing[:: max(1, len(routing) // REGIONS)][:REGIONS]

    @F.pandas_udf("int")
    def nearest(v: pd.Series) -> pd.Series:
        return pd.Series(_angles(_lifted(_matrix(v), longest), routing).argmin(axis=1))

    placed = stored(vectors.withColumn("region", nearest("v")), "placed-vectors")
    most = max(PAGE, SUBTREE_NUMBERS // max(dims, 1))
    parts = placed.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / most).alias("parts"))  # at most REGIONS rows
    placed = placed.join(F.broadcast(parts), "region").withColumn("part", F.pmod(F.xxhash64("row"), "parts"))

    def build(members: pd.DataFrame) -> pd.DataFrame:
        tree = build_subtree(members["vec_id"].to_numpy(), members["row"].to_numpy(), _matrix(members["v"]), longest)
        nodes = io.BytesIO()
        np.savez(nodes, **tree._asdict())
        return pd.DataFrame({"nodes": [nodes.getvalue()]})

    return stored(placed.groupBy("region", "part").applyInPandas(build, "nodes binary"), "metric-tree")


def _found(trees: DataFrame, queries: pd.DataFrame, sample: tuple[np.ndarray, np.ndarray], longest: float, k: int) -> DataFrame:
    """The best vectors of each task's subtrees for a block of queries."""
    vectors, rows = _matrix(queries["v"]), queries["row"].to_numpy()
    floor = np.full(len(rows), -np.inf)
    if len(sample[1]) > k:
        # Any k other vectors show what is surely reached.
        for start in range(0, len(rows), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            scores = vectors[part] @ sample[0].T
            scores[rows[part][:, None] == sample[1]] = -np.inf
            floor[part] = np.partition(scores, -k, axis=1)[:, -k]
    shared = trees.sparkSession.sparkContext.broadcast((vectors, rows, queries["vec_id"].to_numpy(), floor))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, rows, ids, floor = shared.value
        parts = [slice(start, start + QUERIES_AT_ONCE) for start in range(0, len(rows), QUERIES_AT_ONCE)]
        bests = [Best(len(rows[part]), k, floor[part]) for part in parts]
        for batch in batches:
            for nodes in batch["nodes"]:
                tree = Subtree(**np.load(io.BytesIO(nodes)))
                for part, best in zip(parts, bests):
                    search_subtree(tree, vectors[part], rows[part], longest, best)
        for part, best in zip(parts, bests):
            found = np.nonzero(best.scores > -np.inf)
            yield pd.DataFrame({"query_row": rows[part][found[0]], "query_id": ids[part][found[0]], "vec_id": best.ids[found],
                                "row": best.rows[found], "score": best.scores[found].astype(np.int64)})

    found = stored(trees.mapInPandas(search, "query_row long, query_id long, vec_id long, row long, score long"), "found-vectors")
    shared.unpersist()
    return found


def highest_products(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", embedding: str = "embedding",
                     scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row that ``is_query`` picks,
    the ``k`` other rows with the highest inner product of the quantised
    vectors (all, if fewer), ties by vec_id.

    Rows with a NULL id, and vectors that are NULL or hold a NULL or non-finite
    component, take no part. A shorter vector counts as filled up with zeros.
    Repeated rows are rows of their own: each is a query and can be found.
    Vectors so long that products pass 2^53 make the job fail."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), quantised(F.col(embedding), scale).alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("asked"))
    rows = stored(rows.filter("vec_id IS NOT NULL AND v IS NOT NULL").withColumn("row", F.monotonically_increasing_id()), "vectors")
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    dims, longest = rows.agg(F.max(F.size("v")), F.max(square)).first()
    if dims is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if longest >= 2**53:
        raise ValueError("the vectors are too long for exact products")
    longest = max(longest**0.5, 1.0)
    dims = max(dims, 1)
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("v"))))
    picked = rows.orderBy(F.xxhash64("row")).limit(max(k + 1, SAMPLE_NUMBERS // dims)).select("row", "v").toPandas()
    sample = _matrix(picked["v"]), picked["row"].to_numpy()
    trees = build_index(rows.drop("asked"), sample[0], longest, dims)

    asked = rows.filter("asked")
    n_blocks = -(-asked.count() * dims // QUERY_NUMBERS)
    blocks = stored(asked.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(max(n_blocks, 1)))), "queries")
    found = [_found(trees, blocks.filter(F.col("block") == block).toPandas(), sample, longest, k) for block in range(n_blocks)]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding whose id is divisible by 50, the five others with
    the highest inner product."""
    return highest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)
