"""Nearest vectors by counting collisions on single projections.

A block of vectors is indexed by its projections on a number of random directions, each
a sorted array. For a query, a window around the query's own projection is opened in
every array, and a vector's collisions are the windows it lies in: the nearer, the more.
The windows of a query widen together until enough vectors collide in enough arrays; the
distances of those that collide most often are then computed. No hash table is built for any particular radius. The first
width is estimated from a few queries, so that most need no second one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.sources.tables import read_input

DIRECTIONS = 64  # at most 255
COLLISIONS = 0.7  # least share of the arrays in which a vector must collide
USUAL = 0.8  # that share at the first width, for half of the queries
VERIFIED = 0.08  # least share of a block whose distances are computed
ALSO_VERIFIED = 250  # vectors beside that share
BLOCK = 8192  # vectors indexed together
QUERY_BLOCK = 2048  # queries that one task puts to a block
AT_ONCE = 1 << 18  # pairs of a query and a vector whose collisions are counted together
TRIED = 9, 1000  # queries and vectors from which the first width is estimated


def directions(size: int, count: int = DIRECTIONS, seed: int = 0) -> np.ndarray:
    """Random directions as columns, at right angles within each ``size`` of them."""
    random = np.random.default_rng(seed)
    return np.concatenate([np.linalg.qr(random.standard_normal((size, size)))[0]
                           for _ in range(-(-count // size))], axis=1)[:, :count]


class Index:
    """The sorted projections of some vectors (one in each row)."""

    def __init__(self, vectors: np.ndarray, verified: float = VERIFIED, collisions: float = COLLISIONS):
        self.vectors = vectors
        self._axes = directions(vectors.shape[1])
        self._projected = np.ascontiguousarray((vectors @ self._axes).T)
        order = np.argsort(self._projected, axis=1)
        self._sorted = np.take_along_axis(self._projected, order, axis=1)
        # Each vector's place in every array: it lies in a window if its place does.
        self._places = np.empty(order.shape, dtype=np.min_scalar_type(len(vectors)))
        np.put_along_axis(self._places, order, np.arange(len(vectors), dtype=self._places.dtype)[None], axis=1)
        self._enough = int(verified * len(vectors)) + ALSO_VERIFIED
        self._needed = int(collisions * len(order))

    def _first_width(self, centres: np.ndarray, wanted: int) -> float:
        """The width at which the wanted number of vectors collides in the usual share of
        the arrays, for half of a few queries."""
        usual = int(USUAL * len(self._sorted)) - 1
        some = self._projected[:, ::-(-len(self.vectors) // TRIED[1])]
        place, widths = wanted * some.shape[1] // len(self.vectors), []
        for centre in centres[np.linspace(0, len(centres) - 1, min(TRIED[0], len(centres))).astype(int)]:
            each = np.partition(np.abs(some - centre[:, None]), usual, axis=0)[usual]
            widths.append(np.partition(each, place)[place])
        return max(float(np.median(widths)), 1e-12)

    def _collisions(self, centres: np.ndarray, width: float) -> np.ndarray:
        """In how many arrays each vector lies in the window around each query."""
        begin, end = (np.array([np.searchsorted(line, at, side=side) for line, at in zip(self._sorted, ends.T)])
                      .astype(self._places.dtype) for side, ends in (("left", centres - width), ("right", centres + width)))
        counts = np.zeros((len(centres), len(self.vectors)), dtype=np.uint8)
        for places, first, length in zip(self._places, begin, end - begin):
            # Places before the window wrap around to large numbers.
            counts += (places - first[:, None]) < length[:, None]
        return counts

    def candidates(self, queries: np.ndarray, least: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, its number and the places of the vectors that collide with it
        most often: at least its ``least`` and what is verified in any case, with all that collide
        as often as the last of them, or all vectors if there are no more."""
        wanted = self._enough + least
        everything = wanted >= len(self.vectors)
        for query in np.flatnonzero(everything):
            yield query, np.arange(len(self.vectors))
        open_queries = np.flatnonzero(~everything)
        if not len(open_queries):
            return
        centres, step = queries @ self._axes, 1.1
        at_once = max(AT_ONCE // len(self.vectors), 1)
        width = self._first_width(centres[open_queries], int(np.median(wanted[open_queries])))
        while len(open_queries):
            left = []
            for at in range(0, len(open_queries), at_once):
                some = open_queries[at:at + at_once]
                for query, counts in zip(some, self._collisions(centres[some], width)):
                    as_often = np.cumsum(np.bincount(counts, minlength=len(self._sorted) + 1)[::-1])[::-1]
                    threshold = np.flatnonzero(as_often >= wanted[query])[-1]
                    if threshold >= self._needed:
                        yield query, np.flatnonzero(counts >= threshold)
                    else:
                        left.append(query)
            # Few queries are left after some small steps; those far from all vectors need large ones.
            open_queries, width, step = np.array(left, dtype=int), width * step, step ** 1.5


def _matrix(table: pa.Table, size: int) -> np.ndarray:
    values = pa.concat_arrays([chunk.flatten() for chunk in table.column("vector").chunks])
    return values.to_numpy().astype(np.float64).reshape(-1, size)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by Euclidean distance, found in the
    candidates of every block.

    Both frames have ``vec_id`` and ``embedding``. Returns ``query_id, rank`` (from 1),
    ``vec_id, score``; ties go to the smaller ``vec_id``. Rows with the query's own
    ``vec_id`` are not among its neighbours. Rows without an id and vectors that are null,
    all zero, or hold a null or non-finite number take no part, and only vectors of equal
    length are compared. A repeated row counts once.

    Every vector is in one block and meets every block of queries, so the work is that of
    the queries times the vectors, spread evenly whatever the vectors are.
    """
    def usable(df: DataFrame) -> DataFrame:
        numbers = F.col("embedding").cast("array<double>")
        finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.where(F.col("vec_id").isNotNull() & finite & F.exists(numbers, lambda x: x != 0))
                .select("vec_id", numbers.alias("vector"), F.size("embedding").alias("size")))

    vectors, queries = usable(vectors), usable(queries)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in one block of its own kind, once for each block of the other."""
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    blocks = -(-vectors.count() // BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    keys = ["size", "block", "query_block"]

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(rows) and len(asked):
            size = rows.column("size")[0].as_py()
            matrix, ids = _matrix(rows, size), rows.column("vec_id").to_numpy()
            _, once = np.unique(np.column_stack([ids.view(np.float64), matrix]).view(f"V{8 * (size + 1)}"), return_index=True)
            index, ids = Index(matrix[once]), ids[once]
            own, queries = asked.column("vec_id").to_numpy(), _matrix(asked, size)
            in_order = np.sort(ids)
            repeats = np.searchsorted(in_order, own, side="right") - np.searchsorted(in_order, own)
            for query, near in index.candidates(queries, k + repeats):
                near = near[ids[near] != own[query]]
                score = np.sqrt(((index.vectors[near] - queries[query]) ** 2).sum(axis=1))
                if len(near) > k:
                    close = score <= np.partition(score, k - 1)[k - 1]
                    near, score = near[close], score[close]
                best = np.lexsort((ids[near], score))[:k]
                found["query_id"] += [int(own[query])] * len(best)
                found["vec_id"] += ids[near][best].tolist()
                found["score"] += score[best].tolist()
        return pa.table(found, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    each = (dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*keys)
            .cogroup(dealt(queries.distinct(), "query_block", query_blocks, "block", blocks).groupBy(*keys))
            .applyInArrow(search, "query_id long, vec_id long, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return each.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    vectors = read_input(spark, root, "embeddings", ["vec_id", "embedding"])
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
