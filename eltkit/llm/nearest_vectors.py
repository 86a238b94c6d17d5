"""Nearest vectors by cosine, found in a few random projections and confirmed on the vectors themselves.

Vectors are scaled to length one and projected on ``AXES`` Gaussian directions. The square of a projected
distance, over that of the true one, follows the chi-square distribution with ``AXES`` degrees of freedom. So a
search visits rows by projected distance, measures the true one, and stops once the test says that a nearer
row would, at the set certainty, have come before.

A kd-tree over a sample cuts the projected space into cells. Each cell is one group of rows with a kd-tree of its
own, and a query goes to the cells that the same test can't rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eltkit.session import cut_lineage, read_table

AXES = 8
# Share of the true neighbours that the stopping test must let through.
CERTAINTY = 0.98
# Rows from which the cells and the first bound of each query are taken, and rows that a cell should hold.
SAMPLE_ROWS = 10_000
CELL_ROWS = 20_000
LEAF_ROWS = 256


def chi_square_limit(certainty: float, freedom: int = AXES) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below with ``certainty``."""
    def above(x: float) -> float:
        return math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) > 1 - certainty else (low, middle)
    return high


def units(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length one, in double precision; those shorter than ``width`` are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    # An exact scaling first keeps squares from overflowing or vanishing.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(1, initial=0))[1][:, None])
    return rows / np.sqrt((rows * rows).sum(1))[:, None]


def projected(rows: np.ndarray) -> np.ndarray:
    return rows @ np.random.default_rng(7).standard_normal((rows.shape[1], AXES))


@dataclass
class Tree:
    """A kd-tree: its ``leaves`` hold row numbers; ``low`` and ``high`` bound the region of each leaf."""

    splits: list[tuple[int, float, int, int]]
    leaves: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf in whose region each point lies."""
        found, left = np.zeros(len(points), np.int64), [(len(self.splits) - 1, np.arange(len(points)))]
        while left:
            node, rows = left.pop()
            if node < 0:
                found[rows] = ~node
            elif len(rows):
                axis, value, below, above = self.splits[node]
                is_below = points[rows, axis] < value
                left += [(below, rows[is_below]), (above, rows[~is_below])]
        return found

    def distances(self, point: np.ndarray) -> np.ndarray:
        """The square of the least distance from a point to each leaf's region."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return (gap * gap).sum(1)


def grow(points: np.ndarray, leaf_rows: int) -> Tree:
    """Cut points at the median of their widest axis until each leaf holds at most ``leaf_rows`` or equal points."""
    tree = Tree([], [], np.empty(0), np.empty(0))
    lows, highs = [], []

    def cut(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> int:
        if len(rows) > leaf_rows:
            held = points[rows]
            axis = int(np.argmax(np.ptp(held, axis=0)))
            value = np.median(held[:, axis])
            is_below = held[:, axis] < value
            if not is_below.any():
                value = np.nextafter(value, np.inf)
                is_below = held[:, axis] < value
            if not is_below.all():
                top, bottom = high.copy(), low.copy()
                top[axis] = bottom[axis] = value
                below, above = cut(rows[is_below], low, top), cut(rows[~is_below], bottom, high)
                tree.splits.append((axis, value, below, above))
                return len(tree.splits) - 1
        tree.leaves.append(rows)
        lows.append(low)
        highs.append(high)
        return ~(len(tree.leaves) - 1)

    cut(np.arange(len(points)), np.full(AXES, -np.inf), np.full(AXES, np.inf))
    tree.low, tree.high = np.array(lows), np.array(highs)
    return tree


def nearest(ids: np.ndarray, rows: np.ndarray, points: np.ndarray, tree: Tree, query: np.ndarray, at: np.ndarray,
            bound: float, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of the ``k`` rows nearest to ``query`` (at ``at`` in the projected space), ties to the
    smaller id. ``bound`` is a cosine that ``k`` rows are known to reach."""
    best_ids, best = np.empty(0, np.int64), np.empty(0)
    # Rounding may part the projections of equal vectors, hence the small allowance.
    reach = lambda: limit * max(2 - 2 * bound, 0) + 1e-9
    gaps = tree.distances(at)
    order, start, count = np.argsort(gaps), 0, 1
    while start < len(order) and gaps[order[start]] <= reach():
        near = np.concatenate([tree.leaves[i] for i in order[start:start + count]])
        apart = points[near] - at
        near = near[(apart * apart).sum(1) <= reach()]
        cosines = (rows[near] * query).sum(1)
        good = cosines >= bound - 1e-12
        best_ids, best = np.concatenate([best_ids, ids[near[good]]]), np.concatenate([best, cosines[good]])
        first = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[first], best[first]
        if len(best) == k:
            bound = max(bound, best[-1])
        start, count = start + count, count * 2
    return best_ids, best


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be compared: no null id, and a vector of finite numbers that
    aren't all zero. Repeated ids keep their smallest vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    repeated = good.groupBy("vec_id").count().where("count > 1").select("vec_id")
    if repeated.isEmpty():
        return good
    return good.join(repeated, "vec_id", "left_anti").unionByName(
        good.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def nearest_vectors(vectors: DataFrame, is_query, k: int = 5, certainty: float = CERTAINTY) -> DataFrame:
    """The ``k`` rows nearest by cosine to every row of ``vectors`` (``vec_id``, ``embedding``) for which
    ``is_query`` holds: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine.

    A row is never its own neighbour, ties go to the smaller id, and with fewer than ``k`` others all are
    returned. Vectors that are null, zero or hold a null or a number that isn't finite take no part; shorter
    ones count as filled up with zeros. An empty table has no neighbours.
    """
    rows = usable(vectors)
    count, width = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sampled = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(-(-count // SAMPLE_ROWS))) == 0).select("vec_id", "embedding").toArrow()
    sample = units(sampled["embedding"].combine_chunks(), width) if len(sampled) else np.eye(1, width)
    cells = grow(projected(sample), max(16, CELL_ROWS * len(sample) // count))
    # Rows that a cell holds beyond its due, such as one direction in many lengths, are dealt to several parts.
    parts = np.array([-(-len(x) * count // (len(sample) * CELL_ROWS * 2)) for x in cells.leaves]).clip(1)
    limit, found = chi_square_limit(certainty), k + 1
    kind = dict(rows.dtypes)["embedding"]
    placed = f"cell int, part int, bound double, vec_id long, embedding {kind}"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = cells.leaf_of(projected(units(batch["embedding"], width)))
            part = batch["vec_id"].to_numpy() % parts[cell]
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell, pa.int32()), pa.array(part, pa.int32()), pa.nulls(len(batch), pa.float64()), batch["vec_id"],
                 batch["embedding"]], ["cell", "part", "bound", "vec_id", "embedding"])

    sample_ids = sampled["vec_id"].to_numpy()

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = units(batch["embedding"], width)
            near = [np.argpartition(-(sample @ x), min(found, len(sample)) - 1)[:found] if len(sampled) else [] for x in queries]
            cosines = [(sample[i] * x).sum(1) for i, x in zip(near, queries)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["embedding"], pa.array([sample_ids[i] for i in near], pa.list_(pa.int64())),
                 pa.array(cosines, pa.list_(pa.float64()))], ["asked", "embedding", "near", "cosines"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, bounds = projected(units(batch["embedding"], width)), batch["bound"].to_numpy()
            for start in range(0, len(batch), 256):
                at, bound = points[start:start + 256], bounds[start:start + 256]
                goes = np.stack([cells.distances(x) for x in at]) <= limit * (2 - 2 * bound[:, None]).clip(0) + 1e-9
                query, cell = np.nonzero(goes)
                query, cell = np.repeat(query, parts[cell]), np.repeat(cell, parts[cell])
                first = np.flatnonzero(np.r_[True, (query[1:] != query[:-1]) | (cell[1:] != cell[:-1])])
                part = np.arange(len(query)) - np.repeat(first, np.diff(np.r_[first, len(query)]))
                taken = pa.array(query + start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell, pa.int32()), pa.array(part, pa.int32()), pa.array(bound[query]), batch["vec_id"].take(taken),
                     batch["embedding"].take(taken)], ["cell", "part", "bound", "vec_id", "embedding"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cell, ready = [], None, None
        for batch in batches:
            keys = np.stack([batch["cell"].to_numpy(), batch["part"].to_numpy(), batch["bound"].is_valid().to_numpy(zero_copy_only=False)])
            edges = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1, len(batch)]
            for start, end in zip(edges[:-1], edges[1:]):
                some, key = batch.slice(start, end - start), tuple(keys[:2, start])
                if key != cell:
                    held, cell, ready = [], key, None
                vectors_ = units(some["embedding"], width)
                if not keys[2, start]:
                    held.append((some["vec_id"].to_numpy(), vectors_))
                    continue
                if not held:
                    continue
                if ready is None:
                    ids, all_rows = np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held])
                    points = projected(all_rows)
                    tree = grow(points, LEAF_ROWS)
                    tree.low = np.stack([points[x].min(0) for x in tree.leaves])
                    tree.high = np.stack([points[x].max(0) for x in tree.leaves])
                    ready = ids, all_rows, points, tree
                results = [nearest(*ready, *x, found, limit) for x in zip(vectors_, projected(vectors_), some["bound"].to_numpy())]
                sizes = [len(x[0]) for x in results]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(some["vec_id"].to_numpy(), sizes)), pa.array(np.concatenate([x[0] for x in results])),
                     pa.array(np.concatenate([x[1] for x in results]))], ["asked", "vec_id", "score"])

    first = lambda by, *order: F.row_number().over(Window.partitionBy(by).orderBy(*order))
    # Of equal vectors only those with the smallest ids can be neighbours, and one search serves all their queries.
    distinct = rows.withColumn("copy", first("embedding", "vec_id")).where(F.col("copy") <= found).drop("copy")
    queries = rows.where(is_query).withColumn("vector", F.sha2(F.to_json("embedding"), 256))
    asked = queries.groupBy("vector").agg(F.min_by("embedding", "vec_id").alias("embedding"), F.min("vec_id").alias("vec_id"))
    # The sample gives every query its first neighbours, and with them a bound. It may hold the query itself, so one
    # neighbour more is sought everywhere.
    seeded = cut_lineage(asked.select("vec_id", "embedding").mapInArrow(seed, f"asked long, embedding {kind}, near array<long>, cosines array<double>"))
    sent = seeded.select(F.col("asked").alias("vec_id"), "embedding", F.when(F.size("near") == found, F.array_min("cosines")).otherwise(-1.0).alias("bound"))
    hits = (
        distinct.mapInArrow(place, placed).unionByName(sent.mapInArrow(send, placed))
        .repartition("cell", "part").sortWithinPartitions("cell", "part", F.col("bound").isNotNull())
        .mapInArrow(search, "asked long, vec_id long, score double")
        .unionByName(seeded.select("asked", F.inline(F.arrays_zip(F.col("near").alias("vec_id"), F.col("cosines").alias("score")))))
        .groupBy("asked", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("place", first("asked", F.desc("score"), "vec_id")).where(F.col("place") <= found)
    )
    every = queries.select(F.col("vec_id").alias("query_id"), "vector").join(asked.select("vector", F.col("vec_id").alias("asked")), "vector")
    return (
        every.join(hits, "asked").where("vec_id != query_id")
        .withColumn("rank", first("query_id", "place")).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
