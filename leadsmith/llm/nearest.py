"""Exact search for the vectors with the highest inner products.

Median splits, fitted to a bounded sample, divide space into cells; every
vector goes to a shard of its cell.  Each shard has a KD-tree, built once
and stored as the vectors' leaf numbers: halves at the median of the widest
dimension, down to small leaves with tight bounding boxes.  No vector in a
box can score higher with a query than the box's corner that suits the
query best.  So a query first searches a shard of the cell with the highest
such bound, then goes, with the k-th score found there, to only those cells
whose bound reaches it.  In a shard it visits the leaves from the highest
bound down and stops where the bound falls below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadsmith.llm.staging import staged

SHARD_ROWS = 16_384
QUERY_ROWS = 2_048
LEAF_ROWS = 512
#: At most 2 ** MOST_SPLITS cells, so that every task can hold their boxes; large cells have more shards.
MOST_SPLITS = 12
#: Sampled vectors for each cell to fit the splits to.  Splits change the speed, never the result.
SAMPLE_ROWS = 16
_NONE = np.iinfo(np.int64).min
_NOWHERE = -(2**62)


def scaled(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component, as whole doubles; null if one is null or not finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Rows of a list column; shorter ones are filled up with zeros."""
    size = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (size == width).all():
        return values.reshape(len(size), width)
    out = np.zeros((len(size), width))
    out[np.repeat(np.arange(len(size)), size), np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size)] = values
    return out


def halves(points: np.ndarray, rows: np.ndarray) -> tuple[int, np.ndarray]:
    """The widest dimension of some points, and their rows with the lower half in it first."""
    own = points[rows]
    widest = int(np.argmax(own.max(0) - own.min(0)))
    return widest, rows[np.argpartition(own[:, widest], len(rows) // 2)]


def leaf_numbers(points: np.ndarray, most: int) -> np.ndarray:
    """Each point's leaf in a KD-tree whose leaves hold at most ``most`` points."""
    leaf, made, todo = np.zeros(len(points), np.int32), 0, [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= most:
            leaf[rows] = made
            made += 1
            continue
        _, order = halves(points, rows)
        todo += [order[:len(rows) // 2], order[len(rows) // 2:]]
    return leaf


def median_splits(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and value of each split of a full binary tree; node i has the children 2i and 2i + 1."""
    dims, cuts = np.zeros(2**depth, np.int64), np.zeros(2**depth)
    rows = {1: np.arange(len(sample))}
    for node in range(1, 2**depth):
        own = rows.pop(node)
        if len(own) > 1:
            dims[node], own = halves(sample, own)
            cuts[node] = sample[own[len(own) // 2], dims[node]]
        rows[2 * node], rows[2 * node + 1] = own[:len(own) // 2], own[len(own) // 2:]
    return dims, cuts


def cell_numbers(points: np.ndarray, dims: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The cell, from 0, that each point's way down the splits leads to."""
    node = np.ones(len(points), np.int64)
    while len(node) and node[0] < len(dims):
        node = 2 * node + (points[np.arange(len(points)), dims[node]] >= cuts[node])
    return (node - len(dims)).astype(np.int32)


def best_scores(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each query and box, a score that no point in the box can exceed."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


class Shard:
    """The vectors of one shard, by leaf."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.points, self.ids, leaf = points[order], ids[order], leaf[order]
        by_leaf = np.argsort(leaf, kind="stable")
        self.leaves = np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1)
        self.low = np.array([self.points[rows].min(0) for rows in self.leaves])
        self.high = np.array([self.points[rows].max(0) for rows in self.leaves])

    def search(self, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and score of each query's ``k`` best points that score ``least`` or more.

        Points with the query's own id don't count; ties go to smaller ids.
        """
        n = len(self.ids)
        bounds = best_scores(queries, self.low, self.high)
        visits = np.argsort(-bounds, axis=1)
        # A score and a point's place by id make one number, so that comparing numbers settles ties.
        best = np.full((len(queries), k), _NONE)
        kth = least.astype(np.float64)
        for step in range(len(self.leaves)):
            leaf = visits[:, step]
            going = np.flatnonzero(np.take_along_axis(bounds, leaf[:, None], 1)[:, 0] >= kth)
            if not len(going):
                break
            going = going[np.argsort(leaf[going], kind="stable")]
            for own in np.split(going, np.flatnonzero(np.diff(leaf[going])) + 1):
                rows = self.leaves[leaf[own[0]]]
                found = (queries[own] @ self.points[rows].T).astype(np.int64) * n + (n - 1 - rows)
                found[query_ids[own][:, None] == self.ids[rows]] = _NONE
                found = np.concatenate([best[own], found], axis=1)
                best[own] = np.partition(found, found.shape[1] - k, axis=1)[:, -k:]
            worst = best.min(axis=1)
            kth = np.maximum(kth, np.where(worst == _NONE, -np.inf, worst // n))
        query, place = np.nonzero((best != _NONE) & (best // n >= least[:, None]))
        keys = best[query, place]
        return query, self.ids[n - 1 - keys % n], keys // n


def with_cell(vectors: DataFrame, rows: int, depth: int, width: int) -> DataFrame:
    """Add ``cell``: where median splits put the vector."""
    if not depth:
        return vectors.withColumn("cell", F.lit(0))
    wanted = SAMPLE_ROWS * 2**depth
    # Rows that share an id are sampled together; the limit keeps even those bounded.
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(rows)) < wanted).limit(2 * wanted).select("vector").toArrow()
    dims, cuts = median_splits(matrix(sample["vector"].combine_chunks(), width), depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(cell_numbers(matrix(batch["vector"], width), dims, cuts)))

    return vectors.mapInArrow(place, "vec_id long, vector array<double>, asks boolean, cell int")


def with_leaf(points: DataFrame, width: int) -> DataFrame:
    """``shard, leaf, vec_id, vector``: a KD-tree for each shard."""
    most = LEAF_ROWS

    def build(table: pa.Table) -> pa.Table:
        leaf = leaf_numbers(matrix(table["vector"].combine_chunks(), width), most)
        return table.select(["shard", "vec_id", "vector"]).append_column("leaf", pa.array(leaf))

    return points.select("shard", "vec_id", "vector").groupBy("shard").applyInArrow(
        build, "shard int, vec_id long, vector array<double>, leaf int")


def with_cells_to_visit(queries: DataFrame, cells: list, width: int, only_best: bool) -> DataFrame:
    """One row for each query and cell that may hold a point scoring ``least`` or more, or for its best cell."""
    numbers = np.array([c["cell"] for c in cells], np.int32)
    low, high = np.array([c["low"] for c in cells]), np.array([c["high"] for c in cells])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, QUERY_ROWS):
                batch = whole.slice(start, QUERY_ROWS)
                bounds = best_scores(matrix(batch["vector"], width), low, high)
                if only_best:
                    chosen = [[c] for c in numbers[np.argmax(bounds, axis=1)]]
                else:
                    chosen = [numbers[row] for row in bounds >= batch["least"].to_numpy()[:, None]]
                yield batch.append_column("cells", pa.array(chosen, pa.list_(pa.int32())))

    visits = queries.mapInArrow(choose, "vec_id long, vector array<double>, least long, cells array<int>")
    return visits.select("vec_id", "vector", "least", F.explode("cells").alias("cell"))


def search_shards(asked: DataFrame, points: DataFrame, width: int, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the best points of each shard for the queries sent there.

    A shard's points come first in its task, then its queries pass by, a batch
    at a time; so their number is not bound by memory.
    """
    rows = points.select("shard", F.lit(False).alias("asks"), "vec_id", "vector", "leaf", F.lit(0).cast("long").alias("least")).unionByName(
        asked.select("shard", F.lit(True).alias("asks"), "vec_id", "vector", F.lit(0).alias("leaf"), "least"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, shard = None, [], None
        for batch in batches:
            key = batch["shard"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(key)) + 1), len(key)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                number, asks = divmod(int(key[start]), 2)
                if number != current:
                    current, held, shard = number, [], None
                for at in range(start, end, QUERY_ROWS):
                    part = batch.slice(at, min(QUERY_ROWS, end - at))
                    vectors, ids = matrix(part["vector"], width), part["vec_id"].to_numpy()
                    if not asks:
                        held.append((vectors, ids, part["leaf"].to_numpy()))
                        continue
                    if shard is None:
                        shard, held = Shard(*map(np.concatenate, zip(*held))), []
                    query, found, score = shard.search(vectors, ids, part["least"].to_numpy(), k)
                    yield pa.record_batch([ids[query], found, score], ["query_id", "vec_id", "score"])

    return rows.repartition("shard").sortWithinPartitions("shard", "asks").mapInArrow(search, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products with other rows.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers as doubles; rows
    with a null vector take no part, and shorter vectors count as filled up
    with zeros.  An id with several rows asks once, with its least vector, and
    is found once for each.  Shards have a bounded size, also where many
    vectors are equal.
    """
    vectors = vectors.where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), "vector", F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 0
    depth = min(MOST_SPLITS, max(0, -(-rows // SHARD_ROWS) - 1).bit_length())
    placed = with_cell(vectors, rows, depth, width)

    def corner(pick) -> Column:
        return F.array(*[F.coalesce(pick(F.coalesce(F.get("vector", F.lit(i)), F.lit(0.0))), F.lit(0.0)) for i in range(width)]).cast("array<double>")

    # One row for each cell, so at most 2 ** MOST_SPLITS.
    cells = placed.groupBy("cell").agg(F.count("*").alias("rows"), corner(F.min).alias("low"), corner(F.max).alias("high")).collect()
    shards, first = [], 0
    for cell in cells:
        shards.append((cell["cell"], first, -(-cell["rows"] // SHARD_ROWS)))
        first += shards[-1][2]
    of_cell = F.broadcast(vectors.sparkSession.createDataFrame(shards, "cell int, first int, parts int"))

    def some_shard(df: DataFrame) -> DataFrame:
        return df.join(of_cell, "cell").withColumn("shard", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).cast("int"))

    points = staged(with_leaf(some_shard(placed), width), "nearest")
    queries = vectors.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    nowhere = F.lit(_NOWHERE).cast("long")
    start = with_cells_to_visit(queries.withColumn("least", nowhere), cells, width, only_best=True)
    least = search_shards(some_shard(start), points, width, k).groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score")).otherwise(nowhere).alias("least"))
    known = staged(queries.join(least.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").withColumn(
        "least", F.coalesce("least", nowhere)), "nearest", narrow=True)
    visits = with_cells_to_visit(known, cells, width, only_best=False).join(of_cell, "cell").withColumn(
        "shard", F.explode(F.sequence("first", F.col("first") + F.col("parts") - 1)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return search_shards(visits, points, width, k).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
