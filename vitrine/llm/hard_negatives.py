"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Vectors are packed into R-trees by sort-tile-recursive order.  Spark sorts the rows by label and
first component into slabs; a task tiles each slab along its widest components.  Every
node of a tree has a box of smallest and largest components, which bounds the inner
product with a query component by component.  A search takes boxes from a queue, best
bound first, and leaves out those beyond the wanted scores or strictly below the worst
of the rows already found.  All numbers are whole, so results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.blocks import FEW_BLOCKS, met
from vitrine.llm.work import saved

LEAF_ROWS = 128
FAN = 8  # boxes in a box
TREE_ROWS = LEAF_ROWS * FAN**2
HELD_TREES = 8  # in a task that writes or reads trees
QUERY_ROWS = 512
ANY_SCORE = 1 << 62


def whole_vectors(df: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """``(row, key, label, vector)`` with each component times ``scale``, rounded down; missing last components count as 0.

    Rows with a null key, label, vector or component, or one that isn't finite, take no
    part.  Keys and labels are whole numbers; ``row`` is one of its own for each row, also for copies.
    """
    x = F.col("vector")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("key").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite)
    rows = saved(rows.select(F.monotonically_increasing_id().alias("row"), "key", "label", F.transform(x, lambda c: F.floor(c * scale)).alias("vector")), "vectors")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0), np.int64)


def _tiled(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows ``at`` of ``x`` in an order in which each full run of a node's size lies close together."""
    if len(at) <= LEAF_ROWS or not x.shape[1]:
        return at
    size = LEAF_ROWS
    while size * FAN < len(at):
        size *= FAN
    widest = int(np.argmax(x[at].max(0).astype(float) - x[at].min(0)))
    at = at[np.argsort(x[at, widest], kind="stable")]
    return np.concatenate([_tiled(x, at[i : i + size]) for i in range(0, len(at), size)])


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree = TaskContext.get().partitionId() << 32
    for batch in batches:
        for low in range(0, batch.num_rows, TREE_ROWS):
            rows = batch.slice(low, TREE_ROWS)
            x = _matrix(rows.column("vector"))
            order = _tiled(x, np.arange(len(x)))
            rows = rows.take(pa.array(order))
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), rows.column(c)) for c in ("row", "key", "label")]
            yield pa.RecordBatch.from_arrays([pa.array([tree]), *lists, pa.array([x[order].astype("<i8").tobytes()], pa.binary())], ["tree", "rows", "keys", "labels", "vectors"])
            tree += 1


def build_trees(rows: DataFrame) -> DataFrame:
    """R-trees of all ``rows``, as :func:`whole_vectors` gives them, each with neighbouring rows."""
    slab = [F.col("label"), F.try_element_at("vector", F.lit(1)), F.col("row")]
    ordered = rows.repartitionByRange(*slab).sortWithinPartitions(*slab)
    return saved(ordered.mapInArrow(_pack, "tree long, rows array<long>, keys array<long>, labels array<long>, vectors binary"), "vector-trees", group_rows=HELD_TREES)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``."""
    most = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if most < 2**52:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    if most >= 2**62:
        raise OverflowError("scores are beyond 64 bits")
    return a @ b.T


class Tree:
    """An R-tree; its levels go from the leaves' boxes to the one around all rows."""

    def __init__(self, rows: np.ndarray, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.rows, self.keys, self.labels, self.x = rows, keys, labels, vectors
        self.boxes, size = [], LEAF_ROWS
        while not self.boxes or len(self.boxes[-1][0]) > 1:
            start = np.arange(0, len(rows), size)
            self.boxes.append([f.reduceat(v, start) for v in (vectors, labels) for f in (np.minimum, np.maximum)])
            size *= FAN


class Queries:
    """A block of queries, and the best ``k`` rows found for each so far."""

    def __init__(self, queries: list[dict], k: int, same_label: bool):
        self.k, self.same_label = k, same_label
        self.number, self.own, self.label, self.low, self.high = (np.array([q[c] for q in queries], np.int64) for c in ("query", "row", "label", "low", "high"))
        self.x = np.array([q["vector"] for q in queries], np.int64).reshape(len(queries), -1)
        self.kth = self.low.copy()  # rows that score less aren't wanted
        self.best = np.zeros((4, 0), np.int64)  # query, score, key, and whether the last tree gave it

    def _add(self, found: np.ndarray) -> None:
        best = np.concatenate([self.best, found], axis=1)
        best = best[:, np.lexsort((best[2], -best[1], best[0]))]
        place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        last = best[:, place == self.k - 1]
        self.kth[last[0]] = last[1]
        self.best = best[:, place < self.k]

    def search(self, tree: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of queries with scores and keys: what the tree adds to the best rows."""
        above, below, queue = np.maximum(self.x, 0), np.minimum(self.x, 0), []

        def put(level: int, first: int, last: int, among: np.ndarray) -> None:
            low, high, low_label, high_label = (b[first:last] for b in tree.boxes[level])
            most = _products(above[among], high) + _products(below[among], low)
            least = _products(above[among], low) + _products(below[among], high)
            label = self.label[among, None]
            held = (low_label <= label) & (label <= high_label) if self.same_label else (low_label != label) | (high_label != label)
            may = held & (most >= self.kth[among, None]) & (least <= self.high[among, None])
            for j in np.flatnonzero(may.any(0)).tolist():
                bound = most[may[:, j], j]
                heapq.heappush(queue, (-int(bound.max()), level, first + j, among[may[:, j]], bound))

        put(len(tree.boxes) - 1, 0, 1, np.arange(len(self.x)))
        while queue:
            _, level, node, among, bound = heapq.heappop(queue)
            among = among[bound >= self.kth[among]]
            if not len(among):
                continue
            if level:
                put(level - 1, node * FAN, (node + 1) * FAN, among)
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            score = _products(self.x[among], tree.x[rows])
            fits = (score >= self.kth[among, None]) & (score <= self.high[among, None]) & (tree.rows[rows] != self.own[among, None])
            q, row = np.nonzero(fits & ((tree.labels[rows] == self.label[among, None]) == self.same_label))
            if len(q):
                self._add(np.stack([among[q], score[q, row], tree.keys[rows][row], np.ones(len(q), np.int64)]))
        new = self.best[:3, self.best[3] == 1]
        self.best[3] = 0
        return self.number[new[0]], new[1], new[2]


def _search(k: int, same_label: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, Queries] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                block = row["block"].as_py()
                if block not in blocks:
                    if len(blocks) >= FEW_BLOCKS:
                        blocks.clear()
                    blocks[block] = Queries(row["queries"].as_py(), k, same_label)
                rows, keys, labels = (row[c].values.to_numpy() for c in ("rows", "keys", "labels"))
                tree = Tree(rows, keys, labels, np.frombuffer(row["vectors"].as_buffer(), "<i8").reshape(len(rows), -1))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in blocks[block].search(tree)], ["query", "score", "key"])

    return run


def _best(trees: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``(query, rank, key, score)``: the ``k`` best rows for each of ``queries(query, row, label, low, high, vector)``, ties by key."""
    parts = max(1, -(-queries.count() // QUERY_ROWS))
    blocks = queries.groupBy(F.pmod(F.xxhash64("query"), F.lit(parts)).alias("block"))
    blocks = saved(blocks.agg(F.collect_list(F.struct("query", "row", "label", "low", "high", "vector")).alias("queries")), "queries")
    found = met(trees, "tree", blocks).mapInArrow(_search(k, same_label), "query long, score long, key long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _floor(a: Column, n: int) -> Column:
    """``a / n`` rounded down, in whole numbers."""
    return F.call_function("div", a - F.pmod(a, F.lit(n)), F.lit(n))


def mine(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100) -> DataFrame:
    """``(anchor, positive, rank, negative, positive_score, negative_score)`` for the rows that fulfil ``anchor``.

    ``rows`` are as :func:`whole_vectors` gives them.  An anchor's positives are its best
    other rows of the same label; each one's negatives are the best rows of other labels
    that score from ``least`` to ``most`` per cent of it.  Equal scores go by smaller key.
    Copies of a row count as rows of their own.
    """
    trees = build_trees(rows)
    anchors = rows.filter(anchor)
    score = F.lit(ANY_SCORE)
    found = _best(trees, anchors.select(F.col("row").alias("query"), "row", "label", (-score).alias("low"), score.alias("high"), "vector"), positives, True)
    pairs = found.select(F.col("query").alias("row"), F.col("key").alias("positive"), F.col("score").alias("positive_score"))
    pairs = saved(pairs.withColumn("query", F.monotonically_increasing_id()), "positives")
    score = F.col("positive_score")
    asked = pairs.join(anchors, "row")
    found = _best(trees, asked.select("query", "row", "label", _floor(least * score + 99, 100).alias("low"), _floor(most * score, 100).alias("high"), "vector"), negatives, False)
    named = asked.select("query", F.col("key").alias("anchor"), "positive", "positive_score")
    return found.join(named, "query").select("anchor", "positive", "rank", F.col("key").alias("negative"), "positive_score", F.col("score").alias("negative_score"))
