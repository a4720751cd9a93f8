"""A multiway hyperplane tree over vectors, searched for windows of inner products.

Every node has a few pivots, and each row belongs to the child of its nearest one.
For each pivot and each sibling subtree the node keeps the least and greatest distance
between them.  With a query's distance to the pivots, these ranges bound its distance
to a whole subtree, and the lengths of the subtree's vectors turn that into bounds of
the inner product.  A subtree whose bounds miss every window of a query is left out;
leaves are compared exactly.

The pivots are fitted on a bounded sample.  All rows are sent down the tree, and the
ranges cover all of them, so no result is ever missed.  Leaves with many rows are split
into blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import staged
from reelrank.llm.vectors import far_apart, matrix, vector_sample
from reelrank.operators.ranking import top_k

FANOUT = 16
SAMPLE_ROWS = 8192
LEAF_ROWS = 4096
#: Queries that meet a block of a leaf at once, and of these the ones compared together.
QUERY_BLOCK, TOGETHER = 2048, 128
#: Allowance for rounding in distances, as a share of them.
SLACK = 1e-9


@dataclass
class Node:
    pivots: np.ndarray
    children: list[Node | int] = field(default_factory=list)  # an int is the number of a leaf
    least: np.ndarray | None = None  # [pivot, child]: distance to the nearest row of the child
    most: np.ndarray | None = None


class HyperplaneTree:
    def __init__(self, sample: np.ndarray, rows: int):
        """Split ``sample`` until a leaf is expected to hold at most LEAF_ROWS of the table's ``rows``."""
        self.leaves, self.nodes = 0, []
        self.root = self._split(sample, rows / max(len(sample), 1))
        #: for each leaf, the squared lengths of its shortest and longest vector, and its number of rows
        self.shortest, self.longest, self.sizes = (np.zeros(self.leaves) for _ in range(3))

    def _split(self, sample: np.ndarray, each: float) -> Node | int:
        if len(sample) * each <= LEAF_ROWS or len(sample) < 2 * FANOUT:
            self.leaves += 1
            return self.leaves - 1
        node = Node(far_apart(sample, FANOUT))
        self.nodes.append(node)
        nearest = distances(sample, node.pivots).argmin(axis=1)
        if np.bincount(nearest).max() == len(sample):  # nothing to tell them apart
            self.nodes.remove(node)
            self.leaves += 1
            return self.leaves - 1
        node.children = [self._split(sample[nearest == i], each) for i in range(len(node.pivots))]
        node.least, node.most = (np.full((len(node.pivots),) * 2, v) for v in (np.inf, -np.inf))
        return node

    def descend(self, x: np.ndarray, seen=None) -> np.ndarray:
        """The leaf of each row.  ``seen(node, child, distances)`` is told what passes each child."""
        leaf = np.zeros(len(x), dtype=np.int32)
        todo = [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                leaf[rows] = node
            elif len(rows):
                apart = distances(x[rows], node.pivots)
                nearest = apart.argmin(axis=1)
                for i, child in enumerate(node.children):
                    inside = nearest == i
                    if seen and inside.any():
                        seen(node, i, apart[inside])
                    todo.append((child, rows[inside]))
        return leaf

    def bounds(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``x`` and each leaf, the least and greatest inner product possible."""
        near, far = np.zeros((len(x), self.leaves)), np.full((len(x), self.leaves), np.inf)
        todo = [(self.root, np.zeros(len(x)), np.full(len(x), np.inf))]
        while todo:
            node, low, high = todo.pop()
            if isinstance(node, int):
                near[:, node], far[:, node] = low, high
                continue
            apart = distances(x, node.pivots)
            for i, child in enumerate(node.children):
                least, most = node.least[:, i], node.most[:, i]
                todo.append((child, np.maximum(low, np.maximum(apart - most, least - apart).max(axis=1)),
                             np.minimum(high, (apart + most).min(axis=1))))
        own = (x**2).sum(axis=1)[:, None]
        room = SLACK * (own + self.longest + 1)
        return ((own + self.shortest - far**2) / 2 - room, (own + self.longest - near**2) / 2 + room)


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * x @ pivots.T, 0))


@dataclass
class TreeIndex:
    """``rows`` has (id, label, vec, leaf, part): all rows by leaf, large leaves in parts."""

    rows: DataFrame
    tree: HyperplaneTree

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best rows of each query's windows: (query_id, slot, rank, id, score).

        ``queries`` has (id, label, vec, lows, highs); slot i of the two arrays is a
        window of inner products, ends included.  Rows count if their label is (or, with
        ``same_label`` false, is not) the query's and their id is another one.

        Each query visits its own leaf first.  What it finds there raises the lower ends
        of its windows, so that later only leaves that may hold something better are visited.
        """
        queries = staged(queries.select("id", "label", "vec", "lows", "highs"), "tree-queries")
        first = staged(self._visit(self._routes(queries, home=True), k, same_label), "tree-home")
        raised = (top_k(first, ["query_id", "slot"], [F.desc("score"), F.asc("id")], k).where(F.col("rank") == k)
                  .groupBy(F.col("query_id").alias("id"))
                  .agg(F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("floors")))
        higher = F.transform("lows", lambda low, i: F.greatest(low, F.element_at("floors", i.cast("int"))))
        pressed = queries.join(raised, "id", "left").withColumn(
            "lows", F.when(F.col("floors").isNull(), F.col("lows")).otherwise(higher)).drop("floors")
        rest = self._visit(self._routes(pressed, home=False), k, same_label)
        return (top_k(first.unionByName(rest), ["query_id", "slot"], [F.desc("score"), F.asc("id")], k)
                .select("query_id", "slot", "rank", "id", "score"))

    def _routes(self, queries: DataFrame, home: bool) -> DataFrame:
        """A row for each query and leaf to visit: its own (``home``), or all others that a window reaches."""
        tree = self.tree

        def run(batches):
            for batch in batches:
                x = matrix(batch.column("vec"))
                if not len(x):
                    continue
                own = tree.descend(x)
                visit = own[:, None] == np.arange(tree.leaves)
                if not home:
                    low, high = tree.bounds(x)
                    reach = np.zeros_like(visit)
                    for i, (lows, highs) in enumerate(zip(batch.column("lows").to_pylist(), batch.column("highs").to_pylist())):
                        for a, b in zip(lows, highs):
                            reach[i] |= (low[i] <= b) & (high[i] >= a) & (a <= b)
                    visit = reach & ~visit & (tree.sizes > 0)
                at, leaf = np.nonzero(visit)
                routed = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*routed.columns, pa.array(own[at], pa.int32()), pa.array(leaf, pa.int32())],
                                                 [*routed.schema.names, "own", "leaf"])

        return queries.mapInArrow(
            run, "id long, label long, vec array<double>, lows array<long>, highs array<long>, own int, leaf int")

    def _visit(self, routes: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Compare queries with the rows of the leaves they visit, in groups of bounded size."""
        per_leaf = staged(routes, "tree-routes")
        crowds = {r["leaf"]: -(-r["count"] // QUERY_BLOCK) for r in per_leaf.groupBy("leaf").count().collect()}
        schema = "query_id long, slot int, id long, score long"
        if not crowds:
            return per_leaf.sparkSession.createDataFrame([], schema)
        parts = np.ceil(self.tree.sizes / LEAF_ROWS).astype(int)
        # both arrays have an entry for each leaf of the tree, whose size is bounded by the sample
        blocks_of = F.element_at(F.array(*[F.lit(crowds.get(i, 0)) for i in range(self.tree.leaves)]), F.col("leaf") + 1)
        parts_of = F.element_at(F.array(*[F.lit(int(max(p, 1))) for p in parts]), F.col("leaf") + 1)
        asking = (per_leaf.withColumn("block", F.pmod(F.xxhash64("id"), blocks_of).cast("int"))
                  .withColumn("part", F.explode(F.sequence(F.lit(0), parts_of - 1))))
        held = (self.rows.where(blocks_of > 0)
                .withColumn("block", F.explode(F.sequence(F.lit(0), blocks_of - 1))))
        keys = ["leaf", "part", "block"]
        return (asking.groupBy(*keys).cogroup(held.groupBy(*keys))
                .applyInArrow(lambda q, r: _compare(q, r, k, same_label), schema))


def build_tree(vectors: DataFrame) -> TreeIndex:
    """Index ``vectors`` (id, label, vec); inner products must fit 64-bit whole numbers."""
    vectors = staged(vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), "vec"), "tree-vectors")
    tree = HyperplaneTree(vector_sample(vectors, SAMPLE_ROWS), vectors.count())

    def place(batches):
        for batch in batches:
            if len(batch):
                leaf = tree.descend(matrix(batch.column("vec")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int32())], [*batch.schema.names, "leaf"])

    def measure(batches):
        """Ranges of distance for each node, then of squared length and row counts for each leaf, of one task."""
        least = {id(n): np.full(n.least.shape, np.inf) for n in tree.nodes}
        most = {id(n): np.full(n.most.shape, -np.inf) for n in tree.nodes}
        short, long, size = np.full(tree.leaves, np.inf), np.full(tree.leaves, -np.inf), np.zeros(tree.leaves)

        def seen(node, child, apart):
            least[id(node)][:, child] = np.minimum(least[id(node)][:, child], apart.min(axis=0))
            most[id(node)][:, child] = np.maximum(most[id(node)][:, child], apart.max(axis=0))

        for batch in batches:
            x = matrix(batch.column("vec"))
            if len(x):
                leaf, length = tree.descend(x, seen), (x**2).sum(axis=1)
                np.minimum.at(short, leaf, length)
                np.maximum.at(long, leaf, length)
                size += np.bincount(leaf, minlength=tree.leaves)
        low = np.concatenate([*(least[id(n)].ravel() for n in tree.nodes), short])
        high = np.concatenate([*(most[id(n)].ravel() for n in tree.nodes), long])
        rows = np.concatenate([np.zeros(len(low) - tree.leaves), size])
        some = np.isfinite(low)
        yield pa.RecordBatch.from_arrays([pa.array(np.nonzero(some)[0], pa.int32()), pa.array(low[some]), pa.array(high[some]),
                                          pa.array(rows[some].astype(np.int64))], ["entry", "low", "high", "rows"])

    ranges = (vectors.mapInArrow(measure, "entry int, low double, high double, rows long")
              .groupBy("entry").agg(F.min("low"), F.max("high"), F.sum("rows")).collect())
    entries = sum(n.least.size for n in tree.nodes) + tree.leaves
    low, high, rows = np.full(entries, np.inf), np.full(entries, -np.inf), np.zeros(entries)
    for entry, a, b, n in ranges:
        low[entry], high[entry], rows[entry] = a, b, n
    at = 0
    for node in tree.nodes:
        # an empty child keeps an impossible range and is never visited
        shape, to = node.least.shape, at + node.least.size
        node.least, node.most, at = low[at:to].reshape(shape) * (1 - SLACK), high[at:to].reshape(shape) * (1 + SLACK), to
    tree.shortest, tree.longest, tree.sizes = np.where(rows[at:] > 0, low[at:], 0), np.maximum(high[at:], 0), rows[at:]
    parts = F.element_at(F.array(*[F.lit(int(max(-(-n // LEAF_ROWS), 1))) for n in tree.sizes]), F.col("leaf") + 1)
    placed = (vectors.mapInArrow(place, "id long, label long, vec array<double>, leaf int")
              .withColumn("part", F.pmod(F.xxhash64("id", "vec"), parts).cast("int")))
    return TreeIndex(staged(placed, "tree-index"), tree)


def _compare(queries: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The ``k`` best rows for each query and window, by falling inner product, then id."""
    rows = rows.sort_by("id")
    ids, labels, x = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vec"])
    out = []
    for start in range(0, queries.num_rows if len(ids) else 0, TOGETHER):
        asking = queries.slice(start, TOGETHER)
        own, label, q = asking["id"].to_numpy(), asking["label"].to_numpy(), matrix(asking["vec"])
        fits = ((label[:, None] == labels) == same_label) & (own[:, None] != ids)
        scores = inner_products(q, x)
        lows, highs = asking["lows"].to_pylist(), asking["highs"].to_pylist()
        for slot in range(max(map(len, lows), default=0)):
            low, high = (np.array([s[slot] if slot < len(s) else none for s in sides])[:, None]
                         for sides, none in ((lows, 1), (highs, 0)))
            left = np.where(fits & (scores >= low) & (scores <= high), scores.astype(float), -np.inf)
            for _ in range(k):
                best = left.argmax(axis=1)  # the first of equal scores has the smallest id
                some = np.nonzero(left[np.arange(len(own)), best] > -np.inf)[0]
                if not len(some):
                    break
                out.append((own[some], np.full(len(some), slot), ids[best[some]], scores[some, best[some]].astype(np.int64)))
                left[some, best[some]] = -np.inf
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
    return pa.table({"query_id": columns[0], "slot": columns[1].astype(np.int32), "id": columns[2], "score": columns[3]})


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: as doubles where these hold them, else as 64-bit integers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T
