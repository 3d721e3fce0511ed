"""Exact search for the highest inner products with M-trees.

The vectors are dealt to trees of bounded size, each built by one task and
kept as pages. Every page lists its entries with their distances to the page's
own routing vector; inner pages also have each child's covering radius. A
search opens the most promising page first, and passes over entries whose
stored distances already rule them out by the triangle inequality. Queries
that search the same tree do so together.

Inner products are no metric. Each vector gets one more coordinate that gives
all vectors of a tree the same length; then the nearest vector to a query, by
Euclidean distance, is the one with the highest inner product.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREE = 4096  # vectors of a tree, about
PAGE = 64  # entries of a page
QUERIES = 2048  # queries that search a tree together, about
NOTHING = -(2**62)  # below any score
SLACK = 1e-6  # for rounding in distances; scores are whole numbers

PAGES = "tree int, page int, leaf boolean, length double, ids binary, vectors binary, toward binary, radii binary"


def matrix(lists: list[list[int]], width: int = 0) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    width = max([width, *map(len, lists)])
    if all(len(row) == width for row in lists):
        return np.array(lists, np.int64).reshape(len(lists), width)
    return np.array([[*row, *[0] * (width - len(row))] for row in lists], np.int64)


class TreeBuilder:
    """Builds the pages of one tree from the top down."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.pages = ids, vectors, []
        squares = (vectors * vectors).sum(axis=1).astype(float)
        self.length = float(squares.max())  # squared, and the same for all with the last coordinate
        self.points = np.column_stack([vectors.astype(float), np.sqrt(self.length - squares)])
        self.add(np.arange(len(ids)), 0)

    def distances(self, rows: np.ndarray, router: int) -> np.ndarray:
        return np.sqrt(np.maximum(2 * (self.length - self.points[rows] @ self.points[router]), 0))

    def add(self, rows: np.ndarray, router: int) -> int:
        """Add the page of `rows` under a routing vector, and all pages below it."""
        number = len(self.pages)
        self.pages.append(None)
        if len(rows) <= PAGE:
            self.pages[number] = (True, self.ids[rows], rows, self.distances(rows, router), np.zeros(len(rows)))
            return number
        routers = rows[:: -(-len(rows) // PAGE)]
        home = (self.points[rows] @ self.points[routers].T).argmax(axis=1)
        groups = [(routers[at], rows[home == at]) for at in np.unique(home)]
        if len(groups) == 1:  # equal vectors
            groups = [(part[0], part) for part in np.array_split(rows, -(-len(rows) // PAGE))]
        chosen = np.array([at for at, _ in groups])
        radii = np.array([self.distances(part, at).max() for at, part in groups])
        children = np.array([self.add(part, at) for at, part in groups])
        self.pages[number] = (False, children, chosen, self.distances(chosen, router), radii)
        return number

    def table(self, tree: int) -> pa.Table:
        # The first row is no page: it is the vector that the first page's distances lead to.
        root = (tree, -1, True, self.length, b"", self.vectors[0].astype("<i8").tobytes(), b"", b"")
        rows = [root] + [
            (tree, number, leaf, self.length, ids.astype("<i8").tobytes(), self.vectors[rows].astype("<i8").tobytes(), toward.tobytes(), radii.tobytes())
            for number, (leaf, ids, rows, toward, radii) in enumerate(self.pages)
        ]
        kinds = [pa.int32(), pa.int32(), pa.bool_(), pa.float64(), *[pa.binary()] * 4]
        names = [column.split()[0] for column in PAGES.split(", ")]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


class Tree:
    """A tree read from its pages."""

    def __init__(self, rows: list[dict]):
        unpack = lambda data, kind="<i8": np.frombuffer(data, kind)
        root = next(row for row in rows if row["page"] < 0)
        self.root, self.length = unpack(root["vectors"]), root["length"]
        self.pages = {
            row["page"]: (
                row["leaf"], unpack(row["ids"]), unpack(row["vectors"]).reshape(-1, len(self.root)),
                unpack(row["toward"], "<f8"), unpack(row["radii"], "<f8"),
            )
            for row in rows
            if row["page"] >= 0
        }

    def search(self, queries: np.ndarray, own: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the `count` best vectors for each query, without its id in `own`.

        All queries go down the tree together: a page is opened once, for
        those that it may still help. Missing vectors score `NOTHING`.
        """
        largest = max(float(np.abs(part).max(initial=0)) for part in (queries, *(page[2] for page in self.pages.values())))
        kind = np.float64 if largest**2 * len(self.root) < 2**53 else np.int64  # both are exact; the first is faster
        queries = queries[:, : len(self.root)].astype(kind)
        reach = (queries.astype(float) ** 2).sum(axis=1) + self.length
        best, found = np.full((len(queries), count), NOTHING, kind), np.zeros((len(queries), count), np.int64)
        limit = np.full(len(queries), np.inf)  # how far the last of the best is away
        away = np.sqrt(np.maximum(reach - 2.0 * (queries @ self.root.astype(kind)), 0))
        queue = [(0.0, 0, np.arange(len(queries)), np.zeros(len(queries)), away)]
        while queue:
            _, number, rows, bounds, away = heapq.heappop(queue)
            open_rows = bounds <= limit[rows] + SLACK
            rows, away = rows[open_rows], away[open_rows]
            leaf, ids, vectors, toward, radii = self.pages[number]
            useful = np.abs(away[:, None] - toward) - radii <= limit[rows, None] + SLACK
            entries = np.flatnonzero(useful.any(axis=0))
            scores = queries[rows] @ vectors[entries].T.astype(kind)
            if leaf:
                better = (scores >= best[rows, -1:]) & (ids[entries] != own[rows, None])
                at = np.flatnonzero(better.any(axis=1))
                rows = rows[at]
                scores = np.hstack([best[rows], np.where(better[at], scores[at], NOTHING)])
                names = np.hstack([found[rows], np.broadcast_to(ids[entries], (len(at), len(entries)))])
                order = np.lexsort((names, -scores))[:, :count]
                best[rows], found[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
                last = best[rows, -1]
                limit[rows] = np.where(last > NOTHING, np.sqrt(np.maximum(reach[rows] - 2.0 * last, 0)), np.inf)
                continue
            far = np.sqrt(np.maximum(reach[rows, None] - 2.0 * scores, 0))
            bounds = np.maximum(far - radii[entries], 0)
            hopeful = useful[:, entries] & (bounds <= limit[rows, None] + SLACK)
            for column, entry in enumerate(entries):
                at = np.flatnonzero(hopeful[:, column])
                if len(at):
                    near = bounds[at, column]
                    heapq.heappush(queue, (float(near.min()), int(ids[entry]), rows[at], near, far[at, column]))
        return best, found


def build_trees(vectors: DataFrame, trees: int) -> DataFrame:
    """The pages of all trees; `vectors` has `id` and `vector`."""

    def build(table: pa.Table) -> pa.Table:
        return TreeBuilder(table["id"].to_numpy(), matrix(table["vector"].to_pylist())).table(table["tree"][0].as_py())

    dealt = vectors.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int"))
    return dealt.groupBy("tree").applyInArrow(build, PAGES)


def top_products(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The `count` rows of `vectors` with the highest inner product for each query.

    Both tables have a whole-number `id` and a `vector` of whole numbers; a
    query never finds its own id. Columns: `query_id`, `rank` from 1, `id`,
    `score`; ties go to the smaller id. A query gets fewer rows if there are
    fewer vectors. Null ids and vectors take no part; of vectors with different
    lengths the shorter counts as ending in zeros; repeated ids count each time.
    """
    vectors = vectors.select("id", "vector").where("id is not null and vector is not null")
    queries = queries.select("id", "vector").where("id is not null and vector is not null")
    trees = max(1, -(-vectors.count() // TREE))
    blocks = max(1, -(-queries.count() // QUERIES))
    pages = build_trees(vectors, trees).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    )

    def search(tree_pages: pa.Table, block: pa.Table) -> pa.Table:
        columns = [], [], []
        if tree_pages.num_rows and block.num_rows:
            tree, own = Tree(tree_pages.to_pylist()), block["id"].to_numpy()
            best, found = tree.search(matrix(block["vector"].to_pylist(), len(tree.root)), own, count)
            row, place = np.nonzero(best > NOTHING)
            columns = own[row], found[row, place], best[row, place].astype(np.int64)
        return pa.table([pa.array(column, pa.int64()) for column in columns], ["query_id", "id", "score"])

    each = pages.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block")).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "id", "score")
