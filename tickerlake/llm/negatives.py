"""Hard negatives for contrastive training, found by inner product in cover trees.

Every vector gets one more component that brings all to the same length; with a
zero there for the anchor, inner products stay as they were and the nearest
vectors are those with the largest. A cover tree gives each node a radius that
covers all vectors below it, smaller from level to level, so the inner product
of an anchor with any of them is known to within its length times that radius.
A search descends into the most promising node first, skips nodes that lie
outside its window and measures the vectors of the leaves exactly. The windows
of a task descend side by side, so that a leaf is measured for many at once.

The top level of the tree is common to all tasks and comes from a sample of
bounded size. Each of its nodes is dealt to tasks in blocks of bounded size, and
an anchor goes only to the nodes that its window reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.graph import shared_copy

#: Vectors that the top level is made from, and its nodes.
SAMPLE = 2_000
TOP_NODES = 32
#: Vectors, and anchors, of one task at most.
BLOCK_VECTORS = 20_000
BLOCK_ANCHORS = 2_000
#: Vectors of a leaf, and children of a node.
LEAF = 256
CHILDREN = 8
#: Allowance for rounding in the radii.
SLACK = 1e-9

WINDOWS = "array<struct<positive_id: bigint, low: double, high: double>>"


def spread(points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``count`` of the points, each the farthest from those before it.

    Returns their rows, for each point the index of the nearest one, and its distance.
    """
    chosen, nearest = [0], np.zeros(len(points), int)
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < count and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        other = np.linalg.norm(points - points[chosen[-1]], axis=1)
        closer = other < distance
        nearest[closer], distance[closer] = len(chosen) - 1, other[closer]
    return np.array(chosen), nearest, distance


class CoverTree:
    """A cover tree over the rows of ``points``, kept as flat lists of nodes."""

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.arange(len(points))
        centres, self.radius, self.children, self.span = [], [], [], []
        todo = [(0, len(points), None)] if len(points) else []
        while todo:
            start, end, parent = todo.pop()
            rows = self.order[start:end]
            chosen, nearest, distance = spread(points[rows], 1 if end - start <= LEAF else CHILDREN)
            node = len(centres)
            centres.append(points[rows[0]])
            self.radius.append(float(np.linalg.norm(points[rows] - points[rows[0]], axis=1).max()))
            self.children.append([])
            self.span.append((start, end))
            if parent is not None:
                self.children[parent].append(node)
            if len(chosen) > 1:
                # Each centre comes first among its own, so that it is the centre of the child.
                distance[chosen] = -1
                sort = np.lexsort((distance, nearest))
                self.order[start:end] = rows[sort]
                edges = start + np.searchsorted(nearest[sort], np.arange(len(chosen) + 1))
                todo += [(a, b, node) for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a]
        self.centres = np.array(centres).reshape(len(centres), points.shape[1])
        self.radius = np.array(self.radius)

    def leaf_bounds(self, at: np.ndarray, length: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaves, and the best score in each window that each may hold: -inf if the window misses it or a node above.

        ``at`` holds the inner product of each window's anchor with every centre, ``length`` the anchor's length.
        """
        reach = length[:, None] * self.radius * (1 + SLACK) + SLACK
        hit = (at + reach >= low[:, None]) & (at - reach <= high[:, None])
        for node, children in enumerate(self.children):  # a node comes before its children
            hit[:, children] &= hit[:, node, None]
        leaves = np.array([node for node, children in enumerate(self.children) if not children])
        return leaves, np.where(hit, np.minimum(at + reach, high[:, None]), -np.inf)[:, leaves]

    def search(self, leaves: np.ndarray, bounds: np.ndarray, k: int, measure) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the ``k`` best scores of every window, and the scores; -1 and -inf where there are fewer.

        All windows descend side by side, each into its most promising leaf
        first, until no leaf left can better what it has. ``measure`` gives the
        scores of some windows for the rows of a leaf, -inf for those outside;
        rows with smaller numbers win ties.
        """
        rows, scores = np.full((len(bounds), k), -1), np.full((len(bounds), k), -np.inf)
        order = np.argsort(-bounds, axis=1)
        active = np.arange(len(bounds))
        for turn in range(len(leaves)):
            leaf = order[active, turn]
            bound = bounds[active, leaf]
            on = (bound > -np.inf) & (bound >= scores[active, -1])
            active, leaf = active[on], leaf[on]
            for at in np.unique(leaf):
                windows, held = active[leaf == at], self.order[slice(*self.span[leaves[at]])]
                value = measure(windows, held)
                most = value.max(axis=1)
                better = (most > -np.inf) & (most >= scores[windows, -1])
                windows = windows[better]
                value = np.concatenate([scores[windows], value[better]], axis=1)
                least = np.partition(value, -k, axis=1)[:, -k, None]
                window, column = np.nonzero((value >= least) & (value > -np.inf))
                found, value = np.where(column < k, rows[windows[window], np.minimum(column, k - 1)], held[np.maximum(column - k, 0)]), value[window, column]
                best = np.lexsort((found, -value, window))
                window, found, value = window[best], found[best], value[best]
                place = np.arange(len(window)) - np.searchsorted(window, window)
                window, found, value, place = (x[place < k] for x in (window, found, value, place))
                rows[windows[window], place], scores[windows[window], place] = found, value
        return rows, scores


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def augmented(points: np.ndarray, longest: float) -> np.ndarray:
    """``points`` with one more component that makes the square of each length ``longest``."""
    return np.column_stack([points, np.sqrt(np.maximum(0, longest - (points**2).sum(axis=1)))])


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``point`` of rows without nulls, NaNs and infinities, one of each ``vec_id``."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("point").cast("array<double>"))
    finite = F.forall("point", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).dropDuplicates(["vec_id"])


class Top:
    """The common top level: centres from a sample, the radius and size of each node, and the sample itself."""

    def __init__(self, vectors: DataFrame) -> None:
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
        self.ids, self.labels = sample.column("vec_id").to_numpy(), sample.column("label").to_numpy()
        self.points = _matrix(sample.column("point"))
        self.longest = vectors.agg(F.max(F.aggregate("point", F.lit(0.0), lambda s, x: s + x * x))).first()[0] or 0.0
        known = augmented(self.points, self.longest)
        self.centres = known[spread(known, TOP_NODES)[0]] if len(known) else known
        self.radius = np.zeros(len(self.centres))

    def placed(self, vectors: DataFrame) -> DataFrame:
        """``vectors`` with the ``node`` each belongs to and its ``distance`` from the centre."""
        centres, longest = self.centres, self.longest

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = augmented(_matrix(batch.column("point")), longest)
                distance = np.stack([np.linalg.norm(points - c, axis=1) for c in centres], axis=1)
                node = distance.argmin(axis=1)
                extra = [pa.array(node), pa.array(distance[np.arange(len(node)), node])]
                yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, "node", "distance"])

        return vectors.mapInArrow(run, "vec_id long, label long, point array<double>, node long, distance double")

    def visits(self, anchors: DataFrame, k: int | None) -> DataFrame:
        """``anchors`` once for each node that one of their windows reaches.

        With ``k``, ``k`` rows of the anchor's own label are wanted, and those
        in the sample tell which scores can't be among them.
        """
        top = self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = _matrix(batch.column("point"))
                ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
                at = np.column_stack([points, np.zeros(len(points))]) @ top.centres.T
                reach = np.linalg.norm(points, axis=1)[:, None] * top.radius * (1 + SLACK) + SLACK
                if k is None:
                    windows = batch.column("windows")
                    owner = np.repeat(np.arange(len(windows)), windows.value_lengths().to_numpy(zero_copy_only=False))
                    low, high = (windows.flatten().field(name).to_numpy() for name in ("low", "high"))
                    hit = ((at + reach)[owner] >= low[:, None]) & ((at - reach)[owner] <= high[:, None])
                    wanted = np.zeros(at.shape, bool)
                    np.logical_or.at(wanted, owner, hit)
                else:
                    scores = np.where((labels[:, None] == top.labels) & (ids[:, None] != top.ids), points @ top.points.T, -np.inf)
                    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)
                    wanted = at + reach >= least[:, None]
                row, node = np.nonzero(wanted)
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in batch.columns), pa.array(node)], [*batch.schema.names, "node"])

        return anchors.mapInArrow(run, f"vec_id long, label long, point array<double>, windows {WINDOWS}, node long")


def _best(top: Top, placed: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For every window of every anchor the ``k`` best rows of its own label, or of the others.

    Returns ``anchor_id``, ``positive_id``, ``vec_id`` and ``score``.
    """
    visits = shared_copy(top.visits(anchors, k if same_label else None))
    sizes = placed.groupBy("node").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts")).join(
        visits.groupBy("node").agg(F.ceil(F.count("*") / BLOCK_ANCHORS).alias("shares")), "node")
    sizes = F.broadcast(sizes)  # one row for each top node

    def block(own: str, count: str, other: str) -> list:
        return [F.pmod(F.xxhash64("vec_id"), F.col(count)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(f"_{other}")]

    left = visits.join(sizes, "node").select("vec_id", "label", "point", "windows", "node", *block("share", "shares", "parts"))
    right = placed.join(sizes, "node").select("vec_id", "label", "point", "node", *block("part", "parts", "shares"))
    longest = top.longest

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by("vec_id")
        ids, labels, points = held.column("vec_id").to_numpy(), held.column("label").to_numpy(), _matrix(held.column("point"))
        anchors, anchor_labels, anchor_points = asked.column("vec_id").to_numpy(), asked.column("label").to_numpy(), _matrix(asked.column("point"))
        windows = asked.column("windows").combine_chunks()
        owner = np.repeat(np.arange(len(anchors)), windows.value_lengths().to_numpy(zero_copy_only=False))
        positive, low, high = (windows.flatten().field(name) for name in ("positive_id", "low", "high"))
        low, high = low.to_numpy(), high.to_numpy()

        def measure(wanted: np.ndarray, rows: np.ndarray) -> np.ndarray:
            of, place = np.unique(owner[wanted], return_inverse=True)  # the windows of an anchor share its scores
            score = anchor_points[of] @ points[rows].T
            fits = ((labels[rows] == anchor_labels[of, None]) == same_label) & (ids[rows] != anchors[of, None])
            score = np.where(fits, score, -np.inf)[place]
            return np.where((score >= low[wanted, None]) & (score <= high[wanted, None]), score, -np.inf)

        window = row = np.zeros(0, int)
        score = np.zeros((0, k))
        if len(ids) and len(owner):
            tree = CoverTree(augmented(points, longest))
            at = anchor_points @ tree.centres[:, :-1].T
            found, score = tree.search(*tree.leaf_bounds(at[owner], np.linalg.norm(anchor_points, axis=1)[owner], low, high), k, measure)
            window, place = np.nonzero(found >= 0)
            row, score = found[window, place], score[window, place]
        return pa.table([pa.array(anchors[owner[window]]), positive.take(pa.array(window)), pa.array(ids[row]), pa.array(score.ravel())],
                        ["anchor_id", "positive_id", "vec_id", "score"])

    found = left.groupBy("node", "share", F.col("_parts").alias("part")).cogroup(
        right.groupBy("node", F.col("_shares").alias("share"), "part")
    ).applyInArrow(search, "anchor_id long, positive_id long, vec_id long, score double")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the negatives that are nearly as good.

    Both tables have ``vec_id``, ``label`` and ``point``, a list of whole
    numbers. A row's score is its inner product with the anchor; higher scores
    come first, ties by smaller ``vec_id``. The positives are the first
    ``positives`` other rows of the anchor's label; for each the first
    ``negatives`` rows of other labels are returned whose score is ``low`` to
    ``high`` percent of the positive's: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Results are exact while scores stay below 2 to the power of 53. A row with a
    null, or with a NaN or infinity in its list, takes no part; a shorter list
    counts as filled up with zeros. Of rows with the same ``vec_id`` one
    counts. A positive with a negative score has no negatives. Other columns
    are ignored.
    """
    rows, asked = shared_copy(_usable(vectors)), shared_copy(_usable(anchors))
    width = max(rows.agg(F.max(F.size("point"))).first()[0] or 0, asked.agg(F.max(F.size("point"))).first()[0] or 0, 1)
    filled = F.concat("point", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("point"))).alias("point")
    rows, asked = rows.select("vec_id", "label", filled), asked.select("vec_id", "label", filled)
    top = Top(rows)
    placed = shared_copy(top.placed(rows))
    for node, radius in placed.groupBy("node").agg(F.max("distance")).collect():  # one row for each top node
        top.radius[node] = radius
    everything = F.array(F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = shared_copy(_best(top, placed, asked.withColumn("windows", everything), positives, same_label=True)).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").cast("long").alias("positive_score"))
    # In whole numbers, rounded inwards, so that the bounds are exact.
    window = F.struct("positive_id", F.expr(f"({low} * positive_score + 99) div 100").cast("double").alias("low"),
                      F.expr(f"{high} * positive_score div 100").cast("double").alias("high"))
    windows = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    found = _best(top, placed, asked.join(windows, "vec_id").select("vec_id", "label", "point", "windows"), negatives, same_label=False)
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score"))
