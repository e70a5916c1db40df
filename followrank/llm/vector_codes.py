"""Vectors as short codes: each part of a vector becomes the number of the nearest entry of a codebook.

Codebooks are fitted by k-means, whose rounds don't look at every vector again.  The
vectors lie in blocks, and each part of a block is held as a metric tree, a hierarchy of balls
that know how many points they hold and their sum.  A tree grows from the middle out: points
gather around anchors that lie far apart, the anchors' balls are joined pair by pair up to the
root, and large ones are divided further in the same way.  In a round, a ball inherits from the one
around it the entries that can be nearest to its points; once one entry is left, it owns
the ball, and the cached count and sum are added to it at once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from followrank.llm.stored import stored

#: Steps between two whole numbers: components are compared as ``floor(SCALE * x)``.
SCALE = 4096
#: Vectors in a block, and points in a ball that is not divided further.
BLOCK_ROWS, LEAF_POINTS = 4096, 32
#: Largest scaled component whose squared distances are exact in 64 bits.
LARGEST = 1 << 28


@dataclass
class BallTree:
    """A ball holds ``points[first:stop]``; ``left`` and ``right`` are the balls in it, -1 if it isn't divided."""

    order: np.ndarray
    points: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    left: np.ndarray
    right: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    sums: np.ndarray


def anchor_groups(points: np.ndarray, own: np.ndarray) -> list[np.ndarray]:
    """``own`` divided among about the square root of its number of anchors, each the farthest point from those before it."""
    here = points[own].astype(float)
    nearest = ((here - here[0]) ** 2).sum(1)
    owner = np.zeros(len(own), np.int64)
    for anchor in range(1, int(np.ceil(np.sqrt(len(own))))):
        far = int(nearest.argmax())
        if nearest[far] == 0:
            break
        distance = ((here - here[far]) ** 2).sum(1)
        taken = distance < nearest
        owner[taken] = anchor
        nearest[taken] = distance[taken]
    return [own[owner == anchor] for anchor in range(owner.max() + 1)]


def joined(points: np.ndarray, groups: list[np.ndarray]) -> tuple:
    """A nested pair of the numbers of ``groups``: the two balls that fit in the smallest one are joined first."""
    n = len(groups)
    size = np.array([len(g) for g in groups], float)
    centre = np.array([points[g].mean(0) for g in groups])
    radius = np.array([np.sqrt(((points[g] - c) ** 2).sum(1).max()) for g, c in zip(groups, centre)])
    nodes: list = list(range(n))
    around = (np.sqrt(((centre[:, None] - centre[None]) ** 2).sum(2)) + radius[:, None] + radius[None]) / 2
    np.fill_diagonal(around, np.inf)
    for _ in range(n - 1):
        a, b = divmod(int(around.argmin()), n)
        radius[a] = around[a, b]
        centre[a] = (centre[a] * size[a] + centre[b] * size[b]) / (size[a] + size[b])
        size[a] += size[b]
        nodes[a] = (nodes[a], nodes[b])
        gone = np.isinf(around[a]) & (np.arange(n) != a)
        around[a] = (np.sqrt(((centre - centre[a]) ** 2).sum(1)) + radius + radius[a]) / 2
        around[a, gone | (np.arange(n) == a) | (np.arange(n) == b)] = np.inf
        around[:, a] = around[a]
        around[b] = around[:, b] = np.inf
    return nodes[int(size.argmax())]


def grow_tree(points: np.ndarray) -> BallTree:
    """The tree of the rows of ``points``, whole numbers."""
    order, nodes = [], []  # a node: first, stop, left, right
    placed = 0
    # Work still to do: a set of points or a nested pair, and the ball and side that it belongs to.
    todo: list[tuple] = [(np.arange(len(points)), None, -1, 0)]
    while todo:
        what, groups, parent, side = todo.pop()
        if groups is not None and not isinstance(what, tuple):
            what, groups = groups[what], None
        if groups is None and len(what) > LEAF_POINTS:
            parts = anchor_groups(points, what)
            if len(parts) > 1:
                what, groups = joined(points, parts), parts
        number = len(nodes)
        if parent >= 0:
            nodes[parent][2 + side] = number
        nodes.append([placed, placed, -1, -1])
        if groups is None:
            order.append(what)
            placed += len(what)
            nodes[number][1] = placed
        else:
            todo += [(what[1], groups, number, 1), (what[0], groups, number, 0)]
    first, stop, left, right = np.array(nodes).T
    for i in range(len(nodes) - 1, -1, -1):  # balls come before those in them
        if left[i] >= 0:
            stop[i] = stop[right[i]]
    order = np.concatenate(order)
    points = points[order]
    total = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, 0)])
    sums = total[stop] - total[first]
    centre = sums / np.maximum(stop - first, 1)[:, None]
    radius = np.array([np.sqrt(((points[a:b] - c) ** 2).sum(1).max(initial=0)) for a, b, c in zip(first, stop, centre)])
    return BallTree(order, points, first, stop, left, right, centre, radius, sums)


def squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return ((points[:, None] - codebook[None]) ** 2).sum(2)


def owned_balls(tree: BallTree, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Balls with the entry that owns each, and the points outside them with the entry nearest to each.

    Of equally near entries the first one counts.
    """
    apart = np.sqrt(squared_distances(codebook, codebook).astype(float))
    balls, entries, points, nearest = [], [], [], []
    at, possible = np.zeros(1, np.int64), np.ones((1, len(codebook)), bool)
    while len(at):
        distance = np.where(possible, ((tree.centre[at][:, None] - codebook[None]) ** 2).sum(2), np.inf)
        best = distance.argmin(1)
        least = distance[np.arange(len(at)), best][:, None]
        # How much farther than the best entry another one is at least, wherever in the ball.
        lead = distance - least - 2 * tree.radius[at][:, None] * apart[best]
        possible &= ~(lead > 1e-9 * (1 + least + tree.radius[at][:, None] ** 2 + apart[best] ** 2))
        owned, leaf = possible.sum(1) == 1, tree.left[at] < 0
        balls.append(at[owned])
        entries.append(best[owned])
        for i in np.flatnonzero(leaf & ~owned):
            inside, left = np.arange(tree.first[at[i]], tree.stop[at[i]]), np.flatnonzero(possible[i])
            points.append(inside)
            nearest.append(left[squared_distances(tree.points[inside], codebook[left]).argmin(1)])
        open_balls = ~owned & ~leaf
        possible = np.repeat(possible[open_balls], 2, axis=0)
        at = np.stack([tree.left[at[open_balls]], tree.right[at[open_balls]]], 1).ravel()
    none = [np.empty(0, np.int64)]
    return tuple(np.concatenate(x or none) for x in (balls, entries, points, nearest))


def complete(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has neither null nor non-finite components."""
    return vectors.where(F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def grow_trees(vectors: DataFrame, column: str, parts: int) -> DataFrame:
    """``rows, trees``: blocks of vectors, the other columns beside a tree for each part."""
    others = [c for c in vectors.columns if c != column]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                cut = cut_vectors(block.column("vector"), parts)
                trees = pickle.dumps([grow_tree(cut[:, part]) for part in range(parts)])
                rows = block.column("row")
                yield pa.record_batch({
                    "rows": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), "trees": pa.array([trees], pa.binary())
                })

    kept = vectors.select(F.struct(*others).alias("row"), F.col(column).alias("vector"))
    return kept.mapInArrow(scan, StructType().add("rows", ArrayType(kept.schema["row"].dataType)).add("trees", "binary"))


def cut_vectors(column: pa.Array, parts: int) -> np.ndarray:
    """Scaled vectors as an array over vector, part and place in the part."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    size = np.unique(np.diff(column.offsets.to_numpy()))
    if len(size) > 1 or size[0] % parts or not size[0]:
        raise ValueError(f"vectors must all have the same number of components, a multiple of {parts}")
    whole = np.floor(flat * SCALE)
    if np.abs(whole).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} can't be compared exactly")
    return whole.astype(np.int64).reshape(len(column), parts, -1)


def next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean, rounded down, of the parts that it is nearest to; entries without any stay."""
    parts, entries, width = codebooks.shape

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((parts, entries, width + 1), np.int64)  # the sum, then the count
        for batch in batches:
            for trees in batch.column("trees"):
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    balls, owners, points, nearest = owned_balls(tree, codebooks[part])
                    np.add.at(found[part, :, :width], owners, tree.sums[balls])
                    np.add.at(found[part, :, width], owners, tree.stop[balls] - tree.first[balls])
                    np.add.at(found[part, :, :width], nearest, tree.points[points])
                    np.add.at(found[part, :, width], nearest, 1)
        yield pa.record_batch({"place": pa.array(np.arange(found.size)), "total": pa.array(found.ravel())})

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for place, total in blocks.select("trees").mapInArrow(scan, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        sums[place] = total
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, width:]
    return np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), codebooks)


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The rows of ``blocks`` with ``code``, the nearest entry of each part, and ``error``, the squared distances to them."""
    row = blocks.schema["rows"].dataType.elementType

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column("rows").slice(i, 1).flatten()
                code, error = np.zeros((len(rows), len(codebooks)), np.int32), np.zeros(len(rows), np.int64)
                for part, tree in enumerate(pickle.loads(batch.column("trees")[i].as_py())):
                    balls, owners, points, nearest = owned_balls(tree, codebooks[part])
                    own = np.zeros(len(rows), np.int32)
                    for ball, owner in zip(balls, owners):
                        own[tree.first[ball] : tree.stop[ball]] = owner
                    own[points] = nearest
                    code[tree.order, part] = own
                    error[tree.order] += ((tree.points - codebooks[part][own]) ** 2).sum(1)
                ends = pa.array(np.arange(len(rows) + 1) * len(codebooks), pa.int32())
                yield pa.record_batch({"row": rows, "code": pa.ListArray.from_arrays(ends, pa.array(code.ravel())), "error": pa.array(error)})

    found = blocks.mapInArrow(scan, StructType().add("row", row).add("code", ArrayType(IntegerType())).add("error", "long"))
    return found.select(*(F.col("row")[c].alias(c) for c in row.names if c not in ("code", "error")), "code", "error")


def compress_vectors(
    vectors: DataFrame, column: str = "embedding", order_by: str = "vec_id", parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` with ``code`` and ``error`` in place of ``column``, and the codebooks.

    Vectors are cut into ``parts`` equal parts.  Each part has a codebook of ``entries``, which
    starts as those of the first vectors by ``order_by`` and is moved ``rounds`` times.  All
    components count as ``floor(SCALE * x)``, and distances are exact.

    Rows whose vector is null, or has a null or non-finite component, are left out.  Fewer vectors
    than ``entries`` give smaller codebooks; without any, the result and the codebooks are empty.
    Repeated rows count as often as they occur; equal keys in ``order_by`` are ordered by their vectors.
    Columns named ``code`` or ``error`` are replaced.  Vectors of different lengths, or with
    components beyond ``LARGEST / SCALE``, raise an error.
    """
    vectors = complete(vectors, column)
    blocks = stored(grow_trees(vectors, column, parts), "trees")
    first = vectors.orderBy(F.asc_nulls_last(order_by), column).select(column).limit(entries).collect()
    if not first:
        return encode(blocks, np.zeros((parts, 0, 0), np.int64)), np.zeros((parts, 0, 0), np.int64)
    codebooks = cut_vectors(pa.array([r[0] for r in first], pa.list_(pa.float64())), parts).swapaxes(0, 1)
    for _ in range(rounds):
        codebooks = next_codebooks(blocks, codebooks)
    return encode(blocks, codebooks), codebooks
