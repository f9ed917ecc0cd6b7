"""Hard negatives: rows of other labels nearly as close to an anchor as one of its own, found with cover trees.

Closeness is the inner product. Giving every candidate one more component, so that all have
the same length, turns large products into small distances, which a cover tree can bound: each node
covers its rows within a radius, at half that of the node above. So a node's centre and
radius bound the products of all rows below it.

Candidates are dealt into blocks with a tree each. Anchors, in blocks too, visit every
tree together: nodes with the greatest possible product come first, anchors leave those that
cannot hold a row they seek, and the leaves reached are multiplied exactly with the anchors
that are left. What the trees find is merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved

# Trees have at least so many rows each. Past TREES of them they grow instead, up to LARGE_TREE_ROWS.
TREE_ROWS = 2048
TREES = 48
LARGE_TREE_ROWS = 65536
ANCHOR_ROWS = 4096
LEAF_ROWS = 128
# So many centres in a row with little company show that rows are too far apart to be split by distance.
LONELY_CENTRES = 24

_TREE = "tree long, ids binary, labels binary, vectors binary, starts binary, stops binary, below binary, centres binary, radii binary"
_TREE_TYPES = {"ids": np.int64, "labels": np.int64, "vectors": np.float64, "starts": np.int64, "stops": np.int64,
               "below": np.int64, "centres": np.float64, "radii": np.float64}


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order of the rows, and per node its first and last place in it, first child, centre and radius.

    Children follow each other, the last one ends where the node does; a leaf has none (-1). The
    first node is the root.
    """
    order = np.arange(len(vectors))
    starts, stops, below, centres, radii = [0], [len(vectors)], [], [0], []
    node = 0
    while node < len(starts):
        rows = order[starts[node] : stops[node]]
        far = np.sqrt(np.maximum(((vectors[rows] - vectors[centres[node]]) ** 2).sum(axis=1), 0))
        radii.append(far.max(initial=0.0))
        if len(rows) <= LEAF_ROWS or radii[node] == 0:
            below.append(-1)
            node += 1
            continue
        below.append(len(starts))
        groups, left, alone = [], rows, 0
        while len(left) and alone < LONELY_CENTRES:
            # Rows farther than half the radius from every centre so far make a centre of their own.
            near = ((vectors[left] - vectors[left[0]]) ** 2).sum(axis=1) <= (radii[node] / 2) ** 2
            groups.append(left[near])
            left = left[~near]
            alone = alone + 1 if len(groups[-1]) * 4 < LEAF_ROWS else 0
        # Lonely rows share leaves, so that the tree stays small where all rows are far apart.
        lonely = np.concatenate([left, *(g for g in groups if len(g) * 4 < LEAF_ROWS)])
        groups = [g for g in groups if len(g) * 4 >= LEAF_ROWS]
        groups += [lonely[i : i + LEAF_ROWS] for i in range(0, len(lonely), LEAF_ROWS)]
        order[starts[node] : stops[node]] = np.concatenate(groups)
        place = starts[node]
        for group in groups:
            starts.append(place)
            stops.append(place := place + len(group))
            centres.append(group[0])
        node += 1
    return order, np.array(starts), np.array(stops), np.array(below), np.array(centres), np.array(radii)


def _padded(rows: pa.ListArray) -> np.ndarray:
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def _build(rows: pa.Table) -> pa.Table:
    vectors = _padded(pa.concat_arrays(rows["vector"].chunks))
    squares = (vectors**2).sum(axis=1)
    augmented = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
    order, starts, stops, below, centres, radii = cover_tree(augmented)
    values = {
        "ids": rows["vec_id"].to_numpy()[order], "labels": rows["label"].to_numpy()[order], "vectors": vectors[order],
        "starts": starts, "stops": stops, "below": below, "centres": augmented[centres], "radii": radii,
    }
    columns = [[np.ascontiguousarray(values[name], kind).tobytes()] for name, kind in _TREE_TYPES.items()]
    return pa.table([rows["tree"][:1], *map(pa.array, columns)], ["tree", *_TREE_TYPES])


class _Tree:
    """A stored tree, and the bounds that a block of anchors has for its nodes."""

    def __init__(self, row: dict, anchors: np.ndarray) -> None:
        for name, kind in _TREE_TYPES.items():
            setattr(self, name, np.frombuffer(row[name], kind))
        self.vectors = self.vectors.reshape(len(self.ids), -1)
        self.centres = self.centres.reshape(len(self.starts), -1)
        width = self.vectors.shape[1]
        self.anchors = np.zeros((len(anchors), width))
        self.anchors[:, : min(width, anchors.shape[1])] = anchors[:, :width]
        lengths = np.sqrt((self.anchors**2).sum(axis=1))[:, None]
        row_level = (self.centres[0] ** 2).sum()  # squared length of every candidate
        level = row_level + lengths**2
        products = self.anchors @ self.centres[:, :-1].T
        apart = np.sqrt(np.maximum(level - 2 * products, 0))
        # Whole numbers apart, so one more makes up for rounding.
        nearest = np.maximum(apart - self.radii, 0)
        self.most = np.minimum((level - nearest**2) / 2, products + lengths * self.radii) + 1
        self.least = np.maximum((level - (apart + self.radii) ** 2) / 2, products - lengths * self.radii) - 1
        # Sums of whole numbers below 2^24 are exact in half the width, too.
        if lengths.max(initial=0) * np.sqrt(row_level) < 2**24:
            self.vectors, self.anchors = self.vectors.astype(np.float32), self.anchors.astype(np.float32)

    def leaves(self, windows: _Windows) -> Iterator[tuple[slice, np.ndarray]]:
        """Rows of the leaves that may hold a row within ``windows``, and the anchors for which they may."""
        waiting = [(0.0, 0, np.arange(len(self.anchors)))]
        while waiting:
            _, node, anchors = heapq.heappop(waiting)
            anchors = anchors[windows.reach(anchors, self.least[anchors, node], self.most[anchors, node])]
            if not len(anchors):
                continue
            child = self.below[node]
            if child < 0:
                # Equal rows are never split, so their leaf may be large.
                for start in range(self.starts[node], self.stops[node], LEAF_ROWS):
                    yield slice(start, min(start + LEAF_ROWS, self.stops[node])), anchors
                continue
            while True:
                heapq.heappush(waiting, (-self.most[anchors, child].max(), child, anchors))
                if self.stops[child] == self.stops[node]:
                    break
                child += 1


class _Windows:
    """Ranges of scores, some for each anchor, and the first ``k`` rows found in each, by falling score and rising id.

    ``least`` and ``most`` have a row per anchor. A range's lower end rises once it has ``k`` rows.
    """

    def __init__(self, least: np.ndarray, most: np.ndarray, k: int) -> None:
        self.shape, self.k = least.shape, k
        self.least, self.most = least.ravel(), most.ravel()
        self.low, self.high = least.min(axis=1, initial=np.inf), most.max(axis=1, initial=-np.inf)
        self.scores = np.full((least.size, k), -np.inf)
        self.ids = np.zeros((least.size, k), np.int64)

    def reach(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether scores from ``low`` to ``high`` touch a range of each anchor."""
        least, most = self.least.reshape(self.shape)[anchors], self.most.reshape(self.shape)[anchors]
        return ((low[:, None] <= most) & (high[:, None] >= least)).any(axis=1)

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        windows = (anchors[:, None] * self.shape[1] + np.arange(self.shape[1])).ravel()
        scores, ids = np.repeat(scores, self.shape[1]), np.repeat(ids, self.shape[1])
        inside = (scores >= self.least[windows]) & (scores <= self.most[windows])
        touched = np.unique(windows[inside])
        windows = np.concatenate([np.repeat(touched, self.k), windows[inside]])
        scores = np.concatenate([self.scores[touched].ravel(), scores[inside]])
        ids = np.concatenate([self.ids[touched].ravel(), ids[inside]])
        order = np.lexsort((ids, -scores, windows))
        first = (np.searchsorted(windows[order], touched)[:, None] + np.arange(self.k)).ravel()
        self.scores[touched] = scores[order][first].reshape(-1, self.k)
        self.ids[touched] = ids[order][first].reshape(-1, self.k)
        self.least[touched] = np.maximum(self.least[touched], self.scores[touched, -1])
        changed = np.unique(touched // max(self.shape[1], 1))
        self.low[changed] = self.least.reshape(self.shape)[changed].min(axis=1)


def _search(tree: _Tree, ids: np.ndarray, labels: np.ndarray, windows: _Windows, own: bool) -> None:
    """Fill ``windows`` with the tree's rows of each anchor's label, except itself, or with those of other labels."""
    for rows, anchors in tree.leaves(windows):
        products = tree.anchors[anchors] @ tree.vectors[rows].T
        low, high = (ends[anchors, None].astype(products.dtype) for ends in (windows.low, windows.high))
        who, which = np.divmod(np.flatnonzero((products >= low) & (products <= high)), products.shape[1])
        scores, who, which = products[who, which].astype(np.float64), anchors[who], which + rows.start
        fits = (tree.labels[which] == labels[who]) == own
        if own:
            fits &= tree.ids[which] != ids[who]
        if fits.any():
            windows.add(who[fits], scores[fits], tree.ids[which[fits]])


def _positives(tree: _Tree, anchors: pa.StructArray, k: int) -> list[np.ndarray]:
    """Every anchor's first ``k`` other rows of its label in the tree."""
    ids, labels = (anchors.field(name).to_numpy() for name in ("vec_id", "label"))
    windows = _Windows(np.full((len(ids), 1), -np.inf), np.full((len(ids), 1), np.inf), k)
    _search(tree, ids, labels, windows, True)
    who, place = np.nonzero(windows.scores > -np.inf)
    return [ids[who], windows.ids[who, place], windows.scores[who, place]]


def _negatives(tree: _Tree, anchors: pa.StructArray, share: tuple[int, int], k: int) -> list[np.ndarray]:
    """For each distinct positive score of every anchor, the tree's first ``k`` rows of other labels within its window."""
    ids, labels = (anchors.field(name).to_numpy() for name in ("vec_id", "label"))
    sizes = anchors.field("tops").value_lengths().to_numpy()
    tops = np.full((len(ids), sizes.max(initial=0)), -1)
    tops[np.arange(tops.shape[1]) < sizes[:, None]] = anchors.field("tops").flatten().to_numpy()
    least = np.where(tops >= 0, -(-share[0] * tops // share[1]), np.inf)
    windows = _Windows(least, np.where(tops >= 0, tops, -np.inf), k)
    _search(tree, ids, labels, windows, False)
    window, place = np.nonzero(windows.scores > -np.inf)
    return [ids[window // max(tops.shape[1], 1)], tops.ravel()[window], windows.ids[window, place], windows.scores[window, place]]


def _visits(anchors: DataFrame, trees: DataFrame, number: int, search: Callable, schema: str) -> DataFrame:
    """``search`` of all anchors, in blocks, in every tree."""
    blocks = F.pmod(F.xxhash64("vec_id"), F.lit(1 + anchors.count() // ANCHOR_ROWS))
    blocks = anchors.groupBy(blocks.alias("block")).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    visits = blocks.withColumn("tree", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long"))))
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for visit in range(len(batch)):
                sought = batch["anchors"][visit].values
                tree = _Tree({name: batch[name][visit].as_py() for name in _TREE_TYPES}, _padded(sought.field("vector")))
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in search(tree, sought)], names)

    return visits.join(trees, "tree").mapInArrow(run, schema)


def _first(rows: DataFrame, keys: list[str], score: str, number: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), number)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_share: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """Hard negatives of the rows of ``vectors(vec_id, embedding, label)`` for which ``anchors`` holds.

    Components count as ``floor(scale * x)``, so scores are whole numbers, exact below 2^53. An anchor's
    positives are its first ``positives`` other rows of the same label, by score and then ``vec_id``. For
    each, the first ``negatives`` rows of other labels follow whose score is at most the
    positive's and at least ``least_share`` (as a fraction) of it. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a NULL id, label, vector or component, or one that is not finite, take no part. Shorter vectors are filled up with
    zeros. Rows that repeat an anchor's id are not its positives. Other columns are ignored.
    """
    whole = f"transform(embedding, x -> CAST(floor({scale} * CAST(x AS DOUBLE)) AS DOUBLE))"
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    rows = vectors.where(f"vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND {finite}").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.expr(whole).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    count = rows.count()
    number = 1 + max(min(count // TREE_ROWS, TREES - 1), count // LARGE_TREE_ROWS)
    trees = rows.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(number)))
    trees = saved(trees.groupBy("tree").applyInArrow(_build, _TREE), "cover-trees")
    sought = rows.where("anchor").select("vec_id", "label", "vector")

    def near(tree: _Tree, anchors: pa.StructArray) -> list[np.ndarray]:
        return _positives(tree, anchors, positives)

    own = _visits(sought, trees, number, near, "anchor_id long, positive_id long, positive_score long")
    own = saved(_first(own, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    tops = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("tops"))

    def hard(tree: _Tree, anchors: pa.StructArray) -> list[np.ndarray]:
        return _negatives(tree, anchors, least_share, negatives)

    found = _visits(sought.join(tops, "vec_id"), trees, number, hard, "anchor_id long, positive_score long, negative_id long, negative_score long")
    found = _first(found, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return own.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
