"""Near-duplicate vectors by a forest of random-projection trees.

Equal vectors are compared once. Each tree splits the vectors again and again
at the median of their projection on a random direction; vectors near a split
go to both sides, so that close pairs stay together. Trees, leaves and the
overlap are fitted on a bounded sample, all vectors are routed. Only vectors of
a common leaf are compared, exactly; a leaf that stays large, such as a crowd of
near copies, is compared in blocks. Trees are added until nearly all links of the
sample share a leaf, however deep the trees are. Links are counted and joined to groups
without ever listing all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardfeed.llm.components import comparison_cells, components, local_roots, packed
from boardfeed.llm.tables import corpus_table
from boardfeed.operators.storage import written

MIN_COSINE = 0.9
TREES = 6
MOST_TREES = 48
RECALL = 0.985
LEAF = 400
OVERLAP = 0.4
SAMPLE = 16_384
BLOCK = 1_000


def unit_rows(vectors: pa.Array, dims: int) -> np.ndarray:
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
    flat = flat / np.abs(flat).max(1, keepdims=True, initial=0)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


class Forest:
    """Random-projection trees with one direction per level and the sample's medians as splits.

    Below the level where a node's sample gets small, nodes take the median of
    their last ancestor with enough of it, so any depth can be reached.
    """

    LEAST = 32
    PROBES = 512

    def __init__(self, sample: np.ndarray, depth: int, trees: int, min_cosine: float, overlap: float, recall: float = RECALL) -> None:
        """Fit ``trees`` trees, and more until ``recall`` of the sample's links share a leaf.

        Deep trees cut a crowd of near copies many times, so its links need more
        trees than those of lone pairs. Each tree adds to the links found, up to
        ``MOST_TREES``.
        """
        rng = np.random.default_rng(11)
        dims = sample.shape[1]
        # half the width of the band that goes both ways, against the usual gap of a pair at the limit
        self.margin = overlap * math.sqrt((2 - 2 * min_cosine) / dims)
        self.trees: list[tuple[np.ndarray, list[np.ndarray]]] = []
        one, other = np.nonzero(np.triu(sample[: self.PROBES] @ sample.T >= min_cosine, 1))
        some = rng.permutation(len(one))[: 16 * self.PROBES] if len(one) else one
        apart = np.stack([one[some], other[some]])
        allowed = (1 - recall) * apart.shape[1]
        rng = np.random.default_rng(11)
        while len(self.trees) < trees or (apart.shape[1] > allowed and len(self.trees) < MOST_TREES):
            directions = rng.standard_normal((depth, dims))
            directions /= np.linalg.norm(directions, axis=1, keepdims=True)
            self.trees.append((directions, self._medians(sample, directions)))
            met, _ = self._routes(self.trees[-1], sample[apart[0]], sample[apart[1]])
            apart = np.delete(apart, met, axis=1)

    def _medians(self, sample: np.ndarray, directions: np.ndarray) -> list[np.ndarray]:
        node, splits = np.zeros(len(sample), np.int64), []
        for level, direction in enumerate(directions):
            at = sample @ direction
            fitted = min(level, max(0, int(math.log2(max(1, len(sample)) / self.LEAST))))
            own = node >> (level - fitted)
            order = np.lexsort((at, own))
            first, last = np.searchsorted(own[order], [np.arange(1 << fitted), np.arange(1, (1 << fitted) + 1)])
            middle = np.minimum((first + last) // 2, len(sample) - 1)
            splits.append(np.where(last > first, at[order][middle], 0.0))
            node = 2 * node + (at > splits[-1][own])
        return splits

    def _routes(self, tree: tuple[np.ndarray, list[np.ndarray]], *sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and leaf for every leaf of a tree that the row's vectors of all ``sides`` reach."""
        row, node = np.arange(len(sides[0])), np.zeros(len(sides[0]), np.int64)
        for level, (direction, split) in enumerate(zip(*tree, strict=True)):
            limit = split[node >> (level - int(math.log2(len(split))))]
            away = np.stack([(vectors @ direction)[row] - limit for vectors in sides])
            left, right = (away <= self.margin).all(0), (away > -self.margin).all(0)
            row = np.concatenate([row[left], row[right]])
            node = np.concatenate([2 * node[left], 2 * node[right] + 1])
        return row, node

    def leaves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The leaves of all trees that each vector belongs to, in order."""
        routes = [self._routes(tree, vectors) for tree in self.trees]
        rows = np.concatenate([row for row, _ in routes])
        cells = np.concatenate([node + (t << 48) for t, (_, node) in enumerate(routes)])
        order = np.lexsort((cells, rows))
        return np.split(cells[order], np.searchsorted(rows[order], np.arange(1, len(vectors))))


def _fresh(cells: list[np.ndarray], here: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether leaf ``here`` is the first that the rows of each pair share.

    Close vectors mostly share their whole list of leaves, so lists are
    compared once for each two kinds of list.
    """
    kinds: dict[bytes, int] = {}
    kind = np.array([kinds.setdefault(c[c < here].tobytes(), len(kinds)) for c in cells])
    lists = [set(np.frombuffer(k, np.int64).tolist()) for k in kinds]
    codes, back = np.unique(kind[a] * len(kinds) + kind[b], return_inverse=True)
    return np.array([lists[c // len(kinds)].isdisjoint(lists[c % len(kinds)]) for c in codes.tolist()], bool)[back]


def compare_leaves(table: pa.Table, min_cosine: float) -> pa.Table:
    """Links within the leaves of one cell: id, links (new ones, by number of copies) and root."""
    table = table.combine_chunks()
    keys = np.stack([table[c].to_numpy() for c in ("leaf", "low", "high")], 1)
    order = np.lexsort(keys.T[::-1])
    edges = np.flatnonzero(np.r_[True, (np.diff(keys[order], axis=0) != 0).any(1), True]) if len(order) else [0]
    found = [[], [], []]
    for start, end in zip(edges, edges[1:], strict=False):
        rows = order[start:end]
        block = table.take(pa.array(rows))
        ids, copies, part = (block[c].to_numpy() for c in ("id", "copies", "part"))
        vectors = block["vector"].combine_chunks()
        unit = unit_rows(vectors, len(vectors[0]))
        leaf, low, high = keys[rows[0]]
        close = unit @ unit.T >= min_cosine
        np.fill_diagonal(close, False)
        if low != high:
            close &= part[:, None] != part
        a, b = np.nonzero(np.triu(close))
        if not len(a):
            continue
        root = local_roots(len(ids), a, b)
        fresh = _fresh([np.array(c, np.int64) for c in block["leaves"].to_pylist()], leaf, a, b)
        links = np.bincount(a[fresh], copies[b[fresh]], len(ids)) + np.bincount(b[fresh], copies[a[fresh]], len(ids))
        linked = np.unique(np.concatenate([a, b]))
        smallest = ids.copy()
        np.minimum.at(smallest, root, ids)
        for column, values in zip(found, (ids, links.astype(np.int64), smallest[root]), strict=True):
            column.append(values[linked])
    return pa.table({n: np.concatenate([np.zeros(0, np.int64), *c]) for n, c in zip(("id", "links", "root"), found, strict=True)})


def _routed(classes: DataFrame, forest: Forest, dims: int, offset: int) -> DataFrame:
    """Adds to each vector the leaves it belongs to; ``offset`` sets lengths of vectors apart."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = [x + offset for x in forest.leaves(unit_rows(batch["vector"], dims))]
                yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    kind = dict(classes.dtypes)["vector"]
    return classes.mapInArrow(route, f"vector {kind}, id long, copies long, leaves array<long>")


def near_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE, trees: int = TREES, leaf: int = LEAF, overlap: float = OVERLAP, sample: int = SAMPLE) -> DataFrame:
    """Group the rows of ``embeddings(vec_id, embedding)`` that are linked by close vectors.

    Returns, for every row, vec_id, n_links (other rows with a cosine of at
    least ``min_cosine``, in double precision), component_id (smallest vec_id
    that links lead to) and kept (whether that is the row itself). Rows without
    vec_id and vectors that are null, empty, zero or hold null or non-finite
    components link with nothing; so do vectors of different lengths.
    ``sample`` vectors at most are fetched to place the splits.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select("vec_id", F.when(F.col("vec_id").isNotNull() & finite, vector).alias("vector"))
    usable = rows.where("vector is not null")
    classes = written(usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("dims", F.size("vector")))
    routed = []
    for k, (dims,) in enumerate(classes.select("dims").distinct().orderBy("dims").collect()):
        same = classes.where(F.col("dims") == dims)
        some = same.orderBy(F.xxhash64("id")).limit(sample).select("vector").toArrow()["vector"].combine_chunks()
        depth = max(0, math.ceil(math.log2(same.count() / leaf)))
        forest = Forest(unit_rows(some, dims), depth, trees, min_cosine, overlap)
        routed.append(_routed(same.select("vector", "id", "copies"), forest, dims, k << 56))
    if not routed:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    placed = written(reduce(DataFrame.union, routed))
    cells = comparison_cells(placed.withColumn("leaf", F.explode("leaves")), "leaf", "id", BLOCK)
    packs = 1 + placed.agg(F.sum(F.size("leaves"))).first()[0] // (2 * BLOCK)
    links = written(
        packed(cells, "leaf", packs).groupBy("pack").applyInArrow(lambda t: compare_leaves(t, min_cosine), "id long, links long, root long")
    )
    groups = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    per_class = (
        classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left")
        .select("vector", F.coalesce("links", F.lit(0)).alias("links"), "copies", F.coalesce("component", "id").alias("component"))
    )
    return rows.join(per_class, "vector", "left").select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def vector_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors over all embeddings."""
    return near_vectors(corpus_table(spark, folder, "embeddings"))
