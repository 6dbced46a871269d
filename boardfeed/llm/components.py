"""Groups of linked rows: bounded comparison cells and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardfeed.operators.storage import written


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the first row that the links ``a[i] - b[i]`` lead to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def comparison_cells(rows: DataFrame, group: str, row_id: str, most: int) -> DataFrame:
    """Spread the rows of each ``group`` over cells of bounded size in which all its pairs meet.

    Adds cell (long), part, low and high. A group of up to ``most`` rows is one
    block (0, 0). A larger one is cut into parts by a hash of ``row_id``; block
    (low, high) holds two parts, whose pairs with each other it compares, and
    block (i, i) compares part i with itself. Groups of one row are left out.
    Small groups share cells, so that a cell is worth a call.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("group_size")).where("group_size > 1")
    parts = F.ceil(F.col("group_size") / most).cast("int")
    cut = rows.join(sizes, group).withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64(F.lit(1), row_id), "parts").cast("int"))
    spread = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    return spread.select(*rows.columns, "part", low.alias("low"), high.alias("high"), "parts")


def packed(cells: DataFrame, group: str, n_packs: int) -> DataFrame:
    """Adds pack: small groups by hash, each block of a large group by itself."""
    by_group = F.pmod(F.xxhash64(group), F.lit(n_packs))
    own = F.xxhash64(group, "low", "high").bitwiseOR(F.lit(1 << 62))
    return cells.withColumn("pack", F.when(F.col("parts") == 1, by_group).otherwise(own)).drop("parts")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges(a, b)``: id and component, its smallest id.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. The
    number of edges never grows, the rounds grow with the logarithm of the
    component size, and a node with very many neighbours is only ever grouped
    by partial minima or joined, never gathered.
    """
    now = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select("b", "m").union(least)
        now = written(small.toDF("a", "b").distinct())
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            return now.toDF("id", "component")
