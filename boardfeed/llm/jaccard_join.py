"""Documents whose sets of word n-grams are similar, by a chosen-path join.

Each run sends a document down a path of n-grams sampled from its set with a
random order that all documents share, so two sets take the same step with a
probability equal to their Jaccard similarity. A bucket stops splitting as soon
as it is small enough to compare; only large ones take the next step. Runs are
repeated until a pair at the limit is met with the target recall. Buckets
compare short samples of the sets and only yield rough groups; each text then
moves once to its group, where every pair is compared exactly. Equal word
sequences are one class from the start, and a large group is compared in blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardfeed.llm.components import comparison_cells, components, local_roots, packed
from boardfeed.llm.tables import documents
from boardfeed.llm.textbytes import Words, mix, rolling, slices
from boardfeed.operators.storage import written

NGRAM = 5
MIN_JACCARD = 0.8
RECALL = 0.999
STEPS = 3
BUCKET = 128
BLOCK = 500


def ngrams(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of some texts, and the text of each, in order.

    A text shorter than ``width`` words has one n-gram, all its words.
    """
    hashes, text, size = words.hashes(), words.texts_of_words(), np.diff(words.first)
    run = rolling(hashes, width)
    inside = text[: len(run)] == text[width - 1 :][: len(run)]
    found, owner = [run[inside]], [text[: len(run)][inside]]
    for n in range(1, width):
        short = np.flatnonzero(size == n)
        if len(short):
            found.append(rolling(hashes, n)[words.first[short]])
            owner.append(short)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return found[order], owner[order]


def sampled_steps(words: Words, width: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text with words, the first n-gram of its set in each of ``n`` random orders."""
    found, owner = ngrams(words, width)
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else owner
    steps = np.empty((len(first), n), np.uint64)
    seeds = mix(np.arange(1, 2 * n + 1, dtype=np.uint64))
    for k in range(n if len(first) else 0):
        steps[:, k] = np.minimum.reduceat((found ^ seeds[2 * k]) * (seeds[2 * k + 1] | np.uint64(1)), first)
    return owner[first], steps.view(np.int64)


def _segments(table: pa.Table, group: str) -> tuple[pa.Table, np.ndarray]:
    """The rows ordered by comparison block and id, and the end of each row's block."""
    table = table.sort_by([(c, "ascending") for c in (group, "low", "high", "id")]).combine_chunks()
    keys = np.stack([table[c].to_numpy() for c in (group, "low", "high")], 1)
    edges = np.flatnonzero(np.r_[(np.diff(keys, axis=0) != 0).any(1), True]) + 1
    return table, edges[np.searchsorted(edges, np.arange(len(keys)), "right")]


def _across(table: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the block of each pair is the one that compares it."""
    low, high, part = (table[c].to_numpy() for c in ("low", "high", "part"))
    return (low[a] == high[a]) | (part[a] != part[b])


def rough_links(table: pa.Table, least: int) -> pa.Table:
    """Links within buckets between sets that agree in at least ``least`` sampled steps, as stars."""
    table, end = _segments(table, "bucket")
    ids = table["id"].to_numpy()
    steps = table["steps"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    found, row, k = [], np.arange(len(ids)), 1
    while len(row := row[row + k < end[row]]):
        near = np.count_nonzero(steps[row] == steps[row + k], axis=1) >= least
        near &= _across(table, row, row + k)
        found.append(np.stack([row[near], row[near] + k]))
        k += 1
    a, b = np.concatenate([np.zeros((2, 0), int), *found], 1)
    root = local_roots(len(ids), a, b)
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return pa.table({"a": ids[linked], "b": ids[root[linked]]})


def exact_links(table: pa.Table, width: int, limit: float) -> pa.Table:
    """Links of one pack of groups: id, links (other documents, copies included) and root."""
    table, end = _segments(table, "cluster")
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    grams, owners = [], []
    for words in slices(table["text"]):
        found, owner = ngrams(words, width)
        grams.append(found)
        owners.append(owner + words.row)
    grams, owners = np.concatenate(grams), np.concatenate(owners)
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    new = np.r_[True, (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])][: len(grams)]
    grams, owners = grams[new], owners[new]
    first = np.searchsorted(owners, np.arange(len(ids) + 1))
    links, pairs, start = np.zeros(len(ids), np.int64), [], 0
    while start < len(ids):
        stop = end[start]
        size = np.diff(first[start : stop + 1]).astype(np.float64)
        own, row = grams[first[start] : first[stop]], owners[first[start] : first[stop]] - start
        _, column, count = np.unique(own, return_inverse=True, return_counts=True)
        both = count[column] > 1  # n-grams of one document don't count towards any overlap
        row, column = row[both], np.unique(column[both], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((stop - start, stop - start), np.float64)
        for low in range(0, column[-1] + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [low, low + 4096])
            held = np.zeros((stop - start, column[b - 1] - low + 1), np.float32)
            held[row[a:b], column[a:b] - low] = 1
            common += held @ held.T
        close = np.triu(common >= limit * (size[:, None] + size - common) - 1e-9, 1) & (common > 0)
        a, b = np.nonzero(close)
        pairs.append(np.stack([a, b]) + start)
        start = stop
    a, b = np.concatenate([np.zeros((2, 0), int), *pairs], 1)
    kept = _across(table, a, b)
    a, b = a[kept], b[kept]
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    root = local_roots(len(ids), a, b)
    linked = np.unique(np.concatenate([a, b]))
    return pa.table({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})


def _bucketed(sets: DataFrame, runs: int, steps: int) -> DataFrame:
    """bucket and id for every run, each bucket split further while it is large."""
    path = [F.xxhash64("run", F.slice("steps", F.col("run") * steps + 1, k + 1)) for k in range(steps)]
    rows = sets.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1)))).select("id", path[0].alias("bucket"), F.array(*path).alias("path"))
    for k in range(1, steps):
        large = rows.groupBy("bucket").count().where(F.col("count") > BUCKET).select("bucket", F.lit(True).alias("large"))
        rows = rows.join(large, "bucket", "left").select("id", F.when(F.col("large"), F.col("path")[k]).otherwise(F.col("bucket")).alias("bucket"), "path")
    return rows.select("id", "bucket")


def near_documents(docs: DataFrame, limit: float = MIN_JACCARD, width: int = NGRAM, recall: float = RECALL) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` by similar sets of ``width``-word n-grams.

    Returns, for every row, doc_id, class_id (smallest doc_id that links lead
    to), n_links (other documents with a Jaccard similarity of at least
    ``limit``, copies included) and kept (whether doc_id is class_id). Words are taken
    as they stand between white space. Null and empty texts and rows without
    doc_id link with nothing. Rows that share a doc_id count as copies if their
    texts are equal.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - limit**STEPS))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch["text"]):
                text, steps = sampled_steps(words, width, runs * STEPS)
                joined, at = words.spaced()
                joined, at = joined.tobytes(), at[words.first]
                keys = [hashlib.blake2b(joined[at[t] : at[t + 1]], digest_size=16).digest() for t in text]
                rows = [batch["doc_id"].take(pa.array(text + words.row)), pa.array(keys, pa.binary()), pa.array(list(steps), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(rows, ["id", "content", "steps"])

    usable = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = written(usable.mapInArrow(sketch, "id long, content binary, steps array<long>"))
    classes = written(sketches.groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("steps").alias("steps")))

    sets = classes.select("id", "steps")
    cells = comparison_cells(_bucketed(sets, runs, STEPS), "bucket", "id", BUCKET)
    packs = 1 + classes.count() * runs // 20_000
    agreeing = math.floor(runs * STEPS * (limit - 0.35))  # far below the expected share, so that chance loses no pair
    rough = packed(cells, "bucket", packs).join(sets, "id").groupBy("pack").applyInArrow(lambda t: rough_links(t, agreeing), "a long, b long")
    members = components(rough)
    members = members.union(members.select("component", "component")).distinct().toDF("id", "cluster")

    groups = written(members)
    cells = packed(comparison_cells(groups, "cluster", "id", BLOCK), "cluster", 1 + groups.count() // BLOCK)
    # the plan for a large corpus at every size: texts and groups meet by id
    texts = usable.withColumnRenamed("doc_id", "id").join(cells.hint("merge"), "id").join(classes.select("id", "copies"), "id")
    links = written(texts.groupBy("pack").applyInArrow(lambda t: exact_links(t, width, limit), "id long, links long, root long"))
    final = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))

    per_class = (
        classes.select("content", "id", "copies").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(final, "id", "left")
        .select("content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("class_id"))
    )
    per_document = sketches.select("id", "content").join(per_class, "content").select("id", "n_links", "class_id").distinct()
    doc_id = F.col("doc_id").cast("long")
    return docs.select("doc_id").join(per_document, doc_id == F.col("id"), "left").select(
        "doc_id", F.coalesce("class_id", doc_id).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("class_id") == doc_id, F.lit(True)).alias("kept"),
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    return near_documents(documents(spark, folder))
