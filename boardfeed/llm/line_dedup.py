"""Remove blocks of lines that a document shares, in order, with an earlier one.

Documents that overlap are found by line hashes. Each document is paired with
the first holder of every line it shares, of every two shared lines in a row, of
every three adjacent lines, and of all its shared lines together. Single lines
alone would not do: their first holders may have them in another order or
without the lines around them. A line in n documents still gives n pairs, not n
squared, and no line is too common to count. Each pair is aligned by a patience
diff: lines that occur once on both sides are the anchors, the longest run of
anchors in the same order on both sides is kept, and the gaps between anchors
are aligned the same way. The aligned blocks are deleted from the later
document. Only line hashes are shuffled for this; the texts move once, to be cut.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from boardfeed.llm.tables import documents
from boardfeed.operators.storage import written

MIN_BLOCK_WORDS = 3


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence of ``pairs`` (sorted by first) whose seconds rise."""
    tops: list[int] = []
    at: list[int] = []
    back = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        k = bisect_left(tops, b)
        back[i] = at[k - 1] if k else -1
        tops[k : k + 1], at[k : k + 1] = [b], [i]
    found, i = [], at[-1] if at else -1
    while i >= 0:
        found.append(pairs[i])
        i = back[i]
    return found[::-1]


def patience_pairs(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Aligned positions of two line sequences, in order."""
    matched, todo = [], [(0, len(later), 0, len(earlier))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and later[a] == earlier[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and later[a_end - 1] == earlier[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        n_a, n_b = Counter(later[a:a_end]), Counter(earlier[b:b_end])
        where = {x: i for i, x in enumerate(earlier[b:b_end], b) if n_b[x] == 1}
        anchors = _rising([(i, where[x]) for i, x in enumerate(later[a:a_end], a) if n_a[x] == 1 and x in where])
        if anchors:
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            matched += anchors
            todo += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges, edges[1:], strict=False)]
            continue
        # only repeated lines are left: the k-th here goes with the k-th there
        places = defaultdict(list)
        for j in range(b, b_end):
            places[earlier[j]].append(j)
        seen: Counter = Counter()
        pairs = []
        for i in range(a, a_end):
            k, x = seen[later[i]], later[i]
            seen[x] += 1
            if k < len(places.get(x, ())):
                pairs.append((i, places[x][k]))
        matched += _rising(pairs)
    return sorted(matched)


def aligned_blocks(later: list[tuple[int, int, int]], earlier: list[tuple[int, int, int]], min_words: int) -> list[int]:
    """Line numbers of ``later`` in aligned blocks of at least ``min_words`` words.

    Both sides are lists of (line number, line hash, words); a block is a run
    of lines that follow each other on both sides.
    """
    found: list[int] = []
    block: list[int] = []
    words, last = 0, (-2, -2)
    for i, j in patience_pairs([x[1] for x in later], [x[1] for x in earlier]):
        here = (later[i][0], earlier[j][0])
        if here != (last[0] + 1, last[1] + 1):
            found += block if words >= min_words else []
            block, words = [], 0
        block.append(here[0])
        words, last = words + later[i][2], here
    return found + (block if words >= min_words else [])


def _run_hashes(lines: Column) -> Column:
    """Hashes of the runs of ``lines`` (at, hash, words) that an earlier document may hold as a whole.

    These are any two neighbours, with or without other lines between them,
    any three adjacent lines, and all lines. A block has at least
    ``MIN_BLOCK_WORDS`` words, so each of its lines is in a run of three that
    is long enough.
    """

    def runs(line: Column, i: Column) -> Column:
        second, third = F.get(lines, i + 1), F.get(lines, i + 2)
        two = F.xxhash64(line["hash"], second["hash"], second["at"] == line["at"] + 1)
        three = F.xxhash64(line["hash"], second["hash"], third["hash"])
        return F.array(F.when(second.isNotNull(), two), F.when(third["at"] == line["at"] + 2, three))

    whole = F.xxhash64(F.transform(lines, lambda line: line["hash"]))
    return F.array_distinct(F.array_compact(F.concat(F.flatten(F.transform(lines, runs)), F.array(whole))))


def repeated_lines(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """doc_id and removed (line numbers from 0) of documents with lines to delete."""
    line = F.trim("line")
    lines = (
        docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(line != "")
        .select("doc_id", "at", F.xxhash64(line).alias("hash"), F.size(F.split(line, r"\s+")).alias("words"))
    )
    holders = lines.groupBy("hash").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("holder < last")
    shared = lines.join(holders.select("hash", "holder"), "hash")
    sequences = written(shared.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "hash", "words"))).alias("lines"),
        F.collect_set(F.when(F.col("holder") < F.col("doc_id"), F.col("holder"))).alias("holders"),
    ))
    runs = sequences.select("doc_id", F.explode(_run_hashes(F.col("lines"))).alias("run"))
    first = runs.groupBy("run").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("holder < last")
    by_run = runs.join(first, "run").where("doc_id > holder").select("doc_id", "holder")
    pairs = sequences.select("doc_id", F.explode("holders").alias("holder")).union(by_run).distinct()
    sequences = sequences.drop("holders")
    both = pairs.join(sequences.withColumnRenamed("lines", "later"), "doc_id").join(
        sequences.select(F.col("doc_id").alias("holder"), F.col("lines").alias("earlier")), "holder"
    )

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(lines: pa.Scalar) -> list[tuple[int, int, int]]:
            return [(r["at"], r["hash"], r["words"]) for r in lines.as_py()]

        for batch in batches:
            found = [aligned_blocks(rows(a), rows(b), min_words) for a, b in zip(batch["later"], batch["earlier"], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int32()))], ["doc_id", "found"])

    kind = dict(docs.dtypes)["doc_id"]
    found = both.select("doc_id", "later", "earlier").mapInArrow(aligned, f"doc_id {kind}, found array<int>")
    return found.where(F.size("found") > 0).groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("removed"))


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(text: str | None, gone: object) -> str | None:
        if text is None or gone is None:
            return text
        gone = set(gone)
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([cut(t, g) for t, g in zip(texts, removed, strict=True)], dtype=object)


def dedup_lines(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``docs`` with aligned repeats of earlier documents cut from ``text``.

    Keeps every row and column and adds n_removed_lines. The earlier document
    is the one with the smaller doc_id. A block of fewer than ``min_words``
    words stays; with a ``min_words`` above 3, a block of short lines may also
    stay if its parts were first in different documents. Null and empty texts and rows without doc_id stay as they
    are; rows that share a doc_id count as one document and lose the same lines.
    """
    removed = repeated_lines(docs, min_words).withColumnRenamed("doc_id", "cut_doc_id").withColumnRenamed("removed", "cut_lines")
    joined = docs.join(removed, docs["doc_id"] == removed["cut_doc_id"], "left")
    text = F.when(F.col("cut_lines").isNull(), docs["text"]).otherwise(_without_lines(docs["text"], F.col("cut_lines")))
    kept = [text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "n_removed_lines"]
    return joined.select(*kept, F.when(F.col("cut_lines").isNull(), 0).otherwise(F.size("cut_lines")).alias("n_removed_lines"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after line dedup and the number of lines cut."""
    return dedup_lines(documents(spark, folder).select("doc_id", "text"))
