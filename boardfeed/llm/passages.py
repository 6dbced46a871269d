"""Remove passages that also stand in an earlier document, exact to the word.

A window is 13 consecutive words. Every window has a minimiser, its longest
word (by hash among equals), and consecutive windows mostly share it. Such a
run of windows travels as one packed string to the bucket of its minimiser,
where all windows of equal words meet: sorting them shows the first document of
each. Documents are handled in groups of bounded size. A string that many
documents of a group share is sent once, and the answer, which of its windows
have an earlier holder elsewhere, comes back to the group once. Words that would
draw too many windows to one bucket are no minimisers: their windows go by the
next word in rank, or by their own hash if they hold no other word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardfeed.llm.tables import documents
from boardfeed.llm.textbytes import Spans, Words, rolling, slices

WINDOW = 13
GROUP_BYTES = 2 << 20
BUCKET_BYTES = 8 << 20
LAST_ID = 2**63 - 1
# One document in so many tells which words are too common; the choice only decides where windows meet.
SAMPLED = 64
# Most words that can be too common at once, which bounds what is sent to every task.
MOST_COMMON = 1_000_000
NONE_COMMON = np.zeros(0, np.uint64)


class Runs:
    """The windows of some texts, in runs of consecutive windows with the same minimiser.

    Window ``w`` starts at word ``window[w]``; run ``r`` holds the windows
    ``first[r]:first[r + 1]`` and the words ``start[r]:end[r]``.
    """

    def __init__(self, words: Words, common: np.ndarray = NONE_COMMON) -> None:
        hashes, text = words.hashes(), words.texts_of_words()
        n = max(0, len(hashes) - WINDOW + 1)
        length = np.minimum(words.end - words.start, 255).astype(np.uint64)
        rank = (np.uint64(255) - length << np.uint64(56)) | (hashes >> np.uint64(8))
        if len(common):
            rank[np.isin(hashes, common)] |= np.uint64(255 << 56)
        best, at = rank[:n].copy(), np.arange(n)
        for k in range(1, WINDOW):
            other = rank[k : k + n]
            lower = other < best
            best[lower], at[lower] = other[lower], np.flatnonzero(lower) + k
        by_itself = best >> np.uint64(56) == 255  # all its words are too common
        at[by_itself] = len(hashes) + np.flatnonzero(by_itself)
        self.window = np.flatnonzero(text[:n] == text[WINDOW - 1 :][:n])
        at, self.text = at[self.window], text[self.window]
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1]) | (self.text[1:] != self.text[:-1])
        self.first = np.concatenate([np.flatnonzero(new), [len(at)]])
        self.start, self.end = self.window[self.first[:-1]], self.window[self.first[1:] - 1] + WINDOW
        self.hash = Spans(hashes).hash(self.start, self.end)
        self.window_hash = rolling(hashes, WINDOW)[self.window]
        at = at[self.first[:-1]]
        self.minimiser = self.window_hash[self.first[:-1]]
        self.by_word = at < len(hashes)
        self.minimiser[self.by_word] = hashes[at[self.by_word]]


def _group(table: pa.Table) -> tuple[np.ndarray, Words]:
    """The documents of a group by rising id, their ids and words."""
    table = table.sort_by("id")
    (words,) = slices(pa.concat_arrays(table["text"].cast(pa.large_string()).chunks), size=LAST_ID // 2)
    return table["id"].to_numpy(), words


def common_words(docs: DataFrame, total: int) -> np.ndarray:
    """Hashes of the words that would draw more than a bucket's share of ``total`` bytes of text.

    Repeats the count without the words found, as their windows go elsewhere.
    """
    some = docs.where(F.pmod(F.xxhash64(F.lit(2), "doc_id", F.octet_length("text")), F.lit(SAMPLED)) == 0).select("text")
    most, common = max(BUCKET_BYTES, 3 * total // MOST_COMMON), NONE_COMMON
    while True:
        found = some.mapInArrow(_drawn(common), "word long, size long").groupBy("word").agg(F.sum("size").alias("size"))
        new = found.where(F.col("size") * SAMPLED > most).select("word").toArrow()["word"].to_numpy().view(np.uint64)
        if not len(new):
            return common
        common = np.concatenate([common, new])


def _drawn(common: np.ndarray):
    """Bytes of the runs that each minimiser draws, but for windows that go by their own hash."""

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch["text"].cast(pa.large_string())):
                runs = Runs(words, common)
                word, place = np.unique(runs.minimiser[runs.by_word], return_inverse=True)
                size = (words.end[runs.end - 1] - words.start[runs.start])[runs.by_word]
                yield pa.record_batch({"word": word.view(np.int64), "size": np.bincount(place, size, len(word)).astype(np.int64)})

    return drawn


def packed_runs(table: pa.Table, n_buckets: int, common: np.ndarray = NONE_COMMON) -> pa.Table:
    """The distinct runs of one group of documents, packed by bucket, with the first document of each."""
    ids, words = _group(table)
    runs = Runs(words, common)
    _, kept = np.unique(runs.hash, return_index=True)  # the first of equal runs has the smallest id
    bucket = (runs.minimiser[kept] % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    kept, bucket = kept[order], bucket[order]
    text, at = words.spaced()
    text = text.tobytes()
    strings = [text[a : b - 1] for a, b in zip(at[runs.start[kept]].tolist(), at[runs.end[kept]].tolist(), strict=True)]
    holders = ids[runs.text[runs.first[kept]]]
    edges = np.flatnonzero(np.r_[True, np.diff(bucket) != 0, True]) if len(bucket) else np.zeros(1, int)
    packs = [b"\n".join(strings[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
    return pa.table({
        "bucket": pa.array(bucket[edges[:-1]], pa.int64()),
        "part": pa.array(np.full(len(packs), table["part"][0].as_py()), pa.int64()),
        "size": pa.array([len(p) for p in packs], pa.int64()),
        "runs": pa.array([pa.compress(p, "zstd", asbytes=True) for p in packs], pa.binary()),
        "holders": pa.array([holders[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)], pa.binary()),
    })


def earlier_elsewhere(table: pa.Table) -> pa.Table:
    """For the runs of one bucket, the windows that a smaller document of another group holds.

    Answers each group with the hashes of its runs and a bit for each window.
    """
    packs = [pa.decompress(r.as_py(), s.as_py(), "zstd", asbytes=True) for r, s in zip(table["runs"], table["size"], strict=True)]
    holder = np.frombuffer(b"".join(table["holders"].to_pylist()), np.int64)
    part = np.repeat(table["part"].to_numpy(), [p.count(b"\n") + 1 for p in packs])
    data = np.frombuffer(b"\n".join(packs), np.uint8)
    words = Words(data, np.concatenate([[0], np.flatnonzero(data == 0x0A) + 1, [len(data)]]), 0)
    hashes, run = words.hashes(), words.texts_of_words()
    n = len(hashes) - WINDOW + 1
    window = np.flatnonzero(run[:n] == run[WINDOW - 1 :])
    key, owner = rolling(hashes, WINDOW)[window], run[window]
    order = np.lexsort((holder[owner], key))
    new = np.r_[True, np.diff(key[order]) != 0]
    first = owner[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    found = order[(holder[first] < holder[owner[order]]) & (part[first] != part[owner[order]])]
    bits = np.zeros(len(holder), np.int64)
    np.bitwise_or.at(bits, owner[found], 1 << (window[found] - words.first[owner[found]]))
    told = np.flatnonzero(bits)
    told = told[np.argsort(part[told], kind="stable")]
    code = Spans(hashes).hash(words.first[told], words.first[told + 1]).view(np.int64)
    edges = np.flatnonzero(np.r_[True, np.diff(part[told]) != 0, True]) if len(told) else np.zeros(1, int)

    def cut(x: np.ndarray) -> list[bytes]:
        return [x[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]

    return pa.table({
        "part": pa.array(part[told][edges[:-1]], pa.int64()),
        "run": pa.array(cut(code), pa.binary()),
        "bits": pa.array(cut(bits[told].astype(np.int16)), pa.binary()),
    })


def without_passages(table: pa.Table, answers: pa.Table, common: np.ndarray = NONE_COMMON) -> pa.Table:
    """The documents of one group without the words of repeated windows."""
    if not table.num_rows:
        return pa.table({"id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
    ids, words = _group(table)
    runs = Runs(words, common)
    repeated = np.zeros(len(runs.window), bool)
    # windows that a smaller document of this group holds
    order = np.lexsort((runs.text, runs.window_hash))
    new = np.r_[True, np.diff(runs.window_hash[order]) != 0][: len(order)]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    repeated[order] = ids[runs.text[first]] < ids[runs.text[order]]
    # windows that a smaller document elsewhere holds
    known = np.frombuffer(b"".join(answers["run"].to_pylist()), np.uint64)
    if len(known):
        bits = np.frombuffer(b"".join(answers["bits"].to_pylist()), np.int16)
        rank = np.argsort(known)
        place = rank[np.minimum(np.searchsorted(known[rank], runs.hash), len(known) - 1)]
        told = np.where(known[place] == runs.hash, bits[place], 0)
        size = np.diff(runs.first)
        step = np.arange(len(runs.window)) - np.repeat(runs.first[:-1], size)
        repeated |= (np.repeat(told, size) >> step & 1).astype(bool)
    cover = np.zeros(len(words.start) + 1, np.int64)
    cover[runs.window[repeated]] += 1
    cover[runs.window[repeated] + WINDOW] -= 1
    kept = np.cumsum(cover)[:-1] == 0
    text, at = words.spaced(kept)
    text, before = text.tobytes(), np.concatenate([[0], np.cumsum(kept)])[words.first]
    texts = [text[at[a] : max(at[a], at[b] - 1)].decode("utf-8", "replace") for a, b in zip(before, before[1:], strict=False)]
    n_words = np.diff(words.first)
    return pa.table({"id": ids, "n_words": n_words, "n_removed": n_words - np.diff(before), "text": pa.array(texts, pa.string())})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut from ``docs(doc_id, text)`` every word in a window that also starts in a smaller doc_id.

    Returns, for every row, doc_id, n_words, n_removed and text, the kept words
    joined by single spaces. Windows are judged on the texts as given. Null and
    empty texts have no words, texts under 13 words lose none. A null doc_id
    counts as the largest; rows that share a doc_id don't cut each other.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts, n_buckets = 1 + total // GROUP_BYTES, 1 + 3 * total // BUCKET_BYTES
    common = common_words(docs, total)
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    rows = docs.select(F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_parts)).alias("part"), doc_id.alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    sent = rows.groupBy("part").applyInArrow(lambda t: packed_runs(t, n_buckets, common), "bucket long, part long, size long, runs binary, holders binary")
    answers = sent.groupBy("bucket").applyInArrow(earlier_elsewhere, "part long, run binary, bits binary")
    cut = rows.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(lambda t, a: without_passages(t, a, common), "id long, n_words long, n_removed long, text string")
    return cut.select(F.when(F.col("id") != LAST_ID, F.col("id")).alias("doc_id"), "n_words", "n_removed", "text")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of the kept text of every document."""
    cut = remove_repeated_passages(documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
