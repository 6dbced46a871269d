"""Packing documents into training sequences of a fixed length, with little padding.

Each document's token ids are cut into full sequences and a shorter rest. Only
the histogram of these lengths is packed: lengths are placed longest first, each
on the emptiest pattern of lengths that still has room, and a pattern carries
the number of sequences that use it. However many documents there are, the
histogram has one bin for each length. The pieces then find their place by their
rank among the pieces of the same length.

Patterns that stay short of a full sequence are laid end to end and cut anew, so
that padding stays below one percent whatever the lengths are, even where a
large group of copies has only one.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardfeed.llm.bpe import token_bytes
from boardfeed.llm.tables import documents
from boardfeed.operators.storage import written

BYTE_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE = 1024
END_ID = 0
# Padding that a sequence may keep before its documents are cut to avoid it, as a share.
SPARE = 1 / 128
TEXTS_AT_ONCE = 256

# How this kind of vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteEncoder:
    """Encodes whole texts with a byte-level BPE vocabulary into unsigned 32-bit ids."""

    def __init__(self, file: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=token_bytes(spec), special_tokens=special)
        self.plain = Tokenizer.from_file(file)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        except ValueError:  # very long white space exhausts the fast encoder's pattern search
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=1)
def _encoder(file: str) -> ByteEncoder:
    return ByteEncoder(file)


def encoded_pieces(docs: DataFrame, vocabulary: str, size: int) -> DataFrame:
    """The ids of ``docs(doc_id, text)`` and an end id, in pieces of at most ``size`` ids.

    Returns doc_id, start, length, doc_tokens and ids (little-endian unsigned
    32-bit integers), and for the ranks task and nth: the number of pieces of
    the same length that the task has cut before.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = _encoder(SparkFiles.get(name)), [0] * (size + 1), TaskContext.get().partitionId()
        names = ["doc_id", "start", "length", "doc_tokens", "ids", "nth", "task"]
        for batch in (b.slice(k, TEXTS_AT_ONCE) for b in batches for k in range(0, b.num_rows, TEXTS_AT_ONCE)):
            rows, columns = [], [[] for _ in range(5)]
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(END_ID)).astype("<u4", copy=False)
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    for column, value in zip(columns, (start, len(piece), len(ids), piece.tobytes(), seen[len(piece)]), strict=True):
                        column.append(value)
                    seen[len(piece)] += 1
                    rows.append(row)
            start, length, total, ids, nth = columns
            whole = [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in (start, length, total)), pa.array(ids, pa.binary()), pa.array(nth, pa.int64())]
            yield pa.RecordBatch.from_arrays([*whole, pa.array([task] * len(rows), pa.int64())], names)

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary, nth long, task long")


def pack_lengths(histogram: dict[int, int], size: int, spare: float = SPARE) -> list[tuple[int, int, int, int, int, int]]:
    """Place every length of a histogram, longest first, each time on the shortest pattern.

    Returns slots (length, low, high, copies, first, width): of the pieces of
    this length, those with a rank from low to high - 1 follow each other,
    ``copies`` in a row and ``width`` ids from row to row, from position
    ``first`` on. Sequence s holds the positions from s * size on.
    """
    shortest: list[tuple[int, int, int, tuple]] = []  # ids used, age, sequences, ((length, copies), ...)
    age = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if shortest and shortest[0][0] + length <= size:
                used, _, count, pattern = heapq.heappop(shortest)
                taken, copies = min(count, left), 1
                if taken < count:
                    age += 1
                    heapq.heappush(shortest, (used, age, count - taken, pattern))
            else:  # new sequences, with as many pieces of this length as fit
                used, pattern = 0, ()
                copies = min(left, size // length)
                taken = left // copies
            left -= taken * copies
            age += 1
            heapq.heappush(shortest, (used + copies * length, age, taken, (*pattern, (length, copies))))
    slots, ranks, position = [], dict.fromkeys(histogram, 0), 0
    full = [p for p in shortest if size - p[0] <= spare * size]
    loose = sorted(p for p in shortest if size - p[0] > spare * size)
    for patterns, aligned in ((full, True), (loose, False)):
        for used, _, count, pattern in patterns:
            width, at = size if aligned else used, position
            for length, copies in pattern:
                low = ranks[length]
                ranks[length] = high = low + count * copies
                slots.append((length, low, high, copies, at, width))
                at += length * copies
            position += count * width
    return slots


def pack_documents(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE, spare: float = SPARE) -> DataFrame:
    """Pack all ``docs(doc_id, text)`` into sequences of at most ``size`` tokens.

    A document is its text's ids and one end id, so null and empty texts are one
    token long. Returns one row per piece: doc_id, start (ids of its document
    before it), length, doc_tokens, sequence_id, offset (its first position in
    the sequence) and ids (little-endian unsigned 32-bit integers). Rows with
    the same or no doc_id are packed each by themselves; other columns are
    ignored. ``vocabulary`` is the tokenizer file, by default the byte-level
    one in ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    pieces = written(encoded_pieces(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY), size))
    per_task = written(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    histogram = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(pack_lengths(histogram, size, spare), "slot_length long, low long, high long, copies long, first long, width long")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    # as many slots as the histogram needs, whatever the number of documents
    place = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    nth = F.col("rank") - F.col("low")
    position = F.col("first") + F.floor(nth / F.col("copies")) * F.col("width") + nth % F.col("copies") * F.col("length")
    placed = ranked.join(F.broadcast(slots), place).withColumn("position", position)
    # a piece that crosses the end of a sequence goes on in the next one
    room = size - F.col("position") % size
    start = F.lit(0).cast("long")
    split = placed.withColumn("cut", F.explode(F.when(room < F.col("length"), F.array(start, room)).otherwise(F.array(start))))
    cut = F.col("cut")
    length = F.when(cut == 0, F.least("length", room)).otherwise(F.col("length") - cut)
    return split.select(
        "doc_id",
        (F.col("start") + cut).alias("start"),
        length.alias("length"),
        "doc_tokens",
        F.floor((F.col("position") + cut) / size).alias("sequence_id"),
        ((F.col("position") + cut) % size).alias("offset"),
        F.substring("ids", (4 * cut + 1).cast("int"), (4 * length).cast("int")).alias("ids"),
    )


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """Training sequences from packed pieces: sequence_id, doc_ids and the joined ids."""
    rows = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("pieces", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"]))
    return pieces.groupBy("sequence_id").agg(rows.alias("pieces")).select("sequence_id", F.col("pieces.doc_id").alias("doc_ids"), joined.alias("ids"))


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return pack_documents(documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
