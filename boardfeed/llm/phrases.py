"""Phrase collocations: words that stand together far more often than apart.

Follows the stripes pattern. Each prefix keys an associative counter of the
words that follow it: a stripe. Tasks build the stripes of their texts and send
them to the bucket of their first word, where equal stripes are merged entry by
entry. A merged stripe gives the count of each extension and, summed, of its
prefix, so one structure holds phrases of every length, down to the empty
prefix, whose total is the number of words.

A prefix that makes up much of the corpus would fill one bucket, so its stripe
is cut into parts by the next word and the parts' totals are added afterwards.
Such prefixes are looked for in a sample, which decides only where entries are
counted and never whether.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardfeed.llm.tables import documents
from boardfeed.llm.textbytes import BASE, IS_WORD, LOWER, Words, mix, slices
from boardfeed.operators.storage import written

MAX_WORDS = 3
MIN_COUNT = 10
TOP = 2000
SUBSUMED_PERCENT = 50
SCORE_UNIT = 1_000_000
NO_LANGUAGE = "und"

IS_BREAK = np.zeros(256, bool)
IS_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IS_PHRASE_WORD = IS_WORD & ~IS_BREAK

SLICE = 2 << 20
BUCKET_BYTES = 3 << 20
# Bytes that stripes take for each byte of text, before compression.
STRIPE_BYTES = 3
# The sample that shows which stripes outgrow a bucket: at least so many documents, and this share of them.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_SHARE = 0.001
# Smaller shares of the corpus are never cut, which bounds the list of heavy prefixes.
LEAST_SHARE = 1e-6


def lowered(words: Words) -> Words:
    return Words(LOWER[words.data], words.bounds, words.row, IS_PHRASE_WORD)


def run_lengths(words: Words, most: int) -> np.ndarray:
    """For each word, how many words follow each other from it on without a break, ``most`` at most."""
    piece = np.cumsum(IS_BREAK[words.data])[words.start] if len(words.start) else words.start
    text = words.texts_of_words()
    length = np.ones(len(text), np.int64)
    for k in range(1, most):
        length[: len(text) - k] += (piece[:-k] == piece[k:]) & (text[:-k] == text[k:]) if len(text) > k else 0
    return length


def prefix_codes(hashes: np.ndarray, start: np.ndarray, length: np.ndarray, most: int) -> list[np.ndarray]:
    """Codes of the first 1, 2, ... words of each entry; a shorter entry repeats its own."""
    codes = [mix(hashes[start])]
    for k in range(1, most):
        following = hashes[np.minimum(start + k, max(0, len(hashes) - 1))]
        codes.append(np.where(length > k, mix(codes[-1] * BASE + following), codes[-1]))
    return codes


class Heavy:
    """Prefixes whose stripes are cut into parts, as sorted codes with their numbers of parts."""

    def __init__(self, codes: np.ndarray, parts: np.ndarray) -> None:
        order = np.argsort(codes)
        self.codes, self.parts = codes[order], parts[order]

    def parts_of(self, codes: np.ndarray) -> np.ndarray:
        """The number of parts of each prefix, 0 where its stripe stays whole."""
        if not len(self.codes):
            return np.zeros(len(codes), np.uint64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.parts[at], np.uint64(0))

    def keys(self, codes: list[np.ndarray]) -> np.ndarray:
        """What decides each entry's bucket: its first word, and further words where a stripe is cut."""
        key, cut = codes[0], np.ones(len(codes[0]), bool)
        for shorter, longer in zip(codes, codes[1:], strict=False):
            parts = self.parts_of(shorter)
            cut &= parts > 0
            key = np.where(cut, mix(shorter + longer % np.maximum(parts, np.uint64(1))), key)
        return key


def local_stripes(words: Words, n_buckets: int, heavy: Heavy, most: int) -> Iterator[tuple[int, bytes, bytes]]:
    """The distinct entries of a slice with their counts, packed by bucket."""
    length = run_lengths(words, most)
    codes = prefix_codes(words.hashes(), np.arange(len(length)), length, most)
    _, kept, counts = np.unique(codes[-1] + length.astype(np.uint64), return_index=True, return_counts=True)
    key = heavy.keys([c[kept] for c in codes])
    bucket = (key % np.uint64(n_buckets)).astype(np.int64)
    order = np.lexsort((codes[-1][kept], *(c[kept] for c in codes[-2::-1]), bucket))
    kept, counts, bucket = kept[order], counts[order], bucket[order]
    size = length[kept]
    ends = np.cumsum(size)
    text, at = words.spaced(np.repeat(kept - ends + size, size) + np.arange(size.sum()))
    text[at[ends] - 1] = 0x0A
    edges = np.flatnonzero(np.r_[True, np.diff(bucket) != 0, True]) if len(bucket) else np.zeros(1, int)
    borders, text = np.r_[0, at[ends]], text.tobytes()
    for a, b in zip(edges.tolist(), edges[1:].tolist(), strict=False):
        yield int(bucket[a]), text[borders[a] : borders[b]], counts[a:b].astype("<u4").tobytes()


def merged_stripes(table: pa.Table, heavy: Heavy, most: int, min_count: int) -> pa.Table:
    """Counts of all prefixes in one bucket of a language, the empty one included.

    Counts below ``min_count`` are left out unless other buckets may hold more.
    """
    packs = [pa.decompress(e.as_py(), s.as_py(), "zstd", asbytes=True) for e, s in zip(table["entries"], table["size"], strict=True)]
    data = np.frombuffer(b"".join(packs), np.uint8)
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), "<u4").astype(np.int64)
    words = Words(data, np.concatenate([[0], np.flatnonzero(data == 0x0A) + 1]), 0)
    first, length = words.first[:-1], np.diff(words.first)
    codes = prefix_codes(words.hashes(), first, length, most)
    phrases, sizes, totals = [""], [0], [int(counts.sum())]
    for k, code in enumerate(codes, 1):
        long_enough = np.flatnonzero(length >= k)
        distinct, at, back = np.unique(code[long_enough], return_index=True, return_inverse=True)
        total = np.bincount(back, counts[long_enough], len(distinct)).astype(np.int64)
        told = np.flatnonzero((total >= min_count) | (heavy.parts_of(distinct) > 0))
        entry = long_enough[at[told]]
        begin, end = words.start[first[entry]], words.end[first[entry] + k - 1]
        phrases += [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
        sizes += [k] * len(told)
        totals += total[told].tolist()
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.string()), "words": pa.array(sizes, pa.int64()), "n": pa.array(totals, pa.int64())})


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """The texts of a batch for each of its languages."""
    table = pa.table({"lang": batch["lang"], "text": batch["text"].cast(pa.large_string())}).sort_by("lang")
    langs = table["lang"].combine_chunks().dictionary_encode()
    edges = np.flatnonzero(np.r_[True, np.diff(langs.indices.to_numpy()) != 0, True]) if len(langs) else [0]
    for a, b in zip(edges, edges[1:], strict=False):
        yield table["lang"][a].as_py(), table["text"].slice(a, b - a)


def heavy_prefixes(docs: DataFrame, n_buckets: int, most: int) -> Heavy:
    """Prefixes that, judged by a sample of documents, make up more than half a bucket."""
    share = min(1.0, max(SAMPLE_SHARE, SAMPLE_DOCUMENTS / max(1, docs.count())))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in map(lowered, slices(batch["text"], SLICE)):
                length = run_lengths(words, most)
                codes = prefix_codes(words.hashes(), np.arange(len(length)), length, most)
                for k, code in enumerate(codes[:-1], 1):
                    distinct, n = np.unique(code[length >= k], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n), pa.array(np.full(len(n), k))], ["code", "n", "words"])

    found = written(docs.sample(share, seed=3).select("text").mapInArrow(counted, "code long, n long, words long").groupBy("code", "words").agg(F.sum("n").alias("n")))
    total = found.where("words = 1").agg(F.sum("n")).first()[0] or 1
    part = total * max(LEAST_SHARE, 0.5 / n_buckets)
    rows = found.where(F.col("n") > part).groupBy("code").agg(F.sum("n").alias("n")).collect()
    return Heavy(np.array([r.code for r in rows], np.int64).view(np.uint64), np.array([1 + r.n // part for r in rows], np.uint64))


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Count all phrases of up to ``max_words`` words in ``docs(text, lang)`` by language.

    Returns lang, phrase, words and n for phrases found ``min_count`` times or
    more, and for each language an empty phrase with its number of words.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = 1 + STRIPE_BYTES * total // BUCKET_BYTES
    heavy = heavy_prefixes(docs, n_buckets, max_words)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in by_language(batch):
                for words in map(lowered, slices(texts, SLICE)):
                    packs = list(local_stripes(words, n_buckets, heavy, max_words))
                    columns = [
                        pa.array([lang] * len(packs), pa.string()),
                        pa.array([b for b, _, _ in packs], pa.int64()),
                        pa.array([len(e) for _, e, _ in packs], pa.int64()),
                        pa.array([pa.compress(e, "zstd", asbytes=True) for _, e, _ in packs], pa.binary()),
                        pa.array([c for _, _, c in packs], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "size", "entries", "counts"])

    stripes = docs.mapInArrow(sent, "lang string, bucket long, size long, entries binary, counts binary")
    merged = stripes.groupBy("lang", "bucket").applyInArrow(lambda t: merged_stripes(t, heavy, max_words, min_count), "lang string, phrase string, words long, n long")
    whole = merged.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return whole.where((F.col("n") >= min_count) | (F.col("words") == 0))


def part(phrase: str, start, length):
    """``length`` words of a phrase from word ``start`` on, counted from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP, subsumed_percent: int = SUBSUMED_PERCENT) -> DataFrame:
    """The strongest phrases of each language in ``docs(text, lang)``.

    ASCII letters are lower-cased; phrases don't cross punctuation or lines. A
    phrase of 2 to ``max_words`` words found a times is cut in two parts, found
    l and r times, where a * a / (l * r) is lowest; that share in millionths is
    its score. A phrase goes if a longer one holds it in ``subsumed_percent``
    percent of its occurrences or more. Returns for the ``top`` phrases of each
    language lang, rank, phrase, a, l, r, n (words of the language) and score.
    Null languages count as one language, null and empty texts have no words;
    repeated documents count each time. Other columns are ignored.
    """
    counts = written(phrase_counts(docs, max_words, min_count))
    found = counts.where("words > 1").withColumnRenamed("n", "a")
    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1).cast("long"), F.col("words") - 1)))
    left = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    sides = cuts.withColumns({"head": part("phrase", F.lit(1), F.col("cut")), "tail": part("phrase", F.col("cut") + 1, F.col("words") - F.col("cut"))})
    scored = sides.join(left, ["lang", "head"]).join(right, ["lang", "tail"])
    a, l, r = (F.col(c).cast("decimal(18,0)") for c in "alr")
    scored = scored.withColumn("score", F.call_function("div", F.lit(SCORE_UNIT).cast("decimal(7,0)") * (a * a).cast("decimal(31,0)"), l * r))
    weakest = scored.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    # the most occurrences of any longer phrase that holds a phrase
    inner = found.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2).cast("long"), F.col("words") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1).cast("long"), F.col("words") - F.col("size") + 1)))
    longer = inner.groupBy("lang", part("phrase", F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < subsumed_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "least.l", "least.r", "n", "least.score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(documents(spark, folder))
