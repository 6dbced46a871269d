"""Quality rules: plain counts, then a likelihood ratio of hashed n-grams.

Two multinomials over hashed words and word pairs are compared: one of trusted
texts, one of the whole corpus. A document's mean log ratio tells how much its
wording belongs to the trusted texts, whatever its length. Every document is
judged by the same fixed threshold. All steps are DataFrame expressions that
Spark runs without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boardfeed.llm.tables import corpus_table, documents
from boardfeed.operators.storage import written

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50
BUCKETS = 1 << 14
TRUSTED_ROWS = 10_000
LEAST_RATIO = -0.06
SMOOTHING = 1.0


def with_words(docs: DataFrame) -> DataFrame:
    """Adds words, the runs of characters between white space; null texts have none."""
    text = F.coalesce("text", F.lit(""))
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return docs.withColumn("words", F.array_remove(F.split(text, " "), ""))


def _shifted(way: str, x: Column) -> Column:
    return F.call_function(f"shift{way}", x, F.col("bits"))


def base_counts(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to rows with text and words.

    For the last one, three-word windows are hashed. Where a text repeats one,
    each hash moves above the window's position, and sorting brings equal
    windows together. The positions of those found twice or more then cover up
    to three new words each.
    """
    text, n = F.coalesce("text", F.lit("")), F.size("words")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    starts = F.when(n >= 3, F.sequence(F.lit(0), n - 3)).otherwise(F.array().cast("array<int>"))
    window = F.transform(starts, lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    counted = (
        docs.withColumn("n_words", n.cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"))
        .withColumn("lines", lines).withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).drop("lines")
        .withColumn("bits", F.ceil(F.log2(n + 1)).cast("int")).withColumn("windows", window)
    )
    placed = F.sort_array(F.transform("windows", lambda x, i: _shifted("left", x).bitwiseOR(i.cast("long"))))
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    counted = counted.withColumn("windows", F.when(repeats, placed).otherwise(F.array().cast("array<bigint>")))
    code = lambda x: _shifted("right", x)
    twice = F.filter("windows", lambda x, i: (code(x) == code(F.get("windows", i + 1))) | (code(x) == code(F.get("windows", i - 1))))
    places = F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(_shifted("left", F.lit(1).cast("long")) - 1)))
    three = F.lit(3).cast("long")
    new = F.transform("places", lambda x, i: F.least(three, F.coalesce(F.get("places", i + 1) - x, three)))
    covered = F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)
    return counted.withColumn("places", places).withColumn("n_repeat_words", covered).drop("places", "windows", "bits")


def with_buckets(rows: DataFrame) -> DataFrame:
    """One row for each word, with one, the bucket of the word, and two, that of the word and the next."""
    pairs = F.arrays_zip(F.col("words").alias("word"), F.slice("words", F.lit(2), F.size("words")).alias("next"))
    each = rows.withColumn("pair", F.explode_outer(pairs)).drop("words")
    bucket = lambda *x: F.pmod(F.xxhash64(*x), F.lit(BUCKETS)).cast("int")
    return each.select("*", bucket("pair.word").alias("one"), bucket("pair.word", "pair.next").alias("two")).drop("pair")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """weights, one array: for each bucket the log of its share in trusted texts over its share in all texts.

    ``trusted(doc_id)`` has a bounded number of rows; the corpus side counts all.
    """

    def counts(rows: DataFrame, name: str) -> DataFrame:
        each = with_buckets(with_words(rows.select("text")).select("words").where(F.size("words") > 0))
        return each.select(F.explode(F.array("one", "two")).alias("bucket")).groupBy("bucket").agg(F.count("*").alias(name))

    buckets = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    both = buckets.join(counts(docs, "everywhere"), "bucket", "left").join(counts(docs.join(F.broadcast(trusted), "doc_id"), "trusted"), "bucket", "left").na.fill(0)
    total = lambda c: F.sum(c).over(Window.partitionBy())
    share = lambda c: (F.col(c) + SMOOTHING) / (total(c) + SMOOTHING * BUCKETS)
    rated = both.select("bucket", F.log(share("trusted") / share("everywhere")).alias("weight"))
    ordered = F.sort_array(F.collect_list(F.struct("bucket", "weight")))
    return rated.agg(F.transform(ordered, lambda x: x["weight"]).alias("weights"))


def judge_quality(docs: DataFrame, trusted: DataFrame, least: float = LEAST_RATIO) -> DataFrame:
    """Judge every row of ``docs(doc_id, text)`` by the base rules and the likelihood ratio.

    Returns doc_id, the base counts, base_failed, ratio (mean log ratio over
    words and pairs) and kept: not base_failed and a ratio of at least
    ``least``. Null and empty texts have no words and fail the base rules.
    ``trusted(doc_id)`` names at most TRUSTED_ROWS texts of known quality.
    """
    weights = written(log_ratios(docs, trusted)).scalar()
    counted = base_counts(with_words(docs.select("doc_id", "text"))).drop("text").withColumn("row", F.monotonically_increasing_id())
    each = with_buckets(counted)
    keys = [c for c in each.columns if c not in ("one", "two")]
    ratio = F.avg(F.get(weights, F.col("one")) + F.get(weights, F.col("two"))) / 2
    judged = each.groupBy(*keys).agg(ratio.alias("ratio")).drop("row")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= least))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and verdict for every document."""
    good = corpus_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    return judge_quality(documents(spark, folder), good.orderBy(F.xxhash64("doc_id")).limit(TRUSTED_ROWS))
