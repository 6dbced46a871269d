"""Mix sources to target weights by thresholds on a hash of each document.

Every document has a fixed pseudo-random position. A source's budget is met by
taking the documents below a threshold, so a larger budget takes a superset.
The threshold comes from a histogram of words by source and position bucket:
the bucket in which the running sum passes the budget is split again, until it
holds one document. No document is ever sorted, and each round reads only the
narrow table of sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boardfeed.llm.tables import documents
from boardfeed.operators.storage import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
POSITION_BITS, BUCKET_BITS = 60, 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """source, source_size and target words of every source of ``sizes(source, size)``.

    Sources in code-point order, null last, take the weights in turn. The
    budget is ``share`` of all words, split by weight; a source gets at most
    ``most`` times its own size and the rest is split again among the others.
    In order of size per weight the full sources come first, so two running
    sums tell which are full and what the others get per unit of weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
    )
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everything, before = Window.partitionBy(), by_room.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    rated = sources.withColumn("rate", left / weight_left).withColumn("full", F.col("cap") <= F.col("rate") * F.col("weight"))
    rate = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), "rate"))).over(everything)["rate"]
    target = F.when(F.col("full"), F.col("cap")).otherwise(rate * F.col("weight"))
    return rated.select("source", "source_size", target.alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: whole repeats of all documents, and the position below which one more is taken."""
    size, target = F.col("source_size"), F.col("target")
    whole = F.when(size > 0, F.floor(target / size)).otherwise(0).cast("long")
    cuts = written(targets.select("*", whole.alias("whole"), F.lit(0).cast("long").alias("cut"), (target - whole * size).alias("budget"), F.lit(True).alias("open")))
    width = POSITION_BITS
    while width > 0 and cuts.where("open").limit(1).count():
        outer, width = width, width - BUCKET_BITS
        asked = cuts.where("open").select(F.col("source").alias("asked"), "cut", "budget")
        inside = (F.col("position") >= F.col("cut")) & (F.col("position") < F.col("cut") + F.lit(1 << outer))
        histogram = (
            sizes.join(asked, F.expr("source <=> asked")).where(inside)
            .groupBy("asked", F.shiftright("position", width).alias("bucket"), "budget")
            .agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        )
        running = F.sum("words").over(Window.partitionBy("asked").orderBy("bucket"))
        passed = (
            histogram.withColumn("upto", running).where(F.col("upto") > F.col("budget"))
            .groupBy("asked").agg(F.min(F.struct("bucket", "upto", "words", "n")).alias("b"))
            .select("asked", F.shiftleft(F.col("b.bucket"), width).alias("edge"), (F.col("b.upto") - F.col("b.words")).alias("below"), F.col("b.words").alias("words"), F.col("b.n").alias("n"))
        )
        # a bucket with one document, or the last split, is taken whole when that comes nearer to the budget
        rest = F.col("budget") - F.col("below")
        last = (F.col("n") == 1) | F.lit(width == 0)
        edge = F.col("edge") + F.when(last & (rest * 2 >= F.col("words")), F.lit(1 << width)).otherwise(0)
        cuts = written(
            cuts.join(passed, F.expr("source <=> asked"), "left").select(
                "source", "source_size", "target", "whole",
                F.when(~F.col("open"), F.col("cut")).when(F.col("edge").isNull(), F.lit(1 << POSITION_BITS)).otherwise(edge).alias("cut"),
                F.when(F.col("open") & F.col("edge").isNotNull(), rest).otherwise(F.col("budget")).alias("budget"),
                (F.col("open") & F.col("edge").isNotNull() & ~last).alias("open"),
            )
        )
    return cuts.select("source", "source_size", "target", "whole", "cut")


def _measured(docs: DataFrame) -> DataFrame:
    """doc_id, source, size and position of each row, written once for all passes."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return written(docs.select("doc_id", "source", size.alias("size"), _position().alias("position")))


def _position() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - POSITION_BITS)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, text, source)``.

    Returns doc_id, size (words of the text; null and empty texts have none),
    source_size, target (its source's, in words), repeats and taken (repeats
    times size). Null sources form one source. Rows that share a doc_id share a
    position and are taken alike; rows without doc_id likewise.
    """
    sizes = _measured(docs)
    cuts = thresholds(sizes, source_targets(sizes, weights, share, most)).withColumnRenamed("source", "asked")
    rows = sizes.join(cuts, F.expr("source <=> asked"))
    repeats = F.col("whole") + (F.col("position") < F.col("cut")).cast("long")
    return rows.select("doc_id", "size", "source_size", "target", repeats.alias("repeats")).withColumn("taken", F.col("repeats") * F.col("size"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once or repeated.

    Only the few thresholds are joined, so the texts stay where they are.
    """
    sizes = _measured(docs)
    cuts = thresholds(sizes, source_targets(sizes, weights, share, most)).select(F.struct("source", "whole", "cut").alias("mix_cut"))
    whole, cut = F.col("mix_cut.whole"), F.col("mix_cut.cut")
    repeats = whole + (_position() < cut).cast("long")
    copies = F.explode(F.array_repeat(F.lit(1), repeats.cast("int"))).alias("mix_copy")
    return docs.join(cuts, F.expr("source <=> mix_cut.source")).select(*(docs[c] for c in docs.columns), copies).drop("mix_copy")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document."""
    return mix_sources(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "repeats")
