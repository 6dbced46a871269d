"""Training corpus from raw documents: clean, deduplicate, mix and encode.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result to the shared checkpoint folder, so a lost executor costs a
re-read and a stage's plan never includes the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardfeed.llm import bpe, jaccard_join, line_dedup, mixing, toxicity
from boardfeed.llm.tables import corpus_table, documents
from boardfeed.operators.storage import written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold of their language."""
    net = toxicity.fit(docs, corpus_table(spark, folder, "labels"))
    scored = toxicity.with_toxicity(docs, net, "toxicity_score", "toxicity_limit")
    return scored.where("toxicity_score < toxicity_limit").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines they share with earlier ones; those that lose all their words go."""
    cut = line_dedup.dedup_lines(docs)
    left = cut.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near duplicates, and all documents without any."""
    repeats = jaccard_join.near_documents(docs).where("not kept").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
