import numpy as np
import pytest
from pyspark.sql import functions as F

from boardfeed.llm import quality_grades, toxicity
from boardfeed.llm.tables import corpus_table, documents


@pytest.fixture(scope="module")
def larger(sf001):
    return sf001.replace("sf0.01", "sf0.1")


def test_toxicity_on_held_out_documents(spark, larger):
    labels = corpus_table(spark, larger, "labels").select("doc_id", "toxic")
    got = toxicity.toxicity_scores(spark, larger)
    assert got.count() == documents(spark, larger).count()
    r = got.where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted"), F.count("*")).collect()
    share = {x[0]: x[1] for x in r}
    assert share[1] > 0.85 and share[0] < 0.03


def test_odd_texts_have_scores(spark, sf001):
    net = toxicity.fit(documents(spark, sf001), corpus_table(spark, sf001, "labels"))
    rows = [(1, None, None, 1), (2, "", "en", 1), (3, "!!", "xx", 1), (None, "word " * 100_000, "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, limit int")
    got = toxicity.with_toxicity(docs, net).collect()
    assert len(got) == 4 and all(0 <= r.score < r.threshold for r in got)
    assert toxicity.with_toxicity(docs.limit(0), net).collect() == []


def test_no_labels_still_gives_scores(spark, sf001):
    net = toxicity.fit(documents(spark, sf001), corpus_table(spark, sf001, "labels").limit(0))
    assert toxicity.with_toxicity(documents(spark, sf001), net).where("score is null").count() == 0


def test_grades_of_documents_not_trained_on(spark, larger):
    labels = corpus_table(spark, larger, "labels")
    docs = documents(spark, larger)
    seen = labels.where("doc_id % 3 > 0").select("doc_id", quality_grades.rating())
    model = quality_grades.fit(docs, seen)
    assert (model.cuts[1:] > model.cuts[:-1]).all()
    rest = quality_grades.grade_documents(docs, model, at_least=1).join(labels.where("doc_id % 3 = 0"), "doc_id")
    share = dict(map(tuple, rest.groupBy("quality").agg(F.avg(F.col("selected").cast("int"))).collect()))
    assert share[1] > 0.97 and share[0] < 0.3


def test_grades_of_odd_texts(spark, sf001):
    model = quality_grades.fit(documents(spark, sf001), corpus_table(spark, sf001, "labels").select("doc_id", quality_grades.rating()))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a"), (None, "some words here")], "doc_id long, text string")
    got = {r.doc_id: r for r in quality_grades.grade_documents(docs, model, 1).collect()}
    assert got[1].expected_grade == got[2].expected_grade == 0 and not got[1].selected and len(got) == 4
    assert quality_grades.grade_documents(docs.limit(0), model, 1).collect() == []


def test_many_short_texts_are_graded_in_bounded_slices():
    import pyarrow as pa

    from boardfeed.llm.quality_grades import TEXTS_AT_ONCE, text_features
    from boardfeed.llm.textbytes import slices

    texts = pa.array([f"text {i % 977}" for i in range(2_000)])
    parts = [text_features(w) for w in slices(texts, texts=TEXTS_AT_ONCE)]
    assert max(map(len, parts)) == TEXTS_AT_ONCE and sum(map(len, parts)) == len(texts)
    (whole,) = (text_features(w) for w in slices(texts))
    assert (np.concatenate(parts) == whole).all()
