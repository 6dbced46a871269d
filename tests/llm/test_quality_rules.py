import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boardfeed.llm.quality_rules import judge_quality, quality_rules
from boardfeed.llm.tables import corpus_table, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def counts(row):
    return row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed


def test_odd_texts(make_docs):
    texts = [None, "", " \n ", "a", "a b", "a b c", "a b c a b c", "a a a a a", "x\n\nx\n x\nx", "é\U0001f600 ü z |#<>", "a b c d a b c " * 30, "one two\tthree\x0bfour\ffive\r\nsix " * 9 + "seven"]
    docs = make_docs([*enumerate(texts), (None, "a b"), (3, "a"), (3, "a")])
    got = judge_quality(docs, docs.limit(0).select("doc_id")).collect()
    assert len(got) == len(texts) + 3
    for r in got:
        assert counts(r) == plain_counts("a b" if r.doc_id is None else texts[r.doc_id]), r


def test_corpus_counts_and_verdicts(spark, odd):
    docs = documents(spark, odd)
    got = {r.doc_id: r for r in quality_rules(spark, odd).collect()}
    rows = docs.join(corpus_table(spark, odd, "labels").select("doc_id", "quality"), "doc_id", "left").collect()
    assert len(got) == docs.count()
    good = bad = kept_good = kept_bad = 0
    for r in rows:
        assert counts(got[r.doc_id]) == plain_counts(r.text)
        if not got[r.doc_id].base_failed and r.quality is not None:
            good, bad = good + r.quality, bad + 1 - r.quality
            kept_good, kept_bad = kept_good + r.quality * got[r.doc_id].kept, kept_bad + (1 - r.quality) * got[r.doc_id].kept
    assert kept_good >= 0.97 * good and kept_bad <= 0.5 * bad


@pytest.mark.parametrize("n", [0, 1])
def test_small_tables(make_docs, n):
    docs = make_docs([(1, "word " * 60)][:n])
    assert judge_quality(docs, docs.select("doc_id").where(F.lit(False))).count() == n
