import re
from collections import defaultdict

from boardfeed.llm.mixing import mix_sources
from boardfeed.llm.tables import documents

SCHEMA = "doc_id long, text string, source string"


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets by repeated resharing, source by source."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        rate = left / sum(weight[s] for s in free)
        full = {s for s in free if rate * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: rate * weight[s] for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full
    return target


def check(docs):
    rows = docs.collect()
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    assert len(got) == len(rows)
    for r in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert got[r.doc_id].size == n and 0 <= got[r.doc_id].taken <= 2 * n
        sizes[r.source] += n
        taken[r.source] += got[r.doc_id].taken
        largest[r.source] = max(largest[r.source], n)
    target = plain_targets(sizes)
    for r in rows:
        assert got[r.doc_id].source_size == sizes[r.source]
        assert abs(got[r.doc_id].target - target[r.source]) < 1e-6 * (1 + target[r.source])
    for s in sizes:
        assert abs(taken[s] - target[s]) <= largest[s], s
    return got


def test_targets_and_taken_words(spark, odd, sf001):
    check(documents(spark, odd))
    docs = documents(spark, sf001)
    first = check(docs)
    again = {r.doc_id: r for r in mix_sources(docs.repartition(7)).collect()}
    assert first == again


def test_hot_null_and_empty_sources(make_docs):
    rows = [(i, "word " * (i % 7), None if i % 5 == 0 else "" if i % 5 == 1 else "big") for i in range(400)]
    check(make_docs([*rows, (1000, None, "only empty texts"), (1001, "a", "é")], SCHEMA))


def test_empty_table_and_no_words(make_docs):
    assert mix_sources(make_docs([], SCHEMA)).collect() == []
    (row,) = mix_sources(make_docs([(1, "", "a")], SCHEMA)).collect()
    assert (row.size, row.target, row.taken) == (0, 0.0, 0)
