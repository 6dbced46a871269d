import random

from boardfeed.llm import jaccard_join
from boardfeed.llm.jaccard_join import near_documents
from boardfeed.llm.tables import documents


def plain_groups(rows, limit=0.8, width=5):
    sets = {}
    for i, t in rows:
        w = (t or "").split()
        if w:
            sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))}
    holders = {}
    for i, s in sets.items():
        for g in s:
            holders.setdefault(g, set()).add(i)
    near = {}
    for i, s in sets.items():
        others = set().union(*(holders[g] for g in s)) - {i}
        near[i] = {j for j in others if len(s & sets[j]) >= limit * len(s | sets[j]) - 1e-9}
    out = {}
    for i, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        out[i] = (min(seen), len(near.get(i, ())), min(seen) == i)
    return out


def found(df):
    return {r.doc_id: (r.class_id, r.n_links, r.kept) for r in df.collect()}


def test_made_texts(make_docs, monkeypatch):
    """Crowds of near copies, exact copies and one passage that all documents share."""
    rng = random.Random(2)
    shared = " ".join(f"s{i}" for i in range(30))
    rows = []
    for base in range(25):
        words = [f"b{base}w{i}" for i in range(100)]
        for _ in range(rng.choice([1, 3, 40])):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(100)] = f"x{rng.randrange(10**6)}"
            rows.append(shared + " " + " ".join(copy))
    rows = [*enumerate(rows), (5001, None), (5002, ""), (5003, "one two"), (5004, "one  two"), (5005, "one three")]
    want = plain_groups(rows)
    assert found(near_documents(make_docs(rows))) == want
    monkeypatch.setattr(jaccard_join, "BUCKET", 8)  # large buckets take further steps, large groups go in blocks
    monkeypatch.setattr(jaccard_join, "BLOCK", 9)
    assert found(near_documents(make_docs(rows))) == want


def test_corpus_texts(spark, sf001):
    docs = documents(spark, sf001)
    want = plain_groups([(r.doc_id, r.text) for r in docs.collect()])
    assert sum(not kept for _, _, kept in want.values()) > 20
    assert found(near_documents(docs)) == want


def test_missing_and_repeated_ids(make_docs):
    got = sorted(map(tuple, near_documents(make_docs([(None, "a b"), (2, "a b"), (2, "a b"), (3, "a b")])).collect()), key=str)
    assert got == sorted([(None, None, 0, True), (2, 2, 2, True), (2, 2, 2, True), (3, 2, 2, False)], key=str)
    assert near_documents(make_docs([])).collect() == []
