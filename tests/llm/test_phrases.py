import random
import re
from collections import Counter
from fractions import Fraction

from boardfeed.llm import phrases
from boardfeed.llm.phrases import collocations, phrase_collocations
from boardfeed.llm.tables import documents

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, top=2000, least=10):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        count = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            count.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        held = {b for p, f in found.items() if len(p) == 3 for b in (p[:2], p[1:]) if 100 * f >= 50 * count[b]}
        kept = []
        for p, a in found.items():
            if p in held:
                continue
            score, _, l, r = min((int(Fraction(10**6 * a * a, count[p[:k]] * count[p[k:]])), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def made(seed=1, n=400):
    """Made-up texts with one very common pair, odd marks, white space and languages."""
    rng = random.Random(seed)
    words = ["New", "york", "ÉTÉ", "été", "a", "b", "c", "\x00", "it's", "日本", *(f"w{i}" for i in range(30))]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\x0b", "!?", "\u0085"]
    text = lambda: "".join(w + rng.choice(gaps) for _ in range(rng.randrange(60)) for w in ([rng.choice(words)] if rng.random() < 0.6 else ["hot pair"]))
    return [(text(), rng.choice(["en", "en", "de", None, ""])) for _ in range(n)] + [(None, "en"), ("", "fr"), ("only one", "xx"), ("same words here " * 3000, "en")]


def test_made_texts(make_docs, monkeypatch):
    rows = made()
    df = make_docs(rows, "text string, lang string")
    want = plain(rows)
    assert len(want) > 100
    assert rows_of(collocations(df)) == want
    monkeypatch.setattr(phrases, "SLICE", 3_000)  # many slices and buckets, common prefixes spread
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 2_000)
    assert rows_of(collocations(df)) == want


def test_corpus_texts(spark, sf001):
    want = plain([(r.text, r.lang) for r in documents(spark, sf001).collect()])
    assert rows_of(phrase_collocations(spark, sf001)) == want


def test_few_per_language_and_empty_table(make_docs):
    rows = made(2)
    df = make_docs([(t, l, 1, 1) for t, l in rows], "text string, lang string, n int, phrase int")
    assert rows_of(collocations(df, top=5)) == plain(rows, top=5)
    assert collocations(make_docs([], "text string, lang string")).collect() == []
