import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from boardfeed.llm.packing import BYTE_VOCABULARY, pack_documents, pack_lengths, packed_sequences, packing_plan
from boardfeed.llm.tables import documents

# Made-up texts with odd white space, special tokens, long runs and no spaces at all.
ODD = [None, "", " ", "Don't stop, it's  2024!!\n\n", "a\t\x0b\u0085b   c", "<|endoftext|>x <|endoftext|>", "日本語 한국어 \U0001f600", "x" * 5000, "\x00\x7f\xad", " \n" * 60_000 + "x", "word " * 4000]


def check(rows, pieces, size=1024):
    """Every id in exactly one piece, every sequence without gaps; returns the share of padding."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))
    whole, sequences = {}, {}
    for p in pieces:
        whole.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert len(whole) == len(rows)
    for r in rows:
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        at = 0
        for p in sorted(whole[r.doc_id], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= size
    return 1 - sum(p.length for p in pieces) / (size * len(sequences))


def test_corpus_is_packed_whole(spark, sf001):
    assert check(documents(spark, sf001).collect(), packing_plan(spark, sf001).collect()) < 0.01


def test_odd_texts(make_docs):
    from pyspark.sql import functions as F

    df = make_docs(list(enumerate(ODD)))
    packed = pack_documents(df.withColumn("length", F.lit(1)).withColumn("ids", F.lit("x")))
    check(df.collect(), packed.withColumn("ids_crc32", F.crc32("ids")).collect())


def test_many_copies_leave_little_padding(make_docs):
    packed = pack_documents(make_docs([(i, "word " * 598) for i in range(300)])).collect()
    assert sum(p.length for p in packed) > 0.99 * 1024 * len({p.sequence_id for p in packed})


def test_repeated_and_missing_ids_and_empty_table(make_docs):
    rows = [(1, "a b c"), (1, "a b c"), (None, "d")]
    packed = pack_documents(make_docs(rows)).collect()
    assert sorted((p.doc_id or 0, p.length) for p in packed) == [(0, 2), (1, 4), (1, 4)]
    assert sorted(p.offset for p in packed) in ([0, 2, 6], [0, 4, 8], [0, 4, 6])
    assert pack_documents(make_docs([])).collect() == []


def test_sequences_join_their_pieces(spark, sf001):
    pieces = pack_documents(documents(spark, sf001))
    rows = packed_sequences(pieces).collect()
    assert sum(len(r.ids) // 4 for r in rows) == pieces.agg({"length": "sum"}).first()[0]
    assert all(len(r.ids) <= 4096 for r in rows)


@pytest.mark.parametrize("seed", range(5))
def test_every_rank_has_one_place(seed):
    rng = np.random.default_rng(seed)
    lengths, counts = np.unique(rng.integers(1, 65, 500) if seed else np.full(70, 40), return_counts=True)
    slots = pack_lengths(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), 64, 1 / 16)
    taken = []
    for length, low, high, copies, first, width in slots:
        for k in range(high - low):
            at = first + k // copies * width + k % copies * length
            taken += range(at, at + length)
    assert len(taken) == len(set(taken)) == (lengths * counts).sum()
    ranks = {n: sorted(s[1:3] for s in slots if s[0] == n) for n in lengths.tolist()}
    assert all(r[0][0] == 0 and r[-1][1] == c and all(a[1] == b[0] for a, b in zip(r, r[1:])) for r, c in zip(ranks.values(), counts.tolist(), strict=True))
