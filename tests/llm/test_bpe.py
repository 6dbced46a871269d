import hashlib
import os

import numpy as np
from tokenizers import Tokenizer

from boardfeed.llm.bpe import WORD_VOCABULARY, WordEncoder, encode_documents
from boardfeed.llm.tables import documents

# Made-up texts with odd white space, marks, special tokens and no spaces at all.
ODD = [
    None, "", "   \n\t", "Don't stop, it's 2024!!", "ÉCOLE Straße ΣΊΣΥΦΟΣ İstanbul", "a b c\u0085d", "é ́x", "<|endoftext|>x<|startoftext|> <|endoftext|", "日本語テキスト 한국어 \U0001f600\U0001f469‍\U0001f4bb", "x" * 5000, "ab1-" * 700, "\x00\x1f\x7f ​", "it'S we'RE 'tis", "ﬁ Ⅷ ² ͅ",
]


def expected(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    for t in texts:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        yield len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_odd_texts_encode_as_the_tokenizer_does(make_docs):
    got = {r.doc_id: r for r in encode_documents(make_docs(list(enumerate(ODD)))).collect()}
    for i, (n, ids, decoded) in enumerate(expected(ODD)):
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (n, ids, decoded), ODD[i]
        assert len(got[i].ids) == n


def test_corpus_texts_encode_as_the_tokenizer_does(spark, odd):
    docs = documents(spark, odd)
    got = {r.doc_id: r[1:] for r in encode_documents(docs, with_ids=False).collect()}
    rows = docs.select("doc_id", "text").collect()
    assert len(got) == len(rows) > 0
    for r, want in zip(rows, expected(r.text for r in rows), strict=True):
        assert tuple(got[r.doc_id]) == want


def test_fragments_encode_independently():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    assert encoder.fragments(encoder.words("Hello world")) == b"hello \nworld "
    pieces = encoder.fragments(encoder.words("qxjzqk")).split(b"\n")
    assert len(pieces) > 1 and b"".join(pieces) == b"qxjzqk "
    apart = [i for p in pieces for i in encoder.merge.encode_ordinary(p.decode())]
    assert apart == Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)).encode("qxjzqk").ids


def test_empty_table(make_docs):
    assert encode_documents(make_docs([])).collect() == []
