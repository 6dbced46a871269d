"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

Two neighbouring bytes that occur together inside no vocabulary token can never
be merged, so every such pair marks a certain cut. Word ends are such cuts for
this kind of vocabulary, whose tokens know whether they end a word, and more
cuts fall inside words. The fragments between cuts are encoded independently and
their ids joined, which gives the ids of encoding the text as a whole. Texts
never leave the task that reads them, and nothing is kept from text to text.

Null and empty texts have no tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from boardfeed.llm.tables import documents

WORD_VOCABULARY = "word_bpe_49k.json"

# Words of these characters need no normalizing but lower case, and the short
# form of the pre-tokenizer's pattern splits them.
LATIN_LETTERS = "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
LATIN = re.compile(f"[\t-\r !-~{LATIN_LETTERS}]*")
LATIN_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{LATIN_LETTERS}]+|[0-9]|[^\\sa-z0-9{LATIN_LETTERS}]+")
TEXTS_AT_ONCE = 256
# Stands after each word's last byte; no word holds it.
WORD_END = b" "
CUT = 0x0A


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary: printable ones for themselves, others from U+0100 on."""
    hidden = [b for b in range(256) if b <= 0x20 or 0x7F <= b <= 0xA0 or b == 0xAD]
    return {chr(0x100 + hidden.index(b)) if b in hidden else chr(b): b for b in range(256)}


def token_bytes(spec: dict) -> dict[bytes, int]:
    """The ordinary tokens of a vocabulary file as bytes, those that end a word with its mark, and their ids."""
    alphabet, special = byte_alphabet(), {t["content"] for t in spec["added_tokens"]}
    suffix = spec["model"]["end_of_word_suffix"] or ""
    ends = {t: bool(suffix) and t.endswith(suffix) for t in spec["model"]["vocab"] if t not in special}
    return {bytes(map(alphabet.__getitem__, t.removesuffix(suffix) if end else t)) + WORD_END * end: spec["model"]["vocab"][t] for t, end in ends.items()}


class WordEncoder:
    """Encodes UTF-8 texts into little-endian 32-bit ids, and ids into text."""

    def __init__(self, file: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        whole = Tokenizer.from_file(file)
        self.normalize, self.split = whole.normalizer.normalize_str, whole.pre_tokenizer.pre_tokenize_str
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        tokens, self.alphabet = token_bytes(spec), byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.merge = tiktoken.Encoding("words", pat_str=r"[^\n]+", mergeable_ranks=tokens, special_tokens={})
        # pairs of bytes that no token joins, but for those inside a character
        self.cuts = np.ones((256, 256), bool)
        for t in tokens:
            self.cuts[list(t[:-1]), list(t[1:])] = False
        self.cuts[:, 0x80:0xC0] = False
        shown = dict.fromkeys(range(1 + max([*tokens.values(), *self.special.values()])), "")
        shown |= {i: t for t, i in [*spec["model"]["vocab"].items(), *self.special.items()]}
        self.shown = pa.array([shown[i] + " " for i in range(len(shown))], pa.large_string())

    def words(self, text: str) -> bytes:
        """The pre-tokens of a text, each with the mark of a word's end."""
        if LATIN.fullmatch(text):
            parts = LATIN_PARTS.findall(text.lower())
            return " ".join([*parts, ""]).encode()
        marked = []
        for word in re.split("[\t-\r ]+", text):
            if LATIN.fullmatch(word):
                marked += [p.encode() for p in LATIN_PARTS.findall(word.lower())]
            else:
                marked += [bytes(map(self.alphabet.__getitem__, p)) for p, _ in self.split(self.normalize(word))]
        return WORD_END.join([*marked, b""])

    def fragments(self, marked: bytes) -> bytes:
        """Marked words with a line break at every certain cut."""
        data = np.frombuffer(marked, np.uint8)
        after = np.concatenate([[0], np.cumsum(self.cuts[data[:-1], data[1:]])])
        out = np.full(len(data) + after[-1], CUT, np.uint8)
        out[np.arange(len(data)) + after] = data
        return out.tobytes()

    def encode(self, text: str) -> np.ndarray:
        ids = []
        for piece in self.special_parts.split(text) if "<|" in text else [text]:
            if piece in self.special:
                ids.append(np.array([self.special[piece]], "<u4"))
            elif marked := self.words(piece):
                ids.append(self.merge.encode_to_numpy(self.fragments(marked).decode()).astype("<u4", copy=False))
        return np.concatenate([np.zeros(0, "<u4"), *ids])

    def decode(self, ids: np.ndarray) -> memoryview:
        """The tokens' texts, joined by spaces, as this vocabulary without a decoder gives them."""
        text = self.shown.take(pa.array(ids))
        start, end = np.frombuffer(text.buffers()[1], np.int64)[[0, len(ids)]]
        return memoryview(text.buffers()[2] or b"")[start : max(start, end - 1)]


@lru_cache(maxsize=1)
def _encoder(file: str) -> WordEncoder:
    return WordEncoder(file)


def encode_documents(docs: DataFrame, vocabulary: str | None = None, with_ids: bool = True) -> DataFrame:
    """Encode and decode ``docs(doc_id, text)``, one row per input row.

    Returns doc_id, n_tokens, ids (array of int, unless ``with_ids`` is off),
    ids_sha256 (of the ids as little-endian unsigned 32-bit integers) and
    decoded_sha256 (of the decoded text in UTF-8). ``vocabulary`` is the
    tokenizer file, by default the word vocabulary in ``$TOKENIZER_DIR``; it is
    sent to the executors.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for batch in (b.slice(k, TEXTS_AT_ONCE) for b in batches for k in range(0, b.num_rows, TEXTS_AT_ONCE)):
            ids = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array([len(x) for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids], pa.string()),
            ]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array([x.view("<i4") for x in ids], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(encoded, schema)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return encode_documents(documents(spark, folder), with_ids=False)
