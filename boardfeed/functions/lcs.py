"""Longest-common-subsequence similarity, vectorised with numpy.

``sim(a, b) = 2 * LCS(a, b) / (len(a) + len(b))`` over Unicode code points,
case-sensitive; two empty strings have similarity 1.

LCS lengths use the bit-parallel recurrence ``V = (V + (V & M)) | (V & ~M)``
(Hyyrö 2004): every pattern keeps its match masks ``M`` in 64-bit words and
the carry is propagated between words. One step of the recurrence advances
a whole block of (pattern, text) pairs at once, so a block of ``p``
patterns against ``t`` texts costs ``max text length`` numpy passes over
``p * t`` words instead of a Python loop per pair. These helpers run inside
Spark tasks on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
# Pairs scored per numpy pass (~8 bytes per pair and word); small enough to stay in CPU cache.
BLOCK_PAIRS = 1 << 15
# Patterns that one text is held against at once; their state stays in CPU cache.
PATTERNS = 16384
# Texts on each side of a block of pairs whose similarity is bounded at once, and pairs aligned at once.
BLOCK_ROWS = 1024
SCORED = 16384
# Of so many lookup texts, the likeliest is aligned first.
SEED_COLUMNS = 128
# An occurrence of a character has a column of its own if one lookup text in so many has it.
COMMON = 100
# Bounds are single-precision numbers; pairs this close below a limit are scored all the same.
ROUNDING = 1e-5


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of ``texts`` as a padded (n, maxlen) int64 array (-1 pad) and their lengths."""
    lens = np.fromiter((len(t) for t in texts), dtype=np.int64, count=len(texts))
    width = int(lens.max()) if len(texts) else 0
    out = np.full((len(texts), max(width, 1)), -1, dtype=np.int64)
    for i, t in enumerate(texts):
        if t:
            out[i, : len(t)] = np.frombuffer(t.encode("utf-32-le"), dtype=np.uint32)
    return out, lens


def _mask_table(pcodes: np.ndarray, plens: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Match masks of every pattern: (patterns * (alphabet + 1), words) table, alphabet, words."""
    m = max(int(plens.max()), 1)
    words = (m + 63) // 64
    pc = pcodes[:, :m]
    valid = pc >= 0
    alphabet = np.unique(pc[valid])
    n_a = len(alphabet) + 1  # last slot: characters absent from every pattern (and padding)
    rows, pos = np.nonzero(valid)
    table = np.zeros((len(plens), n_a, words), dtype=np.uint64)
    bits = np.left_shift(np.uint64(1), (pos % 64).astype(np.uint64))
    np.bitwise_or.at(table, (rows, np.searchsorted(alphabet, pc[rows, pos]), pos // 64), bits)
    return table.reshape(len(plens) * n_a, words), alphabet, words


def _slots(alphabet: np.ndarray, tcodes: np.ndarray) -> np.ndarray:
    """Alphabet slot of every text character; characters not in any pattern get the last slot."""
    n_a = len(alphabet) + 1
    if len(alphabet) == 0:
        return np.full(tcodes.shape, n_a - 1, dtype=np.int64)
    slot = np.minimum(np.searchsorted(alphabet, tcodes), n_a - 2)
    return np.where(alphabet[slot] == tcodes, slot, n_a - 1)


def _advance(v: np.ndarray, masks: np.ndarray) -> None:
    """One step of the bit-parallel recurrence for every pair (column of ``v``), in place."""
    words = v.shape[0]
    if words == 1:
        vw, mw = v[0], masks[:, 0]
        v[0] = (vw + (vw & mw)) | (vw & ~mw)
        return
    carry = np.zeros(v.shape[1], dtype=np.uint64)
    for w in range(words):
        vw, mw = v[w], masks[:, w]
        t = vw + (vw & mw)
        c1 = t < vw
        t2 = t + carry
        c2 = t2 < t
        v[w] = t2 | (vw & ~mw)
        carry = (c1 | c2).astype(np.uint64)


def _zeros(v: np.ndarray) -> np.ndarray:
    return v.shape[0] * 64 - np.bitwise_count(v).sum(axis=0, dtype=np.int64)


def lcs_matrix(pcodes: np.ndarray, plens: np.ndarray, tcodes: np.ndarray, tlens: np.ndarray) -> np.ndarray:
    """LCS length of every pattern (rows of ``pcodes``) with every text (rows of ``tcodes``).

    Inputs are as from ``encode``; returns a (patterns, texts) int64 matrix.
    """
    n_p, n_t = len(plens), len(tlens)
    if n_p == 0 or n_t == 0 or int(plens.max()) == 0 or int(tlens.max()) == 0:
        return np.zeros((n_p, n_t), dtype=np.int64)
    table, alphabet, words = _mask_table(pcodes, plens)
    n_a = len(alphabet) + 1
    width = int(tlens.max())
    slot = _slots(alphabet, tcodes[:, :width])
    base = (np.arange(n_p, dtype=np.int64) * n_a)[:, None]
    v = np.full((words, n_p * n_t), _ALL, dtype=np.uint64)
    for j in range(width):
        _advance(v, table[(base + slot[:, j][None, :]).ravel()])
    return _zeros(v).reshape(n_p, n_t)


def lcs_pairs(pcodes: np.ndarray, plens: np.ndarray, tcodes: np.ndarray, tlens: np.ndarray,
              pid: np.ndarray, tid: np.ndarray) -> np.ndarray:
    """LCS length of the pairs (pattern ``pid[i]``, text ``tid[i]``), one per pair."""
    n = len(pid)
    if n == 0 or len(plens) == 0 or len(tlens) == 0 or int(plens.max()) == 0 or int(tlens.max()) == 0:
        return np.zeros(n, dtype=np.int64)
    table, alphabet, words = _mask_table(pcodes, plens)
    n_a = len(alphabet) + 1
    width = int(tlens[tid].max())
    slot = _slots(alphabet, tcodes[:, :width])
    base = pid.astype(np.int64) * n_a
    v = np.full((words, n), _ALL, dtype=np.uint64)
    for j in range(width):
        _advance(v, table[base + slot[tid, j]])
    return _zeros(v)


def pair_similarities(a: list[str], b: list[str]) -> np.ndarray:
    """Similarity of every pair ``(a[i], b[i])``.

    Where texts repeat so much that most of their combinations occur, all
    combinations are scored at once. Other pairs are scored in blocks of one
    pattern length class and one text length class, so each block's loop stops
    at its own longest text.
    """
    n = len(a)
    out = np.zeros(n, dtype=np.float64)
    if n == 0:
        return out
    left, lookup = sorted(set(a)), sorted(set(b))
    if len(left) * len(lookup) <= 4 * n:
        if len(left) < len(lookup):
            a, b, left, lookup = b, a, lookup, left
        at, grid = ({t: i for i, t in enumerate(texts)} for texts in (left, lookup)), np.empty((len(left), len(lookup)))
        for lsel, tsel, sims in _similarities(left, lookup):
            grid[np.ix_(lsel, tsel)] = sims
        return grid[tuple(np.fromiter(map(place.__getitem__, texts), dtype=np.int64, count=n) for place, texts in zip(at, (a, b), strict=True))]
    alen = np.fromiter((len(x) for x in a), dtype=np.int64, count=n)
    blen = np.fromiter((len(x) for x in b), dtype=np.int64, count=n)
    order = np.lexsort((blen, (alen + 63) // 64))
    for s in range(0, n, BLOCK_PAIRS):
        sel = order[s : s + BLOCK_PAIRS]
        pats, pid = np.unique(np.array([a[i] for i in sel], dtype=object), return_inverse=True)
        txts, tid = np.unique(np.array([b[i] for i in sel], dtype=object), return_inverse=True)
        pc, pl = encode(list(pats))
        tc, tl = encode(list(txts))
        lcs = lcs_pairs(pc, pl, tc, tl, pid.ravel(), tid.ravel())
        out[sel] = similarity(lcs, alen[sel], blen[sel])
    return out


def similarity(lcs: np.ndarray, la, lbs: np.ndarray) -> np.ndarray:
    total = np.add(la, lbs).astype(np.float64)
    with np.errstate(divide="ignore", invalid="ignore"):
        out = 2.0 * lcs / total
    return np.where(total == 0, 1.0, out)


def lcs_similarity(a: str, b: str) -> float:
    """Similarity of one pair (helper for small inputs and tests)."""
    pc, pl = encode([a])
    tc, tl = encode([b])
    return float(similarity(lcs_matrix(pc, pl, tc, tl)[0], len(a), tl)[0])


def lcs_with_all(patterns: list[str], texts: list[str]) -> Iterator[np.ndarray]:
    """For each of ``texts`` its LCS length with every pattern of up to 64 code points.

    A step of the recurrence takes one text character to all patterns at once.
    Texts in sorted order are cheapest: what a text shares with the start of the
    one before is not worked out again.
    """
    codes, _ = encode(patterns)
    rows, pos = np.nonzero(codes >= 0)
    alphabet, slot = np.unique(codes[rows, pos], return_inverse=True)
    masks = np.zeros((len(alphabet), len(patterns)), dtype=np.uint64)
    np.bitwise_or.at(masks, (slot, rows), np.left_shift(np.uint64(1), pos.astype(np.uint64)))
    mask_of = dict(zip(map(chr, alphabet.tolist()), masks, strict=True))
    # after[k]: the state after the first k characters, kept as far as the next text needs it
    after, shared = [np.full(len(patterns), _ALL, dtype=np.uint64)], 0
    hit, up, state = (np.empty(len(patterns), dtype=np.uint64) for _ in range(3))
    for text, following in zip(texts, [*texts[1:], ""], strict=True):
        v, keep = after[shared], len(commonprefix([text, following]))
        del after[min(shared, keep) + 1 :]
        for k in range(shared, len(text)):
            mask = mask_of.get(text[k])
            if mask is not None:
                np.bitwise_and(v, mask, out=hit)
                np.add(v, hit, out=up)
                np.subtract(v, hit, out=hit)
                v = np.bitwise_or(up, hit, out=None if k < keep else state)
            if k < keep:
                after.append(v)
        shared = keep
        yield 64 - np.bitwise_count(v)


def _similarities(left: list[str], lookup: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Similarity of every left with every lookup text, in blocks (left indices, lookup indices, matrix).

    A left text meets the lookup texts in their given order. Texts of more than
    64 code points are few; they are taken one by one against the others.
    """
    llens, tlens = (np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) for texts in (left, lookup))
    short, long = np.flatnonzero(llens <= 64), np.flatnonzero(llens > 64)
    for s in range(0, len(short), PATTERNS):
        block = short[s : s + PATTERNS]
        for i, lcs in enumerate(lcs_with_all([left[k] for k in block], lookup)):
            yield block, np.array([i]), similarity(lcs, llens[block], tlens[i])[:, None]
    if not len(long):
        return
    long = np.array(sorted(long, key=left.__getitem__))
    for s in range(0, len(lookup), PATTERNS):
        block = np.arange(s, min(s + PATTERNS, len(lookup)))
        few, many = block[tlens[block] > 64], block[tlens[block] <= 64]
        rest = lcs_matrix(*encode([left[k] for k in long]), *encode([lookup[k] for k in few])) if len(few) else None
        counts = lcs_with_all([lookup[k] for k in many], [left[k] for k in long])
        for n, (k, lcs) in enumerate(zip(long, counts, strict=True)):
            row = np.zeros(len(block), dtype=np.int64)
            row[many - s] = lcs
            if rest is not None:
                row[few - s] = rest[n]
            yield np.array([k]), block, similarity(row, llens[k], tlens[block])[None, :]


def _features(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Rows whose products bound the number of characters that two texts share.

    ``kept`` holds for each character how many of its occurrences have a column
    each. The others go together: of x and y characters at most ``sqrt(x * y)``
    are shared.
    """
    level = np.concatenate([np.arange(k) for k in kept])
    columns = counts[:, np.repeat(np.arange(len(kept)), kept)] > level
    rest = np.maximum(counts - kept, 0).sum(axis=1)
    return np.hstack([columns, np.sqrt(rest)[:, None]]).astype(np.float32)


class _Texts:
    """Left and lookup texts in one alphabet, with what bounds and scores their pairs."""

    def __init__(self, left: list[str], lookup: list[str]) -> None:
        (self.lcodes, self.llens), (self.tcodes, self.tlens) = encode(left), encode(lookup)
        self.alphabet = np.unique(np.concatenate([np.unique(self.lcodes), np.unique(self.tcodes), [-1]]))
        self.lslots, self.tslots = (np.searchsorted(self.alphabet, codes) for codes in (self.lcodes, self.tcodes))
        lcounts, tcounts = self._counts(self.lslots), self._counts(self.tslots)
        often = max(1, len(lookup) // COMMON)
        kept = np.array([np.count_nonzero(np.bincount(c)[::-1].cumsum()[:-1] >= often) for c in tcounts.T], dtype=np.int64)
        self.lfeatures, self.tfeatures = _features(lcounts, kept), _features(tcounts, kept)
        self.tsteps = np.ascontiguousarray(self.tslots.T)

    def _counts(self, slots: np.ndarray) -> np.ndarray:
        n, size = len(slots), len(self.alphabet)
        places = slots + np.arange(n)[:, None] * size
        return np.bincount(places.ravel(), minlength=n * size).reshape(n, size)[:, 1:]  # without the padding

    def bounds(self, rows: np.ndarray, cols: slice) -> np.ndarray:
        """What the similarity of each pair can't exceed: the characters they share in any order."""
        total = self.llens[rows].astype(np.float32)[:, None] + self.tlens[cols].astype(np.float32)
        shared = self.lfeatures[rows] @ self.tfeatures[cols].T
        shared[total == 0] = 0.5
        return 2 * shared / np.maximum(total, 1)

    def masks(self, rows: np.ndarray) -> np.ndarray:
        """Match masks of left texts of up to 64 code points, a row for each text and character."""
        table = np.zeros((len(rows), len(self.alphabet)), dtype=np.uint64)
        at, pos = np.nonzero(self.lcodes[rows] >= 0)
        np.bitwise_or.at(table, (at, self.lslots[rows][at, pos]), np.left_shift(np.uint64(1), pos.astype(np.uint64)))
        return table.ravel()

    def score(self, rows: np.ndarray, masks: np.ndarray | None, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Similarity of the pairs (``rows[i]``, ``j``); ``masks`` is None for long texts."""
        out = np.empty(len(i), dtype=np.int64)
        order = np.argsort(-self.tlens[j], kind="stable")
        for s in range(0, len(order), SCORED):
            sel = order[s : s + SCORED]
            if masks is None:
                (some, pid), (texts, tid) = (np.unique(x[sel], return_inverse=True) for x in (i, j))
                out[sel] = lcs_pairs(self.lcodes[rows[some]], self.llens[rows[some]], self.tcodes[texts], self.tlens[texts], pid, tid)
                continue
            text, base, v = j[sel], i[sel] * len(self.alphabet), np.full(len(sel), _ALL, dtype=np.uint64)
            lens, places, hits = -self.tlens[text], np.empty(len(sel), dtype=np.int64), np.empty(len(sel), dtype=np.uint64)
            for k in range(-int(lens[0])):
                n = np.searchsorted(lens, -k)  # the texts that have a character here
                now, at, hit = v[:n], places[:n], hits[:n]
                self.tsteps[k].take(text[:n], out=at, mode="clip")
                at += base[:n]
                masks.take(at, out=hit, mode="clip")
                hit &= now
                up = now + hit
                now -= hit
                now |= up
            out[sel] = 64 - np.bitwise_count(v).astype(np.int64)
        return similarity(out, self.llens[rows[i]], self.tlens[j])


def similar_pairs(left: list[str], lookup: list[str], min_sim: float | None, allowed=None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs (left index, lookup index, similarity) of at least ``min_sim``; without it, the most similar of each left text, ties included.

    Texts that share too few characters to qualify are never aligned.
    ``allowed(rows, cols)`` can say which pairs count.
    """
    if not left or not lookup:
        return
    texts = _Texts(left, lookup)
    for group, short in ((np.flatnonzero(texts.llens <= 64), True), (np.flatnonzero(texts.llens > 64), False)):
        for s in range(0, len(group), BLOCK_ROWS):
            rows = group[s : s + BLOCK_ROWS]
            masks = texts.masks(rows) if short else None
            floor, parts = np.full(len(rows), 0.0 if min_sim is None else min_sim), []

            def blocks() -> Iterator[tuple[int, np.ndarray]]:
                for c in range(0, len(lookup), BLOCK_ROWS):
                    cols = slice(c, min(c + BLOCK_ROWS, len(lookup)))
                    bounds = texts.bounds(rows, cols)
                    if allowed is not None:
                        bounds[~allowed(rows, cols)] = -1
                    yield c, bounds

            bounded = blocks()
            if min_sim is None:  # the likeliest pairs first, so that few others are left to score
                bounded = list(bounded)
                for c, bounds in bounded:
                    starts = range(0, bounds.shape[1], SEED_COLUMNS)
                    at = np.stack([k + bounds[:, k : k + SEED_COLUMNS].argmax(axis=1) for k in starts], axis=1)
                    likely = np.take_along_axis(bounds, at, axis=1)
                    i, k = np.nonzero(likely >= np.maximum(floor - ROUNDING, 0)[:, None])
                    np.maximum.at(floor, i, texts.score(rows, masks, i, at[i, k] + c))
            for c, bounds in bounded:
                i, j = np.nonzero(bounds >= np.maximum(floor - ROUNDING, 0).astype(np.float32)[:, None])
                sims = texts.score(rows, masks, i, j + c)
                if min_sim is None:
                    np.maximum.at(floor, i, sims)
                good = sims >= floor[i]
                parts.append((i[good], j[good] + c, sims[good]))
            i, j, sims = (np.concatenate(x) for x in zip(*parts, strict=True))
            good = sims >= floor[i]
            yield rows[i[good]], j[good], sims[good]


def best_matches(left: list[str], lookup: list[str]) -> tuple[list, list]:
    """For every left text, the most similar lookup text (ties: smallest in code-point order).

    The result is that of scoring every pair: there is no threshold and no candidate cap.
    """
    bm, best = [None] * len(left), [None] * len(left)
    look = sorted(set(lookup))
    for i, j, sims in similar_pairs(left, look, None):
        order = np.lexsort((j, i))
        at, first = np.unique(i[order], return_index=True)
        for k, n in zip(at.tolist(), order[first].tolist(), strict=True):
            bm[k], best[k] = look[j[n]], float(sims[n])
    return bm, best


def close_pairs(left: list[str], lookup: list[str], min_sim: float) -> tuple[list, list, list]:
    """All (left, lookup, sim) with ``sim >= min_sim``."""
    out_l, out_r, out_s = [], [], []
    look = sorted(lookup)
    for i, j, sims in similar_pairs(left, look, min_sim):
        out_l += [left[k] for k in i]
        out_r += [look[k] for k in j]
        out_s += sims.tolist()
    return out_l, out_r, out_s
