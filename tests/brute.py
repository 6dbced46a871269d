"""Independent brute-force similarity: the textbook LCS dynamic programme, vectorised over pairs."""

import numpy as np


def _codes(texts, width, pad):
    out = np.full((len(texts), max(width, 1)), pad, dtype=np.int64)
    for i, s in enumerate(texts):
        out[i, : len(s)] = [ord(c) for c in s]
    return out


def lcs_table(pairs):
    """LCS length of every (a, b) pair by the O(len(a) * len(b)) recurrence."""
    out = np.zeros(len(pairs), dtype=np.int64)
    order = sorted(range(len(pairs)), key=lambda i: (len(pairs[i][0]), len(pairs[i][1])))
    for start in range(0, len(order), 4000):
        idx = order[start : start + 4000]
        a_s = [pairs[i][0] for i in idx]
        b_s = [pairs[i][1] for i in idx]
        la = max(len(s) for s in a_s)
        lb = max(len(s) for s in b_s)
        A = _codes(a_s, la, -1)
        B = _codes(b_s, lb, -2)
        n = len(idx)
        prev = np.zeros((n, lb + 1), dtype=np.int64)
        for i in range(la):
            cur = np.zeros((n, lb + 1), dtype=np.int64)
            for j in range(lb):
                cur[:, j + 1] = np.where(A[:, i] == B[:, j], prev[:, j] + 1, np.maximum(prev[:, j + 1], cur[:, j]))
            prev = cur
        lens_b = np.array([len(s) for s in b_s])
        out[idx] = prev[np.arange(n), lens_b]
    return out


def sims(pairs):
    lcs = lcs_table(pairs)
    tot = np.array([len(a) + len(b) for a, b in pairs], dtype=float)
    return np.where(tot == 0, 1.0, 2 * lcs / np.maximum(tot, 1))


def best(left, lookup):
    """{key: (bm, sim)} with ties to the smallest lookup key."""
    lookup = sorted(set(lookup))
    pairs = [(a, b) for a in left for b in lookup]
    s = sims(pairs) if pairs else []
    out = {}
    for (a, b), v in zip(pairs, s):
        cur = out.get(a)
        if cur is None or v > cur[1] or (v == cur[1] and b < cur[0]):
            out[a] = (b, float(v))
    return out
