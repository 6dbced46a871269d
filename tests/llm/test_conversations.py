import hashlib
import heapq
import random
import re

import pytest

from boardfeed.llm.conversations import repair_conversations


def plain(turns):
    """Faults and the cheapest repair of one conversation, by uniform-cost search over (cost, edits)."""
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    seen, faults = set(), []
    for _, _, role, text in turns:
        words = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words.strip(" \t\n\x0b\x0c\r") else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {n for known, n, _, _ in turns if known}
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, initials, lines = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            break
        state = (i, initials[-1:], bool(initials))
        if state in done:
            continue
        done.add(state)
        due = "assistant" if initials[-1:] == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", i, initials + due[0], (*lines, f"{due}:")))
        if i < len(turns):
            _, _, role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, initials, lines))
            if faults[i] in ("", "truncated"):
                extra = faults[i] == "truncated"
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, initials + due[0], (*lines, f"{due}:{text}")))
                if role[:1] == due[0] or (role[:1] == "s" and not initials):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, initials + role[0], (*lines, f"{role}:{text}")))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made(rng, n):
    """Made-up turns with every fault, odd roles, missing and equal numbers."""
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?  \n", "cut off", "", " \t", None, "Ünd.\x0b", *(f"Text {i}." for i in range(9))]
    return [(rng.choice([None, *range(3 * n)]) if rng.random() < 0.3 else i, rng.choice(roles) if rng.random() < 0.5 else ("user", "assistant")[i % 2], rng.choice(texts)) for i in range(n)]


SCHEMA = "conv_id long, turn long, role string, text string"


def check(make_docs, conversations):
    df = make_docs([(c, *t) for c, turns in conversations.items() for t in turns], SCHEMA)
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(df).collect()}
    assert got.keys() == conversations.keys()
    for c, turns in conversations.items():
        assert got[c] == plain(turns), turns


@pytest.mark.parametrize("batch", [10_000, 7])
def test_made_conversations(spark, make_docs, batch):
    rng = random.Random(batch)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # small batches cut most conversations
    try:
        check(make_docs, {c: made(rng, rng.randrange(1, 12)) for c in range(400)} | {900: made(rng, 300), None: made(rng, 5)})
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_long_conversation_of_equal_turns(make_docs):
    check(make_docs, {1: [(i, "user", "Same.") for i in range(3000)], 2: [(0, "user", "Same.")] * 500})


def test_listed_conversations_extra_columns_and_empty_table(make_docs):
    df = make_docs([(1, 1, "user", "Hi.", 5, 6)], SCHEMA + ", cost int, task int")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(df, make_docs([(1,), (2,), (2,)], "conv_id long")).collect()}
    assert got == {1: plain([(1, "user", "Hi.")]), 2: plain([])}
    assert repair_conversations(make_docs([], SCHEMA)).collect() == []
