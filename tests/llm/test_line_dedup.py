import random

from boardfeed.llm.line_dedup import dedup_lines, patience_pairs
from boardfeed.llm.tables import documents

A, B, C, D = ("alpha beta gamma one", "delta epsilon zeta two", "eta theta iota three", "kappa lambda mu four")


def texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_later_copies_lose_aligned_blocks(make_docs):
    got = texts(dedup_lines(make_docs([
        (1, f"{A}\n{B}\n{C}"), (2, f"own words stand here\n{B}\n{C}\nand here again"), (3, f"{A}\n{B}\n{C}"),
        (4, None), (5, ""), (6, "ok"), (7, "ok"), (8, f"{D}\n{D}"), (9, f"{D}\n{D}\nnew end of text"), (None, A),
    ])))
    assert got[1] == f"{A}\n{B}\n{C}"
    assert got[2] == "own words stand here\nand here again"
    assert got[3] == "" and got[4] is None and got[5] == ""
    assert got[6] == got[7] == "ok"  # too short a block
    assert got[8] == f"{D}\n{D}" and got[9] == "new end of text"
    assert got[None] == A


def test_common_line_in_many_documents(make_docs):
    rows = [(i, f"{A}\nown line number {i} of text") for i in range(300)]
    got = texts(dedup_lines(make_docs(rows)))
    assert got[0].startswith(A) and all(got[i] == f"own line number {i} of text" for i in range(1, 300))


def test_blocks_whose_lines_stood_elsewhere_before(make_docs):
    turned, short = f"{C}\n{B}\n{A}", "red\ngreen apple\nblue"
    got = texts(dedup_lines(make_docs([(1, f"{A}\n{B}\n{C}"), (2, turned), (3, turned)])))
    assert got[3] == ""
    got = texts(dedup_lines(make_docs([(1, "red"), (2, "green apple"), (3, "blue"), (4, short), (5, short), (6, f"own\n{short}\n\nend")])))
    assert got[4] == short and got[5] == "" and got[6] == "own\n\nend"
    # one-word lines, and blocks apart from each other in another order before
    got = texts(dedup_lines(make_docs([(1, "b\nc"), (2, "a\nb"), (3, "a\nb\nc"), (4, "a\nb\nc"), (5, f"{A}\n{B}"), (6, f"{B}\nx y z\n{A}"), (7, f"{B}\nu v w\n{A}")])))
    assert got[4] == "" and got[7] == "u v w"


def test_every_first_occurrence_stays(spark, sf001):
    docs = documents(spark, sf001)
    before, after = texts(docs), texts(dedup_lines(docs))
    assert before.keys() == after.keys()
    words = lambda table: {x.strip() for t in table.values() for x in (t or "").split("\n")}
    assert words(before) - {""} == words(after) - {""}
    seen = {}
    for i in sorted(before):
        if len(before[i].split()) > 3 and before[i] in seen:
            assert len(after[i].split()) < 3
        seen.setdefault(before[i], i)


def test_alignment_is_ordered_and_equal():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randrange(8) for _ in range(rng.randrange(12))] for _ in range(2))
        pairs = patience_pairs(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
        assert len(patience_pairs(a, a)) == len(a)


def test_clashing_columns_and_empty_table(spark, make_docs):
    docs = make_docs([(1, A, 9, 9, 9), (2, A, 9, 9, 9)], "doc_id long, text string, holder int, hash int, lines int")
    got = {r.doc_id: r for r in dedup_lines(docs).collect()}
    assert got[2].text == "" and got[2].holder == 9 and got[2].n_removed_lines == 1
    assert dedup_lines(make_docs([])).collect() == []
