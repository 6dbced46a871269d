import numpy as np
import pytest

from boardfeed.llm import vector_forest
from boardfeed.llm.tables import corpus_table
from boardfeed.llm.vector_forest import near_vectors


def plain_groups(rows, min_cosine=0.9):
    """n_links and smallest reachable id from all pairs."""
    unit = {}
    for i, v in rows:
        if v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v):
            unit[i] = np.array(v, float) / np.linalg.norm(np.array(v, float))
    near = {i: {j for j, w in unit.items() if j != i and len(w) == len(u) and u @ w >= min_cosine} for i, u in unit.items()}
    out = {}
    for i, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        out[i] = (len(near.get(i, ())), min(seen), min(seen) == i)
    return out


def found(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def crowds(rng, n, dims=16):
    """Made-up vectors: singles, exact copies and crowds of near copies."""
    centres = rng.standard_normal((n, dims))
    copies = np.repeat(centres[:3], 40, 0)
    near = np.repeat(centres[3:6], 60, 0) + rng.standard_normal((180, dims)) * 0.12
    return [(i, v.tolist()) for i, v in enumerate(rng.permutation(np.concatenate([centres, copies, near])))]


def test_links_and_groups_match_all_pairs(spark, monkeypatch):
    rows = crowds(np.random.default_rng(3), 500)
    want = plain_groups(rows)
    for block in (1_000, 25):  # the small one compares crowds in blocks
        monkeypatch.setattr(vector_forest, "BLOCK", block)
        got = found(near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), leaf=50, trees=10))
        right = sum(got[i] == want[i] for i in want)
        assert got.keys() == want.keys() and right >= 0.97 * len(want)
        assert all(got[i][0] <= want[i][0] for i in want)


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0, 2.0]), (8, [2.0, 4.0]), (9, [1.0, 2.0, 0.0]), (10, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(near_vectors(df)) == plain_groups(rows)
    assert found(near_vectors(df.where("vec_id < 4"))) == plain_groups(rows[:3])
    assert near_vectors(df.limit(0)).collect() == []


def test_corpus_vectors(spark, odd):
    df = corpus_table(spark, odd, "embeddings")
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    assert found(near_vectors(df)) == plain_groups(rows)


@pytest.mark.parametrize("depth", [7, 12, 15])
def test_deep_trees_keep_the_links_of_a_crowd(depth):
    rng = np.random.default_rng(depth)
    dims, n = 64, 24_000

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    # made-up vectors: a third are near copies of one another (typical cosine 0.92), the others stand alone
    centre = unit(rng.standard_normal((1, dims)))
    crowd = unit(centre + rng.standard_normal((n // 3, dims)) * 0.295 / np.sqrt(dims))
    alone = unit(rng.standard_normal((n - n // 3, dims)))
    sample, rest = np.split(rng.permutation(np.concatenate([crowd, alone])), [vector_forest.SAMPLE])
    forest = vector_forest.Forest(sample, depth, vector_forest.TREES, vector_forest.MIN_COSINE, vector_forest.OVERLAP)

    def share(one, other):
        linked = (one * other).sum(1) >= vector_forest.MIN_COSINE
        leaves = zip(forest.leaves(one[linked]), forest.leaves(other[linked]), strict=True)
        return np.mean([len(np.intersect1d(a, b)) > 0 for a, b in leaves])

    new = rest[(rest @ centre[0]) > 0.5]  # vectors of the crowd that the forest wasn't fitted on
    assert share(new[:-1], new[1:]) >= 0.98
    lone = alone[:2_000]
    assert share(lone, unit(lone + rng.standard_normal(lone.shape) * 0.4 / np.sqrt(dims))) >= 0.98
