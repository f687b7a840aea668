import numpy as np
import pytest

from salesmart.llm.neighbours import balanced_parts, find_neighbours, nearest_in_sample

SCHEMA = "vec_id long, embedding array<float>, part string, id int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 3) for i, v in rows], SCHEMA)


def test_recall_and_order_against_all_vectors(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 24))
    x = np.concatenate([centres[random.integers(0, 40, 3000)] + 0.4 * random.normal(size=(3000, 24)), random.normal(size=(1000, 24)),
                        np.tile(random.normal(size=(1, 24)), (900, 1))]).astype(np.float32)
    order = random.permutation(len(x))
    x = x[order]
    odd = [(10_000, None), (10_001, [0.0] * 24), (10_050, [float("nan")] * 24), (10_100, [None] * 24), (None, [1.0] * 24)]
    vectors = table(spark, [*enumerate(x.tolist()), *odd])
    rows = find_neighbours(vectors, vectors.where("vec_id % 50 = 0"), sample=2000).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    wide = x.astype(np.float64)
    lengths = np.sqrt((wide * wide).sum(axis=1))
    hits = 0
    for q in range(0, len(x), 50):
        near = (wide * wide[q]).sum(axis=1) / (lengths * lengths[q])
        near[q] = -2
        best = np.lexsort((np.arange(len(x)), -near.round(12)))[:5]
        assert len(found[q]) == 5 and q not in dict(found[q])
        assert [s for _, s in found[q]] == sorted((s for _, s in found[q]), reverse=True)
        assert all(s == pytest.approx(near[i], abs=1e-12) for i, s in found[q])
        hits += len({*best.tolist()} & {*dict(found[q])})
    assert hits / (5 * len(found)) >= 0.9
    assert len(found) == len(range(0, len(x), 50))


def test_parts_are_balanced_and_follow_the_graph():
    random = np.random.default_rng(1)
    x = random.normal(size=(12, 16))[random.integers(0, 12, 1500)] + 0.2 * random.normal(size=(1500, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = nearest_in_sample(x, 10)
    part = balanced_parts(x, graph, 8)
    assert np.bincount(part, minlength=8).max() <= 1.06 * 1500 / 8
    assert (part[graph] == part[:, None]).mean() > 0.6


def test_small_and_empty_tables(spark):
    few = table(spark, [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])])
    rows = find_neighbours(few, few.where("vec_id = 1")).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, 2, 1.0), (2, 3, 0.0)]
    assert find_neighbours(few.limit(0), few).count() == 0
    assert find_neighbours(few, few.limit(0)).count() == 0
