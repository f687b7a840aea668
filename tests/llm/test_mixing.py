from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tests.llm.samples import ODD, WORDS, frame, prose

from salesmart.llm.mixing import mix_sources


def expected_targets(sizes, weights, share, most):
    """Share the budget by weight; give back what exceeds a source's cap; repeat."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, capped = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        rest = budget - sum(capped.values())
        level = rest / sum(weight[s] for s in free) if free else 0
        above = [s for s in free if weight[s] * level > most * sizes[s]]
        if not above:
            return capped | {s: weight[s] * level for s in free}
        capped |= {s: most * sizes[s] for s in above}


def test_sources_reach_their_targets(spark):
    texts = [*ODD, *[prose(i, 20 + i % 50) for i in range(1500)]]
    names = ["b", "a", "a", "a", "é", None, "Z", "a"]
    source = [names[i * i % 8] for i in range(len(texts))]
    rows = mix_sources(frame(spark, texts, source=source), (3, 1, 2), 1.5).select("*", "mix.*").drop("mix").collect()
    assert len(rows) == len(texts)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(WORDS.findall(r["text"] or ""))
        assert 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    targets = expected_targets(sizes, (3, 1, 2), 1.5, 2)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 70  # no more than a document


def test_reruns_agree_and_odd_tables_pass(spark):
    docs = frame(spark, [prose(i, 30) for i in range(60)])
    again = docs.repartition(7)
    pick = lambda df: sorted(map(tuple, mix_sources(df, (1,), 0.4).select("doc_id", "mix.copies").collect()))
    assert pick(docs) == pick(again)
    assert mix_sources(frame(spark, []), (3, 1, 2), 1.5).count() == 0
    empty = mix_sources(frame(spark, [None, ""]), (3, 1, 2), 1.5).select("mix.size", "mix.target").collect()
    assert [tuple(r) for r in empty] == [(0, 0.0), (0, 0.0)]
    copies = docs.withColumn("doc_id", F.lit(None).cast("long")).union(docs).union(docs)
    assert mix_sources(copies, (1,), 0.5).count() == 180
