from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from tests.llm.samples import ODD, WORDS, frame, prose

from salesmart.llm import near_duplicates
from salesmart.llm.near_duplicates import estimate_similarity, likely_pairs, near_duplicate_groups, sketch


def shingles(text):
    ws = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(ws[i:i + 5]) for i in range(len(ws) - 4)} if len(ws) >= 5 else {tuple(ws)} if ws else set()


def expected(texts):
    """Components by comparing all pairs."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        shared = len(sets[i] & sets[j])
        if shared and 100 * shared >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((top(i), top(j)))
            root[b] = a
    return {i: (len(s), top(i)) for i, s in enumerate(sets)}


def edited(text, seed, edits):
    ws = text.split(" ")
    for i in np.random.default_rng(seed).integers(0, len(ws), edits):
        ws[i] = f"edit{seed}x{i}"
    return " ".join(ws)


def test_groups_equal_those_of_all_pairs(spark):
    base, other = prose(1, 200), prose(2, 300)
    chain = [" ".join(prose(3, 400).split(" ")[i * 20:i * 20 + 220]) for i in range(8)]
    texts = [*ODD, *ODD, base, base.upper(), base.replace(" ", "\n"), *[edited(base, i, 1 + i % 7) for i in range(60)],
             *[edited(other, i, 12) for i in range(40)], *chain, other, *[prose(50 + i, 40) + " " + prose(9, 60) for i in range(30)],
             prose(4, 30_000), edited(prose(4, 30_000), 1, 500)]
    rows = near_duplicate_groups(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected(texts)


def test_a_large_group_of_near_copies_forms_few_pairs(spark, monkeypatch):
    formed = []

    def counted(pairs, classes):
        formed.append(pairs.count())
        return likely_pairs(pairs, classes)

    monkeypatch.setattr(near_duplicates, "likely_pairs", counted)
    texts = [edited(prose(1, 200), i, 1 + i % 12) for i in range(400)]
    rows = near_duplicate_groups(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected(texts)
    assert formed[0] < len(texts)


def test_sketches_merge_and_estimate():
    values = np.random.default_rng(1).integers(0, 2**63, 3000).astype(np.uint64)
    a, b = values[:2500], values[500:]
    assert (sketch(values) == np.maximum(sketch(a), sketch(b))).all()
    near = estimate_similarity(sketch(a)[None], sketch(b)[None], np.array([2500]), np.array([2500]))
    assert abs(near[0] - 2000 / 3000) < 0.15


def test_rows_without_ids_repeated_ids_and_empty_tables(spark):
    text = prose(1, 50)
    rows = frame(spark, [text, text, text]).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_duplicate_groups(rows).collect()) == [(0, 0), (1, 1), (2, 1)]
    twice = frame(spark, [text, text]).union(frame(spark, [text]))
    assert [r["component_id"] for r in near_duplicate_groups(twice).collect()] == [0, 0, 0]
    assert near_duplicate_groups(frame(spark, [])).count() == 0
