"""Table operators against brute-force versions on small tables, including a hot key."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from salesmart.operators.checks import foreign_key_violations, key_coverage, primary_key_violations
from salesmart.operators.graph import linked_components
from salesmart.operators.ordered import with_next_row, with_prior_max
from salesmart.operators.ranking import top_k_per_group
from salesmart.operators.rows import dedup_rows, filter_allowlist, filter_denylist, union_by_name


def test_next_row_matches_sorted_order(spark):
    rng = random.Random(7)
    base = datetime(2001, 1, 1)
    rows = []
    for i in range(600):
        # A third of the rows share one moment: the hot value must not sit in one task.
        moment = base if i % 3 == 0 else base + timedelta(seconds=rng.randint(-10**6, 10**6))
        rows.append((f"k{i:04d}", moment))
    df = spark.createDataFrame(rows, "key string, moment timestamp_ntz")
    got = {r.key: r.next_moment for r in with_next_row(df, ["moment", "key"], ["moment"], ranges=5).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    expected = {k: (ordered[i + 1][1] if i + 1 < len(ordered) else None) for i, (k, _m) in enumerate(ordered)}
    assert got == expected


def test_prior_max_matches_running_maximum(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "idx long, v long")
    got = {r.idx: r.before for r in with_prior_max(df, "idx", "v", "before", ranges=4).collect()}
    best, expected = None, {}
    for idx, v in rows:
        expected[idx] = best
        best = v if best is None else max(best, v)
    assert got == expected


def test_top_k_per_group_with_a_hot_group(spark):
    rng = random.Random(11)
    rows = [("hot" if i % 2 else f"g{i % 5}", f"p{i:04d}", rng.randint(0, 50)) for i in range(800)]
    df = spark.createDataFrame(rows, "g string, p string, v long")
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("p")], 3, "r", split_by=["p"], splits=8)
    got_set = {(r.g, r.r, r.p) for r in got.collect()}
    expected = set()
    for group in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[2], r[1]))[:3]
        expected |= {(group, i + 1, m[1]) for i, m in enumerate(members)}
    assert got_set == expected


def union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for node, via in pairs:
        find(node)
        if via in by_via:
            a, b = find(node), find(by_via[via])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_via[via] = node
    groups = {}
    for node in parent:
        groups.setdefault(find(node), set()).add(node)
    return {node: min(members) for members in groups.values() for node in members}


def test_linked_components_match_union_find(spark):
    rng = random.Random(5)
    # A long chain plus random links and one card shared by many users.
    pairs = [(f"u{i:03d}", f"c{i}") for i in range(60)] + [(f"u{i + 1:03d}", f"c{i}") for i in range(30)]
    pairs += [(f"u{rng.randint(0, 199):03d}", f"r{rng.randint(0, 80)}") for _ in range(150)]
    pairs += [(f"u{i:03d}", "shared") for i in range(150, 190)]
    df = spark.createDataFrame(pairs, "user string, card string")
    got = {r.user: r.component for r in linked_components(df, "user", "card").collect()}
    assert got == union_find_groups(pairs)


def test_row_filters_and_dedup(spark):
    df = spark.createDataFrame([("a",), ("NULL",), (None,), ("ABCDEFGHIJ",), ("a",)], "c string")
    kept = filter_denylist(df, "c", pattern=r"^(NULL|[A-Z0-9]{10})$")
    assert sorted(r.c or "" for r in kept.collect()) == ["", "a", "a"]
    assert filter_allowlist(df, "c", ["a"]).count() == 2
    assert dedup_rows(df).count() == 4
    stacked = union_by_name([df, spark.createDataFrame([(1,)], "d int")])
    assert stacked.columns == ["c", "d"] and stacked.count() == 6


def test_key_checks(spark):
    dim = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    fact = spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "k string")
    pk = {(r.key_value, r.reason, r.occurrences) for r in primary_key_violations(dim, "k").collect()}
    assert pk == {("a", "repeated", 2), (None, None, 1)}
    assert [tuple(r) for r in foreign_key_violations(fact, "k", dim).collect()] == [("z", 2)]
    assert tuple(key_coverage(fact, "k", dim).first()) == (1, 1, 2)
