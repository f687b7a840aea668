"""Changes between two versions, against cancelling and pairing the rows in plain Python."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict

from salesmart.plans.versions import early_filters, rows_left, table_changes


def plain_changes(old, new, keyed):
    """(change, key, value before, value after, columns) of every row left."""
    removed, added = Counter(old) - Counter(new), Counter(new) - Counter(old)
    by_key = defaultdict(lambda: ([], []))
    for side, rows in enumerate((removed, added)):
        for row in rows.elements():
            by_key[row[0]][side].append(row)
    found = Counter()
    for key, (before, after) in by_key.items():
        if keyed and key is not None and len(before) == len(after) == 1:
            differ = tuple(c for c, x, y in zip("kab", before[0], after[0]) if x != y)
            found["changed", before[0], after[0], differ] += 1
        else:
            found.update([("removed", row, None, ()) for row in before] + [("added", None, row, ()) for row in after])
    return found


def test_changes_equal_those_of_plain_python(spark):
    r = random.Random(9)
    row = lambda: (r.choice([None, "p", *map(str, range(60))]), r.choice([None, 1, 2]), r.choice([None, "1", "2", "é"]))
    old = [row() for _ in range(60)]
    new = r.sample(old, 45) + [row() for _ in range(12)]
    schema = "k string, a int, b string"
    read = lambda text: None if text is None else tuple(json.loads(text).values())
    for key in ("k", None):
        found = Counter()
        for c in table_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), key).collect():
            found[c["change"], read(c["old"]), read(c["new"]), tuple(c["columns"])] += c["copies"]
        expected = plain_changes(old, new, key)
        assert found == expected and (not key or any(k[0] == "changed" for k in expected))
    assert table_changes(spark.createDataFrame(old, schema), spark.createDataFrame(old[::-1], schema), "k").count() == 0


def test_rows_that_did_not_change_are_dropped_before_the_shuffle(spark, tmp_path):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    tables = []
    for name, changed in (("old", 3), ("new", 5)):
        spark.range(500).selectExpr("id", f"id = {changed} as b").write.parquet(f"{tmp_path}/{name}")
        tables.append(spark.read.parquet(f"{tmp_path}/{name}"))
    spark.conf.set(limit, "-1")
    try:
        left = rows_left(*tables)
        with early_filters(spark):
            assert left._jdf.queryExecution().optimizedPlan().toString().count("might_contain") >= 2
            assert sorted((r.side, r.row.id, r.row.b) for r in left.collect()) == [
                ("new", 3, False), ("new", 5, True), ("old", 3, True), ("old", 5, False)]
    finally:
        spark.conf.set(limit, before)
