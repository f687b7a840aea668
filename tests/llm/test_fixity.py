"""The damaged records are made up for these tests."""

from salesmart.llm.fixity import compare_replicas, merkle_tree

SCHEMA = "archive string, offset long, content string, level int, place string"


def audit(spark, first, second):
    tree = lambda rows: merkle_tree(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA))
    return sorted((r["archive"] or "", r["offset"], r["damage"]) for r in compare_replicas(tree(first), tree(second)).collect())


def test_damage_is_located(spark):
    rows = [(a, i * size, f"{a} record {i}") for a, size in (("a", 900), ("b", 70_000_000), (None, 5)) for i in range(200)]
    assert audit(spark, rows, rows[::-1]) == []
    worse = [r for r in rows if r[:2] != ("b", 70_000_000 * 77)]
    worse[3], worse[450] = (*worse[3][:2], "other"), (*worse[450][:2], None)
    worse.append(("c", 0, "new"))
    expected = [("a", 2700, "changed"), ("b", 70_000_000 * 77, "missing"), ("c", 0, "added"), ("", worse[450][1], "changed")]
    assert audit(spark, rows, worse) == sorted(expected)


def test_odd_records(spark):
    odd = [("a", None, "x"), ("a", 0, None), ("a", 1, ""), ("a", 2, "same"), ("a", 2, "twice"), ("a", 3, "y" * 100_000)]
    assert audit(spark, odd, odd[::-1]) == []
    assert audit(spark, odd, odd[1:]) == [("a", -1, "missing")]
    assert audit(spark, odd, [*odd[:1], ("a", 0, ""), *odd[2:]]) == [("a", 0, "changed")]
    assert audit(spark, [], []) == []
