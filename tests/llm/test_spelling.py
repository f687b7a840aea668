import random
from collections import Counter

import salesmart.llm.spelling as spelling
from tests.llm.samples import ODD, frame


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b, by trying each."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_comparing_all(counts, times):
    found = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        found[word] = (best if best and counts[best] >= times * n else None, n, len(others))
    root = lambda w: root(found[w][0]) if found[w][0] else w
    return {(w, form, root(w), n, n_near, counts[form] if form else None) for w, (form, n, n_near) in found.items()}


def grouped(spark, counts, times=10):
    words = spark.createDataFrame([*counts.items()], "word string, n long")
    return {tuple(r) for r in spelling.group_variants(words, times).collect()}


def test_groups_equal_those_of_comparing_all_words(spark):
    r = random.Random(3)
    counts = {"".join(r.choices("abßé", k=r.randint(1, 6))): r.choice([2, 3, 30, 300, 5000]) for _ in range(500)}
    counts |= {"z" * n: 2 for n in (1, 2, 3, 900, 901)}
    assert grouped(spark, counts) == by_comparing_all(counts, 10)


def test_many_small_filters_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FILTER_WORDS", 16)
    monkeypatch.setattr(spelling, "SENT", 3)
    r = random.Random(4)
    counts = {"".join(r.choices("abc", k=r.randint(3, 6))): r.randint(2, 99) for _ in range(300)}
    assert grouped(spark, counts, 3) == by_comparing_all(counts, 3)


def test_forms_are_followed_to_the_last(spark):
    counts = {"colur": 1, "colour": 10, "colours": 100, "coloures": 1000, "coloureds": 10_000, "alone": 5}
    roots = {r[0]: r[2] for r in grouped(spark, counts)}
    assert roots == {w: "alone" if w == "alone" else "coloureds" for w in counts}


def test_words_are_counted_over_whole_texts(spark):
    texts = [*ODD, "Wörtlich wörtlich WÖRTLICH", "naïvely;naïvely", "漢naïvely", None, "longword " * 3 + "x " * 50_000 + "longword"]
    counts = Counter()
    for t in texts:
        letters = [c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in t or ""]
        counts.update("".join(c.lower() if c.isascii() else c for c in letters).split())
    expected = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert {r["word"]: r["n"] for r in spelling.count_words(frame(spark, texts)).collect()} == expected
    assert expected["longword"] == 4
    assert spelling.group_variants(spelling.count_words(frame(spark, []))).count() == 0
