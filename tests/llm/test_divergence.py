import random
import re
from collections import Counter, defaultdict

import numpy as np

import salesmart.llm.divergence as divergence
from salesmart.llm.perfect_hash import PerfectHash
from tests.llm.samples import ODD, frame

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_counting_all(rows, least=3, most=200):
    """The comparison worked out term by term with whole numbers of any size."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    result = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = {s: c for (name, s), c in counts.items() if name == lang}

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 1) // (sum(c[x] for x in kept) + len(kept)) for t in kept}

        apart = lambda p, q: (p - q) ** 2 // q
        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(apart(p[s][t], q[t]), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most if part == "term" else None]
                result |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return result


def made_up_rows():
    r = random.Random(8)
    texts = [" ".join(r.choices([f"{a}{b}" for a in "abcdeßÉ漢" for b in "xyzXYZ"], k=r.randint(0, 40))) for _ in range(150)]
    rows = [(t, r.choice(["en", "de", None]), r.choice(["one", "two", "TWO", "", None])) for t in [*texts, *ODD, *ODD]]
    return [*rows, (None, "xx", "a"), ("alone", "xx", "b")]


def compared(spark, rows, **limits):
    texts, langs, sources = zip(*rows)
    found = divergence.compare_sources(frame(spark, texts, lang=langs, source=sources), **limits).collect()
    assert len(set(found)) == len(found)
    return set(map(tuple, found))


def test_differences_equal_those_of_counting_all(spark):
    rows = made_up_rows()
    expected = by_counting_all(rows)
    assert compared(spark, rows) == expected
    assert ("xx", "a", "pair", "b", 0, 1) in expected
    assert divergence.compare_sources(frame(spark, [])).count() == 0


def test_many_small_tables_and_blocks_give_the_same(spark, monkeypatch):
    for name, value in (("TABLE_TERMS", 8), ("SENT", 2), ("CELLS", 20), ("HELD", 10), ("BLOCK", 3)):
        monkeypatch.setattr(divergence, name, value)
    rows = made_up_rows()
    assert compared(spark, rows, most_terms=5) == by_counting_all(rows, most=5)


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 2**64, (20_000, 2), dtype=np.uint64)
    keys[1::2, 0] = keys[::2, 0]  # keys that agree in one half
    own, foreign = keys[:15_000], keys[15_000:]
    table = PerfectHash(own)
    assert sorted(table.find(own)) == list(range(15_000)) and (table.find(foreign) == -1).all()
    assert len(PerfectHash(own[:0])) == 0 and (PerfectHash(own[:0]).find(own) == -1).all()


def test_shares_are_exact_for_large_counts():
    counts, totals = [7, 10**15, 123_456_789_012_345], [9, 10**15, 987_654_321_098_765]
    expected = [1 + 10**9 * c // t for c, t in zip(counts, totals)]
    assert divergence.shares(np.array(counts), np.array(totals)).tolist() == expected
