import re

from tests.llm.samples import ODD, frame, prose

from salesmart.llm.licence_texts import LONG_TEXTS, TELLING_WORDS, TEMPLATES
from salesmart.llm.licences import find_licences


def bigrams(text):
    ws = re.findall("[a-z0-9]+", text.lower())
    return set(zip(ws, ws[1:]))


def test_whole_and_embedded_licences_are_found(spark):
    mit = TEMPLATES["MIT"]
    texts = [*ODD, mit, mit.upper().replace("\n", " "), f"{prose(1, 80)}\nReleased  under the MIT licence/License.\n{prose(2, 80)}",
             f"{prose(3, 500)}\n\n{TEMPLATES['BSD-2-Clause']}", "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.", prose(4, 20_000)]
    rows = {r["doc_id"]: [(m["licence"], round(m["dice"], 3)) for m in r["licences"]] for r in find_licences(frame(spark, texts)).collect()}
    n = len(ODD)
    assert not any(rows[i] for i in [*range(n), n + 5])
    assert rows[n] == rows[n + 1] == [("MIT", 1.0)]
    a, b = bigrams("Released under the MIT licence/License."), bigrams(TEMPLATES["MIT notice"])
    assert rows[n + 2] == ([("MIT notice", round(2 * len(a & b) / (len(a) + len(b)), 3))] if 2 * len(a & b) / (len(a) + len(b)) >= 0.8 else [])
    assert rows[n + 3][0] == ("BSD-2-Clause", 1.0)
    assert rows[n + 4] == [("CC-BY-NC-4.0 notice", 1.0), ("MIT notice", 1.0)]
    assert find_licences(frame(spark, [])).count() == 0


def test_size_bounds_lose_no_licence(spark):
    """Every template with words taken out is found exactly when the plain coefficient and the words that tell licences apart say so."""
    texts = [" ".join(t.split()[:max(2, int(len(t.split()) * share))]) for t in TEMPLATES.values() for share in (0.5, 0.7, 0.8, 0.95)]
    parts = {n: [t, *[p for p in t.split("\n\n") if "\n\n" in t and len(p.split()) >= 20]] for n, t in TEMPLATES.items()}
    told = lambda text, digits: {w for w in re.findall("[a-z0-9]+", text.lower()) if w in TELLING_WORDS or digits and re.fullmatch("[0-9]", w)}
    fits = lambda name, text: "\n\n" in TEMPLATES[name] or (
        told(TEMPLATES[name], True) <= told(text, True) and told(text, False) <= told(TEMPLATES[name], True))
    for r in find_licences(frame(spark, texts)).collect():
        own = bigrams(r["text"])
        best = {n: max(2 * len(own & bigrams(p)) / max(1, len(own) + len(bigrams(p))) for p in ps) for n, ps in parts.items()}
        assert {m["licence"]: round(m["dice"], 6) for m in r["licences"]} == {n: round(d, 6) for n, d in best.items() if d >= 0.8 and fits(n, r["text"])}


def best(spark, texts):
    return {r["doc_id"]: r["licences"][0]["licence"] if r["licences"] else None for r in find_licences(frame(spark, texts)).collect()}


def test_long_licences_are_named_alone_and_inside_other_text(spark):
    names = [*LONG_TEXTS]
    texts = [LONG_TEXTS[n] for n in names] + [f"{prose(5, 9000)}\n\n{LONG_TEXTS[n]}" for n in names]
    assert best(spark, texts) == dict(enumerate(names * 2))


def test_relatives_are_told_apart(spark):
    names = ["BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-or-later notice", "GPL-3.0-or-later notice"]
    texts = [TEMPLATES[n] for n in names] + [f"{prose(6, 900)}\n\n{TEMPLATES[n]}" for n in names]
    assert best(spark, texts) == dict(enumerate(names * 2))


def test_versions_and_variants_are_not_taken_for_each_other(spark):
    cc = "This work is licensed under a Creative Commons {} International License."
    expected = {
        cc.format("Attribution-NonCommercial 4.0"): "CC-BY-NC-4.0 full notice",
        cc.format("Attribution-NoDerivatives 4.0"): "CC-BY-ND-4.0 notice",
        cc.format("Attribution 3.0"): None,
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0 notice",
        "This work is licensed under the GNU General Public License, version 1.": None,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.": None,
        "The contents of this file are subject to the Mozilla Public License Version 1.1.": "MPL-1.1 notice",
        TEMPLATES["GPL-3.0-or-later notice"].replace("GNU General", "GNU Lesser General"): "LGPL-3.0-or-later notice",
        "This project is licensed under the MIT License.": "MIT project notice",
        "In 2019 it was finished. This project is licensed under the MIT License. See below.": "MIT project notice",
    }
    assert best(spark, list(expected)) == dict(enumerate(expected.values()))


def test_any_own_paragraph_of_a_long_licence_is_found(spark):
    paragraphs = [p for p in LONG_TEXTS["GPL-3.0"].split("\n\n") if len(p.split()) >= 40]
    assert len(paragraphs) > 40
    named = best(spark, [f"{prose(9, 90)}\n\n{p}" for p in paragraphs])
    assert all(named.values())


def test_a_notice_inside_a_longer_line_is_found(spark):
    notices = [n for n, t in TEMPLATES.items() if "\n\n" not in t]
    texts = [f"{prose(7, 60)} {' '.join(TEMPLATES[n].split())} {prose(8, 60)}" for n in notices]
    assert best(spark, texts) == dict(enumerate(notices))
