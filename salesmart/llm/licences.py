"""Licence scan: compare normalised text with licence templates by the Dice coefficient of their word bigrams.

Licence wording stands alone or inside other text, so a document is compared as a whole,
by paragraph and by line, and its sentences with notices of one paragraph. Any part that is like a template has one of its key
words; other parts are passed over. The coefficient can only reach the threshold when both sides
have bigram sets of similar size; templates outside those bounds are not compared.
A notice must also have the words and version numbers that tell its licence from its relatives.
All of it is built-in column functions inside one scan.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import let
from salesmart.llm.licence_texts import LONG_TEXTS, TELLING_WORDS, TEMPLATES

LEAST_DICE = 0.8
#: Paragraphs of a template with fewer words are too common to be looked for by themselves.
PARAGRAPH_WORDS = 20


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _bigrams(text: str) -> frozenset[str]:
    ws = _words(text)
    return frozenset(f"{a} {b}" for a, b in zip(ws, ws[1:]))


def _paragraphs(text: str) -> list[frozenset[str]]:
    parts = re.split(r"\n\s*\n", text)
    return [_bigrams(p) for p in parts if len(parts) > 1 and len(p.split()) >= PARAGRAPH_WORDS]


def _template_bigrams(templates: Mapping[str, str], long_texts: Mapping[str, str], least_dice: float) -> list[dict]:
    """Bigram sets of whole templates and of their paragraphs, for from_json.

    A paragraph that several licences have counts for the shortest of them, unless one of
    the longer ones, its ``relatives``, is found too. One that is like a notice is left to the notice.
    """
    texts = sorted([*templates.items(), *long_texts.items()], key=lambda x: len(x[1]))
    paragraphs = [_paragraphs(text) for _, text in texts]
    alike = lambda a, b: 2 * len(a & b) >= least_dice * (len(a) + len(b))
    whole, parts = [(name, _bigrams(text), []) for name, text in texts], []
    notices = [_bigrams(text) for text in templates.values() if is_notice(text)]
    for i, (name, _) in enumerate(texts):
        for part in paragraphs[i]:
            if not any(alike(part, n) for n in notices) and not any(other != name and alike(part, p) for other, p, _ in parts):
                longer = [other for k, (other, _) in enumerate(texts) if k > i and other != name and any(alike(part, p) for p in paragraphs[k])]
                parts.append((name, part, longer))
    short = {name: telling_words(text) for name, text in templates.items() if is_notice(text)}
    return [{"licence": n, "bigrams": sorted(b), "size": len(b), "relatives": r, "telling": short.get(n)} for n, b, r in whole + parts]


def is_notice(text: str) -> bool:
    """Whether a template is a notice of one paragraph."""
    return not re.search(r"\n\s*\n", text)


def telling_words(text: str) -> list[str]:
    """The words and single digits of a notice that tell its licence from others."""
    return sorted({w for w in _words(text) if w in TELLING_WORDS or (len(w) == 1 and w.isdigit())})


def _keys(templates: list[list[str]], least_dice: float) -> str:
    """An expression that any part like one of the templates, given by their bigrams, matches in lower case.

    Such a part lacks a bounded share of the template's bigrams. The expression lists long
    words, and pairs of words where these aren't enough, that occur in more bigrams than that.
    """
    pairs_of = [[tuple(b.split()) for b in bigrams] for bigrams in templates]
    shared = Counter(w for pairs in pairs_of for w in {w for p in pairs for w in p})
    keys = set()
    for pairs in sorted(pairs_of, key=len):
        may_lack = (1 - least_dice / (2 - least_dice)) * len(pairs)
        long_words = sorted({w for p in pairs for w in p if len(w) >= 7}, key=lambda w: (-shared[w], w))
        for key in [*long_words, *sorted(pairs, key=lambda p: (-len("".join(p)), p))]:
            if sum(p in keys or not keys.isdisjoint(p) for p in pairs) > may_lack:
                break
            keys.add(key)
    # Grouped by first letter, so that most words of a text are passed over at once.
    found = sorted(k if isinstance(k, str) else "[^a-z0-9]+".join(k) for k in keys)
    groups = [f"{letter}(?:{'|'.join(k[1:] for k in group)})" for letter, group in groupby(found, key=lambda k: k[0])]
    return f"(?<![a-z0-9])(?:{'|'.join(groups) or '$^'})(?![a-z0-9])"


def text_bigrams(text: Column) -> Column:
    """The distinct word bigrams of a text in lower case, with all but ASCII letters and digits as spaces."""
    ws = F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")
    pairs = lambda w: F.transform(F.slice(w, 2, F.size(w)), lambda second, i: F.concat_ws(" ", F.get(w, i), second))
    return let(ws, lambda w: F.array_distinct(pairs(w)))


def find_licences(docs: DataFrame, text: str = "text", templates: Mapping[str, str] = TEMPLATES,
                  least_dice: float = LEAST_DICE, long_texts: Mapping[str, str] = LONG_TEXTS) -> DataFrame:
    """Every row of ``docs`` with ``licences`` added (replacing a column of that name).

    It is an array of (dice, licence), best first, ties by name, with each licence once at
    its best value of ``least_dice`` or more. Null and empty texts have none.
    """
    known = _template_bigrams(templates, long_texts, least_dice)
    fields = "licence:string,bigrams:array<string>,size:int,relatives:array<string>,telling:array<string>"
    table = lambda rows: F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")
    short = [t for t in known if t["telling"] is not None]
    slack = least_dice / (2 - least_dice)
    smallest = min((t["size"] for t in known), default=0) * slack
    body = F.coalesce(F.col(text), F.lit(""))

    def parts_with(rows: list[dict], parts: Column) -> Column:
        keys = _keys([t["bigrams"] for t in rows], least_dice)
        return F.when(F.lower(body).rlike(keys), F.filter(parts, lambda p: F.lower(p).rlike(keys))).otherwise(
            F.array().cast("array<string>"))

    sentences = parts_with(short, F.split(body, r"(?<=[.!?])(?<!\bv\.)\s+|\n\s*\n"))
    parts = parts_with(known, F.array_distinct(F.concat(F.array(body), F.split(body, r"\n\s*\n"), F.split(body, "\n"))))
    telling = F.array(*map(F.lit, [*TELLING_WORDS, *"0123456789"]))

    def compared(grams: Column, table: Column) -> Column:
        near = F.filter(table, lambda t: (t["size"] >= F.size(grams) * slack) & (t["size"] * slack <= F.size(grams)))
        return F.transform(near, lambda t: F.struct(
            (2.0 * F.size(F.array_intersect(grams, t["bigrams"])) / (F.size(grams) + t["size"])).alias("dice"),
            t["licence"].alias("licence"), t["relatives"].alias("relatives"), t["telling"].alias("telling")))

    def tells(part: Column, m: Column) -> Column:
        held = F.array_intersect(F.split(F.lower(part), "[^a-z0-9]+"), telling)
        # Other digits may stand beside a notice, other telling words may not.
        return m["telling"].isNull() | (
            (F.size(F.array_except(m["telling"], held)) == 0)
            & (F.size(F.filter(F.array_except(held, m["telling"]), lambda w: F.length(w) > 1)) == 0))

    def licences_of(parts: Column, table: Column) -> Column:
        # n bigrams take at least 4n characters or so: one each side of a space, and the space.
        long_enough = F.filter(parts, lambda p: F.length(p) > 2 * smallest)
        return F.flatten(F.transform(long_enough, lambda part: F.filter(
            let(text_bigrams(part), lambda grams: compared(grams, table)), lambda m: (m["dice"] >= least_dice) & tells(part, m))))

    def without_relatives(found: Column) -> Column:
        names = F.transform(found, lambda m: m["licence"])
        return let(names, lambda ns: F.filter(found, lambda m: ~F.arrays_overlap(m["relatives"], ns)))

    def best_of_each(found: Column) -> Column:
        names = F.array_distinct(F.transform(found, lambda m: m["licence"]))
        top = F.transform(names, lambda n: F.struct(
            (-F.array_max(F.filter(found, lambda m: m["licence"] == n))["dice"]).alias("dice"), n.alias("licence")))
        return F.transform(F.sort_array(top), lambda m: F.struct((-m["dice"]).alias("dice"), m["licence"].alias("licence")))

    return docs.withColumn("licences", let(
        F.concat(licences_of(parts, table(known)), licences_of(sentences, table(short))), lambda found: let(without_relatives(found), best_of_each)))
