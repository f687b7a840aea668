"""Secret scan over a trigram index: find the documents a rule can match, then run the rule on those only.

From each rule's regular expression come the trigrams that any match must hold. The index
lists, as rows of (trigram, document), which documents hold them. Intersecting postings
leaves a rule's candidates, and only they are searched with its expression. A rule without
mandatory trigrams, such as a run of hex digits, searches every text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import free_name, let


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of one of its groups (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A private key from its first line to its last. Without a last line it ends with its base64 text, whose
#: line ends may be escaped; a short line then belongs to it only if nothing else stands there.
_KEY_LINE = r"[A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADERS = r"(?:\s*+(?:Proc-Type|DEK-Info|Version|Comment|Charset|Hash):[^\r\n]*+)*+"
_KEY_TEXT = r"""(?:[\s"'>,#*]*+[A-Za-z0-9+/=\\]{16,}+)++(?:\s++[A-Za-z0-9+/=\\]{1,15}+(?=["']?\s*(?:[\r\n]|$)))?"""
PRIVATE_KEY = (rf"-----BEGIN {_KEY_LINE}(?:(?:[^-]++|-(?!----))*+-----END {_KEY_LINE}"
               rf"|(?:{_KEY_HEADERS}{_KEY_TEXT})?)")

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
)

#: Texts are cut into blocks of so many characters to replace spans.
BLOCK = 2048

#: A part of an expression with more possible texts than this is not spelled out.
MOST_TEXTS = 32


def _texts(node: tuple) -> set[str] | None:
    """Every text one part of an expression can match, lower-cased; None if it can't be spelled out."""
    kind, what = node
    if kind is op.LITERAL:
        return {chr(what).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in what) and len(what) <= MOST_TEXTS:
        return {chr(c).lower() for _, c in what}
    if kind is op.SUBPATTERN:
        return _joined(what[3])
    if kind is op.BRANCH:
        found = [_joined(part) for part in what[1]]
        return None if None in found else set().union(*found)
    if kind is op.MAX_REPEAT and what[:2] == (0, 1):
        found = _joined(what[2])
        return None if found is None else found | {""}
    return None


def _joined(parts: Sequence[tuple]) -> set[str] | None:
    found = {""}
    for node in parts:
        texts = _texts(node)
        if texts is None or len(texts) * len(found) > MOST_TEXTS:
            return None
        found = {a + b for a, b in product(found, texts)}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """What any match of the expression must hold: all trigrams of at least one of the returned sets.

    Runs of parts that can be spelled out give the texts a match must contain; the run whose
    shortest text has most trigrams is used. Trigrams are lower case, to be looked up in
    lower-cased text. An empty list means that nothing is mandatory.
    """
    runs, run = [], {""}
    for node in [*parser.parse(pattern), None]:
        texts = node and _texts(node)
        if texts and len(run) * len(texts) <= MOST_TEXTS:
            run = {a + b for a, b in product(run, texts)}
        else:
            runs.append(run)
            run = texts if texts and len(texts) <= MOST_TEXTS else {""}
    best = max(runs, key=lambda texts: min(map(len, texts)))
    if min(map(len, best)) < 3:
        return []
    return sorted({frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in best}, key=sorted)


def trigram_postings(docs: DataFrame, trigrams: Sequence[str], id_column: str, text: str) -> DataFrame:
    """The index: a row (trigram, document) for each of the given trigrams that a text holds, in either case.

    Postings stay rows and are never gathered into one list, so a trigram that most
    documents hold is as good as any.
    """
    asked = F.array(*map(F.lit, trigrams)) if trigrams else F.array().cast("array<string>")
    held = let(F.lower(F.col(text)), lambda t: F.filter(asked, lambda g: F.contains(t, g)))
    return docs.select(F.explode(held).alias("trigram"), F.col(id_column).alias("document"))


def rule_candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Intersect postings: per document, the kinds of rule whose mandatory trigrams it holds."""
    rows = [{"kind": kind, "alternative": i, "trigram": gram, "needed": len(grams)} for kind, alternatives in queries.items()
            for i, grams in enumerate(alternatives) for gram in sorted(grams)]
    # Read from one literal, as rows from a Python list would start Python workers on the executors.
    wanted = postings.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(rows)), "array<struct<kind:string,alternative:int,trigram:string,needed:int>>")))
    # The rules' own trigrams: a few rows per rule, whatever the corpus.
    return (postings.join(F.broadcast(wanted), "trigram")
            .groupBy("document", "kind", "alternative", "needed").agg(F.countDistinct("trigram").alias("held"))
            .where("held = needed").groupBy("document").agg(F.collect_set("kind").alias("kinds")))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of numbers, by doubling steps: n log n work, however long the array."""
    steps = F.filter(F.array(*(F.lit(1 << k) for k in range(30))), lambda step: step < F.size(values))
    return F.aggregate(steps, values, lambda done, step: F.transform(
        done, lambda x, i: F.when(i < step, x).otherwise(combine(x, F.get(done, i - step)))))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's matches in one text: start, rank of the rule, end and kind; positions in code points."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)

    def placed(found: Column) -> Column:
        ends = _running(F.transform(found, lambda x: x["gap"] + x["match"]), lambda a, b: a + b)
        spans = let(ends, lambda at: F.transform(found, lambda x, i: F.struct(
            (F.get(at, i) - x["match"]).alias("start"), F.lit(rank).alias("rank"), F.get(at, i).alias("end"),
            F.lit(rule.kind).alias("kind"), x["value"].alias("value"))))
        return F.transform(F.filter(spans, lambda s: s["value"] >= rule.least), lambda s: F.struct(
            s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))

    # The text after the last match is a gap without one.
    found = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value")),
                     lambda x: x["match"].isNotNull())
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return F.when(text.rlike(rule.pattern), let(found, placed)).otherwise(none)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                 rules: Sequence[Rule] = RULES, into: str = "secrets") -> DataFrame:
    """Every row of ``docs`` with ``into`` added (replacing a column of that name): an array of spans.

    A span has start, rank, end and kind; start and end are in code points, end exclusive.
    Spans are ordered by start, then by the rule's place in ``rules``. Null text has none.
    Rows may share an id or lack one: their candidates are then pooled, and each text is
    still checked by itself.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    grams = sorted({g for q in queries.values() for grams in q for g in grams})
    candidates = rule_candidates(trigram_postings(docs, grams, id_column, text), queries)
    document, kinds = free_name(docs, "document"), free_name(docs, "kinds")
    candidates = candidates.select(F.col("document").alias(document), F.col("kinds").alias(kinds))
    # Building the hash table from the candidates keeps the texts from being sorted.
    joined = docs.drop(into).join(
        candidates.hint("shuffle_hash"), F.col(id_column).eqNullSafe(F.col(document)), "left")
    body = F.coalesce(F.col(text), F.lit(""))
    found = []
    for rank, rule in enumerate(rules):
        spans = _spans(body, rule, rank)
        if rule.kind in queries:
            spans = F.when(F.array_contains(kinds, rule.kind), spans).otherwise(F.array().cast(
                "array<struct<start:int,rank:int,end:int,kind:string>>"))
        found.append(spans)
    return joined.withColumn(into, F.sort_array(F.concat(*found))).drop(document, kinds)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; spans that overlap or touch are replaced as one.

    The text is cut into blocks first: a position is then found inside its block, not by
    counting from the start of a long text for every span.
    """
    def between(blocks: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
        head = lambda at: F.coalesce(F.substring(F.get(blocks, last), at, end - last * BLOCK - at + 1), F.lit(""))
        tail = F.substring(F.get(blocks, first), start - first * BLOCK + 1, F.lit(BLOCK))
        whole = F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
        return F.when(first == last, head(start - first * BLOCK + 1)).otherwise(F.concat(tail, whole, head(F.lit(1))))

    def joined(blocks: Column, ordered: Column) -> Column:
        def pieces(reach: Column) -> Column:
            def piece(s: Column, i: Column) -> Column:
                before = F.when(i == 0, 0).otherwise(F.get(reach, i - 1))
                return F.when((i == 0) | (s["start"] > before), F.concat(between(blocks, before, s["start"]), F.lit(mark))).otherwise("")

            end = F.length(text)
            return F.concat(F.array_join(F.transform(ordered, piece), ""), between(blocks, F.get(reach, F.size(reach) - 1), end))

        return let(_running(F.transform(ordered, lambda s: s["end"]), F.greatest), pieces)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, let(blocks, lambda b: joined(b, spans))).otherwise(text)
