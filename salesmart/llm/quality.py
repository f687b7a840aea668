"""Line-first quality rules: clean a document line by line, then judge what is left.

Each line is tested on its own for missing punctuation, navigation, boilerplate, symbols
and shouting. Failing lines go, and a document that loses too much of its text goes too.
All of it is built-in column functions inside one scan: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import SPACE, let, word_count, words

#: Words in a window that counts as repeated when the text has it twice.
WINDOW = 5
#: A document fails outright with fewer words than this, ...
LEAST_WORDS = 10
#: ... or when more than this percentage of its words lie in repeated windows.
MOST_REPEATED_PERCENT = 20
#: A document is rejected when its failing lines hold more than this share of its characters.
MOST_LOST = 0.5
#: A line without closing punctuation passes from this many words on; shorter ones are menus and headings.
UNPUNCTUATED_WORDS = 8

SYMBOLS = "#*$%&|<>"
#: A sentence's end in the scripts of the world, with what may follow it: quotes, brackets and marks of emphasis.
CLOSING = r"""[.!?:;…。！？।॥؟۔]["'”’»)\]」』）】》〉*_]*\s*$"""
#: A line is mostly symbols when it has so many, more than emphasis takes, and they are more than one in this many characters.
LEAST_SYMBOLS, SYMBOLS_ONE_IN = 5, 7
#: So many lines before and after a line decide whether it stands in verse or in source code.
AROUND = 3
#: Lines of verse: a few words each, of which some end in a pause.
VERSE_WORDS, PAUSE = (3, 12), r"""[,;:.!?—–…।॥؟۔。！？-]["'”’»)\]」』]*\s*$"""
#: Lines that only source code has: brackets and semicolons at the ends, assignments, calls, and opening key words.
CODE = (r"[{};]\s*$|^\s*[})\]]|[\w\])]\s*(?:[-+*/:]?=|=>|->)\s*\S|\w\([^)]*\)+\s*[:;,]?\s*$"
        r"|^\s*(?:def |class |return\b|import |#include|public |private |static |const |let |var |function |else\b|try:|pass$|break$|//|/\*)")
BOILERPLATE = (
    r"(?i)\b(all rights reserved|cookie policy|privacy policy|terms of (use|service)|enable javascript"
    r"|lorem ipsum|sign up for our newsletter|click here to|share on (facebook|twitter))\b"
)
#: A line is boilerplate when such phrases hold at least one in this many of its words.
BOILERPLATE_ONE_IN = 4
MENU_ENTRY = r"(?i)^\s*(home|menu|next|previous|back to top|read more|log ?in|sign ?in|search)\s*$"
#: Separators stand between menu entries; a line of two or more is a menu when they are at least one in this many words.
SEPARATOR, SEPARATORS_ONE_IN = r"\s[|›»>](?=\s)", 5
#: Spaced quotation marks, whose closing half looks like a separator.
QUOTED = "«([^«»]*)»|‹([^‹›]*)›"


def in_verse(near: Column) -> Column:
    """Whether a line stands in verse: at least four lines around it have a few words, and a third of those pause at their ends."""
    few = lambda line: word_count(line).between(*VERSE_WORDS)
    return let(F.filter(near, few), lambda lines: (F.size(lines) >= 4) & (
        3 * F.size(F.filter(lines, lambda line: line.rlike(PAUSE))) >= F.size(lines)))


def in_code(near: Column) -> Column:
    """Whether a line stands in source code: three or more lines around it, and half of all that aren't blank, look like it."""
    return let(F.size(F.filter(near, lambda line: line.rlike(CODE))), lambda n: (n >= 3) & (
        2 * n >= F.size(F.filter(near, lambda line: word_count(line) > 0))))


def line_fails(line: Column, near: Column) -> Column:
    """Whether one line is navigation, boilerplate, mostly symbols, shouted, or a short unpunctuated scrap.

    A blank line never fails. Separators and stock phrases count by their share of the words,
    so prose may mention a privacy policy. Capitals are held against all letters, so an
    acronym doesn't make a line shouted in a script without case. ``near`` holds the lines
    around it, itself included: short lines of verse and of source code stay.
    """
    def judged(n_words: Column) -> Column:
        symbols = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
        letters = F.length(F.regexp_replace(line, r"\P{L}+", ""))
        capitals = F.length(F.regexp_replace(line, r"\P{Lu}+", ""))
        cased = F.length(F.regexp_replace(line, r"[^\p{Lu}\p{Ll}]+", ""))
        separators = F.regexp_count(F.regexp_replace(line, F.lit(QUOTED), F.lit("$1$2")), F.lit(SEPARATOR))
        stock = word_count(F.array_join(F.regexp_extract_all(line, F.lit(BOILERPLATE), F.lit(0)), " "))
        return (n_words > 0) & (
            ((((n_words < UNPUNCTUATED_WORDS) & ~line.rlike(CLOSING) & ~in_verse(near))
              | ((symbols >= LEAST_SYMBOLS) & (symbols * SYMBOLS_ONE_IN > F.length(line)))) & ~in_code(near))
            # Where most letters are capitals, two of them follow each other: few lines need the exact count.
            | ((n_words >= 3) & line.rlike(r"\p{Lu}\P{L}*\p{Lu}") & (capitals * 2 > letters) & (cased >= 10))
            | line.rlike(MENU_ENTRY)
            | (line.rlike(SEPARATOR) & (separators >= 2) & (separators * SEPARATORS_ONE_IN >= n_words))
            | (line.rlike(BOILERPLATE) & (stock * BOILERPLATE_ONE_IN >= n_words))
        )

    return let(word_count(line), judged)


def repeated_window_words(all_words: Column, width: int = WINDOW) -> Column:
    """How many words lie in windows of ``width`` words that the text holds twice or more, first ones included.

    Windows are compared by a 64-bit hash. Texts without a repeat, nearly all, stop at one
    set of hashes; others sort theirs, so even a very long text takes n log n steps.
    """
    def covered(hashes: Column) -> Column:
        tagged = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def positions(tags: Column) -> Column:
            def repeated(tag: Column, i: Column) -> Column:
                same = F.coalesce(F.get(tags, i - 1)["h"] == tag["h"], F.lit(False)) | F.coalesce(
                    F.get(tags, i + 1)["h"] == tag["h"], F.lit(False))
                return F.when(same, tag["at"])

            return F.sort_array(F.filter(F.transform(tags, repeated), lambda at: at.isNotNull()))

        def total(starts: Column) -> Column:
            # A window adds its whole width, or only what lies before the next repeated window.
            added = F.transform(starts, lambda at, i: F.least(
                F.lit(width), F.coalesce(F.get(starts, i + 1) - at, F.lit(width))))
            return F.aggregate(added, F.lit(0), lambda a, b: a + b)

        return let(tagged, lambda tags: let(positions(tags), total))

    def counted(ws: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(ws) - width + 1), lambda i: F.xxhash64(F.slice(ws, i, width)))
        return F.when(F.size(ws) <= width, F.lit(0)).otherwise(let(hashes, lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))

    return let(all_words, counted).cast("long")


def judge_documents(docs: DataFrame, text: str = "text", most_lost: float = MOST_LOST,
                    into: str = "quality") -> DataFrame:
    """Every row of ``docs`` with a struct ``into`` added (replacing a column of that name).

    Its fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    lost_share (of the characters, in failing lines), cleaned (the text without failing
    lines) and kept. Null text counts as empty: no words, base_failed, not kept.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(body, "\n")
    with_words = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measured(ws: Column) -> Column:
        return F.struct(F.size(ws).cast("long").alias("n_words"), repeated_window_words(ws).alias("n_repeat_words"))

    def cleaned(all_lines: Column) -> Column:
        return F.array_join(F.filter(all_lines, lambda line, i: ~line_fails(
            line, F.slice(all_lines, F.greatest(i - AROUND + 1, F.lit(1)), F.least(i, F.lit(AROUND)) + AROUND + 1))), "\n")

    solid = lambda c: F.length(F.regexp_replace(c, f"{SPACE}+", "")).cast("long")

    def verdict(q: Column) -> Column:
        counts, clean = q["counts"], q["cleaned"]
        failed = (counts["n_words"] < LEAST_WORDS) | (
            100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])
        lost = F.when(q["word_chars"] > 0, 1 - solid(clean) / q["word_chars"]).otherwise(0.0)
        return let(lost, lambda share: F.struct(
            counts["n_words"].alias("n_words"), q["word_chars"].alias("word_chars"), q["n_symbols"].alias("n_symbols"),
            q["n_dup_lines"].alias("n_dup_lines"), counts["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"), share.alias("lost_share"), clean.alias("cleaned"),
            (~failed & (share <= most_lost)).alias("kept")))

    # A second withColumn would be merged with the first, and the lines judged once for every use of the result.
    return docs.withColumn(into, let(F.struct(
        let(words(body), measured).alias("counts"),
        solid(body).alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(lines, cleaned).alias("cleaned"),
    ), verdict))
