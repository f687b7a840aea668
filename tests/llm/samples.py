"""Documents made up for these tests, with odd rows."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, document string, quality string, mix int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    """Sentences of invented words."""
    r = random.Random(seed)
    ws = [f"{r.choice('bcdfglmnprst')}{r.choice('aeiou')}{'lmnrst'[k % 6]}{k % vocabulary}" for k in r.choices(range(vocabulary), k=n)]
    return ". ".join(" ".join(ws[i:i + 12]).capitalize() for i in range(0, n, 12)) + "."


def frame(spark, texts, **columns):
    """Texts as a documents table whose extra columns have names that operators use themselves."""
    rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["web"] * len(texts))[i],
             len(t or ""), "x", "y", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " ", "\n\n\t", "one", "a b", "a b c d", "a b c d e", "a b c d e f", "ÀÉ ß x  y z", "...", "x" * 30_000,
       "same same same same same same same same same same same same", " lead and trail \n", "tab\tand\r\nreturn \x0b \x0c end",
       "emoji 👩‍👩‍👧 and 漢字 かな", "<|endoftext|>", "before<|endoftext|> after <|endoftext|>", "it's I'll we'd 12 345 a1b2"]
