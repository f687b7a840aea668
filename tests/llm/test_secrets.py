"""All credentials here are made up for the tests."""

import random
import re
import string

from pyspark.sql import functions as F
from tests.llm.samples import ODD, frame, prose

from salesmart.llm.secrets import RULES, find_secrets, redact, span_list, trigram_query

KEY, HEX = "AKIA" + "Q7" * 9, "0af3" * 8
TEXTS = [*ODD, f"Password = '{HEX}' and {KEY}.", f"ünï 👩 API_KEY:{KEY}", f"secret: token: abcdef token=abc token==abcdef {HEX[:23]}g{HEX}",
         f"{KEY}{KEY} AKIAshort AKIA{'A' * 15} AKIA{'B' * 16}", prose(1, 9000) + f' passwd:"x.y/z=+_-1" {HEX}',
         "-----BEGIN RSA PRIVATE KEY-----", "apikey=1234567api-key=1234567", f"{HEX} {HEX}\n{HEX}"]


def expected(text):
    kinds = [(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    found = sorted((m.start(), k, m.end()) for k, (p, g, least) in enumerate(kinds)
                   for m in re.finditer(p, text or "") if len(m[g]) >= least)
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in found)


def test_basic_spans_equal_a_plain_search(spark):
    basic = F.filter("secrets", lambda s: s["rank"] < 3)
    rows = find_secrets(frame(spark, TEXTS)).select("text", span_list(basic).alias("spans"), "mix").collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row["spans"] == expected(row["text"]), row["text"][:80]


def test_trigrams_follow_from_the_expressions():
    assert trigram_query("AKIA[A-Z0-9]+") == [frozenset({"aki", "kia"})]
    assert trigram_query("(secret|token)=") == [frozenset({"cre", "ecr", "et=", "ret", "sec"}), frozenset({"en=", "ken", "oke", "tok"})]
    assert trigram_query("[0-9a-f]{24,}") == trigram_query("ab") == trigram_query("(foobar)?") == []
    for rule in RULES:  # a rule's own trigrams are in what it matches
        sample = {"assign": "api_key=123456", "access": KEY, "hex": HEX, "private_key": "-----BEGIN EC PRIVATE KEY-----",
                  "code_host": "ghp_" + "a1" * 18, "chat": "xoxb-" + "12-ab" * 3, "maps": "AIza" + "B" * 35}[rule.kind]
        assert re.search(rule.pattern, sample)
        assert not trigram_query(rule.pattern) or any(all(g in sample.lower() for g in q) for q in trigram_query(rule.pattern))


def test_redacted_texts_hold_no_secret(spark):
    found = find_secrets(frame(spark, TEXTS))
    clean = found.withColumn("text", redact(F.col("text"), F.col("secrets"))).cache()
    assert find_secrets(clean.drop("secrets")).where(F.size("secrets") > 0).count() == 0
    rows = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert [rows[i] for i in range(len(ODD))] == ODD
    assert rows[len(ODD)] == "[secret]' and [secret]."


def test_no_part_of_a_private_key_is_left(spark):
    """The keys are random letters, made up for this test."""
    r = random.Random(3)
    lines = ["".join(r.choices(string.ascii_letters + string.digits + "+/", k=64)) for _ in range(400)] + ["Zq8/x9=="]
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D", ""]
    whole = ["\n".join([first, *lines, last]), "\\n".join([first, *lines, last]), " ".join([first, *lines, last]),
             "\r\n".join([first, *headers, *lines, last]), "\n".join([first, *lines]), "\\n".join([first, *lines]),
             "\n".join([first, *headers, *lines]), "\n> ".join([first, *lines[:-1]]),
             "\n".join([first, *lines, last]).replace("RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"), first]
    texts = [f"Before it. {key}\nAfter it comes prose." for key in whole]
    found = find_secrets(frame(spark, [*texts, f"{whole[4]}\n{whole[0]} and more"]))
    rows = {r["doc_id"]: r["text"] for r in found.withColumn("text", redact(F.col("text"), F.col("secrets"))).collect()}
    assert [rows[i] for i in range(len(texts))] == ["Before it. [secret]\nAfter it comes prose."] * len(texts)
    assert rows[len(texts)] == "[secret]\n[secret] and more"


def test_thousands_of_secrets_in_one_text(spark):
    r = random.Random(5)
    parts = [r.choice([f"token={HEX}", KEY, f"{HEX}{KEY}", "ünï 👩 ", f"{prose(i, 30)} ", "x" * r.randrange(5000)]) for i in range(6000)]
    texts = [" ".join(parts), f"{KEY} {'y' * 9000}", "z" * (4096 - len(KEY)) + KEY, KEY + "z" * 2048]
    rows = find_secrets(frame(spark, texts)).withColumn("clean", redact(F.col("text"), F.col("secrets"))).withColumn(
        "basic", span_list(F.filter("secrets", lambda s: s["rank"] < 3))).collect()
    for row in rows:
        text, reach, plain = row["text"], 0, []
        for i, s in enumerate(row["secrets"]):
            if i == 0 or s["start"] > reach:
                plain += [text[reach:s["start"]], "[secret]"]
            reach = max(reach, s["end"])
        assert row["basic"] == expected(text)
        assert row["clean"] == "".join(plain) + text[reach:]


def test_rows_without_or_with_shared_ids_and_empty_tables(spark):
    rows = frame(spark, [f"token={HEX}", "nothing"]).withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(F_size for (F_size,) in find_secrets(rows).select(F.size("secrets")).collect()) == [0, 2]
    assert find_secrets(frame(spark, [])).count() == 0
