from tests.llm.samples import ODD, WORDS, frame, prose

from salesmart.llm.quality import judge_documents


def expected(text):
    text = text or ""
    ws = WORDS.findall(text)
    windows = {}
    for i in range(len(ws) - 4):
        windows.setdefault(tuple(ws[i:i + 5]), []).append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    n = len(ws)
    return (n, sum(map(len, ws)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered),
            n < 10 or 100 * len(covered) > 20 * n)


def test_counts_equal_a_plain_count(spark):
    passage = "one passage of seven words is here "
    texts = [*ODD, passage + prose(1, 50) + passage + passage, "a b c d e a b c d e a b c d e " + prose(2, 90),
             "Line one.\nLine one.\n\n\nLine two | #x <b>.\nLine one.", prose(3, 20_000) + prose(3, 400)]
    rows = judge_documents(frame(spark, texts)).collect()
    for row in rows:
        q = row["quality"]
        assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"], q["base_failed"]) == \
            expected(row["text"]), (row["text"] or "")[:60]
        assert row["document"] == "x" and row["mix"] == 7


def test_lines_are_judged_before_documents(spark):
    good = prose(5, 60)
    menu = "Home | News | Sport | Shop | Help"
    texts = [good, f"{menu}\n{good}\nRead more", f"{menu}\n" * 9 + prose(6, 12), good.upper(),
             " ".join(w + "###" for w in good.split()), "All rights reserved. See our privacy policy.\n" + good,
             "a long line without closing punctuation still holds ordinary prose and stays in the text"]
    rows = {r["doc_id"]: r["quality"] for r in judge_documents(frame(spark, texts)).collect()}
    assert [rows[i]["kept"] for i in range(7)] == [True, True, False, False, False, True, True]
    assert rows[0]["cleaned"] == rows[1]["cleaned"] == rows[5]["cleaned"] == good
    assert rows[0]["lost_share"] == 0


def test_prose_may_quote_and_mention_stock_phrases(spark):
    spoken = "Elle lui dit « bonjour » en entrant, puis il répondit « au revoir » et ferma la porte derrière lui."
    policy = f"{prose(7, 40)} The new privacy policy was read aloud, and nobody had to click here to agree. {prose(8, 40)}"
    piped = f"{prose(9, 30)} Then a | b | c was typed. {prose(10, 30)}"
    texts = [spoken, policy, piped, f"Shop » Garden » Tools » Spades and forks for heavy soil\n{policy}"]
    rows = {r["doc_id"]: r["quality"] for r in judge_documents(frame(spark, texts)).collect()}
    assert [rows[i]["cleaned"] for i in range(4)] == [spoken, policy, piped, policy]
    assert all(q["kept"] for q in rows.values())


def test_acronyms_do_not_shout_in_scripts_without_case(spark):
    texts = ["أعلنت شركة IBM اليوم عن حاسوب جديد يعمل بسرعة كبيرة في جميع المدن.",
             "오늘 NASA 연구원들은 새로운 망원경으로 먼 은하를 관측했다고 여러 신문이 IBM 소식과 함께 UNESCO 회의에서 전했다.",
             "חברת IBM הודיעה היום על מחשב חדש שפועל מהר מאוד בכל הערים הגדולות."]
    rows = judge_documents(frame(spark, [*texts, "THIS WHOLE LINE IS SHOUTED AT EVERYBODY WHO COMES BY HERE."])).collect()
    assert {r["doc_id"]: r["quality"]["kept"] for r in rows} == {0: True, 1: True, 2: True, 3: False}


def test_short_sentences_of_any_script_stay(spark):
    texts = ["यह एक छोटा वाक्य है।", "هل هذا سؤال قصير؟", "彼は「もう帰ります。」", "他說：（今天很好。）", "یہ ایک جملہ ہے۔", "**Save it first.**",
             "**Note:** Save your work before closing it."]
    rows = judge_documents(frame(spark, [f"{t}\n{prose(11, 40)}" for t in texts])).collect()
    assert {r["quality"]["lost_share"] for r in rows} == {0.0}


def test_verse_and_source_code_stay(spark):
    """A poem and two source files, written for this test."""
    poem = ("The river bends below the mill\nand carries leaves away,\nthe miller's lamp is burning still\nto meet the end of day.\n\n"
            "A heron waits among the reeds,\nas patient as the stone,\nand what the water never needs\nit leaves him for his own.")
    python = ("import csv\n\ndef total(path, column):\n    found = 0\n    with open(path) as rows:\n        for row in csv.DictReader(rows):\n"
              "            if row[column]:\n                found += float(row[column])\n    return found\n\nprint(total('a.csv', 'price'))")
    java = ("public class Counter {\n    private int n = 0;\n\n    public int next() {\n        n += 1;\n        return n;\n    }\n\n"
            "    public void reset() {\n        n = 0;\n    }\n}")
    menu = "About us\nOur shops\nGift cards\nCareers\nPress room\nStore finder\nMy account\nContact us today"
    rows = {r["doc_id"]: r["quality"] for r in judge_documents(frame(spark, [poem, python, java, menu])).collect()}
    assert [rows[i]["cleaned"] for i in range(3)] == [poem, python, java]
    assert [rows[i]["kept"] for i in range(4)] == [True, True, True, False]


def test_empty_table(spark):
    assert judge_documents(frame(spark, [])).count() == 0
