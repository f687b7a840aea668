import random

from tests.llm.samples import ODD, frame

from salesmart.llm.language import identify_languages, learn_filter

#: Invented languages: each has its own syllables, and some are shared.
SYLLABLES = {"aa": "ka ro mi tun sel", "bb": "ßen cht ung ver mi", "cc": "ção nho lhe ro que", "dd": "жи на про ка ст"}


def speech(language, seed, n=60):
    r = random.Random(f"{language}{seed}")
    return " ".join("".join(r.choices(SYLLABLES[language].split(), k=r.randint(1, 4))) for _ in range(n)).capitalize() + "."


def test_held_out_texts_are_told_apart(spark):
    names = [*SYLLABLES] * 40
    learned = learn_filter(frame(spark, [speech(n, i) for i, n in enumerate(names)], lang=names))
    assert learned.languages == [*SYLLABLES]
    tests = [*SYLLABLES] * 20
    rows = identify_languages(frame(spark, [speech(n, 1000 + i, 12) for i, n in enumerate(tests)]), learned).collect()
    assert all(r["lang_pred"] == tests[r["doc_id"]] and 0.5 < r["score"] <= 1 for r in rows)
    odd = {r["doc_id"]: r for r in identify_languages(frame(spark, ODD), learned).collect()}
    assert len(odd) == len(ODD)
    for i, text in enumerate(ODD):
        lettered = any(c.isalpha() for c in text or "")
        assert (odd[i]["lang_pred"] == "und") != lettered
        assert 0 <= odd[i]["score"] <= 1
    assert identify_languages(frame(spark, []), learned).count() == 0


def test_rows_without_text_or_language_teach_nothing(spark):
    learned = learn_filter(frame(spark, ["abcd efgh", None, "ijkl"], lang=["aa", "bb", None]))
    assert learned.languages == ["aa"]


def test_more_languages_than_one_mask_holds(spark):
    names = [f"l{i:03d}" for i in range(150)]
    r = random.Random(5)
    own = {n: ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for n in names}
    learned = learn_filter(frame(spark, [" ".join(own[n]) for n in names], lang=names))
    assert learned.languages == names
    rows = identify_languages(frame(spark, [" ".join(own[n][:6]) for n in names]), learned).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in rows} == dict(enumerate(names))


def test_nothing_to_learn_from_leaves_texts_undetermined(spark):
    for labelled in (frame(spark, []), frame(spark, ["some text"], lang=[None])):
        rows = identify_languages(frame(spark, ["one text", None]), learn_filter(labelled)).collect()
        assert [(r["lang_pred"], r["score"]) for r in rows] == [("und", 0.0)] * 2


def test_a_rare_language_keeps_all_its_texts(spark):
    names = ["aa"] * 400 + ["dd"] * 8
    texts = [speech(n, i, 12) for i, n in enumerate(names)]
    learned = learn_filter(frame(spark, texts, lang=names), most_texts=20)
    rows = identify_languages(frame(spark, texts[400:]), learned).collect()
    assert all(r["lang_pred"] == "dd" and r["score"] > 0.99 for r in rows)
