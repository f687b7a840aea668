import math

import numpy as np
from tests.llm.samples import ODD, frame, prose

from salesmart.llm.compression import fit_line, learn_quality, score_quality


def shouted(seed, n):
    """Bad text made up for this test: the same invented words, shouted."""
    return " ".join(w.upper() + "!!" for w in prose(seed, n).split())


def labelled(spark, n, first=0):
    texts = [prose(first + i, 60) if i % 2 else shouted(first + i, 60) for i in range(n)]
    return frame(spark, texts), spark.createDataFrame([(i, i % 2) for i in range(n)], "doc_id long, quality int")


def test_held_out_texts_are_told_apart_and_odd_ones_get_a_score(spark):
    model = learn_quality(*labelled(spark, 200))
    unseen, truth = labelled(spark, 60, 1000)
    scores = {r["doc_id"]: r["score"] for r in score_quality(unseen, model).collect()}
    assert all((scores[r["doc_id"]] > 0.5) == (r["quality"] == 1) for r in truth.collect())
    odd = {r["doc_id"]: r["score"] for r in score_quality(frame(spark, ODD), model).collect()}
    assert len(odd) == len(ODD) and all(0 <= s <= 1 for s in odd.values())
    assert odd[0] == odd[1] == 1 / (1 + math.exp(-model.intercept))
    assert score_quality(frame(spark, []), model).count() == 0


def test_a_long_text_counts_to_its_end(spark):
    model = learn_quality(*labelled(spark, 200))
    assert model.margin(prose(5, 300)) > 0 > model.margin(prose(5, 300) + shouted(6, 30_000))


def test_only_usable_labels_teach(spark):
    docs, _ = labelled(spark, 40)
    labels = spark.createDataFrame([(None, 0), (1, None), (3, 7), (5, 1), (7, 1), (99, 0)], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    assert [round(r["score"], 6) for r in score_quality(docs.limit(2), model).collect()] == [round(2 / 3, 6)] * 2
    model = learn_quality(docs, labels.limit(0))
    assert {r["score"] for r in score_quality(docs, model).collect()} == {0.5}


def test_the_curve_gives_the_labels_shares():
    slope, intercept = fit_line(np.array([-1.0, -1.0, 1.0, 1.0]), np.array([0, 1, 0, 1]), np.array([900.0, 100.0, 100.0, 900.0]))
    assert abs(slope - math.log(9)) < 1e-3 and abs(intercept) < 1e-3
