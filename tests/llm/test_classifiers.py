import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrina.llm import language_id, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts of two languages; those that are toxic have one of ten invented insults."""
    rng = random.Random(3)
    sounds = {"xa": ["ka", "to", "mi", "ru", "ne"], "yo": ["sch", "über", "lich", "ung", "tz"]}
    rows = []
    for i in range(900):
        lang, bad = rng.choice(["xa", "yo"]), int(rng.random() < 0.4)
        words = ["".join(rng.choices(sounds[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 120))]
        if bad:
            words.insert(rng.randrange(len(words)), f"grumbl{rng.choice('abcdefghij')}x")
        rows.append((i, " ".join(words), lang, bad))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()


ODD = [(-1, None), (-2, ""), (-3, "... 12"), (None, "kato"), (-5, "ka " * 50_000), (-5, "ka")]


def test_language_of_held_out_texts(spark, labelled):
    model = language_id.fit(labelled.where("doc_id % 3 > 0"), per_language=100, landmarks=20)
    found = language_id.predicted(labelled.where("doc_id % 3 = 0"), model).join(labelled, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()
    odd = language_id.predicted(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert {r.doc_id: r.lang_pred for r in odd if r.score == 0} == {-1: "und", -2: "und", -3: "und"}


def test_language_without_examples(labelled):
    model = language_id.fit(labelled.where("false"))
    assert language_id.predicted(labelled.limit(3), model).where("lang_pred = 'und'").count() == 3
    assert language_id.predicted(labelled.where("false"), model).count() == 0


def test_toxicity_of_unseen_spellings(spark, labelled):
    train = labelled.where("doc_id % 3 > 0 and not text rlike 'grumbl[ab]x'")
    model = toxicity.fit(train, train.select("doc_id", "toxic"))
    rest = toxicity.scored(labelled.where("doc_id % 3 = 0 or text rlike 'grumbl[ab]x'"), model).join(labelled, "doc_id")
    caught = rest.groupBy("toxic").agg(F.avg((F.col("score") >= 0.7).cast("int")).alias("share")).collect()
    shares = {r.toxic: r.share for r in caught}
    assert shares[1] > 0.9 and shares[0] < 0.05
    odd = toxicity.scored(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_toxicity_does_not_depend_on_the_place():
    model = toxicity.Model(np.zeros((1, 1)), np.zeros((1, 2)), np.zeros(2), 8)
    scores = np.zeros((29, 30))
    for i in range(29):
        scores[i, i : i + 2] = 1
    margins, places = model.margins(scores.ravel(), np.full(29, 30))
    assert np.allclose(margins, 2 / 8)
    assert all(p - 30 * i <= i < i + 2 <= p - 30 * i + 8 for i, p in enumerate(places))


def test_toxicity_without_labels(labelled):
    model = toxicity.fit(labelled, labelled.select("doc_id", "toxic").where("false"))
    assert toxicity.scored(labelled.limit(5), model).where("score < 0.7").count() == 5
