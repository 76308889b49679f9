"""Thresholds of the toxicity classifier."""

import random

from mobilog.llm.toxicity import CUT, fit_classifier, toxicity


GRADES = ("amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heron", "inlet", "joker")


def labelled(spark, clean, toxic):
    """Made-up texts with one of ten words each; later ones are more frequent in toxic texts, earlier ones in clean."""
    rng = random.Random(5)
    rising = [(i + 1) ** 3 for i in range(10)]
    rows = []
    for i in range(clean + toxic):
        label = int(i >= clean)
        telling = rng.choices(GRADES, rising if label else rising[::-1])
        rows.append((i, " ".join(telling + [f"plain{rng.randrange(30)}" for _ in range(5)]), label))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return docs.select("doc_id", "text"), docs.select("doc_id", "toxic")


def test_cuts_follow_the_true_share_of_toxic_texts(spark):
    docs, labels = labelled(spark, 12000, 600)
    model = fit_classifier(docs, labels, most_clean=600)  # fitted on as many clean texts as toxic ones
    rejected = toxicity(docs, model).where(f"score >= {CUT}").join(labels, "doc_id")
    counts = dict(rejected.groupBy("toxic").count().collect())
    assert counts[1] > 300
    assert counts[0] < 600


def test_long_texts_take_part_in_setting_cuts(spark):
    docs, labels = labelled(spark, 400, 100)
    usual = fit_classifier(docs, labels)
    # Clean long texts that hold telling words, each with an id of its own.
    more = spark.range(10_000, 12_000).selectExpr("id as doc_id", "concat('joker inlet heron ', repeat('plain1 ', 60)) as text")
    longer = fit_classifier(docs.union(more), labels.union(more.selectExpr("doc_id", "0")), longest=200)
    assert longer.cuts[-1] > usual.cuts[-1]


def test_without_both_classes_nothing_is_toxic(spark):
    docs, labels = labelled(spark, 50, 0)
    assert toxicity(docs, fit_classifier(docs, labels)).where(f"score >= {CUT}").count() == 0


def test_toxic_texts_are_learnt_from_long_texts_alone(spark):
    docs, labels = labelled(spark, 60, 60)
    docs = docs.selectExpr("doc_id", "repeat(concat(text, ' '), 700) as text")  # about 35,000 characters each
    rejected = toxicity(docs, fit_classifier(docs, labels)).where(f"score >= {CUT}").join(labels, "doc_id")
    counts = dict(rejected.groupBy("toxic").count().collect())
    assert counts[1] > 40
    assert counts.get(0, 0) < 20
