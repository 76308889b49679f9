"""The corpus stages on rows whose ids are missing or repeated."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def scores(word, found, other):
    """A classifier that goes by one word."""
    return lambda docs, model, id_col="doc_id": docs.select(
        F.col(id_col).alias("doc_id"), F.when(F.col("text").contains(word), found).otherwise(other).alias("score"))


def test_filters_decide_by_row_when_ids_are_missing_or_repeated(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "fit_quality", lambda docs: None)
    monkeypatch.setattr(corpus_pipeline, "fit_classifier", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "quality", scores("junk", 0.0, 1.0))
    monkeypatch.setattr(corpus_pipeline, "toxicity", scores("vile", 1.0, 0.0))
    # Made-up texts.
    docs = spark.createDataFrame([
        (None, "junk without an id"), (None, "vile words without an id"), (None, "a fine text that has no id"),
        (1, "junk under the first id"), (1, "a good text under the first id"), (2, "vile under the second id"), (2, "clean prose under the second id"),
        (3, "the same row two times"), (3, "the same row two times"), (None, "copies that have no id"), (None, "copies that have no id"),
        (9, "one text under three ids"), (5, "one text under three ids"), (None, "one text under three ids"),
    ], "doc_id long, text string")
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, data_dir("sf0.001"))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()) == [
        (0, "a fine text that has no id"), (0, "copies that have no id"), (1, "a good text under the first id"),
        (2, "clean prose under the second id"), (3, "the same row two times"), (5, "one text under three ids")]
