"""Prepares a text corpus for training, stage by stage.

Each stage takes the documents that the stage before kept, is written as a table
and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilog.llm.bpe import vocabulary
from mobilog.llm.common import read, written
from mobilog.llm.mixture import pack_mixture
from mobilog.llm.quality import CUT as QUALITY_CUT
from mobilog.llm.quality import fit_quality, quality
from mobilog.llm.queries import held_out
from mobilog.llm.secrets import mask_secrets
from mobilog.llm.simhash import near_duplicates
from mobilog.llm.toxicity import CUT as TOXIC_CUT
from mobilog.llm.toxicity import fit_classifier, toxicity


#: Numbers the rows from the first stage on, since ids may be missing or repeated.
KEY = "row_key"


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose key is not among the rejected ones, which ``rejected`` has as doc_id.

    The rejected keys are written first: Spark then knows how many there are, and
    texts are shuffled only if they are too many to send to every task.
    """
    keys = written(rejected.select(F.col("doc_id").alias(KEY)), "rejected")
    return docs.join(keys, KEY, "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject, each with a key of its own for the later stages.

    The keys are written with the documents, so they stay the same when they are read again.
    """
    docs = written(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed-documents")
    return without(docs, quality(docs, fit_quality(docs), KEY).where(F.col("score") < QUALITY_CUT))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; it learns from the labels of those that are left."""
    model = fit_classifier(docs, read(spark, sf_dir, "labels").where(~held_out()))
    return without(docs, toxicity(docs, model, KEY).where(F.col("score") >= TOXIC_CUT))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates one document: that with the smallest id, or one without an id if none has any."""
    found = written(near_duplicates(docs, KEY).select("doc_id", "component_id"), "near-duplicates")
    ids = docs.select(F.col(KEY).alias("doc_id"), F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "doc_id")).alias("first")
    kept = found.join(ids, "doc_id").groupBy("component_id").agg(first).select("first.doc_id")
    return without(docs, found.join(kept, "doc_id", "left_anti"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in windows that keep the sources' proportions."""
    return pack_mixture(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
