"""The operators applied to whole tables, with digests of their results where those are large.

Each function takes a session and the folder with the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilog.llm.audit import filter_interactions
from mobilog.llm.bestfit import pack_best_fit
from mobilog.llm.bpe import decode, encode, vocabulary
from mobilog.llm.common import read
from mobilog.llm.forest import nearest_neighbours
from mobilog.llm.minhash import shared_shingle_groups
from mobilog.llm.mixture import pack_mixture
from mobilog.llm.ngrams import backoff_scores
from mobilog.llm.quality import CUT as QUALITY_CUT
from mobilog.llm.quality import fit_quality, quality
from mobilog.llm.resampling import resample
from mobilog.llm.secrets import BASE_KINDS, count_spans, find_secrets, span_names
from mobilog.llm.simhash import near_duplicates
from mobilog.llm.topk import largest_products
from mobilog.llm.toxicity import CUT as TOXIC_CUT
from mobilog.llm.toxicity import fit_classifier, toxicity


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors found nearest to every hundredth one."""
    vectors = read(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document: counts, a checksum of the kinds that always count, and all spans."""
    found = find_secrets(read(spark, root, "documents"))
    counts = (count_spans(i).cast("long").alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(span_names(len(BASE_KINDS)), 256).alias("base_sha256"), span_names().alias("spans"))


def largest_embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest integer inner product with every fiftieth one."""
    vectors = read(spark, root, "embeddings")
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"))


def document_token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and checksums of ids and bytes."""
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    tokens = decode(encode(read(spark, root, "documents"), path), path)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("bytes", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a classifier that has not seen the labels held out."""
    docs = read(spark, root, "documents")
    model = fit_classifier(docs, read(spark, root, "labels").where(~held_out()))
    return toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_CUT).cast("int").alias("predicted"))


def document_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids with positions and segment ends."""
    return pack_best_fit(read(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by a scorer that learns from heuristic labellers, and whether it is good enough."""
    docs = read(spark, root, "documents")
    return quality(docs, fit_quality(docs)).withColumn("kept", F.col("score") >= QUALITY_CUT)


def document_mixture_windows(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in windows that keep the sources' proportions."""
    pieces = pack_mixture(read(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def document_language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the other documents' word pairs foretell each document."""
    return backoff_scores(read(spark, root, "documents"))


def document_filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order of the filters."""
    return filter_interactions(read(spark, root, "documents"), read(spark, root, "labels"))


def document_shared_shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, and which document of each stays."""
    return shared_shingle_groups(read(spark, root, "documents"), shingle_words=3, percent=85)


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are spread like those of the benchmark."""
    return resample(read(spark, root, "documents"), read(spark, root, "benchmark"))
