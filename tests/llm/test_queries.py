"""Queries on whole tables against direct versions."""

import hashlib
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from mobilog.llm import queries
from mobilog.llm.secrets import mask_secrets
from tests.conftest import data_dir

#: Pattern and shortest match of each kind that always counts.
BASE = {
    "assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"""
               r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_secret_counts_and_checksums(spark, scale):
    expected = {}
    table = pq.read_table(os.path.join(data_dir(scale), "documents.parquet"), columns=["doc_id", "text"])
    for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True):
        spans = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, least)) in enumerate(BASE.items())
                 for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
        names = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected[doc_id] = (*(sum(s[2] == kind for s in spans) for kind in BASE), hashlib.sha256(names.encode()).hexdigest())
    found = {r.doc_id: tuple(r)[1:5] for r in queries.document_secrets(spark, data_dir(scale)).collect()}
    assert found == expected
    assert sum(sum(r[:3]) for r in expected.values()) > 0


def test_masking_keeps_a_column_named_like_the_result(spark):
    # A made-up credential.
    docs = spark.createDataFrame([(1, "password=abcdefgh1 end", "mine"), (2, "plain", None)], "doc_id long, text string, spans string")
    assert sorted(map(tuple, mask_secrets(docs).collect())) == [(1, "password=[SECRET] end", "mine"), (2, "plain", None)]


def test_nearest_and_largest_of_stored_vectors(spark):
    root = data_dir("sf0.001")
    rows = [r for r in spark.read.parquet(f"{root}/embeddings.parquet").collect() if r.embedding is not None]
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    hits = []
    for r in queries.nearest_embeddings(spark, root).collect():
        far = np.sqrt(((x - x[ids == r.query_id][0]) ** 2).sum(1))
        assert r.score == pytest.approx(far[ids == r.vec_id][0])
        hits.append(r.score <= np.sort(far[ids != r.query_id])[9] + 1e-9)
    assert np.mean(hits) >= 0.9
    whole = np.floor(256 * x).astype(np.int64)
    for r in queries.largest_embedding_products(spark, root).where("rank = 1").collect():
        assert r.score == (whole @ whole[ids == r.query_id][0])[ids != r.query_id].max()
