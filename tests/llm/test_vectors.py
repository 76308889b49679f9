"""Vector searches against brute force on small vectors made up for the tests."""

import numpy as np
import pytest

from mobilog.llm.forest import nearest_neighbours
from mobilog.llm.topk import largest_products

BAD = [(9001, None), (9002, [0.1, None, 0.3, 0.4] * 4), (9003, [float("nan")] * 16), (9004, [float("inf")] * 16), (None, [0.5] * 16), (9005, [0.5])]


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters, so that some cosines are high; repeated vectors for ties; lengths from short to long."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    made = (centres[rng.integers(0, 6, 900)] + 0.05 * rng.normal(size=(900, 16))) * rng.choice([0.1, 0.5, 1.0, 2.0], (900, 1))
    made[100:140] = made[7]
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    return spark.createDataFrame([*rows, (900, [0.0] * 16), *BAD], "vec_id long, embedding array<double>").cache()


def good(vectors):
    rows = [r for r in vectors.collect() if r.vec_id is not None and r.vec_id <= 900]
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])


def test_nearest_neighbours_are_exact_when_all_leaves_are_searched_and_good_otherwise(vectors):
    ids, x = good(vectors)
    ids, x = ids[:-1], x[:-1]  # the zero vector takes no part
    for options, least in (({"search_share": 1.0}, 1.0), ({}, 0.9)):
        found = {}
        for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=5, **options).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        hits = 0
        for q in range(0, 900, 20):
            distance = np.sqrt(((x - x[q]) ** 2).sum(1))
            distance[q] = np.inf
            best = [(int(ids[i]), distance[i]) for i in np.lexsort((ids, distance))[:5]]
            hits += len({i for i, _ in best} & {i for i, _ in found[q]})
            assert least < 1 or [i for i, _ in best] == [i for i, _ in found[q]]
            assert all(score == pytest.approx(distance[i]) for i, score in found[q])
        assert hits / (5 * len(found)) >= least


@pytest.mark.parametrize("bucket_rows", [32, 4096])
def test_largest_products_are_exact_with_ties(vectors, bucket_rows):
    ids, x = good(vectors)
    whole = np.floor(256 * x).astype(np.int64)
    found = {}
    for r in largest_products(vectors, vectors.where("vec_id % 10 = 0"), bucket_rows=bucket_rows, first_rows=50).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 901, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        assert found[q] == [(int(ids[i]), int(scores[i])) for i in order]


def test_copies_of_the_queries_are_never_collected_for_a_broadcast(vectors):
    found = largest_products(vectors, vectors.where("vec_id % 10 = 0"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


@pytest.mark.parametrize("search", [nearest_neighbours, largest_products])
def test_few_or_no_vectors(vectors, search):
    few = vectors.where("vec_id < 3")
    assert search(few, few).count() == 6
    assert search(few.limit(0), few.limit(0)).count() == 0
