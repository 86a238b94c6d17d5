"""Nearest vectors against brute force. The vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eltkit.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, rank string, score int"


def brute_force(vectors, query, k):
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v in vectors.items()}
    scores = sorted((-round(float(unit[query] @ x), 12), i) for i, x in unit.items() if i != query)
    return [i for _, i in scores[:k]]


def found(frame):
    lists = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r["rank"])):
        lists.setdefault(r.query_id, []).append(r.vec_id)
        assert r["rank"] == len(lists[r.query_id])
    return lists


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(nv, "SAMPLE_ROWS", 300)
    monkeypatch.setattr(nv, "CELL_ROWS", 250)
    monkeypatch.setattr(nv, "LEAF_ROWS", 32)


def test_recall_over_many_cells(spark, small_cells):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 24))
    vectors = {i: (centres[i % 12] + 0.7 * draw.standard_normal(24)).astype(np.float32).tolist() for i in range(3000)}
    frame = spark.createDataFrame([(i, v, None, 0) for i, v in vectors.items()], SCHEMA)
    lists = found(nv.nearest_vectors(frame, F.col("vec_id") % 50 == 0))
    assert len(lists) == 60 and all(len(x) == 5 for x in lists.values())
    hits = sum(len(set(x) & set(brute_force(vectors, q, 5))) for q, x in lists.items())
    assert hits >= 0.95 * 300


def test_one_vector_in_a_third_of_the_rows(spark, small_cells):
    draw = np.random.default_rng(4)
    vectors = {i: [1.0, 2.0, 3.0, 4.0] if i % 3 == 0 else draw.standard_normal(4).astype(np.float32).tolist() for i in range(1500)}
    lists = found(nv.nearest_vectors(spark.createDataFrame([(i, v, None, 0) for i, v in vectors.items()], SCHEMA), F.col("vec_id") % 50 == 0))
    assert lists[0] == [3, 6, 9, 12, 15] and lists[150] == [0, 3, 6, 9, 12]
    assert len(lists) == 30


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 1.0]), (3, [1e30, 1e30]), (4, [-1.0]), (5, [0.0, 0.0]), (6, None),
            (7, [1.0, None]), (8, [float("nan"), 1.0]), (9, [float("inf"), 1.0]), (10, []), (None, [1.0, 1.0]), (11, [1e-30, 0.0])]
    result = nv.nearest_vectors(spark.createDataFrame([(*r, None, 0) for r in rows], SCHEMA), F.lit(True))
    lists = found(result)
    assert sorted(lists) == [0, 1, 2, 3, 4, 11]
    assert lists[0] == [1, 11, 3, 2, 4] and lists[1] == [0, 11, 3, 2, 4] and lists[2] == [3, 0, 1, 4, 11]
    assert lists[4] == [2, 3, 0, 1, 11] and set(lists[3]) == {0, 1, 2, 4, 11}
    assert result.where("query_id = 0 and vec_id = 4").first().score == -1.0
    assert nv.nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert nv.nearest_vectors(spark.createDataFrame([(1, [1.0], None, 0)], SCHEMA), F.lit(True)).count() == 0


def test_the_stopping_limit_is_a_chi_square_quantile():
    draws = np.random.default_rng(5).chisquare(nv.AXES, 200_000)
    assert (draws < nv.chi_square_limit(0.98)).mean() == pytest.approx(0.98, abs=0.002)
