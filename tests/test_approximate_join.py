"""The approximate vector join against the exact one."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.operators import approximate_join as aj

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    """Vectors made up for the test, in clusters, with copies and odd ones."""
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(40, 24))[rng.integers(0, 40, 900)] * 0.5 + rng.normal(size=(900, 24))).astype(np.float32).tolist()
    rows = [(i, v, i % 3) for i, v in enumerate(x)]
    rows += [(1000 + i, x[5], 9) for i in range(300)] + [(1400, x[7], 9), (1401, x[7], 9)]
    return rows + [(2000, None, 1), (2001, [0.0] * 24, 1), (2002, [1.0, 2.0], 1), (2003, [None] * 24, 1)]


def test_small_tables(spark, vectors):
    for count, hits in ((0, 0), (1, 0), (3, 6)):
        table = spark.createDataFrame(vectors[:count], SCHEMA)
        assert aj.similarity_join_lsh(table).count() == hits
        assert aj.similarity_join_lsh_recall(table).first()["recall"] == (1.0 if hits else None)


def test_a_growing_table_is_searched_in_falling_shares(spark):
    x = np.random.default_rng(7).normal(size=(4000, 32))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)
    plans = [aj.plan_join(table.where(F.col("vec_id") < n)) for n in (250, 4000)]
    assert plans[1].visited / plans[1].anchors < 0.8 * plans[0].visited / plans[0].anchors


def test_memory_for_many_anchors_is_bounded():
    table, x = aj.anchors(16_384, 8), np.random.default_rng(8).normal(size=(2048, 8))
    tracemalloc.start()
    found = aj.nearest_anchors(x, table, 8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6 and found.shape == (2048, 8)


def test_choosing_the_best_scores_takes_one_copy_of_them():
    scores = np.random.default_rng(9).normal(size=(500, 2000))
    tracemalloc.start()
    row, column = aj.best(scores, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * scores.nbytes
    assert np.array_equal(np.sort(column.reshape(500, 3)), np.sort(np.argsort(-scores)[:, :3]))
