"""Hard negatives against a full comparison of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoledger.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def expected(rows, every, positives=5, count=3, least=50, most=95):
    rows = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[2]) and len(r[2]) == 12]
    whole = {r[0]: [int(np.floor(256 * x)) for x in r[2]] for r in rows}
    found = []
    for anchor, label, *_ in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(whole[anchor], whole[r[0]])), r[0], r[1]) for r in rows if r[0] != anchor)
        for positive, positive_id, _ in [x for x in scored if x[2] == label][:positives]:
            fits = [x for x in scored if x[2] != label and least * -positive <= 100 * -x[0] <= most * -positive]
            found += [(anchor, positive_id, n + 1, x[1], -positive, -x[0]) for n, x in enumerate(fits[:count])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 12))
    made = [(i, i % 3, (centres[i % 6] + random.normal(size=12)).round(1).tolist(), "own") for i in range(900)]
    made += [(900 + i, i % 2, made[0][2], "own") for i in range(60)]  # many ties
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0], [], [0.0] * 12, [1e300] * 12]
    made += [(1000 + 5 * i, 1, vector, None) for i, vector in enumerate(odd[:-1])]
    return [*made, (1100, None, made[1][2], None), (None, 1, made[1][2], None)]


@pytest.mark.parametrize("block_rows, together", [(2048, 4096), (50, 7)])
def test_equals_full_comparison(spark, rows, monkeypatch, block_rows, together):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(negatives, "TOGETHER", together)
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, 20)


def test_large_numbers_stay_exact(spark, rows):
    large = [(vec_id, label, [x * 4000 for x in vector], "") for vec_id, label, vector, _ in rows[:300]]
    found = negatives.hard_negatives(spark.createDataFrame(large, SCHEMA), F.col("vec_id") % 30 == 0)
    assert sorted(map(tuple, found.collect())) == expected(large, 30)


def test_too_large_numbers_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, 1, [1e300, 1.0], ""), (2, 1, [1.0, 1.0], "")], SCHEMA)
    assert negatives.hard_negatives(frame, F.lit(True)).count() == 0
    assert negatives.hard_negatives(frame, F.lit(False)).count() == 0
    assert negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0
