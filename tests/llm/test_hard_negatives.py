"""Hard negatives against all inner products, on small rows made up for the tests."""

import numpy as np
import pytest

from lapsekit.llm import hard_negatives as mining

ROWS = "vec_id long, label int, vector array<int>, score double, rank string"


def by_hand(rows, every):
    good = {i: (label, np.array(v)) for i, label, v in rows if i is not None and label is not None and v is not None and None not in v}
    want = set()
    for a, (label, v) in good.items():
        if a % every:
            continue
        near = sorted((-int(v @ w), i) for i, (_, w) in good.items() if i != a)
        for score, p in [n for n in near if good[n[1]][0] == label][:5]:
            fits = [(s, i) for s, i in near if good[i][0] != label and 80 * -score <= 100 * -s <= 100 * -score]
            want |= {(a, p, rank, i, -score, -s) for rank, (s, i) in enumerate(fits[:5], 1)}
    return want


@pytest.mark.parametrize("spread,width", [(3, 4), (150, 40)])
def test_hard_negatives_match_all_products(spark, spread, width):
    """Small numbers give many ties and scores below zero; nulls and a repeated row are among the rows."""
    rng = np.random.default_rng(spread)
    rows = [(i, int(rng.integers(0, 3)), rng.integers(-spread, spread + 1, width).tolist()) for i in range(300)]
    rows += [(300, None, [1] * width), (301, 1, None), (302, 1, [None] * width), (None, 1, [1] * width), rows[0], rows[7]]
    vectors = spark.createDataFrame([(*r, 0.5, "x") for r in rows], ROWS).repartition(3)
    found = mining.hard_negatives(vectors, vectors.where("vec_id % 10 = 0"), slice_rows=12)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == by_hand(rows, 10)


def test_no_rows_and_a_lonely_label(spark):
    vectors = spark.createDataFrame([(0, 1, [1, 2], 0.5, "x"), (1, 2, [1, 2], 0.5, "x")], ROWS)
    assert mining.hard_negatives(vectors, vectors).count() == 0
    assert mining.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_pairs_above_a_threshold():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-9, 10, (30, 37)).astype(float), rng.integers(-9, 10, (50, 37)).astype(float)
    for least in (-1e9, 0.0, 150.0, 400.0):
        query, row, score = mining.pairs_above(a, b, np.full(30, least))
        assert set(zip(query, row, score)) == {(i, j, (a @ b.T)[i, j]) for i, j in zip(*np.nonzero(a @ b.T >= least))}
