"""Hard negatives against brute force, on made-up vectors."""

import numpy as np

from stockbook.llm.hard_negatives import hard_negatives, packed_products

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, anchors, positives=5, negatives=5, percent=80):
    usable = [(i, [int(np.floor(256 * float(x))) for x in v], l) for i, v, l in rows if l is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, va, la in usable:
        if a not in anchors:
            continue
        met = sorted((-sum(x * y for x, y in zip(va, v)), i, l) for i, v, l in usable if i != a and len(v) == len(va))
        for p, positive, _ in [m for m in met if m[2] == la][:positives]:
            near = [m for m in met if m[2] != la and percent * -p <= 100 * -m[0] <= 100 * -p][:negatives]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return out


def test_packed_products_are_exact():
    rng = np.random.default_rng(0)
    for reach in (3, 200, 1 << 20, 1 << 40):
        a, b = (rng.integers(-reach, reach, (n, 7)).astype(float) for n in (5, 8))
        exact = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
        limits = np.iinfo(np.int64)
        assert packed_products(a, b).tolist() == [[min(max(s, limits.min), limits.max) for s in row] for row in exact]
    assert packed_products(np.zeros((2, 3)), np.zeros((4, 3))).tolist() == [[0] * 4] * 2


def test_triples_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((3, 6))
    rows = [(k, (centres[k % 3] + rng.standard_normal(6) * 0.4).tolist(), int(rng.integers(0, 3))) for k in range(300)]
    rows += [(k, rows[5][1], k % 3) for k in range(300, 340)]  # ties
    rows += [(340, None, 1), (341, [], 1), (342, [1.0, None], 1), (343, [float("nan")] * 6, 1), (344, rows[0][1], None), (345, [0.5, 2.0], 1)]
    rows += [(346, [0.5, 2.1], 2), (347, [0.5, 2.2], 1), (348, [-1.0] * 6, 1), (349, [0.0] * 6, 1)]
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], l) for i, v, l in rows]
    vectors = spark.createDataFrame([(*r, "own") for r in rows], VECTORS).repartition(5)
    anchors = {k for k in range(350) if k % 4 == 0 or k > 338}
    got = hard_negatives(vectors, vectors.filter("vec_id % 4 = 0 OR vec_id > 338")).collect()
    expected = brute_force(rows, anchors)
    assert len(expected) > 500 and len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], VECTORS)
    some = spark.createDataFrame([(1, [1.0], 0, ""), (1, [1.0], 0, ""), (2, [0.5], 0, ""), (2, [0.5], 0, ""), (3, [0.5], 1, "")], VECTORS)
    assert hard_negatives(empty, empty).count() == 0
    assert hard_negatives(some, empty).count() == 0
    assert hard_negatives(empty, some).count() == 0
    rows = hard_negatives(some, some.filter("vec_id = 1")).collect()
    assert [(r.positive_id, r.rank, r.negative_id, r.positive_score) for r in rows] == [(2, 1, 3, 256 * 128)]
