"""Hard negatives against a search through all pairs. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from tidemark.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, score int, anchor string, position long"


def brute_force(rows, anchors, positives=5, negatives=10):
    def whole(some):
        return [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in some
                if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]

    result = []
    candidates = whole(rows)
    for i, label, a in whole(anchors):
        scored = sorted((-sum(x * y for x, y in zip(a, v)), j, other) for j, other, v in candidates)
        for p, j, _ in [s for s in scored if s[2] == label and s[1] != i][:positives]:
            fitting = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            result += [(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(fitting, 1)]
    return sorted(result)


def vectors(seed, size, dims=6, labels=4, clusters=5):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, dims))
    return [(i, int(rng.integers(labels)), (centres[rng.integers(clusters)] + rng.normal(size=dims) * 0.2).tolist()) for i in range(size)]


def found(spark, rows, anchors):
    frame = [spark.createDataFrame([(*row, 1, "a", 2) for row in some], SCHEMA) for some in (rows, anchors)]
    return sorted(map(tuple, hn.hard_negatives(*frame).collect()))


def test_equals_a_search_through_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hn, "CHUNK", 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")  # the size of a block
    rows = vectors(1, 600)
    rows += [(1000 + i, i % 4, rows[3][2]) for i in range(90)]  # ties
    rows += [(2000, None, [1.0] * 6), (2001, 1, None), (2002, 1, [None] * 6), (2003, 1, [float("nan")] * 6),
             (2004, 1, [float("inf")] * 6), (2005, 1, []), (2006, 2, [2.0]), (2007, 9, [1.0] * 6)]
    anchors = [row for row in rows if row[0] % 25 == 0 or row[0] > 1999]
    expected = brute_force(rows, anchors)
    assert len(expected) > 500
    assert found(spark, rows, anchors) == expected
    monkeypatch.setattr(hn, "SLAB", 10)
    assert found(spark, rows, anchors) == expected


@pytest.mark.parametrize("rows,anchors", [([], []), (vectors(2, 3), []), ([], vectors(2, 3)), (vectors(2, 1), vectors(2, 1))])
def test_few_or_no_rows(spark, rows, anchors):
    assert found(spark, rows, anchors) == brute_force(rows, anchors)


def test_bounds_hold_and_leave_blocks_out(spark):
    rows = hn.whole_vectors(spark.createDataFrame([(*row, 1, "a", 2) for row in vectors(4, 500, clusters=12)], SCHEMA))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    blocks = [hn.Block(row.asDict()) for row in hn.candidate_blocks(rows)[0].collect()]
    anchors = np.array([row.vector for row in rows.collect()], dtype=float)
    best, reach = np.full(len(anchors), hn.NONE), []
    for block in blocks:
        (low, high), scores = block.bounds(anchors), block.scores(anchors)
        assert (low <= scores.min(axis=1)).all() and (high >= scores.max(axis=1)).all()
        best, reach = np.maximum(best, scores.max(axis=1)), [*reach, high]
    assert (np.array(reach) < best).mean() > 0.3


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_in_single_steps(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
    positions = hn.curve_positions(cells, bits)
    assert sorted(positions) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(positions)], axis=0)).sum(axis=1) == 1).all()
