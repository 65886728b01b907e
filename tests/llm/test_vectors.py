"""Both vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from readframe.llm import impact_search, one_bit_search

NAN, INF = float("nan"), float("inf")


def _rows(n: int, size: int) -> list[tuple[int, list[float]]]:
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((n, size)) * rng.choice([0.1, 1, 3], (n, 1))
    vectors[n // 2 : n // 2 + 5] = vectors[0]  # ties
    vectors[n // 3] = 0
    return list(enumerate(vectors.astype(np.float32).tolist()))


def _expected(rows, k: int, every: int) -> dict[int, list[tuple[int, float]]]:
    out = {}
    for query_id, query in rows:
        if query_id % every == 0:
            scores = [(float((np.array(v) * np.array(query)).sum()), i) for i, v in rows if i != query_id and len(v) == len(query)]
            out[query_id] = [(i, s) for s, i in sorted(scores, key=lambda x: (-x[0], x[1]))[:k]]
    return out


def _found(result) -> dict[int, list[tuple[int, float]]]:
    out: dict = {}
    for r in sorted(result.collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("block_rows", [150, 1 << 14])
def test_nearest_are_found(spark, monkeypatch, block_rows):
    monkeypatch.setattr(one_bit_search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(one_bit_search, "GROUP_ROWS", block_rows // 10)
    rows = _rows(1200, 24)
    found = _found(one_bit_search.nearest_by_inner_product(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=10))
    expected = _expected([r for r in rows if any(r[1])], 10, 20)
    assert found.keys() == expected.keys()
    hits = sum(len(dict(found[q]).keys() & dict(best).keys()) for q, best in expected.items())
    assert hits >= 0.98 * sum(map(len, expected.values()))


@pytest.mark.parametrize("block_rows", [150, 1 << 15])
@pytest.mark.parametrize("few", [1, 1000])
def test_integer_search_is_exact(spark, monkeypatch, block_rows, few):
    monkeypatch.setattr(impact_search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(impact_search, "FEW", few)
    rows = _rows(1200, 24)
    found = _found(impact_search.highest_integer_scores(spark.createDataFrame(rows, "vec_id long, embedding array<float>")))
    assert found == _expected([(i, np.floor(1024 * np.array(v)).tolist()) for i, v in rows], 10, 100)


@pytest.mark.parametrize("search", [one_bit_search.nearest_by_inner_product, impact_search.highest_integer_scores])
def test_repeated_rows_count_as_one(spark, search):
    rows = _rows(300, 8)
    once, again = (_found(search(spark.createDataFrame(r, "vec_id long, embedding array<float>"))) for r in (rows, [*rows, *rows[:120], *rows[:1] * 30]))
    assert once == again and len(once[0]) >= 10


def test_postings_stop_early_on_proof():
    rng = np.random.default_rng(0)
    vectors = np.where(rng.random((5000, 40)) < 0.05, rng.integers(1, 1000, (5000, 40)), 0)
    index, query = impact_search.ImpactIndex(vectors), np.where(np.arange(40) < 3, 500, 0)
    rows = index.possible(query, 10)
    best = np.sort(vectors @ query)[-10:]
    assert len(rows) < 1000
    assert np.array_equal(np.sort(vectors[rows] @ query)[-10:], best)


ODD = [
    (0, [1.0, 2.0]), (20, [1.0, 2.0]), (21, [1.0, 2.0]), (40, None), (60, []), (80, [NAN, 1.0]), (100, [INF, 1.0]), (120, [None, 1.0]),
    (140, [0.0, 0.0]), (200, [-1.0, -2.0]), (None, [1.0, 1.0]), (300, [1.0, 2.0, 3.0]),
]


def test_odd_vectors_take_no_part(spark):
    rows = spark.createDataFrame([(i, v, 1, "x") for i, v in ODD], "vec_id long, embedding array<double>, rank int, score string")
    near = _found(one_bit_search.nearest_by_inner_product(rows))
    assert near[0] == [(20, 5.0), (21, 5.0), (200, -5.0)]
    assert near.keys() == {0, 20, 200}
    whole = _found(impact_search.highest_integer_scores(rows))
    assert [i for i, _ in whole[0]] == [20, 21, 140, 200]
    assert whole.keys() == {0, 200}
    none = rows.limit(0)
    assert one_bit_search.nearest_by_inner_product(none).count() == impact_search.highest_integer_scores(none).count() == 0
