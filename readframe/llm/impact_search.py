"""Exact top-k search over an index that is ordered by impact.

Each dimension has a posting list of all rows, ordered by value and cut into
segments of equal quantised value. For a query, a posting's impact is what it adds
to the row's score above the least that the dimension can add; a negative query
component reads its list from the other end. Segments are processed by descending
impact over all dimensions. From the partial sums and the largest impact still to
come follow bounds of every score. Processing stops once the bounds leave few rows
that can be among the best, and those are scored exactly. A row is only left out on
proof, so results are exact whatever the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readframe.llm.vector_search import clean_vectors, search_in_blocks

K = 10
QUERY_EVERY = 100
SCALE = 1024
LEVELS = 256
BLOCK_ROWS, GROUP_ROWS = 1 << 15, 1 << 13
# After each of these shares of the largest impact, the bounds are looked at.
STOPS = (1 / 4, 1 / 16, 1 / 64, 0)
# So many rows for each one asked for are few enough to be scored exactly.
FEW = 20


def highest_integer_scores(
    rows: DataFrame,
    k: int = K,
    query_every: int = QUERY_EVERY,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` highest inner products of integer vectors for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A component x becomes ``floor(scale * x)``. Queries are the rows whose id is
    divisible by ``query_every``; a query's own row isn't a candidate. Ties go to
    the smaller id. A query with fewer than ``k`` candidates gets all of them.
    Rows that are equal in id and vector count as one, as query and as candidate.
    Rows take no part if their id or vector is null, or the vector is empty or has
    a null, infinite or not-a-number component; zero vectors do take part. Scores
    must stay within 64 bits.
    """
    vectors = clean_vectors(rows, id_col, vector_col)

    def best(ids: np.ndarray, data: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> tuple:
        whole = np.floor(data * scale).astype(np.int64)
        index = ImpactIndex(whole)
        found = []
        for query_id, query in zip(query_ids, np.floor(queries * scale).astype(np.int64), strict=True):
            rows = index.possible(query, k + 1)
            rows = rows[ids[rows] != query_id]
            score = whole[rows] @ query
            order = np.lexsort((ids[rows], -score))[:k]
            found.append((np.full(len(order), query_id), ids[rows[order]], score[order]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    return search_in_blocks(vectors, F.col("id") % query_every == 0, best, k, "bigint", BLOCK_ROWS, GROUP_ROWS)


class ImpactIndex:
    """Posting lists of integer vectors, each from its highest level down and from its lowest up."""

    def __init__(self, vectors: np.ndarray):
        self._rows = len(vectors)
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        # The width of a segment in each dimension.
        self._steps = (high - low) // LEVELS + 1
        self._lists = [
            [self._segments((column - a) // step), self._segments((b - column) // step)]
            for column, a, b, step in zip(vectors.T, low, high, self._steps, strict=True)
        ]

    @staticmethod
    def _segments(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows by descending level, their levels, and how many rows have at least each level."""
        order = np.argsort(-levels, kind="stable")
        at_least = np.bincount(levels, minlength=LEVELS + 1)[::-1].cumsum()[::-1]
        return order, levels[order], at_least

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the ``k`` highest scores; ties are kept."""
        if self._rows <= k:
            return np.arange(self._rows)
        # What one level adds to a score, for each dimension that counts.
        used = np.flatnonzero(query)
        lists = [self._lists[t][int(query[t] < 0)] for t in used]
        worth = (np.abs(query) * self._steps)[used]
        top = max((w * int(levels[0]) for w, (_, levels, _) in zip(worth.tolist(), lists, strict=True)), default=0)
        sums, done = np.zeros(self._rows, np.int64), [0] * len(used)
        # A value lies less than a step above its level.
        slack = int((worth - np.abs(query[used])).sum())
        rows = np.arange(self._rows)
        for stop in STOPS:
            to_come = 0
            for i, (w, (order, levels, at_least)) in enumerate(zip(worth.tolist(), lists, strict=True)):
                level = min(int(top * stop) // w, LEVELS)  # the last one that this round takes in
                end = int(at_least[level])
                new = slice(done[i], end)
                sums[order[new]] += levels[new] * w
                done[i] = end
                if end < self._rows:
                    to_come += w * int(levels[end])
            least = np.partition(sums, -k)[-k]
            rows = np.flatnonzero(sums + (slack + to_come) >= least)
            if len(rows) <= FEW * k:
                break
        return rows
