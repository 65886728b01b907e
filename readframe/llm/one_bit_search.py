"""Nearest neighbours by inner product over randomly rotated one-bit codes.

A vector is scaled to length 1 and rotated at random into a space with more
dimensions, where only the signs of its coordinates are kept, packed into bits. Its
length and its inner product with its own code correct what the code alone says: an
inner product with a query is estimated without bias, and its error is bounded with
high probability. A query first estimates all rows of a block from their codes. Rows
whose upper bound reaches the k-th best lower bound are then scored exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readframe.llm.vector_search import clean_vectors, search_in_blocks

K = 20
QUERY_EVERY = 20
# Bits for each component of a vector.
BITS = 4
# Half-width of the error bound in standard deviations.
DEVIATIONS = 3.0
SEED = 7
BLOCK_ROWS, GROUP_ROWS = 1 << 14, 1 << 13
# Queries that are estimated at once.
STEP = 256


def nearest_by_inner_product(
    rows: DataFrame,
    k: int = K,
    query_every: int = QUERY_EVERY,
    bits: int = BITS,
    deviations: float = DEVIATIONS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries are the rows whose id is divisible by ``query_every``; a query's own
    row isn't a candidate. Scores are exact, in double precision. Ties go to the
    smaller id. A query with fewer than ``k`` candidates gets all of them. Rows
    that are equal in id and vector count as one, as query and as candidate. Rows
    take no part if their id or vector is null, or the vector is empty, zero or
    has a null, infinite or not-a-number component.
    """
    vectors = clean_vectors(rows, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))

    def best(ids: np.ndarray, data: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> tuple:
        index = Codes(data, bits)
        found = []
        for at in range(0, len(queries), STEP):
            likely = index.likely(queries[at : at + STEP], k + 1, deviations)
            for query_id, query, rows in zip(query_ids[at : at + STEP], queries[at : at + STEP], likely, strict=True):
                rows = rows[ids[rows] != query_id]
                score = (data[rows] * query).sum(axis=1)
                order = np.lexsort((ids[rows], -score))[:k]
                found.append((np.full(len(order), query_id), ids[rows[order]], score[order]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    return search_in_blocks(vectors, F.col("id") % query_every == 0, best, k, "double", BLOCK_ROWS, GROUP_ROWS)


class Codes:
    """Packed sign bits of rotated vectors with their correction scalars."""

    def __init__(self, vectors: np.ndarray, bits: int):
        size = vectors.shape[1]
        self._width = -(-size * bits // 8) * 8
        # Columns of a random rotation: the same for every block.
        self._rotation = np.linalg.qr(np.random.default_rng(SEED).standard_normal((self._width, size)))[0]
        # Scaling by the largest component first keeps squares of huge or tiny ones finite.
        largest = np.abs(vectors).max(axis=1, keepdims=True)
        scaled = vectors / largest
        length = np.linalg.norm(scaled, axis=1, keepdims=True)
        turned = (scaled / length) @ self._rotation.T
        self._packed = np.packbits(turned > 0, axis=1)
        self._lengths = (length * largest)[:, 0]
        self._own = np.abs(turned).sum(axis=1) / np.sqrt(self._width)

    def likely(self, queries: np.ndarray, k: int, deviations: float) -> list[np.ndarray]:
        """For each query, the rows that may be among its ``k`` best."""
        turned = queries @ self._rotation.T
        signs = np.unpackbits(self._packed, axis=1).astype(np.float32) * 2 - 1
        # Of the code, a unit vector: each coordinate is its sign over the root of the width.
        products = (turned.astype(np.float32) @ signs.T) / np.sqrt(self._width)
        estimate = products * (self._lengths / self._own)
        spread = np.sqrt(np.maximum(1 - self._own**2, 0)) / self._own / np.sqrt(self._width - 1)
        error = deviations * np.linalg.norm(queries, axis=1, keepdims=True) * (self._lengths * spread)
        if k >= estimate.shape[1]:
            return [np.arange(estimate.shape[1])] * len(queries)
        least = np.partition(estimate - error, -k, axis=1)[:, -k]
        # A comparison with not-a-number, from products beyond floats, keeps the row.
        return [np.flatnonzero(~(row < low)) for row, low in zip(estimate + error, least, strict=True)]
