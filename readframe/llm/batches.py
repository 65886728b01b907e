"""Helpers for tables of documents: parts of bounded size, and names that no column has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

PART_BYTES = 4 << 20


def parts_by_size(batch, column: int, part_bytes: int = PART_BYTES) -> Iterator:
    """The batch's rows in order, in parts whose texts have ``part_bytes`` or one text more."""
    import pyarrow.compute as pc

    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // part_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:], strict=False):
        yield batch.slice(start, end - start)


def new_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``rows`` has."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
