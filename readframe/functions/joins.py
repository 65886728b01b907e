"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", null_safe: bool = True) -> DataFrame:
    """Join on equal keys (NULL equal to NULL when ``null_safe``) without ambiguous columns.

    Right-side keys are renamed before the join, so both sides may derive
    from the same DataFrame. The result has one copy of each key (the
    left's, or the right's where the left has none) and every other column.
    """
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [
        (left[k].eqNullSafe(renamed[f"_rk_{k}"]) if null_safe else left[k] == renamed[f"_rk_{k}"]) for k in keys
    ]
    j = left.join(renamed, cond, how)
    key_cols = [F.coalesce(left[k], renamed[f"_rk_{k}"]).alias(k) if how in ("full", "outer", "right") else left[k] for k in keys]
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return j
    others_left = [left[c] for c in left.columns if c not in keys]
    others_right = [renamed[c] for c in right.columns if c not in keys]
    return j.select(*key_cols, *others_left, *others_right)
