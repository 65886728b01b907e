"""Connected components of a link table, by alternating star contraction.

Every step replaces links by links to smaller node ids until each node is linked
to its component's smallest id alone. The table never grows beyond twice its
links, and steps grow with the logarithm of a component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readframe.workspace import stored


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest id it is linked to, for each node that isn't its own root.

    ``links`` has two id columns of one type; order, repeats and links of a node
    to itself don't matter. Links with a null are ignored.
    """
    a, b = links.columns
    stars = stored(_downward(links.select(F.col(a).alias("node"), F.col(b).alias("root"))))
    seen = None
    while (state := _fingerprint(stars)) != seen:
        seen = state
        both = stars.union(stars.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = both.join(lowest, "node").where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
        large = _downward(large)
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = stored(_downward(small.union(lowest)))
    return stars


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from a larger to a smaller id."""
    return links.where(F.col("node") != F.col("root")).select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Differs between two link sets but for a chance of about 1 in 2**64."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))"), F.expr("sum(cast(xxhash64(root, node) as decimal(38)))")).first())
