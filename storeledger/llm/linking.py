"""Connected components over distributed links.

Links are only ever held as tables. A hub with very many links costs no more
than its links: its least neighbour comes from a pre-aggregated minimum, and
adaptive execution splits its partition in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.tables import stored


def _rewire(links: DataFrame) -> DataFrame:
    """One round of star contraction over links (big, small), big > small."""
    # Larger neighbours move to the least neighbour of the node between them.
    both = links.select(F.col("big").alias("node"), F.col("small").alias("other")).unionByName(
        links.select(F.col("small").alias("node"), F.col("big").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    large = (both.where("other > node").join(least, "node")
             .select(F.col("other").alias("big"), F.least("least", "node").alias("small")).distinct())
    # Smaller neighbours, and the node itself, move to the least one.
    lowest = large.groupBy("big").agg(F.min("small").alias("lowest"))
    moved = large.join(lowest, "big")
    return (moved.where("small > lowest").select(F.col("small").alias("big"), F.col("lowest").alias("small"))
            .unionByName(lowest.select("big", F.col("lowest").alias("small"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links ``a``-``b``; the component is its least node.

    A link with a NULL end or from a node to itself links nothing. Each round
    is a stored table; their number grows with the logarithm of the longest chain.
    """
    current = stored(links.where("a != b").select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small"))
                     .distinct(), "links")
    state = None
    while True:
        measures = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("big", "small"))).first()
        if measures[0] == 0 or measures == state:
            break
        state, current = measures, stored(_rewire(current), "links")
    roots = current.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
    return current.select(F.col("big").alias("node"), F.col("small").alias("component")).unionByName(roots)
