"""Connected components of a graph that never leaves the cluster.

Alternating large-star and small-star steps: every node is rewired to the
smallest node it can see, first among its larger neighbours, then among its
smaller ones, until all components are stars around their smallest node. The
number of links never grows and each round is a few joins on node ids. A hub
with very many neighbours is spread by adaptive skew handling: the per-node
minima are stored first, so both sides of each join come straight from an
exchange that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.ranking import materialized

_LEFT, _RIGHT = "_u", "_v"


def _shape(links: DataFrame) -> tuple[int, int]:
    """Number of links and an order-free digest of them."""
    row = links.agg(
        F.count("*"), F.coalesce(F.sum(F.xxhash64(_LEFT, _RIGHT) % F.lit(1 << 31)), F.lit(0))
    ).first()
    return row[0], row[1]


def _lowest(links: DataFrame) -> DataFrame:
    return materialized(
        links.groupBy(_LEFT).agg(F.min(_RIGHT).alias("_low"))
        .select(F.col(_LEFT).alias("_node"), F.least(_LEFT, "_low").alias("_low"))
    )


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` (two long columns).

    The component is the smallest node reachable. Self-links, repeated links
    and links with a null end change nothing; a node whose only link is to
    itself is left out, and an empty table gives an empty result."""
    links = materialized(
        edges.select(F.greatest(a, b).alias(_LEFT), F.least(a, b).alias(_RIGHT))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(_LEFT) != F.col(_RIGHT)))
        .distinct()
    )
    shape = _shape(links)
    while shape[0]:
        both = links.union(links.select(F.col(_RIGHT).alias(_LEFT), F.col(_LEFT).alias(_RIGHT)))
        low = _lowest(both)
        large = (
            both.where(F.col(_RIGHT) > F.col(_LEFT))
            .join(low, F.col(_LEFT) == F.col("_node"))
            .select(F.col(_RIGHT).alias(_LEFT), F.col("_low").alias(_RIGHT))
            .distinct()
        )
        large = materialized(large)
        low = _lowest(large)
        rewired = (
            large.join(low, F.col(_LEFT) == F.col("_node"))
            .select(
                F.explode(
                    F.array(
                        F.struct(F.col(_LEFT).alias("x"), F.col("_low").alias("y")),
                        F.struct(F.col(_RIGHT).alias("x"), F.col("_low").alias("y")),
                    )
                ).alias("e")
            )
            .select(F.col("e.x").alias(_LEFT), F.col("e.y").alias(_RIGHT))
            .where(F.col(_LEFT) != F.col(_RIGHT))
            .distinct()
        )
        links = materialized(rewired)
        before, shape = shape, _shape(links)
        if before == shape:
            break
    roots = links.select(F.col(_RIGHT).alias("node"), F.col(_RIGHT).alias("component")).distinct()
    return links.select(F.col(_LEFT).alias("node"), F.col(_RIGHT).alias("component")).union(roots)
