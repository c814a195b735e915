"""Connected components of large graphs.

Edges are rewired in two alternating steps until every node hangs directly on
the smallest node of its component. The large-star step connects a node's
larger neighbours to its smallest one, the small-star step does the same with
its smaller neighbours. Long chains shrink by about half in each round, so the
number of rounds grows with the logarithm of a component's diameter. A node's
smallest neighbour is a grouped minimum, which is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.session import stored


def _rewire(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over edges ``(u, v)`` with ``v < u``."""
    sides = edges
    if large:
        sides = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = sides.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = sides.join(least, "u")
    if large:
        moved = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
    return moved.distinct()


def component_roots(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of an edge that is not the smallest of its component.

    ``component`` is the smallest node that can be reached. Edges may repeat,
    run either way or join a node to itself; those with NULL are left out.
    """
    current = stored(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    state = None
    while True:
        rewired = stored(_rewire(_rewire(current, large=True), large=False), "edges")
        # Order-free fingerprint of the edge set: once it stays the same, all components are stars.
        new_state = rewired.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new_state == state:
            return rewired.select(F.col("u").alias("node"), F.col("v").alias("component"))
        current, state = rewired, new_state


def connected_components(records: DataFrame, edges: DataFrame, record_col: str = "record",
                         key_col: str = "key", label_col: str = "component") -> DataFrame:
    """Label every record with the smallest record id of its component.

    ``records`` has one row per record id (``record_col``); ``edges`` holds
    ``(record_col, key_col)`` pairs, and records sharing a key are linked.
    Records without edges are their own component. Record ids must be
    orderable and unique in ``records``. No record pairs are formed: a key
    links its records to the smallest of them.
    """
    least = edges.groupBy(key_col).agg(F.min(record_col).alias("b"))
    stars = edges.join(least, key_col).select(F.col(record_col).alias("a"), "b")
    roots = component_roots(stars).withColumnRenamed("node", record_col)
    return (records.select(record_col).join(roots, record_col, "left")
            .select(record_col, F.coalesce("component", record_col).alias(label_col)))
