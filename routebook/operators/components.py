"""Connected groups of linked keys, so order-dependent rules can run per group.

Several rules carry state across keys that are linked only through other
keys: invoices share payment idempotency keys, stock locations share orders
reserved at both, new reps share a user or an employee code. Each such
relation is a bipartite graph (left node: the key a fold runs over; right
node: the linking value). Groups are its connected components, found by
min-label propagation: each round is two aggregations over the edge list,
and the loop stops when no label changes. Labels are written to the shared
checkpoint folder every round, so the plan never grows with the rounds and a
lost executor only recomputes the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.operators.rules import materialize


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Connected components of a bipartite edge list.

    ``edges`` holds (left, right) pairs; ``left`` must be orderable (the
    group id is the smallest left node of each component). Returns
    ``(left_groups, right_groups)``: (left, group_id) and (right, group_id).
    """
    e = materialize(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).filter(
        F.col("l").isNotNull() & F.col("r").isNotNull()).distinct())
    labels = materialize(e.select("l").distinct().withColumn("g", F.col("l")))
    while True:
        right_labels = e.join(labels, "l").groupBy("r").agg(F.min("g").alias("g"))
        pushed = e.join(right_labels, "r").groupBy("l").agg(F.min("g").alias("g_new"))
        stepped = labels.join(pushed, "l", "left").select(
            "l", F.col("g").alias("g_old"), F.least("g", F.coalesce("g_new", "g")).alias("g"))
        # Pointer jumping: a node also takes its label's label, so long chains
        # settle in a logarithmic number of rounds.
        hops = stepped.select(F.col("l").alias("g"), F.col("g").alias("g_hop"))
        nxt = materialize(stepped.join(hops, "g", "left")
                          .select("l", F.least("g", F.coalesce("g_hop", "g")).alias("g"), "g_old")
                          .withColumn("moved", F.col("g") < F.col("g_old")).drop("g_old"))
        labels = nxt.select("l", "g")
        if nxt.filter("moved").limit(1).count() == 0:
            break
    right_groups = e.join(labels, "l").groupBy("r").agg(F.min("g").alias("group_id"))
    return (labels.select(F.col("l").alias(left), F.col("g").alias("group_id")),
            right_groups.select(F.col("r").alias(right), "group_id"))


def with_group_size(groups: DataFrame, node: str) -> DataFrame:
    """Add group_size: the number of ``node`` rows sharing each group_id."""
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(node, "group_id", "group_size")
