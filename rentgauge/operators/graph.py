"""Connected components of a bipartite graph by repeated label spreading.

Every left node (a listing) starts with its own id as label. Each round, a
right node (a school) takes the smallest label of its left neighbours and
each left node the smallest label of its right neighbours; then each left
node also takes the label of the node its label names (pointer jumping), which
shortens long chains. Rounds repeat until no label changes. Both steps are min-aggregations, combined map-side, so a school
linked to a third of all listings does not overload one task. The label
table is checkpointed each round to keep the plan short and to survive the
loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgauge.config import materialize


def min_label_components(edges: DataFrame, left: str = "property", right: str = "school",
                         max_rounds: int = 10_000) -> DataFrame:
    """``(left, label)``: the smallest left id of each left node's component."""
    edges = materialize(edges.select(left, right).distinct())
    labels = materialize(edges.select(left).distinct().withColumn("label", F.col(left)))
    for _ in range(max_rounds):
        right_min = (edges.join(labels, left).groupBy(right)
                     .agg(F.min("label").alias("label")))
        spread = (edges.join(right_min, right).groupBy(left)
                  .agg(F.min("label").alias("new_label")))
        stepped = labels.join(spread, left, "left").select(
            left, "label", F.least("label", F.coalesce("new_label", "label")).alias("step"))
        hop = stepped.select(F.col(left).alias("__node"), F.col("step").alias("__hop"))
        nxt = materialize(
            stepped.join(hop, F.col("step") == F.col("__node"), "left")
            .select(left, F.least("step", F.coalesce("__hop", "step")).alias("label"),
                    (F.least("step", F.coalesce("__hop", "step")) < F.col("label")).alias("changed")))
        changed = nxt.where("changed").limit(1).count()
        labels = nxt.drop("changed")
        if changed == 0:
            return labels
    raise RuntimeError("label spreading did not converge")
