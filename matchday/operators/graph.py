"""Groups of teams linked by chains of played matches (connected components).

Teams are nodes and each pairing of two teams that met is an edge. Every team starts
with its own name as label; each round gives every team the smallest label among
itself and its neighbours, then takes the label of that label (pointer jumping), until
no label changes; the jump keeps the number of rounds near the logarithm of the longest
path in a group. Each round is two joins and an aggregation over
the distinct edges; its result is checkpointed to the shared checkpoint folder so the
plan does not grow with the number of rounds, and a lost executor recomputes at most
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.storage import checkpoint_dir


def team_edges(curated: DataFrame) -> DataFrame:
    """Distinct undirected pairs (a < b) of teams that met."""
    h, a = F.col("HomeTeam"), F.col("AwayTeam")
    return (
        curated.where(h.isNotNull() & a.isNotNull() & (h != a))
        .select(F.least(h, a).alias("a"), F.greatest(h, a).alias("b"))
        .distinct()
    )


def connected_groups(edges: DataFrame) -> DataFrame:
    """team, group (smallest team name reachable), group_size for every team in
    ``edges`` (columns a, b)."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.checkpoint()
    labels = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).select(
        F.col("a").alias("team"), "label"
    ).checkpoint()
    changed = True
    while changed:
        # Smallest label among each team's neighbours ...
        offered = (
            both.join(labels.select(F.col("team").alias("b"), F.col("label").alias("nl")), "b")
            .groupBy("a")
            .agg(F.min("nl").alias("nl"))
        )
        step = labels.join(offered, labels["team"] == offered["a"], "left").select(
            "team", F.col("label").alias("old"),
            F.least("label", F.coalesce("nl", "label")).alias("label"),
        )
        # ... then jump to the label of that label (a team of the same group), which
        # halves the remaining distance each round.
        hop = step.select(F.col("team").alias("_t"), F.col("label").alias("_hl"))
        updated = (
            step.join(hop, step["label"] == hop["_t"], "left")
            .select("team", "old", F.least("label", F.coalesce("_hl", "label")).alias("label"))
            .checkpoint()
        )
        changed = updated.where(F.col("label") < F.col("old")).limit(1).count() > 0
        labels = updated.select("team", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("team", F.col("label").alias("group"), "group_size")
