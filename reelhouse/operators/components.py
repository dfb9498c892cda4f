"""Connected components of a graph given as memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_dir


def connected_components(incidence: DataFrame) -> DataFrame:
    """``(name, component)`` for pairs ``(name, id)``: members of one ``id`` are connected.

    ``component`` is the smallest name connected to the member.  Label propagation over
    the memberships: an id takes the smallest label of its members, a member the smallest
    label of its ids, until no label changes.  Each round also lets a member adopt the
    label of their label (pointer jumping), which shortens long chains to a logarithmic
    number of rounds; every label is always a name of the same component.  Labels only
    ever shrink, so the rounds end.  Checkpoints keep the lineage short."""
    checkpoint_dir(incidence.sparkSession)
    edges = incidence.checkpoint(eager=True)
    labels = edges.select("name").distinct().withColumn("label", F.col("name")).checkpoint(eager=True)
    while True:
        id_label = edges.join(labels, "name").groupBy("id").agg(F.min("label").alias("label"))
        offered = edges.join(id_label, "id").groupBy("name").agg(F.min("label").alias("offer"))
        jumped = labels.select(F.col("name").alias("label"), F.col("label").alias("label_of_label"))
        best = F.least("label", F.coalesce("offer", "label"), F.coalesce("label_of_label", "label"))
        updated = (labels.join(offered, "name", "left").join(jumped, "label", "left")
                   .select("name", best.alias("label"), (best < F.col("label")).alias("changed"))).checkpoint(eager=True)
        labels = updated.select("name", "label")
        if updated.where("changed").isEmpty():
            return labels.withColumnRenamed("label", "component")
