"""Group linked items into connected components of near-duplicates and assign each component an id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from echosift.operators.components import connected_components
from echosift.operators.skew import group_join
from echosift.session import materialize_as_table


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component, including the node itself.

    ``nodes`` must be a stored table with one row per ``node``; ``edges`` has the format `connected_components` expects.
    """
    roots = connected_components(edges)
    members = roots.unionByName(
        roots.select(col("root").alias("node"), "root").distinct()
    )
    members = materialize_as_table(
        members.join(nodes.select("node", "first_id"), "node")
    )
    component_ids = materialize_as_table(
        members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    assignments = group_join(members, component_ids, ["root"]).select(
        "node", "component_id"
    )
    return nodes.join(assignments, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
