"""Near-duplicate clustering using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migration_lens.operators.graphs import connected_components
from migration_lens.operators.joins import lookup_join


def merge_components(members_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Assign the same ``class_id`` to all members whose clusters are connected by ``(one, other)`` edges."""
    components_df = connected_components(
        edges_df.select(F.lit(0).alias("scope"), "one", "other")
    )
    merged_df = lookup_join(
        members_df,
        components_df.selectExpr("vertex AS class_id", "component"),
        ["class_id"],
        "left",
    )
    return merged_df.withColumn("class_id", F.coalesce("component", "class_id")).drop(
        "component"
    )
