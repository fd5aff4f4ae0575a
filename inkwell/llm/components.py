"""Connected components of a table of links, without gathering the graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.plans.workspace import checkpointed


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); the component is named
    by its smallest id.

    Each pass gives every id the smallest label among its neighbours and then
    that label's own label, so passes grow with the logarithm of a chain's
    length. Stars, as near copies form them, take two or three."""
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = checkpointed(both, "component-links")
    labels = checkpointed(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), "a").alias("component")), "component-labels")
    changed = not labels.isEmpty()
    while changed:
        nearest = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("nearest"))
        lower = labels.join(nearest, F.col("id") == F.col("a")).select(
            "id", F.col("component").alias("before"), F.least("component", "nearest").alias("component"))
        roots = labels.select(F.col("id").alias("root"), F.col("component").alias("above"))
        labels = checkpointed(
            lower.join(roots, F.col("component") == F.col("root")).select("id", "before", F.least("component", "above").alias("component")),
            "component-labels")
        changed = not labels.where("component <> before").isEmpty()
        labels = labels.drop("before")
    return labels
