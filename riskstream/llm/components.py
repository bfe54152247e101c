"""Connected components by graph contraction, using only aggregations and joins."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from riskstream.llm.staging import StageFn, broadcast_staged_if_small


def connected_components(edges: DataFrame, store: StageFn) -> DataFrame:
    """Return each ``node`` with a representative node of its component as ``label``.

    ``edges`` must be a staged DataFrame with long columns ``a`` and ``b``.

    Each iteration merges every node into the minimum of itself and its neighbours, which collapses
    a star of any size in one step. Every third iteration ranks nodes by a reseeded hash instead, so
    even a chain in id order converges in a logarithmic number of iterations.
    """
    mappings = []
    for iteration in count(1):
        undirected = edges.select("a", "b").union(edges.select("b", "a"))
        candidates = undirected.select("a", explode(array("a", "b")).alias("choice"))
        rank = col("choice") if iteration % 3 else xxhash64("choice", lit(iteration))
        mapping = store(
            candidates.groupBy("a").agg(min_by("choice", rank)).toDF("node", "label")
        )
        mappings.append(mapping)
        edges = store(relabel(edges, mapping, "a", "b").filter("a != b").distinct())
        if edges.isEmpty():
            break
    labels = mappings.pop()
    while mappings:
        labels = store(relabel(mappings.pop(), labels, "label"))
    return labels


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace node ids in ``columns`` using the staged ``labels``; unmatched ids are unchanged."""
    lookup = broadcast_staged_if_small(
        labels.select("node", "label").toDF("old_label", "new_label")
    )
    for column in columns:
        df = (
            df.join(lookup, col(column) == col("old_label"), "left")
            .withColumn(column, coalesce("new_label", column))
            .drop("old_label", "new_label")
        )
    return df
