"""Find connected components of ids linked directly or transitively by shared tokens.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each
iteration merges every node with a neighbour and drops the resulting self-loops. The graph shrinks by a constant factor
per iteration, so a long chain takes O(log n) iterations and a large star graph just one.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize, materialize_with_count


def groups_by_shared_token(tokens: DataFrame, id_column: str) -> DataFrame:
    """Assign a `group` label to every BIGINT id that shares a `token` with another. The label is an id in the group.

    Ids that share a token are linked to their minimum id rather than pairwise, so edges grow linearly with the input.
    """
    hubs = tokens.groupBy("token").agg(
        F.min(id_column).alias("a"), F.max(id_column).alias("last")
    )
    hubs = materialize(
        hubs.filter(F.col("a") < F.col("last")).drop("last"), "shared-tokens"
    )
    edges = lookup_join(tokens, hubs, ["token"]).select(
        "a", F.col(id_column).alias("b")
    )
    return connected_components(edges).toDF(id_column, "group")


def connected_components(edges: DataFrame) -> DataFrame:
    """Materialize the component `label` of each `node` in the undirected edges (`a`, `b`), ignoring self-loops."""
    label_history = []
    for iteration in count():
        edges = (
            edges.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b"), F.greatest("a", "b"))
            .toDF("a", "b")
        )
        edges, num_edges = materialize_with_count(edges.distinct(), "edges")
        if not num_edges:
            break
        labels = _merge_neighbours(edges, iteration)
        label_history.append(labels)
        a_relabelled = lookup_join(edges, labels.toDF("a", "merged_a"), ["a"])
        relabelled = lookup_join(
            a_relabelled, labels.toDF("b", "merged_b"), ["b"], counted_in=edges
        )
        edges = relabelled.select("merged_a", "merged_b").toDF("a", "b")

    # Resolve backwards from the last, smallest iteration so that each iteration's labels are joined only once.
    resolved = label_history.pop() if label_history else edges.toDF("node", "label")
    for labels in reversed(label_history):
        joined = lookup_join(labels, resolved.toDF("label", "final"), ["label"], "left")
        resolved = materialize(
            joined.select("node", F.coalesce("final", "label").alias("label")), "labels"
        )
    return resolved


def _merge_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with its grandparent, where a node's parent is the lowest-ranked of itself and its neighbours.

    The first iteration ranks by id, which collapses stars around a minimum id at once. Each later one uses a new hash.
    """

    def rank(node: str) -> Column:
        return F.xxhash64(F.lit(iteration), node) if iteration else F.col(node)

    min_endpoint = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("pick")
    )
    parents = materialize(
        candidates.groupBy("node").agg(F.min_by("pick", rank("pick")).alias("pick")),
        "picks",
    )
    return materialize(
        lookup_join(parents, parents.toDF("pick", "label"), ["pick"]).select(
            "node", "label"
        ),
        "labels",
    )
