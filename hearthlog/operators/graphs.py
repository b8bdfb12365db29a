"""Iterative graph algorithms. Each iteration is staged in shared storage, so a lost executor costs at most one."""

from collections.abc import Iterator, Sequence
from itertools import cycle

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.operators.joins import join_on, without_partner
from hearthlog.operators.ordering import running_totals
from hearthlog.sources.scratch import stage

# Maximum number of edges that a single task holds in memory.
MAX_TASK_EDGES = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given undirected edges (`node`, `root`).

    The minimum nodes themselves get no row. In each iteration, tasks contract about `MAX_TASK_EDGES` edges each, then
    large-star and small-star steps (Kiveris et al., 2014) merge components across partitions. The number of iterations
    grows only polylogarithmically with the length of the longest path. The result is staged.
    """
    links = stage(edges.select("node", "root"))
    while True:
        n_tasks = links.count() // MAX_TASK_EDGES + 1
        links = stage(_contract_partitions(links.coalesce(n_tasks)))
        if n_tasks == 1:
            return links
        if _is_star_forest(links):
            return stage(links.distinct())
        links = stage(_small_star(_large_star(links)))


def _contract_partitions(edges: DataFrame) -> DataFrame:
    max_edges = MAX_TASK_EDGES

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parents: dict = {}

        def find_root(node):
            while (parent := parents.get(node, node)) != node:
                parents[node] = parents.get(parent, parent)
                node = parents[node]
            return node

        def flush() -> pd.DataFrame:
            star_edges = pd.DataFrame(
                [(node, find_root(node)) for node in parents], columns=["node", "root"]
            )
            parents.clear()
            return star_edges

        for batch in batches:
            for src, dst in zip(batch["node"], batch["root"]):
                min_root, max_root = sorted((find_root(src), find_root(dst)))
                if min_root != max_root:
                    parents[max_root] = min_root
                if len(parents) >= max_edges:
                    yield flush()
        if parents:
            yield flush()

    return edges.mapInPandas(contract_partition, edges.schema)


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to the minimum node that its root links to."""
    min_roots = links.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return (
        join_on(links, min_roots, ["root"], "left")
        .selectExpr("node", "coalesce(least, root) AS root")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and its other roots, to its minimum root."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("least"))
    return (
        join_on(links, min_roots, ["node"])
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    root_assignments = links.union(links.select("root", "root"))
    return (
        root_assignments.groupBy("node")
        .agg(F.expr("min(root) != max(root) AS torn"))
        .where("torn")
        .isEmpty()
    )


def greedy_matching(
    edges: DataFrame, left: Sequence[str], right: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the greedy matching: visit edges in `order` and skip any with an already matched endpoint.

    `order` must uniquely identify an edge, and no column may be null. Connected components are independent, so they are
    matched in parallel, usually in one iteration. Only the first `MAX_TASK_EDGES` edges of a component are processed
    per iteration. This step alternates with one that accepts every edge ranked first at both of its endpoints
    (Blelloch et al., 2012), until no edges remain.
    """
    matched, remaining = edges.limit(0), stage(edges)
    steps = cycle((_match_within_components, _find_mutual_best_edges))
    while not remaining.isEmpty():
        new_matches = stage(next(steps)(remaining, left, right, order))
        matched = matched.union(new_matches)
        remaining = stage(
            without_partner(
                without_partner(remaining, new_matches, left), new_matches, right
            )
        )
    return matched


def _find_mutual_best_edges(
    edges: DataFrame, left: Sequence[str], right: Sequence[str], order: Sequence[str]
) -> DataFrame:
    best_edge = F.min_by(F.struct("*"), F.struct(*order)).alias("edge")
    left_best, right_best = (
        edges.groupBy(*keys).agg(best_edge).select("edge.*") for keys in (left, right)
    )
    return left_best.intersect(right_best)


def _match_within_components(
    edges: DataFrame, left: Sequence[str], right: Sequence[str], order: Sequence[str]
) -> DataFrame:
    def match_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_component = None
        matched_left = set()
        matched_right = set()
        for batch in batches:
            mask = []
            endpoints = (
                batch[list(keys)].itertuples(index=False, name=None)
                for keys in (left, right)
            )
            for component, left_node, right_node in zip(
                batch.pop("_component"), *endpoints
            ):
                if component != current_component:
                    current_component = component
                    matched_left = set()
                    matched_right = set()
                mask.append(
                    left_node not in matched_left and right_node not in matched_right
                )
                if mask[-1]:
                    matched_left.add(left_node)
                    matched_right.add(right_node)
            yield batch.loc[mask]

    # A hash collision between endpoints is harmless: their components are just processed together.
    left_id = F.xxhash64(F.lit(0), *left)
    right_id = F.xxhash64(F.lit(1), *right)
    roots = connected_components(
        edges.select(left_id.alias("node"), right_id.alias("root"))
    ).toDF("_node", "_root")
    labelled = edges.join(roots, left_id == F.col("_node"), "left").select(
        *edges.columns, F.coalesce("_root", left_id).alias("_component")
    )
    ranked = running_totals(stage(labelled), ["_component"], order, {"_rank": F.lit(1)})
    top_edges = ranked.where(F.col("_rank") <= MAX_TASK_EDGES).drop("_rank")
    return (
        top_edges.repartition("_component")
        .sortWithinPartitions("_component", *order)
        .mapInPandas(match_partition, edges.schema)
    )
