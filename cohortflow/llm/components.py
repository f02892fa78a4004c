"""Connected components of an edge list, without collecting a component on a single machine.

Two steps alternate until every component is a star rooted at its smallest node, as in the star
contraction of Kiveris et al. (2014): each task merges its local edges, then pointer jumping
redirects each edge to the node's grandparent.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.batches import Columns, map_groups
from cohortflow.llm.frames import materialise
from cohortflow.operators.joins import salted_join
from cohortflow.workspace import ScratchScope

EDGE_SCHEMA = "node long, parent long"


def as_stars(left: np.ndarray, right: np.ndarray) -> Columns:
    """Convert node pairs to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}


def _merge_within_partition(links: pa.RecordBatch) -> Iterator[Columns]:
    yield as_stars(links["node"].to_numpy(), links["parent"].to_numpy())


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, up, down)"
    )
    totals = endpoints.groupBy("node").agg(
        F.sum("up").alias("up"), F.max("down").alias("down")
    )
    return totals.where("up + down > 1").count() == 0


def _jump_pointers(links: DataFrame) -> DataFrame:
    grandparents = links.selectExpr("node AS parent", "parent AS above")
    min_grandparents = grandparents.groupBy("parent").agg(F.min("above").alias("above"))
    joined = salted_join(links, min_grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(above, parent) AS parent")


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges with ``node > parent``.

    The smallest node in each component has no output row of its own.
    """
    with ScratchScope(links.sparkSession) as scratch:
        while True:
            links = materialise(
                map_groups(links, "node", _merge_within_partition, EDGE_SCHEMA)
            )
            if _is_star_forest(links):
                return scratch.keep(links)
            links = _jump_pointers(links)


def with_component_minimum(
    nodes: DataFrame, links: DataFrame, column: str
) -> DataFrame:
    """Replace ``column`` of a table keyed by ``node`` with its minimum in each component."""
    components = connected_components(links)
    members = materialise(
        nodes.join(components, "node", "left").withColumn(
            "parent", F.coalesce("parent", "node")
        )
    )
    component_minima = members.groupBy("parent").agg(F.min(column).alias(column))
    return salted_join(
        members.drop(column), component_minima, ["parent"], "inner"
    ).drop("parent")
