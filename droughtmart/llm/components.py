"""Distributed connected components, using union-find on edge groups of bounded size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtmart.kernels import find_component_roots
from droughtmart.llm.frames import hash_bucket, stored
from droughtmart.operators.joins import lookup_skewed

EDGES_PER_GROUP = 250_000


def _union_find(links: pa.Table) -> pa.Table:
    nodes, index = np.unique(
        np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()]),
        return_inverse=True,
    )
    roots = nodes[find_component_roots(len(nodes), *np.split(index, 2))]
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def find_connected_components(
    links: DataFrame, group_links: int = EDGES_PER_GROUP
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``links`` is an edge list with columns ``node`` and ``root``, either of which may be larger. Each iteration runs
    union-find on groups of about ``group_links`` edges, then applies pointer jumping to halve long chains (Kiveris et
    al. 2014). Edges are partitioned by their larger endpoint, so a high-degree node's edges spread across all groups.
    """
    links = stored(
        links.selectExpr("greatest(node, root) AS node", "least(node, root) AS root"),
        "links",
    )
    # A node can start with any number of smaller neighbours; after the first iteration it has at most one per group.
    partition_cols = ["node", "root"]
    while True:
        n_groups = max(1, math.ceil(links.count() / group_links))
        local_roots = links.groupBy(
            hash_bucket(n_groups, *partition_cols)
        ).applyInArrow(_union_find, "node bigint, root bigint")
        local_roots = stored(local_roots, "roots")
        partition_cols = ["node"]
        if n_groups == 1:
            return local_roots
        parents = stored(
            local_roots.groupBy("node").agg(
                F.min("root").alias("low"), F.max("root").alias("high")
            ),
            "parents",
        )
        grandparents = lookup_skewed(
            local_roots,
            parents.select(F.col("node").alias("root"), "low"),
            "root",
            "left",
        )
        if (
            parents.filter("low < high").isEmpty()
            and grandparents.filter("low IS NOT NULL").isEmpty()
        ):
            return parents.select("node", F.col("low").alias("root"))
        links = stored(
            grandparents.select(
                "node", F.coalesce("low", "root").alias("root")
            ).distinct(),
            "links",
        )
