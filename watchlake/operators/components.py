"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from watchlake.operators.frames import lookup_join
from watchlake.scratch import drop_temp_tables, materialize, materialize_measured

# Number of edges a task contracts at once. May be exceeded by up to one Arrow batch.
LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every node connected to another in the two-column `edges` table.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis"). Each iteration merges every node into the nearby node with the minimum hash. The graph
    shrinks by a constant factor, so even a long chain needs only O(log n) iterations. Searching beyond
    direct neighbours, within chunks of `LINKS_PER_TASK` edges, avoids many small iterations at the end.
    """
    edges = edges.toDF("node", "other").where(col("node") != col("other"))
    edges, edge_stats = materialize_measured(edges, "links", count=count("*"))
    leader_mappings: list[DataFrame] = []
    while edge_stats["count"] > LINKS_PER_TASK:
        candidates = _find_leader_candidates(
            edges.coalesce(math.ceil(edge_stats["count"] / LINKS_PER_TASK)),
            seed=len(leader_mappings),
        )
        leaders = candidates.groupBy("node").agg(
            F.min(struct("hash", "id"))["id"].alias("leader")
        )
        leader_mappings.append(materialize(leaders, "leaders"))
        contracted, edge_stats = materialize_measured(
            _contract_edges(edges, leader_mappings[-1]), "links", count=count("*")
        )
        drop_temp_tables(edges)
        edges = contracted

    labels = _find_leader_candidates(
        edges.coalesce(1), seed=len(leader_mappings)
    ).select("node", col("id").alias("component"))
    for leaders in reversed(leader_mappings):
        resolved = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), "leader"
        )
        labels = resolved.select(
            "node", coalesce("component", "leader").alias("component")
        )
    labels = materialize(labels, "components")
    drop_temp_tables(edges, *leader_mappings)
    return labels


def _find_leader_candidates(edges: DataFrame, seed: int) -> DataFrame:
    """For each `node` in each chunk of edges, return the `id` with the minimum `hash` reachable within that chunk."""
    chunk_size = LINKS_PER_TASK

    def find_local_leaders(chunk):
        ids = np.concatenate([chunk["node"], chunk["other"]])
        hashes = np.concatenate([chunk["node_hash"], chunk["other_hash"]])
        nodes = (
            pd.DataFrame({"id": ids, "hash": hashes})
            .drop_duplicates("id")
            .sort_values(["hash", "id"])
        )
        endpoints = pd.Index(nodes["id"]).get_indexer(ids).reshape(2, -1)
        # Union-find: attach each edge's larger root to the smaller and compress paths until no edge spans two trees.
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        return nodes.iloc[roots].assign(node=nodes["id"].to_numpy())

    def process_partition(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > chunk_size:
                yield find_local_leaders(pd.concat(buffer))
                buffer = []
        if buffer:
            yield find_local_leaders(pd.concat(buffer))

    id_type = edges.schema["node"].dataType.simpleString()
    hashed = edges.withColumns(
        {
            f"{endpoint}_hash": xxhash64(lit(seed), endpoint)
            for endpoint in edges.columns
        }
    )
    return hashed.mapInPandas(
        process_partition, f"id {id_type}, hash bigint, node {id_type}"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    leader_edges = lookup_join(
        lookup_join(edges, leaders, "node"),
        leaders.toDF("other", "other_leader"),
        "other",
    )
    cross_edges = leader_edges.where(col("leader") != col("other_leader"))
    return cross_edges.select(
        least("leader", "other_leader").alias("node"),
        greatest("leader", "other_leader").alias("other"),
    ).distinct()
