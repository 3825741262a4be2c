"""Find the connected components of a graph with 64-bit node ids by randomised contraction.

Each iteration hashes the node ids and merges each node into its lowest neighbour, which removes a
steady fraction of the nodes regardless of topology. See Bögeholz, Brand and Todor, "In-database
connected component analysis" (2020). Each partition is also contracted locally.

Labels are then propagated back from the smallest graph to the largest, so each iteration touches
only the nodes remaining at that point. The leaders with the most members are broadcast.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    xxhash64,
)

from rentlens.llm.tasks import Batches, map_batches
from rentlens.operators.lookups import join_lookup
from rentlens.sources.scratch import materialize

EDGES_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})

_LINKS_AT_ONCE = 2**19


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the materialized edges (``a``, ``b``) with its ``component`` id.

    Component ids are arbitrary, but two nodes share one if and only if a path connects them.
    """
    leader_tables = list(_contract_graph(edges))
    labels = None
    for remaining_iterations, leaders in enumerate(reversed(leader_tables)):
        members = leaders.select("a", col("leader").alias("node"))
        leader_labels = materialize(
            _assign_components(
                members.groupBy("node").count(), labels, remaining_iterations
            )
        )
        labels = join_lookup(members, leader_labels, "node", uses="count").select(
            "a", "component"
        )
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    return _assign_components(nodes, labels, len(leader_tables))


def reduce_to_spanning_stars(edge_batches: Iterable[np.ndarray]) -> Batches:
    """Reduce a stream of 2 x n edge arrays to a compact edge set with the same connectivity."""
    buffer = [np.zeros((2, 0), np.int64)]
    num_buffered = 0
    for edges in edge_batches:
        buffer.append(edges)
        num_buffered += edges.shape[1]
        if num_buffered >= _LINKS_AT_ONCE:
            star_edges = _to_star_edges(np.hstack(buffer))
            if star_edges.shape[1] >= _LINKS_AT_ONCE // 2:
                yield pa.record_batch(list(star_edges), schema=EDGES_SCHEMA)
                star_edges = star_edges[:, :0]
            buffer = [star_edges]
            num_buffered = star_edges.shape[1]
    yield pa.record_batch(list(_to_star_edges(np.hstack(buffer))), schema=EDGES_SCHEMA)


def _contract_graph(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized mapping from hashed node ``a`` to its ``leader`` for each iteration."""
    while not (edges := materialize(_hashed_star_edges(edges))).isEmpty():
        symmetric_edges = edges.unionByName(edges.toDF("b", "a"))
        leaders = materialize(
            symmetric_edges.groupBy("a").agg(
                least("a", F.min("b")).alias("leader"), count("*").alias("degree")
            )
        )
        yield leaders
        for _ in EDGES_SCHEMA.names:
            # Replace one endpoint with its leader, then swap so the next pass replaces the other.
            edges = (
                join_lookup(edges, leaders, "a", uses="degree")
                .select("b", "leader")
                .toDF("a", "b")
            )


def _assign_components(
    nodes: DataFrame, next_labels: DataFrame | None, remaining_iterations: int
) -> DataFrame:
    """Assign each distinct ``node`` its ``component`` from the next iteration, if it has one.

    A node with no remaining edges forms its own component. It is hashed as many times as the
    surviving nodes, so that its id cannot collide with theirs.
    """
    isolated_id = col("node")
    for _ in range(remaining_iterations):
        isolated_id = xxhash64(isolated_id)
    if next_labels is None:
        return nodes.withColumn("component", isolated_id)
    joined = nodes.join(next_labels, xxhash64("node") == col("a"), "left")
    return joined.select(
        *nodes.columns, coalesce("component", isolated_id).alias("component")
    )


def _hashed_star_edges(edges: DataFrame) -> DataFrame:
    """Hash the node ids and reduce each partition to star edges.

    XXH64 is a bijection on 64-bit integers, so hashing never merges two nodes.
    """

    def contract_partition(batches: Batches) -> Batches:
        return reduce_to_spanning_stars(
            np.stack([batch["a"], batch["b"]]) for batch in batches
        )

    endpoints = xxhash64("a"), xxhash64("b")
    sorted_endpoints = least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    distinct_edges = (
        edges.filter(col("a") != col("b")).select(*sorted_endpoints).distinct()
    )
    return map_batches(distinct_edges, contract_partition, EDGES_SCHEMA)


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return one edge from the lowest node of each component to each of its other nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    members = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[root[members]], nodes[members]])
