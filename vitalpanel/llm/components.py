"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalpanel.functions.syntax import aliased_exprs
from vitalpanel.llm.tasks import map_partitions
from vitalpanel.operators.lookup import broadcast_if_small, join_lookup
from vitalpanel.sources.scratch import SizedTable, checkpoint_with_size

LINKS_PER_TASK = 250_000
COMPONENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "component_id": pa.int64()})


def connected_components(pairs: DataFrame, level: int = 0) -> SizedTable:
    """Label each ``doc_id`` and ``other_id`` with the smallest id in its connected component.

    Every node merges into its lowest-hash neighbour (its hub), which shrinks any graph, including
    long chains, by a constant factor on average. The contracted graph is solved recursively until
    its measured edge count fits in a single task.
    """
    edges = checkpoint_with_size(
        pairs.select("doc_id", "other_id").filter("doc_id != other_id")
    )
    if edges.row_count <= LINKS_PER_TASK:
        return checkpoint_with_size(
            map_partitions(
                edges.frame.coalesce(1), _label_small_graph, COMPONENT_SCHEMA
            )
        )

    symmetric_edges = edges.frame.union(edges.frame.select("other_id", "doc_id"))
    hash_expr = f"xxhash64(other_id, {level})"
    hub_expr = f"if(min({hash_expr}) < xxhash64(doc_id, {level}), min_by(other_id, {hash_expr}), doc_id)"
    hubs = checkpoint_with_size(
        symmetric_edges.groupBy("doc_id").agg(
            *aliased_exprs(hub=hub_expr, degree="count(*)")
        )
    )
    contracted = edges.frame
    for _ in range(2):
        # Replace one endpoint with its hub, then swap so the next iteration replaces the other.
        with_hub = join_lookup(contracted, hubs, ["doc_id"], "degree")
        contracted = with_hub.selectExpr("other_id AS doc_id", "hub AS other_id")
    hub_components = connected_components(
        canonicalize_pairs(contracted).distinct(), level + 1
    )

    # Hubs were chosen by hash, so each component must be relabelled with its smallest member id.
    hub_groups = checkpoint_with_size(
        hubs.frame.groupBy(F.col("hub").alias("doc_id"))
        .agg(F.min("doc_id").alias("smallest"), F.count("*").alias("members"))
        .join(broadcast_if_small(hub_components), "doc_id", "left")
        .selectExpr(
            "doc_id AS hub", "nvl(component_id, doc_id) AS top", "smallest", "members"
        )
    )
    component_labels = hub_groups.frame.groupBy("top").agg(
        F.min("smallest").alias("component_id"), F.count("*").alias("hubs")
    )
    labelled_groups = checkpoint_with_size(
        join_lookup(
            hub_groups.frame, checkpoint_with_size(component_labels), ["top"], "hubs"
        )
    )
    return checkpoint_with_size(
        join_lookup(hubs.frame, labelled_groups, ["hub"], "members").select(
            COMPONENT_SCHEMA.names
        )
    )


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that ``doc_id`` is the larger id and ``other_id`` the smaller."""
    endpoint_cols = ["doc_id", "other_id"]
    return pairs.withColumns(
        {"doc_id": F.greatest(*endpoint_cols), "other_id": F.least(*endpoint_cols)}
    )


def with_component(
    rows: DataFrame,
    components: SizedTable,
    key: str = "doc_id",
    name: str = "component_id",
) -> DataFrame:
    """Add the component id by joining on ``key``; an id with no edges is its own component."""
    joined = rows.join(broadcast_if_small(components).toDF(key, name), key, "left")
    return joined.withColumn(name, F.coalesce(name, key))


def find_local_components(edges: np.ndarray) -> list[np.ndarray]:
    """Return the distinct ids and their component ids for an in-memory ``(2, n)`` edge array."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    return [ids, ids[roots]]


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    if edge_arrays := [
        np.stack([endpoint.to_numpy() for endpoint in batch.columns])
        for batch in batches
    ]:
        yield find_local_components(np.hstack(edge_arrays))
