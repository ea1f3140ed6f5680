"""Find the connected components of linked rows and choose a representative row for each."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from nextbuy.workspace import release, stored

LINK_SCHEMA = "node bigint, root bigint"

_LINKS_PER_BATCH = 500_000


def merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return ``labels`` updated with new edges; a label is the smallest index in its component."""
    labels = labels.copy()
    while True:
        left, right = labels[left], labels[right]
        needs_merge = left != right
        if not needs_merge.any():
            return labels
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to its component's smallest node, given links from ``node`` to a smaller ``root``.

    The smallest node has no output row. Each iteration contracts the links within each task into
    stars, then applies pointer jumping, which halves the tree depth. Links are partitioned by their
    larger endpoint, so the centre of a large star is never a hot key, except in a skewed join that
    Spark can split. An iteration's tables are released once the next has materialized its own.
    """
    previous_tables = ()
    while True:
        sorted_links = links.repartition("node").sortWithinPartitions("node")
        links = stored(sorted_links.mapInArrow(_contract_links, LINK_SCHEMA))
        release(*previous_tables)
        if _is_star_forest(links):
            return links
        by_root = links.groupBy(col("node").alias("root"))
        next_roots = stored(by_root.agg(F.min("root").alias("onward")))
        previous_tables = (links, next_roots)
        joined = links.join(next_roots, "root", "left")
        links = joined.select("node", coalesce("onward", "root").alias("root"))


def with_component_ids(
    df: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``, the smallest non-null id in each node's component."""
    with_roots = df.join(components, "node", "left")
    with_roots = stored(with_roots.withColumn("root", coalesce("root", "node")))
    component_ids = stored(
        with_roots.groupBy("root")
        .agg(F.min(id_column).alias("component_id"), count("*").alias("n_members"))
        .filter(col("n_members") > 1)
    )
    joined = with_roots.join(component_ids, "root", "left")
    return joined.select(
        *df.columns, coalesce("component_id", id_column).alias("component_id")
    )


def _contract_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract links sorted by node in bounded batches, keeping each node's links together."""
    nodes = roots = np.empty(0, np.int64)
    for batch in batches:
        nodes = np.append(nodes, batch["node"])
        roots = np.append(roots, batch["root"])
        if len(nodes) >= _LINKS_PER_BATCH:
            split_index = np.searchsorted(nodes, nodes[-1])
            yield _build_star_links(nodes[:split_index], roots[:split_index])
            nodes = nodes[split_index:]
            roots = roots[split_index:]
    yield _build_star_links(nodes, roots)


def _build_star_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to a star forest linking each node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        merge_component_labels(np.arange(len(nodes)), *np.split(endpoints, 2))
    ]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every ``node`` has exactly one outgoing link and no ``root`` has any."""
    endpoints = links.select("node", lit(True).alias("leaves")).union(
        links.select("root", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("leaves").alias("leaves"), count("*").alias("n_links")
    )
    return degrees.filter(col("leaves") & (col("n_links") > 1)).isEmpty()
