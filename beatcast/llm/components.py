"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from beatcast.llm.scratch import ScratchDirectory
from beatcast.llm.skew import salted_join

EDGE_SCHEMA = "node long, label long"


def connected_components(graph_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Given undirected edges (``node``, ``label``), label each non-root node with its component's minimum node ID."""
    edges_df = scratch.store(
        graph_df.distinct().mapInArrow(_contract_edges, EDGE_SCHEMA)
    )
    while not _is_star_forest(edges_df):
        parents_df = scratch.store(_min_label_per_node(edges_df)).select(
            col("node").alias("label"), "lowest"
        )
        large_star_df = salted_join(
            edges_df, parents_df, edges_df.groupBy("label").count(), "node", "left"
        )
        large_star_df = scratch.store(
            large_star_df.select(
                "node", coalesce("lowest", "label").alias("label")
            ).distinct()
        )
        min_labels_df = scratch.store(_min_label_per_node(large_star_df))
        relinked_node = when(col("label") == col("lowest"), col("node")).otherwise(
            col("label")
        )
        small_star_df = salted_join(
            large_star_df,
            min_labels_df,
            min_labels_df.select("node", "labels"),
            "label",
        ).select(relinked_node, "lowest")
        edges_df = scratch.store(
            small_star_df.toDF("node", "label")
            .distinct()
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
    return edges_df


def _min_label_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(
        F.min("label").alias("lowest"), count("*").alias("labels")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one label and no labeled node is itself used as a label."""
    nodes_df = edges_df.select("node").union(edges_df.select("label").distinct())
    return nodes_df.groupBy("node").count().where("count > 1").isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch's components into stars with union-find, which avoids most distributed iterations."""
    for batch in batches:
        parents: dict[int, int] = {}
        for edge in zip(batch["node"].to_pylist(), batch["label"].to_pylist()):
            min_root, max_root = sorted(
                _find_root(parents, endpoint) for endpoint in edge
            )
            if min_root != max_root:
                parents[max_root] = min_root
        labels = [_find_root(parents, node) for node in parents]
        yield pa.record_batch(
            {
                "node": pa.array(list(parents), pa.int64()),
                "label": pa.array(labels, pa.int64()),
            }
        )


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
