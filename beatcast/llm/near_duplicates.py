"""Near-duplicate clustering with weighted MinHash LSH, verified by exact weighted Jaccard similarity.

Identical texts are deduplicated first. Within each LSH bucket, every member is then compared with one central member,
the hub, which links a group of duplicates in linear time. Members that end up outside their hub's cluster are compared
with the rest of the bucket, in tiles of bounded size. This gives the same clusters as an all-pairs comparison of every
bucket, without capping a bucket, collecting it in one task or expanding it into pairs. Joins on text, bucket, hub or
cluster are salted to avoid skew, since a group of duplicates shares one value of each join key.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from beatcast.llm.blocks import build_word_blocks
from beatcast.llm.components import EDGE_SCHEMA, connected_components
from beatcast.llm.hashing import distinct, run_starts
from beatcast.llm.scratch import ScratchDirectory
from beatcast.llm.skew import salted_join
from beatcast.llm.text import document_key, offsets, sanitize_text
from beatcast.llm.weighted_minhash import SimilarityConfig, build_shingle_vectors
from beatcast.workspace import materialize

TILE_BYTES = 2**22
# Per-vector overhead in a tile, excluding shingles. This bounds the number of short texts per tile.
VECTOR_BYTES = 2**11


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_duplicate`` for each row of ``docs`` (``doc_id``, ``text``).

    A cluster is a connected component of near duplicates. Its ``class_id`` is its lowest ``doc_id``, and all other
    members are duplicates. Text is lowercased and split on whitespace. A text shorter than a shingle is one shingle,
    so null, empty and blank texts form one cluster. Duplicate rows get the same result, other columns are ignored, a
    null ``doc_id`` is ordered by ``document_key``, and empty input gives an empty result. Distinct texts with the same
    lowest ``doc_id`` are treated as versions of one document and share a cluster.
    """
    return _cluster_documents(docs, similarity).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the lowest ``doc_id`` in each ``near_duplicate_classes`` cluster.

    Rows are returned unchanged. If the retained document has several versions, all of them are kept.
    """
    canonical_keys = (
        _cluster_documents(docs, similarity)
        .where(~col("is_duplicate"))
        .select(col("class_id").alias("key"), "digest")
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), document_key().alias("key"), _text_digest()
    )
    return (
        keyed_docs.dropDuplicates(canonical_keys.columns)
        .join(canonical_keys, canonical_keys.columns, "left_semi")
        .select("row.*")
    )


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("digest")


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(
        "doc_id", document_key().alias("key"), sanitize_text().alias("text")
    )
    digest = _text_digest()
    with ScratchDirectory(docs.sparkSession) as scratch:
        distinct_texts = texts.groupBy("text").agg(
            F.min("key").alias("node"), count("*").alias("copies")
        )
        blocks = scratch.store(
            build_word_blocks(distinct_texts.select("*", digest), pc.utf8_lower)
        )
        nodes = scratch.store(blocks.select(inline("rows")))
        vectors = scratch.store(build_shingle_vectors(blocks, similarity, scratch))
        scratch.release(blocks)
        labelled = nodes.join(
            cluster_vectors(vectors, similarity, scratch), "node", "left"
        )
        clusters = scratch.store(
            labelled.select(
                "digest", "copies", coalesce("label", "node").alias("class_id")
            )
        )
        members = salted_join(
            texts.select("doc_id", "key", digest),
            clusters,
            clusters.select("digest", "copies"),
            "key",
        )
        is_duplicate = (col("key") != col("class_id")).alias("is_duplicate")
        return materialize(members.select("doc_id", "class_id", is_duplicate, "digest"))


def cluster_vectors(
    vectors: DataFrame, similarity: SimilarityConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Return the connected components (``node``, ``label``) of near-duplicate vector pairs that share a bucket."""
    size_bytes = (1.5 * length("keys") + VECTOR_BYTES).alias("bytes")
    centrality = struct(col("shared") / col("total"), -col("total"), "node").alias(
        "centrality"
    )
    members = vectors.select(
        "node", size_bytes, centrality, explode("buckets").alias("bucket")
    )
    hubs = members.groupBy("bucket").agg(
        F.max("centrality")["node"].alias("hub"), count("*").alias("crowd")
    )
    hubs = scratch.store(hubs.where("crowd > 1"))
    candidates = salted_join(
        members.drop("centrality"), hubs, hubs.select("bucket", "crowd"), "node"
    )
    candidates = scratch.store(candidates.where("node != hub"))
    hub_sizes = hubs.groupBy("hub").agg(F.sum("crowd").alias("spokes"))

    node_vectors = vectors.select(
        "node", struct("keys", "weights", "total").alias("node_vector")
    )
    pairs = candidates.select("node", "hub").distinct().join(node_vectors, "node")
    pairs = salted_join(
        pairs, node_vectors.toDF("hub", "hub_vector"), hub_sizes, "node"
    )
    edges = pairs.where(_verify_pairs("node_vector", "hub_vector", similarity)).select(
        "node", col("hub").alias("label")
    )
    clusters = connected_components(edges, scratch)

    large_bucket_members = candidates.where("crowd > 2").join(clusters, "node", "left")
    labelled = salted_join(
        large_bucket_members, clusters.toDF("hub", "of_hub"), hub_sizes, "node", "left"
    )
    label = coalesce("label", "node")
    labelled = scratch.store(
        labelled.withColumns(
            {"label": label, "stray": label != coalesce("of_hub", "hub")}
        )
    )
    if labelled.where("stray").isEmpty():
        return clusters
    return connected_components(
        clusters.union(_link_unmatched(labelled, vectors, similarity, scratch)), scratch
    )


def _link_unmatched(
    candidates: DataFrame,
    vectors: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Find edges between clusters by comparing tile pairs that share a bucket where either has an unmatched member.

    A member is unmatched (``stray``) if it is outside its hub's cluster. Texts are partitioned into tiles by the hub of
    their largest bucket, so that each tile is compared with few others.
    """
    unresolved_buckets = scratch.store(
        candidates.where("stray").select("bucket", "crowd").distinct()
    )
    members = scratch.store(
        salted_join(
            candidates, unresolved_buckets.select("bucket"), unresolved_buckets, "node"
        )
    )
    group_key = xxhash64(F.max(struct("crowd", "hub"))["hub"], F.max("stray")).alias(
        "home"
    )
    node_groups = scratch.store(
        members.groupBy("node", "label", "bytes").agg(group_key)
    )
    agg_exprs = count("*").alias("texts"), ceil(F.sum("bytes") / TILE_BYTES).alias(
        "parts"
    )
    group_sizes = scratch.store(node_groups.groupBy("home").agg(*agg_exprs))
    tile_id = xxhash64("home", pmod(xxhash64("node"), "parts")).alias("tile")
    grouped_nodes = salted_join(
        node_groups, group_sizes, group_sizes.select("home", "texts"), "node"
    )
    tiles = scratch.store(grouped_nodes.select("node", "label", tile_id))

    bucket_tiles = scratch.store(
        members.join(tiles, "node").select("bucket", "tile", "stray").distinct()
    )
    tile_pairs = (
        bucket_tiles.where("stray")
        .select("bucket", col("tile").alias("other"))
        .join(bucket_tiles, "bucket")
    )
    tile_pairs = tile_pairs.select(
        least("tile", "other").alias("low"), greatest("tile", "other").alias("high")
    )
    pairs_by_tile = tile_pairs.distinct().withColumn(
        "tile", explode(array_distinct(array("low", "high")))
    )

    def compare_tiles(rows: pa.Table) -> pa.Table:
        return _find_spanning_edges(rows, similarity)

    return (
        tiles.join(pairs_by_tile, "tile")
        .join(vectors, "node")
        .groupBy("low", "high")
        .applyInArrow(compare_tiles, EDGE_SCHEMA)
    )


def _find_spanning_edges(rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare two tiles, skipping pairs that are already connected or whose shared weight is too small to match."""
    rows = rows.sort_by("tile")
    labels = rows["label"].to_numpy().copy()
    tile, total, shared = (
        rows[name].to_numpy() for name in ("tile", "total", "shared")
    )
    buckets = pc.list_flatten(rows["buckets"]).to_numpy().reshape(len(rows), -1)
    compute_overlaps = _make_overlap_fn(rows)
    low_tile = rows["low"][0].as_py()
    high_tile = rows["high"][0].as_py()
    is_pending, edges = tile == high_tile, []
    for row in np.flatnonzero(tile == low_tile):
        is_pending[row] = False
        can_match = similarity.reached(
            np.minimum(shared, shared[row]), total + total[row]
        )
        candidates = np.flatnonzero(is_pending & can_match & (labels != labels[row]))
        candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
        if len(candidates):
            matches = candidates[
                similarity.reached(
                    compute_overlaps(row, candidates), total[candidates] + total[row]
                )
            ]
            for label in np.unique(labels[matches]):
                edges.append((labels[row], label))
                labels[labels == labels[row]] = label
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "label"])


def _make_overlap_fn(vectors: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that sums the element-wise minima of one row and each candidate row (in ascending order)."""
    first_idx, inverse_idx = distinct(
        np.frombuffer(b"".join(vectors["keys"].to_pylist()), np.uint64)
    )
    inverse_idx = inverse_idx.astype(np.intp)
    weights = np.frombuffer(b"".join(vectors["weights"].to_pylist()), np.float32)
    row_offsets = offsets(
        pc.binary_length(vectors["weights"]).to_numpy() // weights.itemsize
    )

    def compute_overlaps(row: int, candidates: np.ndarray) -> np.ndarray:
        row_slice = slice(*row_offsets[row : row + 2])
        candidate_slice = slice(
            row_offsets[candidates[0]], row_offsets[candidates[-1] + 1]
        )
        dense = np.zeros(len(first_idx), np.float32)
        dense[inverse_idx[row_slice]] = weights[row_slice]
        minima = np.minimum(
            dense.take(inverse_idx[candidate_slice]), weights[candidate_slice]
        )
        starts = row_offsets[candidates[0] : candidates[-1] + 1] - candidate_slice.start
        return np.add.reduceat(minima, starts, dtype=float)[candidates - candidates[0]]

    return compute_overlaps


def _verify_pairs(left: str, right: str, similarity: SimilarityConfig) -> Column:
    @arrow_udf("boolean")
    def verify(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        return pa.array(
            [
                _is_near_duplicate(a.as_py(), b.as_py(), similarity)
                for a, b in zip(left_vectors, right_vectors)
            ],
            pa.bool_(),
        )

    return verify(left, right)


def _is_near_duplicate(left: dict, right: dict, similarity: SimilarityConfig) -> bool:
    keys = np.frombuffer(left["keys"] + right["keys"], np.uint64)
    weights = np.frombuffer(left["weights"] + right["weights"], np.float32)
    order = np.argsort(keys, kind="stable")
    duplicate_idx = np.flatnonzero(~run_starts(keys[order]))
    overlap = np.minimum(
        weights[order[duplicate_idx]], weights[order[duplicate_idx - 1]]
    ).sum(dtype=float)
    return bool(similarity.reached(overlap, left["total"] + right["total"]))
