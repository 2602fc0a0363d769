"""Group near-duplicate vectors using random-hyperplane LSH and exact cosine similarity.

Hashing follows Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
Vectors with the same signature in any hash table are compared by matrix multiplication. A pair is
counted only in the first table where it collides, and each task returns link counts and a spanning
forest, so the full list of pairs is never shuffled.

A dense cluster of near-identical vectors would still take quadratic time. To avoid this, vectors
within half the threshold angle of an oversized bucket's centroid are assigned to a cluster (the
``core`` column). By the triangle inequality they are all linked to each other, so they only need
to be compared with vectors outside their cluster.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardlens.llm.rows import shuffle_cleanup, look_up
from wardlens.operators.columns import union_all
from wardlens.operators.components import connected_components
from wardlens.operators.joins import choose_join_strategy, join_group_aggregates
from wardlens.operators.rows import top_k
from wardlens.runtime.workspace import materialize

MIN_COSINE = 0.93
MISS_RATE = 1e-4

BUCKET_ROWS = 256
TILE_ROWS = 500
MIN_BITS = 5

# Oversized buckets beyond this limit fall back to tiled comparison, which gives the same result.
MAX_CLUSTERS = 256

# Each hash table needs a copy of the vectors, so shuffle a few per pass and clean up in between.
TABLES_PER_PASS = 3

_BUCKET_KEYS = ["space", "table", "signature"]


@dataclass(frozen=True)
class SignHash:
    """Random-hyperplane LSH with ``tables`` independent signatures of ``bits`` sign bits each."""

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_rows: int, min_cosine: float, miss_rate: float, seed: int = 0
    ) -> "SignHash":
        """Choose enough bits to keep buckets small and enough tables to meet ``miss_rate``."""
        bits = max(MIN_BITS, (n_rows // BUCKET_ROWS).bit_length())
        collision_prob = (1 - math.acos(min_cosine) / math.pi) ** bits
        return cls(
            bits, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), seed
        )

    def signatures(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute one signature per hash table for each vector, packed into a long."""
        shape = unit_vectors.shape[1], self.tables * self.bits
        signs = unit_vectors @ np.random.default_rng(self.seed).normal(size=shape) >= 0
        return signs.reshape(-1, self.tables, self.bits) @ (1 << np.arange(self.bits))


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    seed: int = 0,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) by cosine similarity within each label.

    Returns ``vec_id``, ``n_links`` to other rows, ``component_id`` (the smallest ID in the
    connected component) and ``kept`` (whether the row has that ID). Pairs below ``min_cosine`` are
    never linked. Pairs at the threshold are missed with probability ``miss_rate``, and more similar
    pairs far less often.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a
    null or non-finite value. Vectors with different dimensions are never linked. Duplicate rows are
    linked to each other. Rows with a null ID are linked normally but never kept. Other columns are
    ignored.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine and miss_rate lie between 0 and 1")
    input_df = vectors_df.select(
        "vec_id", "label", "embedding", _vector_digest().alias("identity")
    )
    nodes_df = materialize(
        input_df.filter(col("identity").isNotNull())
        .groupBy("identity", "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("space", struct("label", size("embedding").alias("length")))
        .withColumn("node", monotonically_increasing_id())
    )
    max_space_size = (
        nodes_df.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    lsh = SignHash.sized_for(max_space_size, min_cosine, miss_rate, seed)
    links_df = _find_links(nodes_df, lsh, min_cosine)
    members_df = materialize(input_df.select("vec_id", "identity"))
    joined_df = look_up(members_df, _build_components(nodes_df, links_df), "identity")
    component_id = coalesce("component_id", "vec_id").cast("long")
    return joined_df.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if either is invalid."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    hashes = [
        xxhash64(lit(salt), "label", "embedding").alias(salt)
        for salt in ("high", "low")
    ]
    return when(col("label").isNotNull() & is_finite & is_nonzero, struct(*hashes))


def _find_links(nodes_df: DataFrame, lsh: SignHash, min_cosine: float) -> DataFrame:
    """Return partial ``links`` counts per ``node`` and ``anchor`` (a node it is connected to)."""
    signatures_df = materialize(
        nodes_df.withColumn("signatures", _map_embeddings(lsh.signatures))
    )
    signatures_df = _assign_clusters(signatures_df, min_cosine)
    oversized_df = materialize(
        _find_oversized_buckets(_explode_hash_tables(signatures_df, 0, lsh.tables))
    )
    join = choose_join_strategy(oversized_df)
    link_dfs = [_intra_cluster_links(signatures_df)]
    for first_table in range(0, lsh.tables, TABLES_PER_PASS):
        tiles_df = _assign_tiles(
            join(
                _explode_hash_tables(signatures_df, first_table, TABLES_PER_PASS),
                oversized_df,
                on=_BUCKET_KEYS,
            )
        )
        with shuffle_cleanup(nodes_df.sparkSession):
            tile_links_df = tiles_df.groupBy(*_BUCKET_KEYS, "tile").applyInArrow(
                lambda tile: _compare(tile, min_cosine),
                "node long, anchor long, links long",
            )
            link_dfs.append(materialize(tile_links_df))
    merged_df = (
        union_all(link_dfs).groupBy("node", "anchor").agg(F.sum("links").alias("links"))
    )
    return materialize(merged_df)


def _map_embeddings(func: Callable[[np.ndarray], Sequence]) -> Column:
    """Apply ``func`` to batches of normalized embeddings, returning an array of longs per row."""

    @arrow_udf("array<long>")
    def map_batch(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        results = {}
        for dim in np.unique(dims):
            indices = np.flatnonzero(dims == dim)
            results.update(
                zip(indices, func(_normalize_vectors(vectors.take(indices))))
            )
        return pa.array([results[i] for i in range(len(vectors))], pa.list_(pa.int64()))

    return map_batch("embedding")


def _explode_hash_tables(
    signatures_df: DataFrame, first_table: int, count: int
) -> DataFrame:
    exploded = posexplode(F.slice("signatures", first_table + 1, count)).alias(
        "table", "signature"
    )
    return signatures_df.select("*", exploded).withColumn(
        "table", col("table") + first_table
    )


def _assign_clusters(signatures_df: DataFrame, min_cosine: float) -> DataFrame:
    """Add ``core``: the index of the first centroid within half the threshold angle, or null."""
    hashed_df = _explode_hash_tables(signatures_df, 0, 1)
    counts_df = (
        hashed_df.groupBy(*_BUCKET_KEYS).count().filter(col("count") > TILE_ROWS)
    )
    oversized_df = materialize(top_k(counts_df, MAX_CLUSTERS, "-count", *_BUCKET_KEYS))
    if oversized_df.isEmpty():
        return signatures_df.withColumn("core", lit(None).cast("long"))
    centroids_df = (
        hashed_df.join(broadcast(oversized_df), _BUCKET_KEYS)
        .select(*oversized_df.columns, posexplode("embedding").alias("axis", "value"))
        .groupBy(*oversized_df.columns, "axis")
        .agg(avg("value").alias("value"))
        .groupBy(*oversized_df.columns)
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"))
    )
    sorted_centroids_df = top_k(centroids_df, MAX_CLUSTERS, "-count", *_BUCKET_KEYS)
    centroids = [np.array(row.centre) for row in sorted_centroids_df.collect()]
    half_angle_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-12

    def find_nearby_centroids(unit_vectors: np.ndarray) -> list[np.ndarray]:
        is_nearby = np.zeros((len(unit_vectors), len(centroids)), bool)
        for i, centroid in enumerate(centroids):
            if len(centroid) == unit_vectors.shape[1]:
                is_nearby[:, i] = (
                    unit_vectors @ centroid > half_angle_cosine * math.hypot(*centroid)
                )
        return list(map(np.flatnonzero, is_nearby))

    return materialize(
        signatures_df.withColumn("core", get(_map_embeddings(find_nearby_centroids), 0))
    )


def _intra_cluster_links(signatures_df: DataFrame) -> DataFrame:
    members_df = signatures_df.filter("core IS NOT NULL").select(
        "space", "core", "node", "copies"
    )
    clusters_df = members_df.groupBy("space", "core").agg(
        F.min("node").alias("anchor"), F.sum("copies").alias("rows")
    )
    joined_df = join_group_aggregates(members_df, clusters_df, ["space", "core"])
    return joined_df.selectExpr("node", "anchor", "rows - copies AS links")


def _find_oversized_buckets(hashed_df: DataFrame) -> DataFrame:
    """Find buckets larger than a tile and count slices inside and outside their largest cluster."""
    cluster_counts_df = hashed_df.groupBy(*_BUCKET_KEYS, "core").count()
    cluster_size = when(col("core").isNotNull(), col("count")).otherwise(0)
    buckets_df = cluster_counts_df.groupBy(*_BUCKET_KEYS).agg(
        F.sum("count").alias("rows"),
        max_by("core", cluster_size).alias("main_core"),
        ceil(F.max(cluster_size) / TILE_ROWS).cast("int").alias("inner"),
        ceil((F.sum("count") - F.max(cluster_size)) / TILE_ROWS)
        .cast("int")
        .alias("outer"),
    )
    return buckets_df.filter(col("rows") > TILE_ROWS)


def _assign_tiles(hashed_df: DataFrame) -> DataFrame:
    """Assign a tile to each pair of slices in a bucket, unless both are in its largest cluster."""
    n_inner = coalesce("inner", lit(0))
    n_outer = coalesce("outer", lit(1))
    in_main_cluster = col("core") == col("main_core")
    node_hash = F.hash("node")
    slice_id = when(in_main_cluster, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    n_tiles = when(in_main_cluster, n_outer).otherwise(n_outer + n_inner)
    sliced_df = (
        hashed_df.filter(n_tiles > 0)
        .withColumn("slice", slice_id)
        .withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
    )
    # Treat a shared cluster as a collision in an earlier table so the pair is not counted twice.
    cluster_key = coalesce("core", -1 - col("node"))
    return sliced_df.select(
        *_BUCKET_KEYS,
        struct(least("slice", "partner"), greatest("slice", "partner")).alias("tile"),
        signum(col("slice") - col("partner")).cast("byte").alias("side"),
        array_prepend(F.slice("signatures", 1, col("table")), cluster_key).alias(
            "earlier"
        ),
        *["node", "copies", "embedding"],
    )


def _compare(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare a tile's vectors and return the new link count and anchor of each linked node."""
    nodes, copies, side = (tile[name].to_numpy() for name in ("node", "copies", "side"))
    unit_vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    prior_signatures = (
        pc.list_flatten(tile["earlier"]).to_numpy().reshape(len(nodes), -1)
    )
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    rows, columns = np.nonzero(is_similar if side.any() else np.triu(is_similar, 1))
    left_matches = left[rows]
    right_matches = right[columns]
    for signatures in prior_signatures.T:
        is_new = signatures[left_matches] != signatures[right_matches]
        left_matches = left_matches[is_new]
        right_matches = right_matches[is_new]
    src = np.concatenate([left_matches, right_matches])
    dst = np.concatenate([right_matches, left_matches])
    link_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    anchors = nodes[_find_component_roots(nodes, src, dst)]
    return pa.table({"node": nodes, "anchor": anchors, "links": link_counts}).filter(
        link_counts > 0
    )


def _find_component_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the index of the smallest node in each node's connected component."""
    order = np.argsort(nodes)
    ranks, prev_ranks = np.argsort(order), None
    while not np.array_equal(ranks, prev_ranks):
        prev_ranks = ranks.copy()
        np.minimum.at(ranks, src, prev_ranks[dst])
        ranks = ranks[order[ranks]]
    return order[ranks]


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension, scaling first to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_components(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each ``identity`` with at least one link."""
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    roots_df = connected_components(links_df.select("node", "anchor"))
    linked_nodes_df = materialize(
        nodes_df.join(degrees_df, "node", "left")
        .join(roots_df, "node", "left")
        .select(
            "identity",
            "first_id",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
        .filter("n_links > 0")
    )
    component_ids_df = linked_nodes_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return look_up(linked_nodes_df, component_ids_df, "root").drop("first_id", "root")
