"""Near-duplicate detection with banded HyperMinHash sketches.

Documents with the same shingle set are collapsed into one *node*. Nodes that match on a band of
registers share an LSH *bucket*. Each bucket is assigned to its most central node, the *leader*, and
buckets with the same leader form a *neighbourhood*, so a text is shuffled to a few neighbourhoods
rather than once per bucket or candidate pair. Neighbourhoods are split into *blocks* of bounded
weight, and a task only holds one or two blocks at a time. Candidate pairs are never materialized as
rows, and bucket sizes are not capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.batches import split_batches
from wardhouse.llm.corpus import (
    document_id,
    row_key,
    salted_join,
    text_or_empty,
    join_documents,
    workspace,
)
from wardhouse.llm.dedup.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_DTYPE,
    hash_shingles,
    sketch,
)
from wardhouse.llm.dedup.tiles import SimilarityConfig, find_verified_edges
from wardhouse.operators.graphs import connected_components
from wardhouse.sources.scratch import materialize, materialize_and_count
from wardhouse.workers import distribute_package

# Added to each node's shingle count, so a block's weight bounds both its node count and text size.
NODE_WEIGHT = 512
BLOCK_WEIGHT = 1 << 18


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's own id. Every edge is verified against the full shingle sets. Null texts and
    texts without words match nothing. Rows with a null id can have edges, but represent their
    component only if it has no non-null id. Repeated rows get the same result.

    ``block_weight`` trades task memory against shuffle volume, and does not affect the result.
    """
    rows = _assign_components(documents, similarity, block_weight)
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return rows.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one representative row per `find_near_duplicates` component, with all its columns."""
    rows = _assign_components(documents, similarity, BLOCK_WEIGHT)
    representative_keys = (
        rows.filter(F.col("row_key") == F.col("keep_key")).select("row_key").distinct()
    )
    return join_documents(representative_keys, documents).select("document.*")


def sketch_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Sketch each document, returning ``doc_id, row_key, n_shingles, set_digest, registers``.

    ``registers`` is null for an empty shingle set.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingle_sets = [
                hash_shingles(text, shingle_words) for text in chunk["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "row_key": chunk["row_key"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "set_digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "registers": pa.array(
                        [
                            sketch(hashes) if len(hashes) else None
                            for hashes in shingle_sets
                        ],
                        pa.binary(),
                    ),
                }
            )

    distribute_package(documents.sparkSession)
    texts = documents.select(
        document_id(), row_key(), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, row_key string, n_shingles long, set_digest binary, registers binary",
    )


def _assign_components(
    documents: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Return each document's sketch with the ``component_id`` and ``keep_key`` of its representative."""
    sketches = materialize(sketch_documents(documents, similarity.shingle_words))
    has_words = F.col("n_shingles") > 0
    with workspace(documents.sparkSession) as result_path:
        nodes = materialize(_build_nodes(sketches.filter(has_words)))
        roots = _find_connected_components(
            nodes, documents.select("doc_id", "text"), similarity, block_weight
        )
        representatives = materialize(
            _select_representatives(_join_roots(nodes, roots)), path=result_path
        )
    empty_documents = sketches.filter(~has_words).withColumns(
        {"component_id": F.col("doc_id"), "keep_key": F.col("row_key")}
    )
    clustered_documents = salted_join(
        sketches.filter(has_words), representatives, "set_digest", "doc_id"
    )
    return clustered_documents.drop("group_size").unionByName(empty_documents)


def _build_nodes(sketches: DataFrame) -> DataFrame:
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    return (
        sketches.groupBy("set_digest", "n_shingles")
        .agg(
            F.min(sort_key).alias("first"),
            F.first("registers").alias("registers"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _join_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _select_representatives(nodes: DataFrame) -> DataFrame:
    """Map each node to the document with the smallest id in its component (nulls last)."""
    components = materialize(
        nodes.groupBy("root").agg(
            F.min("first").alias("keeper"), F.count("*").alias("group_size")
        )
    )
    return salted_join(nodes, components, "root", "node").select(
        "set_digest",
        F.col("copies").alias("group_size"),
        F.col("keeper.doc_id").alias("component_id"),
        F.col("keeper.row_key").alias("keep_key"),
    )


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Return ``node, root`` for every node connected to a node with a smaller id.

    The first pass fully resolves single-block neighbourhoods, and connects most nodes of a large
    near-duplicate cluster to their leader. The second compares the remaining candidates across blocks.
    """
    members = materialize(_build_neighbourhoods(nodes, similarity.band_width))
    layouts, multi_block_count = materialize_and_count(
        members.join(nodes, "node")
        .groupBy("leader")
        .agg(
            F.ceil(_weight_in_blocks(block_weight)).alias("blocks"),
            F.count("*").alias("group_size"),
        ),
        F.count_if(F.col("blocks") > 1),
    )
    members = salted_join(members, layouts, "leader", "node")
    candidates = materialize(_build_candidates(members, nodes, texts))
    tiles = _build_leader_tiles(candidates.select("*", F.inline("homes")))
    roots = connected_components(materialize(find_verified_edges(tiles, similarity)))
    if not multi_block_count:
        return roots

    multi_block_nodes = candidates.filter(F.array_max("homes.blocks") > 1)
    linkable_nodes = _filter_linkable_nodes(
        _join_roots(multi_block_nodes, roots), similarity
    )
    unresolved_members = materialize(
        multi_block_nodes.join(linkable_nodes, "node")
    ).select("*", F.inline("homes"))
    tiles = _build_cross_block_tiles(
        unresolved_members.filter(F.col("blocks") > 1), block_weight
    )
    edges, edge_count = materialize_and_count(
        find_verified_edges(tiles, similarity), F.count("*")
    )
    return connected_components(edges.union(roots)) if edge_count else roots


def _build_neighbourhoods(nodes: DataFrame, band_width: int) -> DataFrame:
    """Return ``leader, node`` pairs such that any two nodes sharing a bucket also share a leader."""
    band_bytes = band_width * REGISTER_DTYPE.itemsize
    band = F.explode(F.sequence(F.lit(0), F.lit(NUM_BUCKETS // band_width - 1))).alias(
        "band"
    )
    band_registers = F.substring(
        "registers", F.col("band") * band_bytes + 1, band_bytes
    )
    node_buckets = nodes.select("node", "registers", band).select(
        "node", F.xxhash64("band", band_registers).alias("bucket")
    )
    bucket_sizes = node_buckets.groupBy("bucket").agg(F.count("*").alias("group_size"))
    bucket_sizes = materialize(bucket_sizes.filter(F.col("group_size") > 1))
    centrality = (
        F.sum("group_size").over(Window.partitionBy("node")).alias("centrality")
    )
    shared_buckets = materialize(
        salted_join(node_buckets, bucket_sizes, "bucket", "node").select(
            "bucket", "node", centrality
        )
    )
    leaders = materialize(
        shared_buckets.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node"))["node"].alias("leader"),
            F.count("*").alias("group_size"),
        )
    )
    return (
        salted_join(shared_buckets, leaders, "bucket", "node")
        .select("leader", "node")
        .distinct()
    )


def _build_candidates(
    members: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return one row per member node with its sketch, ``text`` and neighbourhoods (``homes``)."""
    neighbourhoods = (
        members.groupBy("node")
        .agg(F.collect_list(F.struct("leader", "blocks")).alias("homes"))
        .join(nodes, "node")
        .select("first.row_key", "homes")
    )
    sketches = nodes.select("first.row_key", "node", "n_shingles", "registers")
    text = F.col("document.text").cast("binary").alias("text")
    joined = join_documents(sketches, texts).join(neighbourhoods, "row_key")
    return joined.select("node", "n_shingles", "registers", text, "homes")


def _weight_in_blocks(block_weight: int) -> Column:
    """Return an aggregate expression for the total node weight, measured in blocks."""
    return (
        F.sum(F.least(F.col("n_shingles") + NODE_WEIGHT, F.lit(block_weight)))
        / block_weight
    )


def _assign_block(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_column))


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the leader to every tile of its neighbourhood."""
    leader_blocks = F.when(
        F.col("node") == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    block = F.explode(leader_blocks.otherwise(F.array(_assign_block("blocks")))).alias(
        "block"
    )
    return members.select("*", F.col("node").alias("root"), block).withColumns(
        {"first_block": F.col("block"), "second_block": F.col("block")}
    )


def _filter_linkable_nodes(
    nodes_with_roots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, root`` for the nodes that could have an edge to another component.

    For such a node, the fraction of its shingles found in other components must reach the similarity
    threshold. This exact bound prunes, in linear time, large groups that only share boilerplate.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingle_sets = [
                hash_shingles(text, similarity.shingle_words).view(np.int64)
                for text in chunk["text"].to_pylist()
            ]
            yield chunk.set_column(
                3, "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
            )

    node_columns = ("node", "root", "n_shingles")
    hashed_nodes = nodes_with_roots.select(*node_columns, "text").mapInArrow(
        hash_batches, "node long, root long, n_shingles long, shingles array<long>"
    )
    shingles = materialize(hashed_nodes).select(
        *node_columns, F.explode("shingles").alias("shingle")
    )
    cross_component_shingles = materialize(
        shingles.groupBy("shingle")
        .agg(
            (F.min("root") < F.max("root")).alias("contested"),
            F.count("*").alias("group_size"),
        )
        .filter("contested")
    )
    shared_counts = (
        salted_join(shingles, cross_component_shingles, "shingle", "node")
        .groupBy(*node_columns)
        .count()
    )
    meets_threshold = 100 * F.col("count") >= similarity.percent * F.col("n_shingles")
    return shared_counts.filter(meets_threshold).select("node", "root")


def _build_cross_block_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles covering all node pairs in a neighbourhood, except within its largest component.

    The largest component is stored as ``host``. All other nodes fill the first ``guest_blocks``
    blocks, each of which is paired with itself and with every later block.
    """
    largest_component = F.max(F.struct("load", "root"))
    layouts = materialize(
        members.groupBy("leader", "root")
        .agg(_weight_in_blocks(block_weight).alias("load"), F.count("*").alias("nodes"))
        .groupBy("leader")
        .agg(
            largest_component["root"].alias("host"),
            F.ceil(largest_component["load"]).alias("host_blocks"),
            F.ceil(F.sum("load") - largest_component["load"]).alias("guest_blocks"),
            F.sum("nodes").alias("group_size"),
        )
        .filter(F.col("guest_blocks") > 0)
    )
    is_outside_largest = F.col("root") != F.col("host")
    block = F.when(is_outside_largest, _assign_block("guest_blocks")).otherwise(
        F.col("guest_blocks") + _assign_block("host_blocks")
    )
    num_paired_blocks = F.col("guest_blocks") + F.when(
        is_outside_largest, F.col("host_blocks")
    ).otherwise(0)
    paired_block = F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
    return (
        salted_join(members, layouts, "leader", "node")
        .select("*", block.alias("block"), paired_block.alias("partner"))
        .withColumn("first_block", F.least("block", "partner"))
        .withColumn("second_block", F.greatest("block", "partner"))
    )
