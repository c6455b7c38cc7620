"""Find near-duplicate documents using a chosen-path similarity join on word shingle sets.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018).

1. Documents with identical sets are deduplicated into one *node*, so duplicates add no further work.
2. Nodes are bucketed by shingles sampled from their sets. Large buckets are split recursively with
   new samples until they are small or their members are too similar for splitting to help.
   All runs needed to reach the target recall are processed together.
3. The final buckets are compared by brute force on the full sets, large ones in tiles. Tasks count
   links and emit a spanning forest. Pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from labtrail.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    flatten_lists,
    split_batches,
    build_list_array,
    mix64,
)
from labtrail.llm.components import connected_components
from labtrail.llm.documents import DOCUMENT_KEY, select_keyed_text
from labtrail.llm.shingles import ShingleSets, overlaps, sample, shingle_sets
from labtrail.operators.joins import lookup
from labtrail.workspace import MaterializedStage

#: Approximate maximum number of shingles per tile slice. Each node adds an overhead of `_NODE_WEIGHT` shingles.
TILE_SHINGLES = 1 << 20
_NODE_WEIGHT = 512
_SKETCH_BITS = 64


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity join settings and the search parameters derived from them.

    ``recall`` is the minimum probability of finding a pair whose similarity equals ``threshold``.
    Buckets are compared directly once they have at most ``bucket_nodes`` nodes or reach ``max_depth``
    splits. Neither limit causes pairs to be missed.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    bucket_nodes: int = 128
    max_depth: int = 8
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1), and shingle_words positive"
            )

    @property
    def samples(self) -> int:
        """Number of sampled shingles shared by the members of a new bucket."""
        return 2 if self.threshold >= 0.7 else 1

    @property
    def branches(self) -> int:
        """Number of buckets per node at each split, chosen so a similar pair shares more than one on average."""
        return math.ceil(1.25 / self.threshold**self.samples)

    @property
    def runs(self) -> int:
        """Number of runs needed to reach ``recall``.

        A run misses a pair if no shared path remains, so the miss rate is the extinction probability
        of a branching process.
        """
        collision_prob = self.threshold**self.samples
        miss_prob = 0.0
        for _ in range(self.max_depth):
            miss_prob = (1 - collision_prob * (1 - miss_prob)) ** self.branches
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    def split(
        self, sets: ShingleSets, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child paths of all ``paths`` and the samples used to derive them, with one row per set."""
        seeds = mix64(paths.astype(np.uint64))[:, None] + np.arange(
            1, self.branches * self.samples + 1, dtype=np.uint64
        )
        sampled = sample(sets, seeds.ravel())
        return (
            sampled.reshape(len(sampled), -1, self.samples).sum(axis=2).view(np.int64),
            sampled,
        )


def similarity_classes(
    docs: DataFrame,
    search: ChosenPathConfig = ChosenPathConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per ``doc_id`` with its ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their shingles is greater than or equal to
    the threshold. Every link is verified on the full sets. ``n_links`` counts the other documents
    linked to this one, including exact duplicates, and ``class_id`` is the smallest id in its
    connected component.

    Null and empty texts have no links, and a text shorter than the shingle width is a single shingle.
    Rows with a null id are excluded. Rows with the same id are treated as one document, using the text
    with the smallest hash. An empty input produces an empty result.
    """
    texts = select_keyed_text(docs).filter("doc_id IS NOT NULL")
    signatures = MaterializedStage(_compute_signatures(texts, search), "profiles")
    nodes = MaterializedStage(_build_nodes(signatures.rows), "nodes")
    first_level = _bucket_by_path(
        nodes.rows.selectExpr("node", "sketch", "explode(paths) AS path"), search
    )
    node_shingles = MaterializedStage(
        _compute_node_shingles(
            texts, nodes.rows.join(first_level.rows, "node", "left_semi"), search
        ),
        "shingles",
    )
    groups = _split_buckets(first_level, node_shingles.rows, search)
    links = MaterializedStage(
        _compare_groups(
            groups.rows, node_shingles.rows, search.threshold, tile_shingles
        ),
        "links",
    )
    roots = connected_components(links.rows.filter("root < node"))
    classes = MaterializedStage(
        _assign_classes(signatures.rows, nodes.rows, links.rows, roots.rows), "classes"
    )
    for stage in (signatures, nodes, node_shingles, groups, links, roots):
        stage.discard()
    return classes.rows


def deduplicate_by_class(
    docs: DataFrame, search: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each class, preserving all columns. Rows with a null id are also kept."""
    canonical_ids = (
        similarity_classes(docs, search).filter("doc_id = class_id").select("doc_id")
    )
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    )
    ranked = docs.join(canonical_ids, "doc_id", "left_semi").select(
        F.struct("*").alias("row"), row_num.alias("place")
    )
    return docs.filter("doc_id IS NULL").unionByName(
        ranked.filter("place = 1").select("row.*")
    )


def _compute_signatures(texts: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Compute each document's shingle set digest (null if empty), initial paths for all runs, and bit sketch."""
    root_paths = np.arange(search.runs) + search.seed * search.runs

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            values, offsets = shingle_sets(batch["text"], search.shingle_words)
            digests = [
                xxh3_128_digest(values[start:end]) if end > start else None
                for start, end in pairwise(offsets)
            ]
            paths, sampled = search.split((values, offsets), root_paths)
            bit = np.arange(_SKETCH_BITS, dtype=np.uint64)
            sketches = (
                ((sampled[:, bit % sampled.shape[1]] >> bit & 1) << bit)
                .sum(axis=1)
                .view(np.int64)
            )
            path_lists = build_list_array(
                paths.ravel(), np.arange(len(paths) + 1) * paths.shape[1]
            )
            columns = {
                "digest": pa.array(digests, pa.binary()),
                "sketch": sketches,
                "paths": path_lists,
            }
            yield pa.record_batch(
                {name: batch[name] for name in DOCUMENT_KEY} | columns
            )

    return (
        texts.mapInArrow(
            compute_batch_signatures,
            "doc_id long, text_hash long, digest binary, sketch long, paths array<long>",
        )
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY doc_id ORDER BY text_hash) AS place"
        )
        .filter("place = 1")
        .drop("place")
    )


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set, identified by its smallest ``doc_id``."""
    agg_exprs = (
        "min(doc_id) AS node",
        "min_by(text_hash, doc_id) AS text_hash",
        "count(*) AS copies",
    )
    return (
        signatures.filter("digest IS NOT NULL")
        .groupBy("digest", "sketch", "paths")
        .agg(*map(F.expr, agg_exprs))
    )


def _compute_node_shingles(
    texts: DataFrame, nodes: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Compute the shingle hashes of the given nodes, packed into a binary column."""

    def compute_batch_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            values, offsets = shingle_sets(batch["text"], search.shingle_words)
            batch_with_size = batch.drop_columns("text").append_column(
                "size", pa.array(np.diff(offsets))
            )
            yield batch_with_size.append_column(
                "shingles", build_binary_array(values.view(np.uint8), offsets * 8)
            )

    node_texts = texts.join(
        nodes.selectExpr("node AS doc_id", "text_hash", "sketch", "copies"),
        list(DOCUMENT_KEY),
    ).distinct()
    return node_texts.selectExpr(
        "doc_id AS node", "sketch", "copies", "text"
    ).mapInArrow(
        compute_batch_shingles,
        "node long, sketch long, copies long, size long, shingles binary",
    )


def _unpack_shingles(shingles: pa.Array | pa.ChunkedArray) -> ShingleSets:
    data, offsets = flatten_bytes(shingles)
    return data.view(np.uint64), offsets // 8


def _bucket_by_path(members: DataFrame, search: ChosenPathConfig) -> MaterializedStage:
    """Bucket nodes by ``path``, dropping singleton buckets.

    Each row has the bucket's size, its ``leader`` (smallest node) and the node's estimated similarity to the leader.
    """
    agg_exprs = (
        "count(*) AS size",
        "min(node) AS leader",
        "min_by(sketch, node) AS leader_sketch",
    )
    buckets = members.groupBy("path").agg(*map(F.expr, agg_exprs)).filter("size > 1")
    similarity_expr = (
        f"1 - 2 * bit_count(sketch ^ leader_sketch) / {_SKETCH_BITS} AS likeness"
    )
    bucketed = lookup(members, buckets, ["path"]).selectExpr(
        "node", "path", "size", "leader", similarity_expr
    )
    return MaterializedStage(
        bucketed,
        "buckets",
        F.expr(f"count_if(size > {search.bucket_nodes}) AS crowded"),
    )


def _split_buckets(
    first_level: MaterializedStage, node_shingles: DataFrame, search: ChosenPathConfig
) -> MaterializedStage:
    """Split oversized buckets level by level, returning each ``node`` with the ``leaders`` of its leaf buckets.

    The same nodes tend to co-occur in many buckets, so buckets that share a leader are compared as one group.
    """
    levels, leaves = [first_level], []
    while levels[-1].measures["crowded"] and len(levels) < search.max_depth:
        level = levels[-1].rows
        # When average similarity is near the threshold, splitting adds more comparisons than it saves.
        should_split = F.expr(f"avg(likeness) < {0.7 * search.threshold} AS is_mixed")
        buckets_to_split = (
            level.filter(f"size > {search.bucket_nodes}")
            .groupBy("path")
            .agg(should_split)
            .filter("is_mixed")
        )
        leaves.append(lookup(level, buckets_to_split, ["path"], "left_anti"))
        children = MaterializedStage(
            _expand_paths(
                lookup(level, buckets_to_split, ["path"], "left_semi"),
                node_shingles,
                search,
            ),
            "paths",
        )
        levels.append(_bucket_by_path(children.rows, search))
        children.discard()
    leaf_members = reduce(DataFrame.unionByName, leaves, levels[-1].rows)
    groups = MaterializedStage(
        leaf_members.groupBy("node").agg(
            F.expr("sort_array(collect_set(leader)) AS leaders")
        ),
        "groups",
    )
    for level in levels:
        level.discard()
    return groups


def _expand_paths(
    members: DataFrame, node_shingles: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    def compute_child_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, offsets = flatten_lists(batch["paths"])
            child_paths = [
                search.split(
                    _unpack_shingles(batch["shingles"][row : row + 1]), paths[start:end]
                )[0][0]
                for row, (start, end) in enumerate(pairwise(offsets))
            ]
            yield batch.select(["node", "sketch"]).append_column(
                "paths", pa.array(child_paths, pa.list_(pa.int64()))
            )

    return (
        node_shingles.join(
            members.groupBy("node").agg(F.collect_list("path").alias("paths")), "node"
        )
        .mapInArrow(compute_child_paths, "node long, sketch long, paths array<long>")
        .selectExpr("node", "sketch", "explode(paths) AS path")
    )


def _compare_groups(
    groups: DataFrame, node_shingles: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Partition each group into size-bounded slices and compare each pair of slices (a tile) independently."""
    members = (
        node_shingles.select("node", "size")
        .join(groups, "node")
        .selectExpr("*", "explode(leaders) AS leader")
    )
    n_slices_expr = f"int(least(count(*), ceil(sum(size + {_NODE_WEIGHT}) / {tile_shingles}))) AS slices"
    # Compute the tile layout on narrow rows so the shingles are only joined in at the end.
    layout = (
        lookup(
            members, members.groupBy("leader").agg(F.expr(n_slices_expr)), ["leader"]
        )
        .groupBy("node")
        .agg(F.expr("sort_array(collect_list(struct(leader, slices))) AS groups"))
    )
    return (
        node_shingles.join(layout, "node")
        .selectExpr("*", "posexplode(groups) AS (rank, own_group)")
        .selectExpr("*", "own_group.*")
        .selectExpr(
            "*",
            "pmod(hash(node), slices) AS own",
            "explode(sequence(0, slices - 1)) AS other",
        )
        .selectExpr(
            "leader",
            "least(own, other) AS left_slice",
            "greatest(own, other) AS right_slice",
            "own > other AS is_right",
            "node",
            "copies",
            "slice(groups.leader, 1, rank) AS earlier_groups",
            "shingles",
        )
        .groupBy("leader", "left_slice", "right_slice")
        .applyInArrow(
            lambda tile: _compare_tile(tile, threshold),
            "node long, root long, links long",
        )
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the linked document count and component root (smallest node) for each node with links in this tile."""
    on_diagonal = tile["left_slice"][0] == tile["right_slice"][0]
    sides = (
        [tile]
        if on_diagonal
        else [tile.filter(pc.invert(tile["is_right"])), tile.filter(tile["is_right"])]
    )
    shingles = [_unpack_shingles(side["shingles"]) for side in sides]
    earlier_groups = [flatten_lists(side["earlier_groups"]) for side in sides]

    intersection = overlaps(shingles[0], shingles[-1])
    union = np.diff(shingles[0][1])[:, None] + np.diff(shingles[-1][1]) - intersection
    # A pair can appear in several groups. Count its link only in the first.
    is_link = (intersection / union >= threshold) & (
        overlaps(earlier_groups[0], earlier_groups[-1]) == 0
    )

    nodes, copies = (
        np.concatenate([side[name].to_numpy() for side in sides])
        for name in ("node", "copies")
    )
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[: is_link.shape[0], len(nodes) - is_link.shape[1] :] = is_link
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    link_counts = np.einsum("ij,j->i", adjacency, copies)
    columns = {
        "node": nodes,
        "root": _find_component_roots(adjacency, nodes),
        "links": link_counts,
    }
    return pa.table({name: values[link_counts > 0] for name, values in columns.items()})


def _find_component_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _assign_classes(
    signatures: DataFrame, nodes: DataFrame, links: DataFrame, roots: DataFrame
) -> DataFrame:
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    node_classes = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
    node_classes = node_classes.selectExpr(
        "digest", "nvl(root, node) AS class_id", "copies - 1 + nvl(links, 0) AS n_links"
    )
    empty_docs = signatures.filter("digest IS NULL").selectExpr(
        "doc_id", "doc_id AS class_id", "0L AS n_links"
    )
    return (
        lookup(signatures.filter("digest IS NOT NULL"), node_classes, ["digest"])
        .select(*empty_docs.columns)
        .unionByName(empty_docs)
    )
