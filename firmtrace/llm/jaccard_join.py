"""Near-duplicate detection with an exact Jaccard self-join on word shingles, using count-vector R-trees.

A single tree over the whole corpus would neither fit in a task nor prune well, so shingle sets are partitioned
into small tiles with one tree each. No step introduces false negatives:

1. Filter out sets with too many unique shingles to match any other set, and collapse identical texts into
   one node.
2. Sort shingles by ascending frequency. Similar sets share at least one of their rarest shingles, so these
   serve as blocking keys (prefix filtering). Split the blocks into tiles of bounded size.
3. Search each tile's tree for candidate pairs with a high enough overlap bound, and verify them by intersection.

The trees are searched in two passes. The first pairs each set with only its best candidate, which connects a
cluster of near duplicates in about one comparison per member. The second searches all pairs that are still in
different clusters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    first,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from firmtrace.llm.corpus import select_id_and_text, exclude_doc_ids
from firmtrace.llm.count_tree import CountTree, count_vector, meets_jaccard_threshold
from firmtrace.llm.shingles import shingle_set
from firmtrace.llm.shuffles import (
    materialize_join_keys,
    salted_join,
    stored,
    compact_intermediate_storage,
)
from firmtrace.operators.components import connected_components

# Neither value affects results. The first is the fraction of the hash range scanned beyond the minimum needed
# to prove a set is a singleton; the second is the number of blocks searched for each set's best candidate.
_SINGLETON_MARGIN = 0.1
_BEST_CANDIDATE_BLOCKS = 3


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``%.

    Count vectors have ``groups`` dimensions, and each tree indexes about ``tile_size`` vectors.
    """

    shingle_words: int = 5
    percent: int = 75
    groups: int = 256
    tile_size: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id).

        Full texts are shingled with ``shingle_set``, and the threshold is inclusive. Null or blank texts have no
        shingles and never match. Rows that share an id count as one document, with one of their texts chosen
        deterministically. Rows with a null id are dropped. Empty input produces an empty result. Extra columns
        are ignored regardless of their names.
        """
        singletons, candidate_docs, shingle_sets = self._sort_out(documents)
        labelled_sets = shingle_sets.join(
            self._least_linked(stored(self._points(shingle_sets))), "node", "left"
        ).select(
            "digest",
            "size",
            when(col("size") > 0, coalesce("least", "node")).alias("least"),
        )
        labelled_docs = salted_join(candidate_docs, labelled_sets, "digest", "doc_id")
        return labelled_docs.unionByName(singletons, allowMissingColumns=True).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("least", "doc_id").alias("component_id"),
        )

    def links(self, documents: DataFrame) -> DataFrame:
        """Return the matching pairs behind ``classes``: ``doc_id``, a larger ``other_id`` and ``jaccard`` similarity.

        Identical texts are paired only with their smallest id, which represents them in all other pairs. The
        number of pairs is quadratic in cluster size, so prefer ``classes`` if only cluster membership is needed.
        """
        _, candidate_docs, shingle_sets = self._sort_out(documents)
        points = stored(self._points(shingle_sets))
        tiles = self._covering_tiles(points, _singleton_clusters(points))
        near_matches = self._verified(
            self._proposals(tiles, points, _all_candidate_pairs), points
        )
        exact_matches = salted_join(
            candidate_docs,
            shingle_sets.filter(col("size") > 0).select("digest", "node"),
            "digest",
            "doc_id",
        )
        pairs = near_matches.select("node", "partner", "jaccard").union(
            exact_matches.select("node", "doc_id", lit(1.0))
        )
        return pairs.filter(col("node") != col("partner")).toDF(
            "doc_id", "other_id", "jaccard"
        )

    def drop_near_copies(self, documents: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each cluster from ``classes``, plus rows with a null id."""
        return exclude_doc_ids(
            documents,
            self.classes(documents).filter(col("doc_id") != col("component_id")),
        )

    def _sort_out(self, documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return singletons, each remaining ``doc_id`` with its text ``digest``, and a ``node`` and set per digest."""
        texts = select_id_and_text(documents).dropna(subset="doc_id")
        singletons = stored(self._loners(texts))
        candidate_ids = materialize_join_keys(
            texts.select("doc_id").join(singletons, "doc_id", "left_anti")
        )
        candidate_docs = (
            texts.join(candidate_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.max("text").alias("text"))
        )
        candidate_docs = stored(
            candidate_docs.withColumn("digest", unhex(sha2("text", 256)))
        )
        distinct_texts = candidate_docs.groupBy("digest").agg(
            F.min("doc_id").alias("node"), first("text").alias("text")
        )
        shingled = distinct_texts.withColumn(
            "set", shingle_set("text", self.shingle_words)
        )
        return (
            singletons,
            candidate_docs.select("doc_id", "digest"),
            stored(shingled.select("digest", "node", "set.*")),
        )

    def _loners(self, texts: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``size`` for singletons: sets that provably have no match, usually most of a corpus.

        Scanning part of the hash range finds enough unique shingles to prove this, so most are never shuffled.
        """
        hash_fraction = 1 - self.percent / 100 + _SINGLETON_MARGIN
        shingled = texts.select(
            "doc_id",
            shingle_set("text", self.shingle_words, hash_fraction).alias("set"),
        )
        tokens = shingled.select(
            "doc_id", "set.size", explode_outer("set.tokens").alias("token")
        ).dropna()
        token_stats = tokens.groupBy("token").agg(
            count("*").alias("owners"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        unique_token_counts = (
            token_stats.filter(col("owners") == 1).groupBy("doc_id", "size").count()
        )
        singletons = unique_token_counts.filter(
            col("size") - col("count") < self._least_overlap()
        )
        return singletons.groupBy("doc_id").agg(F.max("size").alias("size"))

    def _points(self, shingle_sets: DataFrame) -> DataFrame:
        """Return ``size``, ``shared`` tokens (rarest first) and their ``counts`` vector for each candidate ``node``."""
        tokens = shingle_sets.select("node", "size", explode("tokens").alias("token"))
        frequencies = stored(tokens.groupBy("token").count().filter(col("count") > 1))
        tokens_by_frequency = sort_array(collect_list(struct("count", "token")))[
            "token"
        ]
        points = (
            tokens.join(frequencies, "token")
            .groupBy("node", "size")
            .agg(tokens_by_frequency.alias("shared"))
        )
        n_groups = self.groups

        @arrow_udf("array<int>")
        def compute_count_vectors(shared_tokens: pa.Array) -> pa.Array:
            return pa.array(
                [
                    count_vector(row.values.to_numpy(), n_groups)
                    for row in shared_tokens
                ],
                pa.list_(pa.int32()),
            )

        return points.filter(F.size("shared") >= self._least_overlap()).withColumn(
            "counts", compute_count_vectors("shared")
        )

    def _least_linked(self, points: DataFrame) -> DataFrame:
        """Map each ``node`` to the smallest node in its cluster (``least``)."""
        clusters = _singleton_clusters(points)
        for assign_tiles, select_pairs in (
            (self._sample_tiles, _best_candidate_pairs),
            (self._covering_tiles, _all_candidate_pairs),
        ):
            matches = self._verified(
                self._proposals(assign_tiles(points, clusters), points, select_pairs),
                points,
            )
            edges = stored(matches.select("parent_id", "child_id").distinct())
            if not edges.isEmpty():
                with compact_intermediate_storage(points.sparkSession):
                    components = stored(
                        connected_components(edges).toDF("class", "merged")
                    )
                with_components = clusters.join(components, "class", "left")
                clusters = stored(
                    with_components.select(
                        "node", coalesce("merged", "class").alias("class")
                    )
                )
        min_nodes = clusters.groupBy("class").agg(F.min("node").alias("least"))
        return salted_join(clusters, min_nodes, "class", "node").drop("class")

    def _sample_tiles(self, points: DataFrame, clusters: DataFrame) -> DataFrame:
        """Assign each set one tile in a few of its blocks. Each block is partitioned differently, so tiles overlap."""
        blocks = F.slice(sort_array(self._prefix()), 1, _BEST_CANDIDATE_BLOCKS)
        block_members = points.select("node", explode(blocks).alias("block")).join(
            clusters, "node"
        )
        block_sizes = stored(
            block_members.groupBy("block").count().filter(col("count") > 1)
        )
        tile = struct("block", self._own_slice("count").alias("slice"))
        return block_members.join(block_sizes, "block").select(
            tile.alias("tile"), "node", "class"
        )

    def _covering_tiles(self, points: DataFrame, clusters: DataFrame) -> DataFrame:
        """Assign probes and indexed sets to tiles so that every similar cross-cluster pair shares a tile.

        In any such pair, at least one set is outside the block's largest cluster, and the smaller set has the
        block's token early in its prefix. Either group suffices as probes, so each block uses the smaller group.
        """
        min_overlap_with_larger = ceil(
            col("size") * 2 * self.percent / (100 + self.percent)
        )
        prefixes = points.select(
            "node",
            self._prefix().alias("prefix"),
            (F.size("shared") - min_overlap_with_larger).alias("last_early"),
        )
        block_members = (
            prefixes.join(clusters, "node")
            .select(
                "node",
                "class",
                "last_early",
                posexplode("prefix").alias("place", "block"),
            )
            .select(
                "block",
                "node",
                "class",
                (col("place") <= col("last_early")).alias("early"),
            )
        )
        block_members = block_members.join(
            stored(_find_unresolved_blocks(block_members)), "block"
        )

        def assign_tile(
            probe_slice: Column, tree_slice: Column, is_probe: bool
        ) -> Column:
            tile = struct(
                "block",
                probe_slice.alias("probe_slice"),
                tree_slice.alias("tree_slice"),
            )
            return struct(tile.alias("tile"), lit(is_probe).alias("is_probe"))

        index_tiles = transform(
            self._all_slices("probes"),
            lambda slice_id: assign_tile(slice_id, self._own_slice("members"), False),
        )
        probe_tiles = transform(
            self._all_slices("members"),
            lambda slice_id: assign_tile(self._own_slice("probes"), slice_id, True),
        )
        is_probe = when(col("early_probes"), col("early")).otherwise(
            col("class") != col("largest_class")
        )
        tile_assignments = when(is_probe, concat(index_tiles, probe_tiles)).otherwise(
            index_tiles
        )
        return block_members.select("node", "class", inline(tile_assignments))

    def _proposals(
        self, tiles: DataFrame, points: DataFrame, select_pairs: Callable[..., pa.Table]
    ) -> DataFrame:
        """Apply ``select_pairs`` to each tile and return distinct candidate pairs, with clusters as edge endpoints."""
        percent = self.percent
        tiled_points = tiles.join(points.select("node", "size", "counts"), "node")
        pair_schema = "node long, partner long, parent_id long, child_id long"
        return (
            tiled_points.groupBy("tile")
            .applyInArrow(lambda tile: select_pairs(tile, percent), pair_schema)
            .distinct()
        )

    def _verified(self, pairs: DataFrame, points: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their exact ``jaccard`` similarity."""
        shingle_sets = points.select("node", "size", "shared")
        joined = (
            stored(pairs)
            .join(shingle_sets, "node")
            .join(shingle_sets.toDF("partner", "other_size", "other_shared"), "partner")
        )
        size = col("size")
        other_size = col("other_size")
        overlap = col("overlap")
        return (
            joined.withColumn(
                "overlap",
                F.size(array_intersect("shared", "other_shared")).cast("long"),
            )
            .filter(meets_jaccard_threshold(overlap, size, other_size, self.percent))
            .select(
                *pairs.columns,
                (overlap / (size + other_size - overlap)).alias("jaccard"),
            )
        )

    def _least_overlap(self) -> Column:
        return ceil(col("size") * self.percent / 100)

    def _prefix(self) -> Column:
        """Return enough of the rarest shared tokens that the rest alone cannot reach the minimum overlap."""
        return F.slice(
            "shared", 1, (F.size("shared") - self._least_overlap() + 1).cast("int")
        )

    def _all_slices(self, count_col: str) -> Column:
        return sequence(lit(0), ceil(col(count_col) / self.tile_size) - 1)

    def _own_slice(self, count_col: str) -> Column:
        return pmod(xxhash64("node", "block"), ceil(col(count_col) / self.tile_size))


def _singleton_clusters(points: DataFrame) -> DataFrame:
    return points.select("node", col("node").alias("class"))


def _find_unresolved_blocks(block_members: DataFrame) -> DataFrame:
    """Return the blocks that may still contain a cross-cluster match, deduplicated by membership."""
    cluster_stats = block_members.groupBy("block", "class").agg(
        count("*").alias("members"),
        count_if("early").alias("early"),
        bit_xor(xxhash64("node", "early")).alias("roster"),
    )
    block_stats = cluster_stats.groupBy("block").agg(
        F.sum("members").alias("members"),
        F.sum("early").alias("early"),
        (F.sum("members") - F.max("members")).alias("outside"),
        F.max(struct("members", "class"))["class"].alias("largest_class"),
        bit_xor("roster").alias("roster"),
    )
    n_probes = least("early", "outside")
    use_early_probes = col("early") < col("outside")
    return (
        block_stats.filter(n_probes > 0)
        .groupBy(
            "roster",
            "members",
            "largest_class",
            n_probes.alias("probes"),
            use_early_probes.alias("early_probes"),
        )
        .agg(F.min("block").alias("block"))
    )


def _best_candidate_pairs(tile: pa.Table, percent: int) -> pa.Table:
    """Pair each set with its best candidate among those with fewer unique tokens, so the pairs span a cluster."""
    tile = tile.sort_by("node")
    counts, sizes = _extract_counts_and_sizes(tile)
    rank = (sizes - counts.sum(axis=1)).argsort(kind="stable").argsort()
    candidates = CountTree(counts, sizes).search(counts, sizes, percent)
    probe_rows, candidate_rows, overlap_bounds = candidates[
        rank[candidates[:, 1]] < rank[candidates[:, 0]]
    ].T
    score_order = np.argsort(
        -overlap_bounds / (sizes[probe_rows] + sizes[candidate_rows]), kind="stable"
    )
    best_indices = score_order[np.unique(probe_rows[score_order], return_index=True)[1]]
    return _cross_cluster_pairs(
        tile, probe_rows[best_indices], candidate_rows[best_indices]
    )


def _all_candidate_pairs(tile: pa.Table, percent: int) -> pa.Table:
    """Pair each probe with every indexed set that the tree cannot rule out."""
    counts, sizes = _extract_counts_and_sizes(tile)
    is_probe = tile["is_probe"].to_numpy()
    probe_rows = np.flatnonzero(is_probe)
    indexed_rows = np.flatnonzero(~is_probe)
    if not len(indexed_rows):
        return _cross_cluster_pairs(tile, indexed_rows, indexed_rows)
    candidates = CountTree(counts, sizes, indexed_rows).search(
        counts[probe_rows], sizes[probe_rows], percent
    )
    return _cross_cluster_pairs(tile, probe_rows[candidates[:, 0]], candidates[:, 1])


def _extract_counts_and_sizes(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        tile["counts"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1),
        tile["size"].to_numpy(),
    )


def _cross_cluster_pairs(
    tile: pa.Table, left_rows: np.ndarray, right_rows: np.ndarray
) -> pa.Table:
    """Return the pairs whose rows are in different clusters, with the smaller node first."""
    nodes = tile["node"].to_numpy()
    clusters = tile["class"].to_numpy()
    endpoints = np.where(
        nodes[left_rows] < nodes[right_rows],
        [left_rows, right_rows],
        [right_rows, left_rows],
    )
    endpoints = endpoints[:, clusters[left_rows] != clusters[right_rows]]
    return pa.table(
        [*nodes[endpoints], *clusters[endpoints]],
        ["node", "partner", "parent_id", "child_id"],
    )
