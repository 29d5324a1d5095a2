"""Approximate nearest neighbour search by cosine similarity, using a k-means tree with distributed leaves.

Only the tree is broadcast. Each leaf's rows are stored in pages, and adjacent pages form a page group (``shelf``).
Queries are shuffled in blocks to the page groups of the leaves they probe, and a task multiplies each page by the
queries routed to it. A skewed leaf simply has more pages and page groups, all of which are searched.

Ties are broken by smaller id, so only the first ``k + 1`` of a set of identical vectors can be returned as
neighbours. Later duplicates are stored in an overflow leaf, which is searched only if ``k`` is large enough
to reach them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    segment_ids,
    concat_ranges,
    stable_argsort,
    to_binary_array,
)
from playtrail.llm.kmeans_tree import KMeansTree
from playtrail.llm.lots import sample_by_hash
from playtrail.llm.parcels import partition_round_robin
from playtrail.operators.joins import lookup
from playtrail.sources.scratch import ScratchDir, materialize

_MATCH_SCHEMA = "query_id long, vec_id long, score double, leaf long"
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 4096
_MAX_PENDING_MATCHES = 1 << 17
# Maximum ids per distinct vector in a leaf. The rest go to an overflow leaf, numbered leaf + node count.
_MAX_DUPLICATES_PER_LEAF = 32


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the recall this achieved on the sampled queries."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A nearest neighbour index over rows with a ``vec_id`` and an ``embedding``.

    Rows are skipped, both as candidates and as queries, if their id is null or their vector is null, zero,
    or has a null or non-finite component. Shorter vectors are zero-padded. Rows with the same id are
    deduplicated, keeping the highest score. Other columns are ignored, and empty input returns no rows.
    """

    tree: Broadcast
    dimension: int
    leaf_sizes: Broadcast
    page_rows: int
    pages: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        *,
        leaf_rows: int = 128,
        branching: int = 32,
        page_rows: int = 256,
        sample_values: int = 1 << 22,
    ) -> VectorIndex:
        """Index all rows. The tree is fitted on a hash-based sample totalling ``sample_values`` vector components."""
        valid_df = _filter_valid_vectors(df)
        count, dimension = valid_df.agg(
            F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
        ).first()
        _, sample = _sample_vectors(
            valid_df, max(sample_values // dimension, 1), dimension
        )
        fitted_tree = KMeansTree.fit(
            _normalize_rows(sample),
            max(leaf_rows * len(sample) / max(count, 1), 4),
            branching,
        )
        sc = df.sparkSession.sparkContext
        tree = sc.broadcast(fitted_tree)
        with ScratchDir(df.sparkSession) as scratch:
            assigned_df = valid_df.mapInArrow(
                partial(_assign_to_leaves, tree, dimension),
                "leaf long, id long, entry binary",
            )
            assigned_df = _move_duplicates_to_overflow(
                scratch.keep(assigned_df), len(fitted_tree.children), scratch
            )
            # Safe to collect: there are fewer leaves than sampled rows, and each has at most one overflow leaf.
            sizes = dict(
                assigned_df.groupBy("leaf").agg(F.count_distinct("id")).collect()
            )
            bounds = _page_bounds(_node_sizes(fitted_tree, sizes), page_rows)
            layout = pa.table(
                {
                    "leaf": np.arange(len(bounds) - 1),
                    "first": bounds[:-1],
                    "pages": np.diff(bounds),
                }
            )
            page = F.expr("first + pmod(xxhash64(entry), pages)").alias("page")
            by_page = assigned_df.join(
                F.broadcast(df.sparkSession.createDataFrame(layout)), "leaf"
            ).groupBy("leaf", page)
            pages = materialize(by_page.agg(F.collect_set("entry").alias("entries")))
            return cls(tree, dimension, sc.broadcast(sizes), page_rows, pages)

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float = 0.95, trials: int = 256
    ) -> Calibration:
        """Find how many leaves to probe to reach ``target_recall`` against brute force on up to ``trials`` queries."""
        ids, vectors = _sample_vectors(
            _filter_valid_vectors(queries), trials, self.dimension
        )
        sample_block = self.pages.sparkSession.sparkContext.broadcast(
            _pack_entries(ids, vectors).tobytes()
        )

        def scan_all_pages(
            batches: Iterator[pa.RecordBatch], dimension: int = self.dimension
        ) -> Iterator[pa.RecordBatch]:
            tiles = (
                (*page, sample_block.value)
                for batch in batches
                for page in _iter_pages(batch)
            )
            return _collect_top_matches(tiles, dimension, k)

        ground_truth = (
            _rank_matches(self.pages.mapInArrow(scan_all_pages, _MATCH_SCHEMA), k)
            .select("query_id", "leaf")
            .collect()
        )
        neighbour_leaves: dict[int, list[int]] = {}
        for query_id, leaf in ground_truth:
            neighbour_leaves.setdefault(query_id, []).append(
                leaf % len(self.tree.value.children)
            )
        required_probes = []
        for query_id, vector in dict(zip(ids.tolist(), vectors)).items():
            probe_ranks = {
                leaf: rank
                for rank, leaf in enumerate(self.tree.value.best_bins(vector), 1)
            }
            required_probes += [
                probe_ranks[leaf] for leaf in neighbour_leaves.get(query_id, [])
            ]
        if not required_probes:
            return Calibration(1, 1.0)
        visits = sorted(required_probes)[
            max(math.ceil(target_recall * len(required_probes)), 1) - 1
        ]
        return Calibration(
            visits,
            sum(rank <= visits for rank in required_probes) / len(required_probes),
        )

    def search(
        self, queries: DataFrame, k: int, visits: int, *, shelf_pages: int = 32
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours, probing ``visits`` leaves, or more if needed to find ``k``.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the cosine similarity as ``score``.
        Ties are broken by smaller id, and a query never matches its own id. ``shelf_pages`` only affects
        how work is distributed: a task holds a group of that many pages, and a query is shuffled at most
        three times per page group.
        """
        route_queries = partial(
            _route_queries_to_page_groups,
            self.tree,
            self.leaf_sizes,
            self.page_rows,
            shelf_pages,
            visits,
            k,
        )
        query_blocks = _filter_valid_vectors(queries).mapInArrow(
            route_queries, "first long, last long, block binary, calls binary"
        )
        routed_blocks = query_blocks.selectExpr(
            "explode(sequence(first, last)) AS shelf", "block", "calls"
        )
        searchable_pages = (
            self.pages.filter(F.col("leaf") < len(self.tree.value.children))
            if k < _MAX_DUPLICATES_PER_LEAF
            else self.pages
        )
        grouped_pages = searchable_pages.selectExpr(
            f"page div {shelf_pages} AS shelf", "leaf", "entries"
        )
        combined_df = partition_round_robin(
            grouped_pages.unionByName(routed_blocks, allowMissingColumns=True), "shelf"
        )
        pages_first = combined_df.sortWithinPartitions(
            "shelf", F.asc_nulls_last("leaf")
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch], dimension: int = self.dimension
        ) -> Iterator[pa.RecordBatch]:
            return _collect_top_matches(
                _iter_page_group_tiles(batches, dimension), dimension, k
            )

        return _rank_matches(
            pages_first.mapInArrow(search_partition, _MATCH_SCHEMA), k
        ).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    all_finite = (
        "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
    )
    return vectors.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, value -> value != 0)"
    )


def _sample_vectors(
    valid_df: DataFrame, size: int, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    sample = sample_by_hash(valid_df, "vec_id", size).toArrow()
    return sample["vec_id"].to_numpy(), _to_scaled_matrix(
        sample["embedding"].combine_chunks(), dimension
    )


def _to_scaled_matrix(embeddings: pa.ListArray, dimension: int) -> np.ndarray:
    """Stack the vectors, scaling each by a power of two. This preserves cosines and keeps squares in float range."""
    lengths = embeddings.value_lengths().to_numpy()
    if lengths.max(initial=0) > dimension:
        raise ValueError(f"the index holds vectors of at most {dimension} components")
    vectors = np.zeros((len(embeddings), dimension))
    vectors[np.arange(dimension) < lengths[:, None]] = embeddings.flatten().to_numpy()
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _entry_dtype(dimension: int) -> np.dtype:
    return np.dtype([("id", "<i8"), ("vector", "<f8", (dimension,))])


def _pack_entries(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    entries = np.empty(len(ids), _entry_dtype(vectors.shape[1]))
    entries["id"], entries["vector"] = ids, vectors
    return entries


def _assign_to_leaves(
    tree: Broadcast, dimension: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_scaled_matrix(batch["embedding"], dimension)
        entries = to_binary_array(
            _pack_entries(batch["vec_id"].to_numpy(), vectors),
            np.arange(len(batch) + 1),
        )
        yield pa.record_batch(
            {
                "leaf": tree.value.leaves_of(vectors),
                "id": batch["vec_id"],
                "entry": entries,
            }
        )


def _move_duplicates_to_overflow(
    assigned_df: DataFrame, node_count: int, scratch: ScratchDir
) -> DataFrame:
    """Move excess duplicate vectors to overflow leaves. Spark applies the rank limit per partition before shuffling."""
    hashed_df = assigned_df.withColumn(
        "digest", F.expr("unhex(md5(substring(entry, 9)))")
    )
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("leaf", "digest").orderBy("id")
    )
    ranked_df = hashed_df.select(
        "leaf",
        "digest",
        F.col("id").alias("last_in_leaf"),
        duplicate_rank.alias("copy"),
    )
    cutoffs_df = scratch.keep(
        ranked_df.filter(F.col("copy") == _MAX_DUPLICATES_PER_LEAF).distinct()
    )
    leaf_expr = f"if(id > last_in_leaf, leaf + {node_count}, leaf) AS leaf"
    return lookup(hashed_df, cutoffs_df, ["leaf", "digest"]).selectExpr(
        leaf_expr, "id", "entry"
    )


def _node_sizes(tree: KMeansTree, leaf_sizes: dict[int, int]) -> np.ndarray:
    """Return the id count of each node, followed by that of each overflow leaf."""
    return np.array(
        [leaf_sizes.get(node, 0) for node in range(2 * len(tree.children))], np.int64
    )


def _page_bounds(sizes: np.ndarray, page_rows: int) -> np.ndarray:
    """Return each node's page offsets. Pages are numbered globally so that sibling leaves have adjacent pages."""
    return lengths_to_offsets(-(sizes // -page_rows))


def _route_queries_to_page_groups(
    tree: Broadcast,
    leaf_sizes: Broadcast,
    page_rows: int,
    shelf_pages: int,
    visits: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield query blocks for page groups ``first`` to ``last``. ``calls`` pairs leaves with indices into the block."""
    sizes = _node_sizes(tree.value, leaf_sizes.value)
    bounds = _page_bounds(sizes, page_rows)
    first_groups = bounds[:-1] // shelf_pages
    last_groups = (bounds[1:] - 1) // shelf_pages
    leaf_offsets = (
        (0,) if k < _MAX_DUPLICATES_PER_LEAF else (0, len(tree.value.children))
    )

    def select_leaves(vector: np.ndarray) -> Iterator[int]:
        num_candidates = 0
        for rank, leaf in enumerate(tree.value.best_bins(vector)):
            if rank >= visits and num_candidates > k:
                return
            for probed_leaf in (
                leaf + offset for offset in leaf_offsets if sizes[leaf + offset]
            ):
                num_candidates += sizes[probed_leaf]
                yield probed_leaf

    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            query_batch = batch.slice(start, _QUERY_BATCH_SIZE)
            queries = _pack_entries(
                query_batch["vec_id"].to_numpy(),
                _to_scaled_matrix(
                    query_batch["embedding"], tree.value.centres.shape[1]
                ),
            )
            leaves_per_query = [
                np.fromiter(select_leaves(vector), np.int64)
                for vector in queries["vector"]
            ]
            probed_leaves = np.concatenate(leaves_per_query)
            query_indices = segment_ids([len(leaves) for leaves in leaves_per_query])
            order = stable_argsort(probed_leaves)
            for pairs in np.split(
                order,
                np.flatnonzero(
                    run_start_mask((first_groups + last_groups)[probed_leaves[order]])
                ),
            )[1:]:
                leaves, (unique_queries, block_indices) = probed_leaves[
                    pairs
                ], np.unique(query_indices[pairs], return_inverse=True)
                group_range = {
                    "first": first_groups[leaves[:1]],
                    "last": last_groups[leaves[:1]],
                }
                probes = np.array([leaves, block_indices], "i4")
                yield pa.record_batch(
                    {
                        **group_range,
                        "block": [queries[unique_queries].tobytes()],
                        "calls": [probes.tobytes()],
                    }
                )


def _iter_page_group_tiles(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[tuple[int, bytes, bytes]]:
    """Pair each page with a block's queries that probe its leaf, buffering a group's pages and streaming its blocks."""
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for _, group_rows in groupby(rows, itemgetter("shelf")):
        pages = []
        for row in group_rows:
            if row["block"] is None:
                pages.append((row["leaf"], b"".join(row["entries"])))
                continue
            block = np.frombuffer(row["block"], _entry_dtype(dimension))
            leaves, block_indices = np.frombuffer(row["calls"], "i4").reshape(2, -1)
            yield from (
                (leaf, page, block[block_indices[leaves == leaf]].tobytes())
                for leaf, page in pages
                if leaf in leaves
            )


def _iter_pages(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    for leaf, entries in zip(batch["leaf"].to_pylist(), batch["entries"]):
        yield leaf, b"".join(entries.as_py())


def _collect_top_matches(
    tiles: Iterable[tuple[int, bytes, bytes]], dimension: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's best matches over a task's tiles, flushing the top ``k`` whenever the buffer fills up."""
    pending, count = [], 0
    for leaf, page, block in tiles:
        pending.append(
            _match_tile(
                leaf,
                *(
                    np.frombuffer(buffer, _entry_dtype(dimension))
                    for buffer in (page, block)
                ),
                k,
            )
        )
        if (count := count + len(pending[-1])) > _MAX_PENDING_MATCHES:
            yield from _top_k_per_query(pa.concat_tables(pending), k).to_batches()
            pending, count = [], 0
    if pending:
        yield from _top_k_per_query(pa.concat_tables(pending), k).to_batches()


def _match_tile(leaf: int, page: np.ndarray, block: np.ndarray, k: int) -> pa.Table:
    """Select candidates with a matrix product, then rescore them row by row so that identical vectors tie exactly."""
    vectors = np.ascontiguousarray(page["vector"])
    queries = np.ascontiguousarray(block["vector"])
    norm_products = np.outer(_norms(queries), _norms(vectors))
    cosines = np.where(
        block["id"][:, None] == page["id"], -np.inf, queries @ vectors.T / norm_products
    )
    kth = max(len(np.unique(page["id"])) - k, 0)
    thresholds = np.maximum(np.partition(cosines, kth, axis=1)[:, kth] - 1e-12, -2)
    query_indices, vector_indices = np.nonzero(cosines >= thresholds[:, None])
    chunks = (
        slice(start, start + _PAIR_BATCH_SIZE)
        for start in range(0, len(vector_indices) + 1, _PAIR_BATCH_SIZE)
    )
    dot_products = np.concatenate(
        [
            (queries[query_indices[chunk]] * vectors[vector_indices[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )
    matches = {
        "query_id": block["id"][query_indices],
        "vec_id": page["id"][vector_indices],
        "score": dot_products / norm_products[query_indices, vector_indices],
    }
    return pa.table({**matches, "leaf": np.full(len(vector_indices), leaf)})


def _top_k_per_query(matches: pa.Table, k: int) -> pa.Table:
    by_pair = matches.group_by(["query_id", "vec_id"], use_threads=False)
    deduplicated = by_pair.aggregate([("score", "max"), ("leaf", "min")])
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    sorted_matches = deduplicated.rename_columns(matches.column_names).sort_by(
        sort_keys
    )
    group_starts = np.flatnonzero(run_start_mask(sorted_matches["query_id"].to_numpy()))
    return sorted_matches.take(
        concat_ranges(
            group_starts,
            np.minimum(np.diff(group_starts, append=len(sorted_matches)), k),
        )
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    by_pair = matches.repartition("query_id").groupBy("query_id", "vec_id")
    deduplicated = by_pair.agg(
        F.max("score").alias("score"), F.min("leaf").alias("leaf")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return deduplicated.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
