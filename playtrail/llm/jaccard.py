"""Exact Jaccard self-join on word shingles, using dual-tree traversal of signature trees.

A single tree cannot be distributed across a cluster, so the corpus is first grouped into cells (blocking
buckets) such that any two similar sets share a cell. This uses prefix filtering: with shingles ordered by
ascending frequency, the prefixes of similar sets have a shingle in common (Bayardo, Ma and Srikant, 2007),
so each set is assigned to the home cells of its prefix shingles. Cells are packed into tiles (work units of
bounded weight), and each tile is searched with a tree. A cell too large for one tile is split into parts,
whose trees are then traversed pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm import signature_tree
from playtrail.llm.arrays import (
    lengths_to_offsets,
    split_batches_by_size,
    run_start_mask,
    segment_ids,
    mix64,
)
from playtrail.llm.chunks import CHUNK_BYTES, SharedKeyCounter, ChunkedCorpus, ChunkKeys
from playtrail.llm.texts import WordIndex, rolling_hashes
from playtrail.operators.graph import connected_components
from playtrail.operators.joins import lookup
from playtrail.session import shuffle_partitions
from playtrail.sources.scratch import ScratchDir, materialize

TILE_WEIGHT = 1 << 18

# Fixed weight added to each set's shingle count, which bounds the number of leaves per tile.
_MAX_LEAF_WEIGHT = 128
_PROFILE_SCHEMA = "doc_id long, n_shingles long, set_id long, novelty float, cells array<long>, text string"


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A text's shingle set contains its distinct ``width``-word n-grams, with A-Z lower-cased and each n-gram
    hashed to a 64-bit fingerprint. A shorter text is a single shingle. Two sets are connected by an edge if
    their intersection is at least ``percent`` percent of their union. The cost of a cluster of
    near-duplicates is roughly linear in its size.

    A null text or one without words has an empty set and no edges. A row with a null id has no edges and a
    null component. Rows that share an id are a single node, so duplicate rows get the same result. Other
    columns are ignored, empty input returns no rows, and texts are never truncated. ``chunk_bytes`` and
    ``tile_weight`` only affect how the work is partitioned.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, width, percent, chunk_bytes, tile_weight, scratch)
        edges = join.search(join.first_tiles(), signature_tree.SpanningTraversal)
        components = connected_components(
            edges.unionByName(join.links_through_shared_ids())
        )
        if join.has_heavy_cells:
            members = _relabel(join.in_heavy_cells(), "member", components)
            edges = join.search(
                join.remaining_tiles(members), signature_tree.SpanningTraversal
            )
            edges, metrics = scratch.keep_and_measure(edges, links=F.count("*"))
            if metrics["links"]:
                components = connected_components(edges.union(components))
        labelled = _relabel(join.classes(), "class_id", components)
        return materialize(labelled.withColumnRenamed("class_id", "component_id"))


def jaccard_pairs(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    tile_weight: int = TILE_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Return the equivalence classes of documents with identical shingle sets, and all similar pairs of classes.

    The first DataFrame has ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same set. The
    second has each pair's ``low`` and ``high`` class, intersection size ``n_shared``, union size ``n_union``,
    and their ratio as ``similarity``. If an id has several texts, the most similar one is used. For other
    details see ``jaccard_components``, which is much cheaper when there are large clusters of
    near-duplicates and only cluster membership is needed.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, width, percent, chunk_bytes, tile_weight, scratch)
        tiles = join.first_tiles().unionByName(
            join.remaining_tiles(join.in_heavy_cells())
        )
        edges = join.search(tiles, signature_tree.Traversal).filter("low != high")
        best_match = F.expr(
            "max(struct(n_shared / n_union AS similarity, n_shared, n_union)) AS closest"
        )
        distinct_pairs = (
            edges.groupBy("low", "high")
            .agg(best_match)
            .select("low", "high", "closest.*")
        )
        return materialize(join.classes()), materialize(distinct_pairs)


class _SimilarityJoin:
    """Materialized state of a similarity join: document profiles and the distinct shingle sets in each cell."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        percent: int,
        chunk_bytes: int,
        tile_weight: int,
        scratch: ScratchDir,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the threshold is 1 to 100 percent"
            )
        self._width = width
        self._percent = percent
        self._part_weight = tile_weight // 4
        self._scratch = scratch
        chunks = ChunkedCorpus(docs, (), chunk_bytes)
        key_counter = SharedKeyCounter(chunks.count, np.uint8)
        key_counts = key_counter.take(chunks, partial(_build_shingle_keys, width))
        profiles = chunks.each_with(
            key_counts,
            partial(_profile_documents, width, percent, key_counter),
            _PROFILE_SCHEMA,
        )
        self._profiles = scratch.keep(profiles)
        grouped_by_set = self._profiles.filter("size(cells) > 0").groupBy(
            "set_id", "n_shingles", "novelty", "cells"
        )
        self._sets = scratch.keep(grouped_by_set.agg(F.min("doc_id").alias("member")))
        cell_entries = self._sets.withColumn(
            "weight", F.col("n_shingles") + _MAX_LEAF_WEIGHT
        ).selectExpr(
            "explode(cells) AS cell",
            "set_id",
            "member AS doc_id",
            "member",
            "novelty",
            "weight",
        )
        cell_stats = cell_entries.groupBy("cell").agg(
            F.sum("weight").alias("load"), F.count("*").alias("sets")
        )
        cell_stats, metrics = scratch.keep_and_measure(
            cell_stats.filter("sets > 1").withColumn(
                "parts", self._parts_for("load", "sets")
            ),
            load=F.coalesce(F.sum("load"), F.lit(0)),
            heavy=F.count_if(F.col("parts") > 1),
        )
        self._members = lookup(
            cell_entries, cell_stats.select("cell", "parts"), ["cell"], "inner"
        )
        self._tile_count = max(math.ceil(metrics["load"] / tile_weight), chunks.count)
        self.has_heavy_cells = metrics["heavy"] > 0

    def _parts_for(self, load_col: str, set_count_col: str) -> Column:
        return F.least(
            F.ceil(F.col(load_col) / self._part_weight),
            F.ceil(F.col(set_count_col) / 2),
        )

    def classes(self) -> DataFrame:
        """Return every row with its ``class_id``, the smallest id that has the same shingle set."""
        profiles = self._profiles.selectExpr(
            "doc_id", "n_shingles", "set_id", "size(cells) > 0 AS linkable"
        )
        representatives = self._sets.selectExpr("set_id", "true AS linkable", "member")
        joined = lookup(profiles, representatives, ["set_id", "linkable"])
        return joined.selectExpr(
            "doc_id", "n_shingles", "coalesce(member, doc_id) AS class_id"
        )

    def links_through_shared_ids(self) -> DataFrame:
        """Return edges between the classes of texts that share a ``doc_id``."""
        classes = self.classes()
        class_ranges = classes.groupBy("doc_id").agg(
            F.min("class_id").alias("low"), F.max("class_id").alias("high")
        )
        multi_class_docs = lookup(
            classes, class_ranges.filter("low != high"), ["doc_id"], "inner"
        )
        return multi_class_docs.selectExpr("low", "class_id AS high")

    def in_heavy_cells(self) -> DataFrame:
        """Return the members of skewed cells, which are split into multiple parts."""
        return self._members.filter("parts > 1")

    def first_tiles(self) -> DataFrame:
        """Build the first-pass tiles by assigning each part of each cell to one tile.

        A cell's lowest-novelty set is replicated to all of its parts. In a cluster of near-duplicates this
        set is the closest to the original, so it connects the parts without comparing them pairwise.
        """
        salted_members = self._members.withColumn("part", F.pmod("set_id", "parts"))
        representative = F.min(F.struct("novelty", "set_id", "doc_id", "member")).alias(
            "typical"
        )
        replicas = self.in_heavy_cells().groupBy("cell", "parts").agg(representative)
        replicas = replicas.selectExpr(
            "cell", "typical.*", "explode(sequence(0, parts - 1)) AS part"
        )
        tile = F.pmod(F.xxhash64("cell", "part"), F.lit(self._tile_count))
        return _assign_tiles(
            salted_members.unionByName(replicas, allowMissingColumns=True),
            tile,
            F.lit(0),
        )

    def remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles covering every pair of sets in a cell, except pairs where both have its dominant label."""
        members = self._scratch.keep(members.drop("parts"))
        label_stats = members.groupBy("cell", "member").agg(
            F.sum("weight").alias("load"), F.count("*").alias("sets")
        )
        dominant_label = F.max(F.struct("load", "sets", "member")).alias("core")
        cell_stats = label_stats.groupBy("cell").agg(
            dominant_label, F.sum("load").alias("load"), F.sum("sets").alias("sets")
        )
        cell_stats = cell_stats.selectExpr(
            "cell", "core", "load - core.load AS load", "sets - core.sets AS sets"
        ).select(
            "cell",
            F.col("core.member").alias("core_label"),
            self._parts_for("core.load", "core.sets").alias("core_parts"),
            self._parts_for("load", "sets").alias("loose_parts"),
        )
        # Parts with the dominant label ("core") are numbered from -1 down, and the others ("loose") from 0 up.
        part_pairs = lookup(
            members, cell_stats.filter("loose_parts > 0"), ["cell"], "inner"
        ).selectExpr(
            "*",
            "if(member = core_label, -1 - pmod(set_id, core_parts), pmod(set_id, loose_parts)) AS part",
            "explode(sequence(if(member = core_label, 0, -core_parts), loose_parts - 1)) AS other",
        )
        tile = F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other"))
        return _assign_tiles(part_pairs, tile, F.sign(F.col("part") - F.col("other")))

    def search(
        self, tiles: DataFrame, traversal_cls: type[signature_tree.Traversal]
    ) -> DataFrame:
        """Run the traversal on each tile and return the edges it finds."""
        texts = self._profiles.filter("text IS NOT NULL").select(
            "doc_id", "set_id", "text"
        )
        tiles_with_text = tiles.join(texts, ["doc_id", "set_id"])
        search_fn = partial(_search_tile, self._width, self._percent, traversal_cls)
        grouped_by_tile = tiles_with_text.repartition(
            shuffle_partitions(tiles.sparkSession), "tile"
        ).groupBy("tile")
        schema = ", ".join(f"{name} long" for name in traversal_cls.LINK_FIELDS)
        return grouped_by_tile.applyInArrow(lambda rows: search_fn(rows), schema)


def _assign_tiles(members: DataFrame, tile: Column, side: Column) -> DataFrame:
    assigned = members.withColumns({"tile": tile, "side": side.cast("int")})
    return assigned.groupBy(
        "tile", "side", "doc_id", "set_id", "member", "novelty"
    ).agg(F.min("cell").alias("cell"))


def _relabel(rows: DataFrame, label_col: str, components: DataFrame) -> DataFrame:
    joined = lookup(rows, components.withColumnRenamed("node", label_col), [label_col])
    return joined.withColumn(label_col, F.coalesce("component", label_col)).drop(
        "component"
    )


def _build_shingle_sets(width: int, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle fingerprints as a flat array with per-text offsets."""

    def iter_shingle_sets() -> Iterator[np.ndarray]:
        for batch in split_batches_by_size(
            rows.select(["text"]).to_batches(), "text", 1 << 18
        ):
            words = WordIndex(pc.ascii_lower(batch["text"]))
            shingles = rolling_hashes(words.hashes, width)
            for start, end in zip(words.starts.tolist(), words.ends.tolist()):
                if end - start < width:
                    yield rolling_hashes(words.hashes[start:end], end - start)[:1]
                else:
                    sorted_shingles = np.sort(shingles[start : end - width + 1])
                    yield sorted_shingles[run_start_mask(sorted_shingles)]

    shingle_sets = list(iter_shingle_sets())
    return np.concatenate(shingle_sets), lengths_to_offsets(
        np.array([len(shingle_set) for shingle_set in shingle_sets])
    )


def _build_shingle_keys(width: int, rows: pa.Table) -> ChunkKeys:
    shingles, offsets = _build_shingle_sets(width, rows)
    row_indices = segment_ids(np.diff(offsets))
    return ChunkKeys(
        shingles,
        row_indices,
        (np.arange(len(rows)) % 255).astype(np.uint8)[row_indices],
    )


def _profile_documents(
    width: int,
    percent: int,
    census: SharedKeyCounter,
    _: int,
    rows: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    """Compute each row's set size, set fingerprint, novelty (the fraction of shingles unique to it) and cells.

    Text is retained only for rows that have cells, and only for the first of any duplicate rows.
    """
    shingles, offsets = _build_shingle_sets(width, rows)
    shared = census.read(answers, shingles)
    sizes = np.diff(offsets)
    shared_offsets = shared.found.searchsorted(offsets)
    unique_counts = sizes - np.diff(shared_offsets)
    prefix_lengths = sizes + percent * sizes // -100 + 1 - unique_counts
    is_candidate = (
        (prefix_lengths > 0) & (sizes > 0) & rows["doc_id"].is_valid().to_numpy()
    )
    cells = [[] for _ in sizes]
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(shared_offsets[row], shared_offsets[row + 1])
        prefix_indices = shared.counts[row_slice].argsort(kind="stable")[
            : prefix_lengths[row]
        ]
        cells[row] = sorted(set(shared.homes[row_slice][prefix_indices].tolist()))
    set_ids = mix64(
        np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])[offsets])
    ).view(np.int64)
    is_first = run_start_mask(set_ids) | run_start_mask(
        rows["doc_id"].fill_null(0).to_numpy()
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_shingles": sizes,
            "set_id": set_ids,
            "novelty": (unique_counts / np.maximum(sizes, 1)).astype(np.float32),
            "cells": pa.array(cells, pa.list_(pa.int64())),
            "text": pc.if_else(is_candidate & is_first, rows["text"], None),
        }
    )


def _search_tile(
    width: int, percent: int, kind: type[signature_tree.Traversal], rows: pa.Table
) -> pa.Table:
    """Find the edges in a tile: within a single tree if ``side`` is 0, otherwise between the two sides' trees."""
    rows = rows.sort_by(
        [(name, "ascending") for name in ("side", "cell", "novelty", "set_id")]
    )
    leaves = signature_tree.build_leaves(
        *_build_shingle_sets(width, rows), rows["member"].to_pylist()
    )
    sides = rows["side"].to_numpy()
    traversal = kind(percent)
    if sides[0] == 0:
        traversal.within(signature_tree.tree(leaves))
    elif sides[0] != sides[-1]:
        split_index = sides.searchsorted(0)
        traversal.between(
            signature_tree.tree(leaves[:split_index]),
            signature_tree.tree(leaves[split_index:]),
        )
    edges = np.array(list(traversal.links()), np.int64).reshape(
        -1, len(kind.LINK_FIELDS)
    )
    return pa.table(dict(zip(kind.LINK_FIELDS, edges.T)))
