"""Signature trees over the token sets of one tile, searched by dual-tree traversal.

Each node stores the bitwise OR of its sets' token bitmaps and their size range. The intersection of two nodes'
bitmaps is an upper bound on the overlap of any two sets below them, so node pairs whose bound misses the threshold
are pruned. Every token that occurs more than once in the tile gets a dedicated bit. Bitmaps therefore never
saturate, and for two leaves the bound is the exact similarity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from playtrail.llm.arrays import numbered


@dataclass(slots=True)
class Node:
    """A subtree. ``member`` is a representative set's id; ``united`` is true once all its sets are known to be connected."""

    bits: int
    smallest: int
    largest: int
    member: int
    children: tuple[Node, ...] = ()
    height: int = 0
    united: bool = True


def build_leaves(
    tokens: np.ndarray, offsets: np.ndarray, member_ids: Sequence[int]
) -> list[Node]:
    """Build one leaf per set. Each pair of consecutive ``offsets`` delimits one set of distinct tokens."""
    token_ids = numbered(tokens)[0]
    is_shared = np.bincount(token_ids) > 1
    bit_positions = np.where(is_shared, np.cumsum(is_shared), 0)[token_ids]
    leaves = []
    for start, end, member_id in zip(
        offsets[:-1].tolist(), offsets[1:].tolist(), member_ids
    ):
        flags = np.zeros(bit_positions[start:end].max() + 1, bool)
        flags[bit_positions[start:end]] = True
        bitmap = int.from_bytes(
            np.packbits(flags[1:], bitorder="little").tobytes(), "little"
        )
        leaves.append(Node(bitmap, end - start, end - start, member_id))
    return leaves


def tree(leaves: Sequence[Node]) -> Node:
    """Build a balanced tree from leaves. Pruning is most effective when similar leaves are adjacent."""
    if len(leaves) == 1:
        return leaves[0]
    left = tree(leaves[: len(leaves) // 2])
    right = tree(leaves[len(leaves) // 2 :])
    size_range = min(left.smallest, right.smallest), max(left.largest, right.largest)
    return Node(
        left.bits | right.bits,
        *size_range,
        left.member,
        (left, right),
        right.height + 1,
        united=False,
    )


class Traversal:
    """Finds all pairs of members whose sets have a Jaccard similarity of at least ``percent``."""

    LINK_FIELDS: tuple[str, ...] = ("low", "high", "n_shared", "n_union")

    def __init__(self, percent: int):
        self._percent = percent
        self._pairs: list[tuple[int, ...]] = []

    def within(self, node: Node) -> None:
        """Find similar pairs within one subtree."""
        if node.children and node.bits:
            left, right = node.children
            self.within(left)
            self.between(left, right)
            self.within(right)

    def between(self, node_a: Node, node_b: Node) -> None:
        """Find similar pairs with one set from each subtree."""
        if self._is_settled(node_a, node_b):
            return
        max_overlap = min(
            (node_a.bits & node_b.bits).bit_count(), node_a.largest, node_b.largest
        )
        min_union = (
            max(node_a.smallest, max_overlap)
            + max(node_b.smallest, max_overlap)
            - max_overlap
        )
        if 100 * max_overlap < self._percent * min_union:
            return
        taller, shorter = (
            (node_a, node_b) if node_a.height >= node_b.height else (node_b, node_a)
        )
        for child in taller.children:
            self.between(child, shorter)
        if not taller.children:
            self._link(node_a.member, node_b.member, max_overlap, min_union)

    def links(self) -> Iterator[tuple[int, ...]]:
        """Return the matched pairs as ``LINK_FIELDS`` tuples, with the smaller member id first."""
        return iter(self._pairs)

    def _is_settled(self, node_a: Node, node_b: Node) -> bool:
        return False

    def _link(self, member_a: int, member_b: int, overlap: int, union: int) -> None:
        self._pairs.append(
            (min(member_a, member_b), max(member_a, member_b), overlap, union)
        )


class SpanningTraversal(Traversal):
    """Finds only connected components, using union-find to skip node pairs that are already connected."""

    LINK_FIELDS = ("low", "high")

    def __init__(self, percent: int):
        super().__init__(percent)
        self._parents: dict[int, int] = {}

    def links(self) -> Iterator[tuple[int, int]]:
        """Return a ``(root, member)`` edge for each non-root member. The root is the smallest id in its component."""
        return ((self._root(member), member) for member in list(self._parents))

    def _root(self, member: int) -> int:
        while (parent := self._parents.get(member)) is not None:
            self._parents[member] = member = self._parents.get(parent, parent)
        return member

    def _is_united(self, node: Node) -> bool:
        node.united = node.united or self._is_settled(*node.children)
        return node.united

    def _is_settled(self, node_a: Node, node_b: Node) -> bool:
        return (
            self._root(node_a.member) == self._root(node_b.member)
            and self._is_united(node_a)
            and self._is_united(node_b)
        )

    def _link(self, member_a: int, member_b: int, overlap: int, union: int) -> None:
        low_root, high_root = sorted((self._root(member_a), self._root(member_b)))
        self._parents[high_root] = low_root
