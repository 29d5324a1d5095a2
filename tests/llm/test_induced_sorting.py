"""Tests for suffix sorting and its disk-backed priority queue, using a naive sort as the reference."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrail.llm.induced_sorting import iter_sorted_suffixes
from playtrail.llm.spill import PriorityQueue, SpillAllocator
from tests.llm.corpora import apply_random_edits, generate_text


@pytest.fixture(scope="module")
def spill_folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("spill"))


def assert_suffixes_sorted(text: bytes, depth: int, allocator: SpillAllocator) -> None:
    blocks = iter_sorted_suffixes(
        np.frombuffer(text + bytes(8), np.uint8), depth, allocator
    )
    actual = [
        pair
        for positions, lcp in blocks
        for pair in zip(positions.tolist(), lcp.tolist())
    ]
    order = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    prefixes = [text[start : start + depth] for start in order]
    assert actual == list(
        zip(
            order,
            (
                len(os.path.commonprefix(pair))
                for pair in zip([b"", *prefixes], prefixes)
            ),
        )
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from(b"\x00\x01ab\xff"), max_size=80),
    st.integers(1, 3),
    st.sampled_from([16, 64, 4096]),
)
def test_suffix_order_and_lcp_match_naive_sort(
    spill_folder, symbols, repeats, memory_items
):
    assert_suffixes_sorted(
        bytes(symbols) * repeats, 11, SpillAllocator(memory_items, spill_folder)
    )


def test_sorts_texts_with_deep_or_no_recursion(spill_folder):
    shorter, longer = b"a", b"ab"
    while len(longer) < 2000:
        shorter, longer = longer, longer + shorter
    for text in (
        longer,
        b"az" * 9 + b"z" * 900,
        bytes(range(256)),
        bytes(reversed(range(256))) * 3,
    ):
        assert_suffixes_sorted(text, 300, SpillAllocator(256, spill_folder))


def test_peak_memory_stays_low_when_shard_exceeds_budget(spill_folder):
    rng = random.Random(1)
    original = generate_text(rng, 40_000)
    text = (original + apply_random_edits(rng, original, 200)).encode()
    padded = np.frombuffer(text + bytes(8), np.uint8)
    previous_prefix = b"\xff"
    count = 0
    tracemalloc.start()
    for positions, _ in iter_sorted_suffixes(
        padded, 50, SpillAllocator(1 << 14, spill_folder)
    ):
        assert text[positions[0] : positions[0] + 50] <= previous_prefix
        previous_prefix = text[positions[-1] : positions[-1] + 50]
        count = count + len(positions)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(text) > 30 << 14
    assert peak_bytes < 4 * len(
        text
    ), "a plain suffix array alone would take four bytes per byte"
    assert not os.listdir(spill_folder)


def test_priority_queue_spills_and_pops_in_order(spill_folder):
    keys = np.random.default_rng(1).permutation(5000)
    queue = PriorityQueue(SpillAllocator(320, spill_folder), len(keys))
    for batch in np.split(keys, 100):
        queue.push(np.sort(batch), -np.sort(batch))
    assert queue.spilled > 4000
    popped = []
    while queue:
        popped += queue.pop(queue.first()[0] + 700)[1].tolist()
    assert popped == [-key for key in range(5000)]
