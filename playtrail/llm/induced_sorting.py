"""Build the suffix array and longest common prefix (LCP) array of one shard by external-memory induced sorting.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A suffix
is *L-type* if the first symbol that differs from its leading symbol is smaller, and *S-type* otherwise.
An *LMS* (leftmost S-type) suffix, called a "valley" in method names, is an S-type suffix that follows an
L-type one. Given the sorted LMS suffixes, an ascending sweep through a priority queue sorts the L-type
suffixes, and a descending sweep from those sorts all suffixes. The LMS suffixes themselves are sorted by
naming the LMS substrings ("stretches") between them and recursing on the reduced string of names.

The queues hold tuples of leading symbol, repetition count, rank of the suffix after the repetitions, position
and LCP. The queues and all large arrays are backed by a ``SpillAllocator``, so task memory does not grow with
shard size. Unlike in the paper, symbols are read from the memory-mapped text rather than stored in the tuples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from playtrail.llm.arrays import (
    LOW_32_MASK,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    stable_argsort,
)
from playtrail.llm.spill import PriorityQueue, GrowableArray, SpillAllocator
from playtrail.llm.texts import uint64_window_view

# Each queue value packs a position, a seed flag and an LCP, from high bits to low.
MAX_DEPTH = (1 << 16) - 1
_SEED_FLAG = 1 << 16
_POSITION_SHIFT = 17
_NO_BOUND = np.iinfo(np.int64).max

_Block = tuple[np.ndarray, np.ndarray]


def iter_sorted_suffixes(
    padded_text: np.ndarray, max_lcp: int, allocator: SpillAllocator
) -> Iterator[_Block]:
    """Yield blocks of suffixes in descending order. ``padded_text`` must end with eight bytes of padding.

    Each block holds suffix positions and each suffix's LCP with the previous one, capped at ``max_lcp`` bytes.
    """
    if len(padded_text) >= 1 << 31:
        raise ValueError("a shard must be smaller than 2 GiB")
    if len(padded_text) > 8:
        yield from _RecursionLevel(padded_text[:-8], 256, allocator).suffixes(
            _LcpCalculator(padded_text, max_lcp)
        )


class _LcpCalculator:
    """Computes LCPs by direct text comparison. Only needed for LMS suffixes and the first suffix in each slot."""

    def __init__(self, padded_text: np.ndarray, max_lcp: int):
        self.depth = max_lcp
        self._eights = uint64_window_view(padded_text)
        self._length = len(padded_text) - 8

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        limits = np.minimum(self._length - np.maximum(left, right), self.depth)
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        offset = 0
        while len(active):
            diff_bits = (
                self._eights[left[active] + offset]
                ^ self._eights[right[active] + offset]
            )
            lengths[active] += (
                np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
            )
            offset += 8
            active = active[(diff_bits == 0) & (limits[active] > offset)]
        return np.minimum(lengths, limits)


class _RecursionLevel:
    """Sorts the suffixes of one recursion level: the input bytes, or the parent level's LMS substring names."""

    def __init__(self, text: np.ndarray, alphabet_size: int, allocator: SpillAllocator):
        self._text, self._space = text, allocator
        self._runs = _run_lengths(text, allocator)
        complement = np.subtract(
            alphabet_size - 1, text, out=allocator.zeros(len(text), text.dtype)
        )
        self._upward, self._downward = (
            _InductionSweep(symbols, self._runs, alphabet_size, allocator)
            for symbols in (text, complement)
        )

    def suffixes(
        self, lcp_calculator: _LcpCalculator | None = None
    ) -> Iterator[_Block]:
        """Yield all suffixes in descending order."""
        return self._induce(self._sorted_valleys(), lcp_calculator)

    def _induce(
        self, lms: np.ndarray, lcp_calculator: _LcpCalculator | None
    ) -> Iterator[_Block]:
        def iter_seeds() -> Iterator[_Block]:
            for block in self._space.blocks(len(lms)):
                positions = lms[block].astype("i8")
                prev_positions = lms[np.arange(block.start - 1, block.stop - 1)]
                yield positions, (
                    lcp_calculator.between(prev_positions, positions)
                    if lcp_calculator
                    else 0
                )

        length = len(self._text)
        l_suffixes = GrowableArray(self._space, np.int32, length)
        l_lcps = GrowableArray(self._space, np.uint16, length + 1)
        for values, lcps in self._upward.run(
            iter_seeds(), lcp_calculator, from_end=True
        ):
            is_induced = values & _SEED_FLAG == 0
            l_suffixes.extend(values[is_induced] >> _POSITION_SHIFT)
            l_lcps.extend(lcps[is_induced])
        # Reversing the order turns each suffix's successor into its predecessor, so shift the LCPs by one.
        l_lcps.extend(np.zeros(1))
        positions, lcps = l_suffixes.values[::-1], l_lcps.values[::-1]
        reversed_seeds = (
            (positions[block].astype(np.int64), lcps[block])
            for block in self._space.blocks(len(l_suffixes))
        )
        for values, block_lcps in self._downward.run(
            reversed_seeds, lcp_calculator, from_end=False
        ):
            yield values >> _POSITION_SHIFT, block_lcps

    def _valleys(self) -> np.ndarray:
        text = self._text
        lms = GrowableArray(self._space, np.int32, len(self._text) // 2)
        for block in self._space.blocks(len(text) - 1):
            run_ends = block.start + np.flatnonzero(text[block] < text[1:][block])
            starts = run_ends + 1 - self._runs[run_ends]
            lms.extend(starts[(starts > 0) & (text[starts - 1] > text[starts])])
        return lms.values

    def _sorted_valleys(self) -> np.ndarray:
        lms = self._valleys()
        if len(lms) < 2:
            return lms
        names, alphabet_size = self._name_stretches(lms)
        if alphabet_size == len(lms):
            sorted_lms = self._space.zeros(len(lms), np.int32)
            for block in self._space.blocks(len(lms)):
                sorted_lms[names[block]] = lms[block]
            return sorted_lms
        descending = GrowableArray(self._space, np.int32, len(lms))
        for lms_indices, _ in _RecursionLevel(
            names, alphabet_size, self._space
        ).suffixes():
            descending.extend(lms[lms_indices])
        return descending.values[::-1]

    def _name_stretches(self, lms: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct LMS substrings."""
        # LMS positions are never adjacent, so the lookup table needs only one entry per two positions.
        lms_lookup = self._space.zeros(len(self._text) // 2 + 1, np.int32)
        for block in self._space.blocks(len(lms)):
            lms_lookup[lms[block] >> 1] = np.arange(block.start, block.stop)
        # Inducing from LMS suffixes ordered by first symbol sorts every suffix up to its next LMS position.
        descending = GrowableArray(self._space, np.int32, len(lms))
        for positions, _ in self._induce(self._by_first_symbol(lms), None):
            candidates = lms_lookup[positions >> 1]
            descending.extend(candidates[lms[candidates] == positions])
        names = self._space.zeros(len(lms), np.int32)
        count = 0
        for block in self._space.blocks(len(lms)):
            indices = np.arange(block.start, block.stop)
            is_new = ~self._same_stretch(
                lms, descending.values[block], descending.values[indices - 1]
            )
            dense_ranks = count + np.cumsum(is_new | (indices == 0))
            names[descending.values[block]], count = dense_ranks, int(dense_ranks[-1])
        return np.subtract(count, names, out=names), count

    def _by_first_symbol(self, lms: np.ndarray) -> np.ndarray:
        queue = PriorityQueue(self._space, len(lms))
        sorted_lms = GrowableArray(self._space, np.int32, len(lms))
        for block in self._space.blocks(len(lms)):
            keys = np.sort(self._text[lms[block]].astype(np.int64) << 32 | lms[block])
            queue.push(keys, keys & LOW_32_MASK)
        while queue:
            sorted_lms.extend(queue.pop(_NO_BOUND)[1])
        return sorted_lms.values

    def _same_stretch(
        self, lms: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compare LMS substrings pairwise. The one that ends the text gets length zero and never matches."""
        left_starts, right_starts = lms[left], lms[right]
        lengths = lms.take(left + 1, mode="clip") - left_starts
        is_equal = (lengths == lms.take(right + 1, mode="clip") - right_starts) & (
            lengths > 0
        )
        left_starts = left_starts[is_equal]
        right_starts = right_starts[is_equal]
        lengths = lengths[is_equal] + 1
        positions = concat_ranges(left_starts, lengths)
        mismatches = np.flatnonzero(
            self._text[positions]
            != self._text[positions + np.repeat(right_starts - left_starts, lengths)]
        )
        is_equal[
            np.flatnonzero(is_equal)[
                lengths_to_offsets(lengths).searchsorted(mismatches, "right") - 1
            ]
        ] = False
        return is_equal


def _run_lengths(text: np.ndarray, allocator: SpillAllocator) -> np.ndarray:
    """Return the length of the run of equal symbols ending at each position, in the smallest dtype that fits."""
    runs = allocator.zeros(len(text), np.uint8)
    runs[0] = 1
    for block in allocator.blocks(len(text) - 1):
        positions = np.arange(block.start + 1, block.stop + 1)
        starts = np.where(
            text[1:][block] != text[block],
            positions,
            block.start + 1 - int(runs[block.start]),
        )
        lengths = positions + 1 - np.maximum.accumulate(starts)
        if lengths.max() > np.iinfo(runs.dtype).max:
            old_runs = runs
            runs = allocator.zeros(len(text), np.min_scalar_type(lengths.max()))
            runs[:] = old_runs
        runs[1:][block] = lengths
    return runs


class _InductionSweep:
    """Scans sorted seed suffixes in order, merged with the L-type suffixes induced from them.

    Each symbol has a bucket with one slot per occurrence. A suffix that starts with k repetitions of the symbol
    is keyed by the k-th slot and the rank of the suffix after the repetitions. Seeds use the last slot.
    """

    def __init__(
        self,
        text: np.ndarray,
        runs: np.ndarray,
        alphabet_size: int,
        allocator: SpillAllocator,
    ):
        self._text = text
        self._runs = runs
        self._space = allocator
        self._first_slots = allocator.zeros(alphabet_size + 1, np.int64)
        # For each symbol, a lower bound on the first symbol of any suffix induced from its bucket or a later one.
        self._horizons = allocator.zeros(alphabet_size, np.int32)
        self._horizons[:] = alphabet_size
        for block in allocator.blocks(len(text)):
            np.add.at(self._first_slots[1:], text[block], 1)
        for block in allocator.blocks(len(text) - 1):
            symbols = text[block].astype(np.int32)
            next_symbols = text[1:][block]
            np.minimum.at(
                self._horizons,
                next_symbols,
                np.where(symbols > next_symbols, symbols, alphabet_size),
            )
        np.cumsum(self._first_slots, out=self._first_slots)
        np.minimum.accumulate(self._horizons[::-1], out=self._horizons[::-1])

    def run(
        self,
        seeds: Iterable[_Block],
        lcp_calculator: _LcpCalculator | None,
        from_end: bool,
    ) -> Iterator[_Block]:
        """Yield queue values and LCPs in sorted order. With ``from_end``, the empty suffix is the first seed."""
        text = self._text
        queue = PriorityQueue(self._space, len(self._text))
        pending_seeds = self._seed_tuples(seeds)
        if from_end:
            queue.push(*self._runs_before(np.array([len(text)]), np.array([0]), 0))
        rank = 1
        lcp_inducer = (
            _LcpInducer(lcp_calculator, len(text), self._space)
            if lcp_calculator
            else None
        )
        # Seeds are enqueued lazily as the sweep reaches them. All seeds with a key below this bound have been pushed.
        seed_bound = 0
        while queue or seed_bound < _NO_BOUND:
            first_key, first_value = queue.first() if queue else (_NO_BOUND, 0)
            if first_key >= seed_bound:
                if block := next(pending_seeds, None):
                    queue.push(*block)
                seed_bound = block[0][-1] + 1 if block else _NO_BOUND
                continue
            symbol_bound = self._horizons[text[first_value >> _POSITION_SHIFT]]
            keys, values = queue.pop(
                min(self._first_slots[symbol_bound] << 32, seed_bound)
            )
            positions = values >> _POSITION_SHIFT
            lcps = values.astype(np.uint16)
            inducing_idx = (
                (text[positions - 1] > text[positions]) & (positions > 0)
            ).nonzero()[0]
            new_keys, new_values = self._runs_before(positions, inducing_idx, rank)
            if lcp_inducer:
                lcp_inducer.visit(keys >> 32, positions, lcps, rank)
                new_values |= lcp_inducer.inherited(
                    new_keys, new_values >> _POSITION_SHIFT
                )
            queue.push(new_keys, new_values)
            rank += len(keys)
            yield values, lcps

    def _seed_tuples(self, seeds: Iterable[_Block]) -> Iterator[_Block]:
        rank = 0
        for positions, lcps in seeds:
            slots = self._first_slots[1:][self._text[positions]] - 1
            yield slots << 32 | np.arange(
                rank, rank + len(slots)
            ), positions << _POSITION_SHIFT | _SEED_FLAG | lcps
            rank += len(slots)

    def _runs_before(
        self, positions: np.ndarray, inducing_idx: np.ndarray, first_rank: int
    ) -> _Block:
        """Return sorted queue entries for the runs of equal symbols that end just before the inducing positions."""
        new_positions = positions[inducing_idx] - 1
        keys = (
            self._first_slots[self._text[new_positions]] << 32
            | first_rank + inducing_idx
        )
        lengths = self._runs[new_positions]
        if len(long_runs := (lengths > 1).nonzero()[0]):
            repetitions = lengths[long_runs].astype(np.int64) - 1
            offsets = concat_ranges(1, repetitions)
            run_idx = long_runs.repeat(repetitions)
            keys = np.concatenate([keys, keys[run_idx] + (offsets << 32)])
            new_positions = np.concatenate(
                [new_positions, new_positions[run_idx] - offsets]
            )
        order = stable_argsort(keys >> 32)
        return keys[order], new_positions[order] << _POSITION_SHIFT


class _LcpInducer:
    """Induces LCP values during a sweep.

    The LCP of two adjacent suffixes in a slot is their repetition count plus the LCP of the suffixes that
    induced them, which is the minimum LCP scanned between those two. Only earlier values smaller than all later
    ones can be such a minimum, so they are kept in a monotonic stack with at most one entry per LCP length.
    """

    def __init__(
        self, lcp_calculator: _LcpCalculator, length: int, allocator: SpillAllocator
    ):
        self._prefixes = lcp_calculator
        self._last_inducers = allocator.zeros(length, np.int32)
        self._slot = -1
        self._positions = np.array([length])
        self._first_rank = 0
        self._ranks = np.zeros(1, np.int64)
        self._common = np.zeros(1, np.uint16)

    def visit(
        self,
        slots: np.ndarray,
        positions: np.ndarray,
        lcps: np.ndarray,
        first_rank: int,
    ) -> None:
        """Record a batch of popped suffixes and set ``lcps`` in place for the first suffix in each slot."""
        is_slot_start = run_start_mask(slots)
        is_slot_start[0] = slots[0] != self._slot
        slot_starts = np.flatnonzero(is_slot_start)
        prev_positions = np.where(
            slot_starts > 0, positions[slot_starts - 1], self._positions[-1]
        )
        lcps[slot_starts] = self._prefixes.between(
            prev_positions, positions[slot_starts]
        )
        reverse_minima = np.minimum.accumulate(self._common[::-1])
        retained_idx = np.flatnonzero(run_start_mask(reverse_minima)[::-1])
        self._ranks = np.concatenate(
            [self._ranks[retained_idx], np.arange(first_rank, first_rank + len(slots))]
        )
        self._common = np.concatenate([self._common[retained_idx], lcps])
        self._slot, self._positions, self._first_rank = slots[-1], positions, first_rank

    def inherited(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LCPs of the queue entries induced by the batch last passed to ``visit``."""
        slots, ranks = keys >> 32, keys & LOW_32_MASK
        range_ends = ranks + (
            len(self._ranks) - len(self._positions) - self._first_rank
        )
        range_starts = np.roll(range_ends, 1) + 1
        slot_starts = np.flatnonzero(run_start_mask(slots))
        range_starts[slot_starts] = self._ranks.searchsorted(
            self._last_inducers[slots[slot_starts]], "right"
        )
        self._last_inducers[slots[slot_starts - 1]] = ranks[slot_starts - 1]
        repetitions = self._positions[ranks - self._first_rank] - positions
        return np.minimum(
            repetitions + _query_range_minima(self._common, range_starts, range_ends),
            self._prefixes.depth,
        )


def _query_range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` over each inclusive range ``[start, end]``, using a sparse table."""
    levels = np.frexp(ends - starts + 1)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )
