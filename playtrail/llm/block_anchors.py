"""Deduplicate repeated word sequences using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half a window. The first occurrence of any window
contains a complete block, so probing the block index at every word in the corpus finds every repeat.
Hits are then extended word by word, and the extensions are merged into maximal repeats.
Fingerprints only determine which passages are grouped together; matches are verified on the actual words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playtrail.llm.arrays import (
    LOW_32_MASK,
    min_by_group,
    merge_spans,
    numbered,
    factorize_pairs,
)
from playtrail.llm.chunks import CHUNK_BYTES, ChunkedCorpus, ChunkKeys
from playtrail.llm.passages import (
    HOT_KEY_THRESHOLD,
    Anchors,
    RepeatSearch,
    remove_spans,
    find_repeated_spans,
    group_spans_by_text,
    to_chunk_spans,
    uncovered_mask,
)
from playtrail.llm.texts import WordIndex

_RESULT_SCHEMA = "n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept string"


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    *,
    carry: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
    crowd: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by starting word offset. Windows are matched against the original
    input, ignoring whitespace between words. Each row yields ``doc_id``, ``n_words``, ``n_removed``, the removed
    ``spans`` as word offsets, the ``kept`` words joined by spaces, and the passthrough columns listed in ``carry``.
    Other columns are dropped, as are passthrough columns whose names collide with a result column.

    Null text has no words, and null ids sort last. Rows that share an id are treated as one document, with
    windows ordered by start offset, so duplicate rows get identical results. Empty input produces no rows.
    Texts are processed in full regardless of length. ``chunk_bytes`` and ``crowd`` (the hot-key threshold)
    only affect how the work is distributed.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    block = (window + 1) // 2
    corpus = ChunkedCorpus(docs, carry, chunk_bytes)
    search = RepeatSearch(
        window,
        True,
        partial(_build_probe_anchors, window, block),
        partial(_extend_hits, window, block),
    )
    return remove_spans(
        corpus,
        find_repeated_spans(corpus, search, chunk_bytes, crowd),
        _remove_word_spans,
        _RESULT_SCHEMA,
    )


def _build_probe_anchors(window: int, block: int, rows: pa.Table) -> Anchors:
    """Build a probe at each word, covering the windows whose first complete block could start there.

    Block-aligned probes are also indexed.
    """
    words = WordIndex(rows["text"])
    positions = words.window_starts(block)
    row_ids = words.rows[positions]
    min_starts = np.maximum(positions - block + 1, words.starts[row_ids])
    max_starts = np.minimum(positions, words.ends[row_ids] - window)
    positions, row_ids, min_starts, max_starts = (
        values[min_starts <= max_starts]
        for values in (positions, row_ids, min_starts, max_starts)
    )
    is_aligned = (positions - words.starts[row_ids]) % block == 0
    keys = ChunkKeys(
        words.window_hashes(positions, block),
        row_ids,
        np.where(is_aligned, positions, LOW_32_MASK),
    )
    return Anchors(words, keys, min_starts, max_starts)


def _extend_hits(
    window: int, block: int, parts: Iterable[pa.Table]
) -> Iterator[pa.Table]:
    """Find the maximal repeats among a shard's passages.

    A block can have thousands of hits, so pairwise extension is avoided. Instead, all hits of a block
    are extended in lockstep and share an id for as long as their words match.
    """
    table = pa.concat_tables(parts)
    passages = {
        name: table[name].to_numpy()
        for name in ("receiver", "start", "doc_id", "offset")
    }
    words = WordIndex(table["content"])
    word_ids = numbered(words.take(np.arange(len(words))))[0]

    probes = words.window_starts(block)
    offsets = probes + (passages["offset"] - words.starts)[words.rows[probes]]
    block_ids = _ngram_ids(word_ids, block)[probes]
    is_indexed = np.bincount(block_ids[offsets % block == 0], minlength=len(words)) > 0
    is_hit = (is_indexed & (np.bincount(block_ids, minlength=len(words)) > 1))[
        block_ids
    ]
    hits = probes[is_hit]
    offsets = offsets[is_hit]
    block_ids = block_ids[is_hit]

    row_ids = words.rows[hits]
    sort_keys = (
        np.unique(passages["doc_id"], return_inverse=True)[1][row_ids] << 32 | offsets
    )
    words_before = hits - words.starts[row_ids]
    words_remaining = words.ends[row_ids] - hits
    is_aligned = offsets % block == 0
    right_ids_by_length = {block: block_ids}
    for length in range(block, window):
        right_ids_by_length[length + 1] = factorize_pairs(
            right_ids_by_length[length], word_ids.take(hits + length, mode="clip")
        )

    left_ids = block_ids
    is_repeat_start = np.zeros(len(words), bool)
    for shift in range(block):
        in_bounds = np.flatnonzero(
            (words_before >= shift) & (words_remaining >= window - shift)
        )
        window_ids = factorize_pairs(
            left_ids[in_bounds], right_ids_by_length[window - shift][in_bounds]
        )
        earliest = min_by_group(
            window_ids[is_aligned[in_bounds]],
            sort_keys[in_bounds][is_aligned[in_bounds]],
            len(in_bounds),
        )
        is_repeat_start[
            hits[in_bounds][sort_keys[in_bounds] > earliest[window_ids]] - shift
        ] = True
        left_ids = factorize_pairs(
            left_ids, word_ids.take(hits - shift - 1, mode="clip")
        )
    starts = np.flatnonzero(is_repeat_start)
    yield to_chunk_spans(
        passages, words.starts, *merge_spans(starts, starts + window, touching=False)
    )


def _ngram_ids(word_ids: np.ndarray, width: int) -> np.ndarray:
    """Return an id for the ``width``-word n-gram at each position. Ids are equal if and only if the n-grams are."""
    ngram_ids, current_width = word_ids, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        ngram_ids = factorize_pairs(ngram_ids, np.roll(ngram_ids, -step))
        current_width = current_width + step
    return ngram_ids


def _remove_word_spans(
    texts: pa.ChunkedArray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    words = WordIndex(texts)
    kept_positions = np.flatnonzero(uncovered_mask(len(words), starts, ends))
    row_offsets = np.searchsorted(kept_positions, np.append(words.starts, len(words)))
    kept_text = pc.binary_join(
        pa.ListArray.from_arrays(row_offsets, words.take(kept_positions)), b" "
    )
    return {
        "n_words": words.ends - words.starts,
        "n_removed": words.ends - words.starts - np.diff(row_offsets),
        "spans": group_spans_by_text(words, starts, ends),
        "kept": kept_text.view(pa.string()),
    }
