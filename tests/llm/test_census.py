"""Tests for counting fingerprints shared between documents, with single-stage and multi-stage shuffles."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playtrail.llm.chunks import SharedKeyCounter, ChunkedCorpus, ChunkKeys
from playtrail.llm.texts import WordIndex
from tests.llm.corpora import make_docs_df, generate_text


@pytest.mark.parametrize("fan_out", [4, 1000])
def test_shared_key_count_and_home_are_consistent_across_documents(spark, fan_out):
    def extract_keys(chunk):
        words = WordIndex(chunk["text"])
        return ChunkKeys(words.hashes, words.rows, np.arange(len(words)))

    def lookup_shared_words(_, chunk, chunk_counts):
        words = WordIndex(chunk["text"])
        shared_keys = key_counter.read(chunk_counts, words.hashes)
        return pa.table(
            {
                "word": words.take(shared_keys.found),
                "holders": shared_keys.counts,
                "home": shared_keys.homes,
            }
        )

    docs = [(doc_id, generate_text(random.Random(doc_id), 30)) for doc_id in range(400)]
    chunks = ChunkedCorpus(make_docs_df(spark, docs), chunk_bytes=3000)
    key_counter = SharedKeyCounter(chunks.count, np.uint32, fan_out=fan_out)
    counts_df = key_counter.take(chunks, extract_keys)
    actual = chunks.each_with(
        counts_df, lookup_shared_words, "word binary, holders long, home long"
    ).collect()

    doc_frequency = Counter(
        word for _, text in docs for word in set(text.encode().split())
    )
    expected = [
        (word, doc_frequency[word])
        for _, text in docs
        for word in text.encode().split()
        if doc_frequency[word] > 1
    ]
    assert sorted(row[:2] for row in actual) == sorted(expected)
    assert len(set(actual)) == len(set(expected))
    assert chunks.count > 4 * 4 and counts_df.count() <= 2 * fan_out * chunks.count
