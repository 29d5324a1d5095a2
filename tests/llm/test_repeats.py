"""Tests for word-level and byte-level substring deduplication, using brute force as the reference."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import pytest

from playtrail.llm.block_anchors import remove_repeated_words
from playtrail.llm.queries import (
    REPEATED_WORD_REMOVAL_SQL,
    repeated_byte_removal,
    repeated_word_removal,
)
from playtrail.llm.suffix_dedup import remove_repeated_bytes
from playtrail.session import session_settings
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    Doc,
    generate_edge_case_docs,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.sql_comparison import assert_matches_sql
from tests.task_log import watched_tasks


def brute_force_repeats(
    docs: list[tuple[int | None, Sequence]], window: int, within_documents: bool
) -> list[tuple]:
    def sort_key(doc_id: int | None, start: int) -> tuple:
        return math.inf if doc_id is None else doc_id, start if within_documents else 0

    first_seen = {}
    for doc_id, tokens in docs:
        for start in range(len(tokens) - window + 1):
            ngram = tokens[start : start + window]
            first_seen[ngram] = min(
                first_seen.get(ngram, sort_key(doc_id, start)), sort_key(doc_id, start)
            )
    results = []
    for doc_id, tokens in docs:
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            if first_seen[tokens[start : start + window]] < sort_key(doc_id, start):
                removal_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for removed, run in groupby(range(len(tokens)), removal_mask.__getitem__)
            if removed
        ]
        remaining_tokens = [
            token for token, removed in zip(tokens, removal_mask) if not removed
        ]
        results.append(
            (
                doc_id,
                len(tokens),
                sum(removal_mask),
                tuple((run[0], run[-1] + 1) for run in runs),
                remaining_tokens,
            )
        )
    return results


def expected_word_results(docs: list[Doc], window: int) -> Counter:
    results = brute_force_repeats(
        [(doc_id, tuple(split_words(text))) for doc_id, text in docs], window, True
    )
    return Counter((*row[:4], " ".join(row[4])) for row in results)


def expected_byte_results(docs: list[Doc], window: int) -> Counter:
    results = brute_force_repeats(
        [(doc_id, (text or "").encode()) for doc_id, text in docs], window, False
    )
    return Counter((*row[:4], bytes(row[4])) for row in results)


def collect_results(result_df) -> Counter:
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), row.kept)
        for row in result_df.collect()
    )


@pytest.mark.parametrize(
    ("window", "options"),
    [(20, {}), (20, {"crowd": 6, "chunk_bytes": 9000}), (7, {"crowd": 30}), (1, {})],
)
def test_word_removal_matches_brute_force(spark, window, options):
    docs = generate_edge_case_docs(window)
    assert collect_results(
        remove_repeated_words(make_docs_df(spark, docs), window, **options)
    ) == expected_word_results(docs, window)


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (50, {}),
        (50, {"crowd": 6, "chunk_bytes": 9000, "memory_items": 4096}),
        (13, {"crowd": 30}),
        (1, {}),
    ],
)
def test_byte_removal_matches_brute_force(spark, window, options):
    docs = generate_edge_case_docs(window)
    assert collect_results(
        remove_repeated_bytes(make_docs_df(spark, docs), window, **options)
    ) == expected_byte_results(docs, window)


@pytest.mark.parametrize(
    "docs", [[], [(1, None)], [(1, "nothing is shared " * 2), (2, "")]]
)
def test_handles_input_without_repeats(spark, docs):
    assert collect_results(
        remove_repeated_words(make_docs_df(spark, docs))
    ) == expected_word_results(docs, 20)
    assert collect_results(
        remove_repeated_bytes(make_docs_df(spark, docs))
    ) == expected_byte_results(docs, 50)


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    shared_text = "-" * 60
    docs_df = make_docs_df(spark, [(1, f"Ĩ{shared_text}é"), (2, f"è{shared_text}è")])
    results = {
        enabled: remove_repeated_bytes(docs_df, whole_characters=enabled).filter(
            "doc_id = 2"
        )
        for enabled in (False, True)
    }
    assert results[False].first().kept == b"\xc3\xa8"
    assert results[True].first().kept.decode() == "èè"


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_passthrough_columns_are_preserved_unless_they_conflict_with_output(
    spark, remove
):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [(1, "a b")]),
        "chunk",
        "carried",
        "n_removed",
        "receiver",
        "kept",
    )
    row = remove(docs_df, carry=["chunk", "carried", "n_removed"]).first()
    assert (row.n_removed, row.chunk, row.carried, len(row)) == (0, "clash", "clash", 7)


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_texts_are_shuffled_once(documents, capsys, remove):
    result_df = remove(documents)
    result_df.collect()
    result_df.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("FileScan") == 1


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_passage_shared_by_all_documents_is_shuffled_once_per_chunk(spark, remove):
    passage = generate_text(random.Random(1), 60)
    docs_df = make_docs_df(
        spark, [(doc_id, f"{passage} {doc_id % 10}") for doc_id in range(9000)]
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}), watched_tasks(
        spark
    ) as tasks:
        unchanged_ids = collect_sorted_rows(
            remove(docs_df, chunk_bytes=300_000, crowd=1000).filter("n_removed < 60"),
            "doc_id",
        )
    assert unchanged_ids == [(0,)]
    assert max(task.received for task in tasks) < 9000 / 3


def test_word_removal_query_matches_sql(spark, sample_folder):
    assert assert_matches_sql(
        repeated_word_removal(spark, sample_folder),
        REPEATED_WORD_REMOVAL_SQL,
        sample_folder,
    )


def test_byte_removal_query_matches_brute_force(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.001")
    expected = expected_byte_results(
        collect_sorted_rows(
            spark.read.parquet(f"{dataset_dir}/documents.parquet"), "doc_id", "text"
        ),
        50,
    )
    digests = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest()) for row in expected
    ]
    assert collect_sorted_rows(repeated_byte_removal(spark, dataset_dir)) == digests
